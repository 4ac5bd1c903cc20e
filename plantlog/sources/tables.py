"""Tables of a historian database: one Parquet location per table.

A database is a folder holding ``<name>.parquet`` for each table, a single
file or a folder of part files (partitioned tables are folders).  Every table
is read with its declared schema; a readings table in the narrow seven-column
form reads as the full thirteen columns with the rest null.

Days of the live table are replaced as :mod:`plantlog.sources.versions` says; reads
leave out the folders that were replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog import schemas
from plantlog.sources.versions import only_current, table_path


def read_table(spark: SparkSession, root: str, name: str, with_partitions: bool = False) -> DataFrame:
    """Scan one table in its declared columns.

    With ``with_partitions`` the columns that its folders are named by, if
    any, follow, so filters on them prune folders.
    """
    schema = schemas.TABLES[name]
    table = spark.read.schema(schema).parquet(table_path(root, name))
    if name == "readings":
        table = only_current(table, root)
    return table if with_partitions else table.select(*schemas.column_names(schema))


def is_single_file(spark: SparkSession, root: str, name: str) -> bool:
    """True if the table is one Parquet file rather than a folder of part files."""
    files = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name)).inputFiles()
    return len(files) == 1 and files[0].endswith(f"/{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a frame's columns in the declared order and types, nulls for absent ones."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.TABLES[name].fields
        ]
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
        return True
    except AnalysisException:
        return False


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each missing stored table empty with its declared schema; report every table.

    Existing tables are only read, never rewritten.  One row per table:
    ``table_name``, ``column_count`` of the declared schema and ``row_count``.
    """
    counts = []
    for name in schemas.STORED_TABLES:
        if not table_exists(spark, root, name):
            empty_table(spark, name).write.mode("errorifexists").parquet(table_path(root, name))
        declared = schemas.TABLES[name]
        frame = read_table(spark, root, name).select(*schemas.column_names(declared))
        counts.append(frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(declared.fields)).alias("column_count"), "row_count"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

"""Versions of the days of the live table.

Plain Parquet has no ``DELETE``, and this library deletes no stored files.  Instead the rows that stay
on a day are written beside the old ones under a new version, and one small file in
``day_versions.parquet`` then says which version of each replaced day counts.  The version is part of
the ``ingest_batch`` folder's name, so a read skips replaced folders without opening them,
and whatever is appended to a day later, however late, joins its current version.  Nothing reads a replaced
folder again: :func:`replaced_folders` lists them for the storage's clean-up.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTES = "reading_date DATE, version STRING, turn BIGINT, job STRING"
Versions = dict[date | None, str]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def write_note(spark: SparkSession, root: str, name: str, **columns: Column) -> None:
    """Append one small file to a table of notes."""
    row = spark.range(0, 1, 1, 1).select(*[value.alias(column) for column, value in columns.items()])
    row.write.mode("append").parquet(table_path(root, name))


def new_version() -> str:
    return uuid.uuid4().hex[:12]


def prefix(version: str) -> str:
    return f"v{version}-"


def _notes(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(NOTES).parquet(table_path(root, "day_versions"))
    except AnalysisException:
        return None


def current(spark: SparkSession, root: str) -> Versions:
    """The version that counts for each day that was ever replaced: one entry a day."""
    notes = _notes(spark, root)
    if notes is None:
        return {}
    return {r[0]: r[1] for r in notes.groupBy("reading_date").agg(F.max_by("version", "turn")).collect()}


def _version_of_day(versions: Versions) -> Column:
    dated = [F.lit(x) for day, version in versions.items() if day is not None for x in (day, version)]
    found = F.try_element_at(F.create_map(*dated), F.col("reading_date")) if dated else F.lit(None).cast("string")
    return F.coalesce(F.when(F.col("reading_date").isNull(), F.lit(versions.get(None))).otherwise(found), F.lit(""))


def batch_name(versions: Versions, batch: str) -> Column:
    """The folder name that makes a batch's rows part of the current version of their day."""
    version = _version_of_day(versions)
    return F.concat(F.when(version == "", "").otherwise(F.concat(F.lit("v"), version, F.lit("-"))), F.lit(batch))


def plain_batch() -> Column:
    """The name of a row's batch without the version."""
    return F.regexp_replace("ingest_batch", "^v[0-9a-f]{12}-", "")


def _is_current(versions: Versions) -> Column:
    return F.regexp_extract("ingest_batch", "^v([0-9a-f]{12})-", 1) == _version_of_day(versions)


def only_current(readings: DataFrame, root: str) -> DataFrame:
    """Leave out replaced folders, and those of a replacement that was never finished."""
    if "ingest_batch" not in readings.columns:
        return readings
    return readings.filter(_is_current(current(readings.sparkSession, root)))


def rows_of(spark: SparkSession, root: str, schema: T.StructType, versions: Versions) -> DataFrame:
    """The live rows as they are or would be with ``versions``, and the folders they are in."""
    folders = [T.StructField("reading_date", T.DateType()), T.StructField("ingest_batch", T.StringType())]
    rows = spark.read.schema(T.StructType([*schema.fields, *folders])).parquet(table_path(root, "readings"))
    return rows.filter(_is_current(versions))


def publish(spark: SparkSession, root: str, days: list[date | None], version: str, job: str) -> None:
    """Make ``version`` the one that counts for ``days``, all at once."""
    notes = _notes(spark, root)
    turn = 1 + ((notes.agg(F.max("turn")).first()[0] or 0) if notes is not None else 0)
    day = F.explode(F.array(*[F.lit(d).cast("date") for d in days]))
    write_note(spark, root, "day_versions", reading_date=day, version=F.lit(version), turn=F.lit(turn).cast("long"), job=F.lit(job))


def finished(spark: SparkSession, root: str, job: str) -> bool:
    """Whether the job has published what it replaced."""
    notes = _notes(spark, root)
    return notes is not None and not notes.where(F.col("job") == job).isEmpty()


def replaced_folders(spark: SparkSession, root: str) -> DataFrame:
    """The folders of the live table that no read opens any more: ``reading_date`` and ``ingest_batch``."""
    rows = spark.read.schema("id BIGINT, reading_date DATE, ingest_batch STRING").parquet(table_path(root, "readings"))
    return rows.filter(~_is_current(current(spark, root))).select("reading_date", "ingest_batch").distinct()

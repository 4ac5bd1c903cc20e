"""Published tables that a job keeps current: one row or a few per key, spread over buckets.

An update rewrites only the buckets that hold changed keys, so its cost follows what changed.  Keys are
never taken out, since an emptied bucket would keep its old file: a key that has nothing to show keeps
a row that says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.functions.joins import by_size, few_rows
from plantlog.sources.staging import stage

BUCKETS = 64


def with_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))


def published(spark: SparkSession, path: str, schema: str, buckets: Sequence[int] | None = None) -> DataFrame:
    """The table as last published, or an empty one; with ``buckets`` only these."""
    try:
        rows = spark.read.schema(f"{schema}, bucket INT").parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], f"{schema}, bucket INT")
    return rows if buckets is None else rows.filter(F.col("bucket").isin(list(buckets)))


def touched_buckets(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    return [r[0] for r in with_bucket(rows.select(*keys), keys).select("bucket").distinct().collect()]


def publish(changed: DataFrame, path: str, schema: str, keys: Sequence[str]) -> None:
    """Replace all rows of the keys that ``changed``, a stored table, holds; a null key equals a null.

    Doing it again changes nothing.
    """
    buckets = touched_buckets(changed, keys)
    if not buckets:
        return
    current = published(changed.sparkSession, path, schema, buckets)
    own = changed.select(F.struct(*keys).alias("_key")).distinct()
    kept = current.join(by_size(own, few_rows(changed)), F.struct(*keys) == F.col("_key"), "left_anti")
    merged = stage(kept.unionByName(with_bucket(changed, keys)), "published")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

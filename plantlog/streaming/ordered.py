"""Arrival order for a stream whose files come in any order.

Arrival numbers have no gaps, so everything up to the first missing number can be released; what
lies beyond it waits in ``waiting.parquet`` until the gap is filled.  The first of two samples with one key is
then the same however the samples are dealt to files and micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlog.schemas import RAW_SAMPLES, column_names
from plantlog.sources.staging import stage
from plantlog.sources.store import write_batch
from plantlog.sources.tables import table_path
from plantlog.sources.versions import write_note

RELEASED = "up_to BIGINT, turn BIGINT"


def released_up_to(spark: SparkSession, root: str, start: int, before: int | None = None) -> tuple[int, int]:
    """The last arrival number released, at least ``start``, and the micro-batch that did it; ``before``: by earlier ones."""
    try:
        notes = spark.read.schema(RELEASED).parquet(table_path(root, "released"))
        if before is not None:
            notes = notes.where(F.col("turn") < before)
        up_to, turn = notes.agg(F.max("up_to"), F.max("turn")).first()
    except AnalysisException:
        up_to, turn = None, None
    return max(start, start if up_to is None else up_to), -1 if turn is None else turn


def _waiting(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(T.StructType([*RAW_SAMPLES.fields, T.StructField("ingest_batch", T.StringType())])).parquet(table_path(root, "waiting"))
    except AnalysisException:
        return None


def release(batch: DataFrame, root: str, batch_id: int, start: int) -> tuple[DataFrame, int]:
    """Samples that are next in order once ``batch`` is here, and the last number among them.

    Only arrival numbers are compared, so what waits is not read whole.  Numbers released before are left out.
    :func:`note_released` must follow when the samples are stored; until then a repeated
    micro-batch releases the same ones.
    """
    spark, columns = batch.sparkSession, column_names(RAW_SAMPLES)
    done, _ = released_up_to(spark, root, start, batch_id)
    known, held = batch.select(*columns), _waiting(spark, root)
    if held is not None:
        known = known.unionByName(held.filter(F.col("ingest_batch") != str(batch_id)).select(*columns))
    known = known.filter(F.col("seq") > done)
    begin = spark.createDataFrame([(done,)], "seq BIGINT")
    numbers = stage(known.select("seq").distinct().unionByName(begin), "arrival-numbers")
    followed = numbers.select((F.col("seq") - 1).alias("seq"))
    last = numbers.join(followed, "seq", "left_anti").agg(F.min("seq")).first()[0]
    write_batch(batch.select(*columns).filter(F.col("seq") > last), table_path(root, "waiting"), str(batch_id))
    return known.filter(F.col("seq") <= last), last


def note_released(spark: SparkSession, root: str, batch_id: int, up_to: int) -> None:
    write_note(spark, root, "released", up_to=F.lit(up_to).cast("long"), turn=F.lit(batch_id).cast("long"))


def still_waiting(spark: SparkSession, root: str, start: int) -> DataFrame:
    """Samples behind a gap that is still open; empty if no number is missing."""
    held = _waiting(spark, root)
    if held is None:
        return spark.createDataFrame([], RAW_SAMPLES)
    return held.filter(F.col("seq") > released_up_to(spark, root, start)[0]).select(*column_names(RAW_SAMPLES))

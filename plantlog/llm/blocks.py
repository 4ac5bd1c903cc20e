"""Comparing all rows of a key with each other when one key may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.sources.staging import stage


def pair_blocks(rows: DataFrame, keys: Sequence[str], spread_by: str, max_rows: int) -> DataFrame:
    """Split the rows of large keys into blocks and bring every two blocks together once.

    Adds ``block`` (the row's own), ``low`` and ``high``.  The rows of one
    ``(keys, low, high)`` fit in a task: about ``2 * max_rows`` of them.  Two
    rows of different blocks meet where ``low`` and ``high`` are their blocks;
    two rows of one block are to be compared where ``low = high``.  Keys of up
    to ``max_rows`` rows have one block, and their rows are not copied.
    """
    keys = list(keys)
    large = stage(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_rows)
        .select(*keys, F.ceil(F.col("n") / max_rows).cast("int").alias("blocks")),
        "large-keys",
    )
    return (
        rows.join(large, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )

"""Joins against lookup tables without skewed tasks.

A lookup side (the server registry, namespace tables, per-tag summaries) is
broadcast only once its size is proven under a bound: reading at most
``bound + 1`` of its rows settles it.  Beyond the bound the join shuffles.
In a shuffle join every row whose key holds a null hashes to the same task,
although it can never match; such rows get a salt that spreads them over
the tasks, while rows with a full key keep salt 0 on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session setting: the most rows a lookup side may have to be broadcast.
BROADCAST_ROWS_SETTING = "spark.plantlog.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 1024
FEW_ROWS = 10_000  # a right side that is broadcast again and again has at most so many rows


def broadcast_bound(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def is_small(df: DataFrame, bound: int | None = None) -> bool:
    """True when ``df`` has at most ``bound`` rows, reading no more than ``bound + 1`` of them."""
    limit = broadcast_bound(df) if bound is None else bound
    return df.limit(limit + 1).count() <= limit


def few_rows(df: DataFrame) -> int | None:
    """How many rows a stored frame has, or None if it has more than ``FEW_ROWS``."""
    rows = df.limit(FEW_ROWS + 1).count()
    return rows if rows <= FEW_ROWS else None


def by_size(df: DataFrame, rows: int | None) -> DataFrame:
    """``df`` as the right side of a join: broadcast if it has ``few_rows``, else never.

    Spark judges a stored frame by its compressed files.  Jobs that join such frames many times over would
    send most of the data through the driver that way.
    """
    return df.hint("merge") if rows is None else F.broadcast(df)


def _any_null(keys: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """``left.join(right, on, how)`` for a lookup ``right``, broadcast when proven small.

    ``how`` is ``left``, ``left_semi``, ``left_anti`` or ``inner``.  When the
    lookup is too large to broadcast, left rows with a null key are salted so
    they do not gather in one task.
    """
    keys = list(on)
    if is_small(right):
        return left.join(F.broadcast(right), keys, how)
    return salted_join(left, right, keys, how)


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """A shuffle join in which left rows with a null key are spread over the tasks.

    For joins whose right side is too costly to size up front.  An inner
    join drops null keys before the shuffle by itself.
    """
    keys = list(on)
    if how == "inner":
        return left.join(right, keys, how)
    spread = 1 + F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(SALT_BUCKETS))
    salted = left.withColumn("_salt", F.when(_any_null(keys), spread).otherwise(F.lit(0).cast("bigint")))
    return salted.join(right.withColumn("_salt", F.lit(0).cast("bigint")), [*keys, "_salt"], how).drop("_salt")

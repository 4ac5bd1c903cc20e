"""Joins with a counted key, when one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most keys that are broadcast.
FREQUENT_KEYS = 200_000


def is_frequent(counted: DataFrame, n: str) -> Column:
    """True for the keys of highest count, ``FREQUENT_KEYS`` of them at most.

    Counts are compared in steps of a quarter of a power of two, so the search for the
    limit brings at most 256 numbers to the driver and needs no sort.
    """
    step = F.floor(F.log2(n) * 4)
    taken, least = 0, None
    for row in counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > FREQUENT_KEYS:
            break
        least = row["step"]
    return F.lit(False) if least is None else step >= least


def join_counted(rows: DataFrame, counted: DataFrame, keys: Sequence[str], n: str) -> DataFrame:
    """``rows.join(counted, keys)`` without a hot task.

    ``counted`` has one row for each key and in ``n`` how many rows have it.  The
    most frequent keys are broadcast and their rows stay where they are; the others
    are shuffled.  Both frames are read twice, so they should be stored tables.
    """
    keys, frequent = list(keys), is_frequent(counted, n)
    often = F.broadcast(counted.where(frequent))
    rest = rows.join(often, keys, "left_anti").join(counted.where(~frequent), keys)
    return rows.join(often, keys).select(*rest.columns).unionByName(rest)

"""Connected components of a graph whose links stay in Spark.

Alternates two steps until nothing changes.  The large star links every
larger neighbour of a node to the node's smallest neighbour; the small star
does so for the smaller ones.  Each step is an aggregate and a join, so
a node with very many links is combined before the shuffle and split in the
join.  The number of turns grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.sources.staging import stage


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links ``(node, near)``: point the neighbours on one side at the smallest neighbour."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    met = links.join(least, "node")
    if keep_larger:
        met = met.where(F.col("near") > F.col("node"))
    return met.select(F.col("near").alias("node"), F.col("least").alias("near"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns of one type) with the smallest node they can reach.

    Returns ``node`` and ``component`` for every node that has a link to
    another; nulls and links of a node to itself are left out.  An empty table
    gives an empty one.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    links = stage(links.where("node is not null and near is not null and node != near").distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = stage(_star(both, True).distinct(), "large-star")
        small = _star(large, False).unionByName(
            large.groupBy("node").agg(F.min("near").alias("near"))
        ).where("node != near").distinct()
        links = stage(small, "small-star")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select("node", F.col("near").alias("component"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; ``labels`` holds each position's smallest group member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels = jumped

"""Near-duplicate vectors: spherical k-means cells, then blocked cosine products within cells.

A vector is at home in the cell of its nearest centre.  A vector near a border is
copied to each neighbouring cell in which a partner could be at home, so
that no link is lost between cells: if ``x`` is nearest to centre ``c`` and
within distance ``e`` of ``y``, then ``y`` lies at most ``e`` beyond the plane
halfway between ``c`` and its own centre.  Equal vectors are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.blocks import pair_blocks
from plantlog.llm.components import connected_components, merge_labels
from plantlog.llm.vectors import is_finite
from plantlog.sources.staging import stage

CELL_ROWS = 2000
MAX_CELLS = 4096
# The centres are fitted on about so many vectors; all vectors are assigned.
FIT_ROWS = 100_000
BLOCK_ROWS = 2000


def fit_centres(vectors: DataFrame, seed: int = 7) -> dict[int, np.ndarray]:
    """Unit centres for the most common vector length, so many that a label's cells hold about ``CELL_ROWS``."""
    size = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return {}
    own = vectors.where(F.col("size") == size["size"])
    largest = own.groupBy("label").count().agg(F.max("count")).first()[0]
    cells = min(MAX_CELLS, max(2, -(-largest // CELL_ROWS)))
    sample = stage(own.sample(min(1.0, FIT_ROWS / size["count"]), seed).select(array_to_vector("vector").alias("features")), "centre-sample")
    if sample.limit(cells + 1).count() <= cells:
        return {}
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(sample)
    centres = np.array(model.clusterCenters())
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return {size["size"]: centres / np.where(norms > 0, norms, 1)}


def assign_cells(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, at home)`` for the home cell of each unit vector and those it is a guest in."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    beyond = near[np.arange(len(home)), home][:, None] - near
    row, cell = np.nonzero(beyond <= reach * apart[home] + 1e-9)
    return row, cell, cell == home[row]


def units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small numbers overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_cells(rows: DataFrame, threshold: float) -> DataFrame:
    centres = fit_centres(rows)
    reach = float(np.sqrt(2 - 2 * threshold))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                for at in range(0, len(part), 4096):
                    some = part.iloc[at:at + 4096]
                    if size in centres:
                        row, cell, home = assign_cells(units(some["vector"]), centres[size], reach)
                        some = some.iloc[row].assign(cell=cell, home=home)
                    else:
                        some = some.assign(cell=0, home=True)
                    yield some

    types = dict(rows.dtypes)
    return rows.mapInPandas(run, ", ".join([*(f"{c} {types[c]}" for c in rows.columns), "cell int, home boolean"]))


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group them by links.

    One row per input row: the id column, ``n_links`` (other vectors linked
    to it directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (true for that id).  A null label, a vector that is null, empty or zero or that
    holds nulls or non-finite numbers, and vectors of different length link
    with nothing.  Rows that repeat an id count as vectors of their own.  An
    empty table gives an empty result.
    """
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
        .withColumn("hash", F.when(usable, F.xxhash64("label", "vector")))
        .withColumn("check", F.when(usable, F.xxhash64(F.reverse("vector"), "label")))
    )
    same = ["hash", "check"]
    classes = stage(
        rows.where("hash is not null").groupBy(*same)
        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
        .withColumn("size", F.size("vector")).withColumn("node", F.struct("least", *same)), "distinct-vectors",
    )
    placed = stage(_in_cells(classes.select("node", "n", "label", "size", "vector"), threshold), "vector-cells")
    by = ["label", "size", "cell"]
    met = pair_blocks(placed, by, "node", BLOCK_ROWS)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links of the vectors at home here: how many each has, and one link into its group."""
        frame = frame.reset_index(drop=True)
        unit, block, home, n = units(frame["vector"]), frame["block"].to_numpy(), frame["home"].to_numpy(), frame["n"].to_numpy()
        crossing = frame["low"].iloc[0] != frame["high"].iloc[0]
        labels, links = np.arange(len(frame)), np.zeros(len(frame), np.int64)
        for at in range(0, len(frame), 512):
            near = unit[at:at + 512] @ unit.T >= threshold
            near &= home[at:at + 512, None]
            if crossing:
                near &= block[at:at + 512, None] != block[None, :]
            here, there = np.nonzero(near)
            other = here + at != there
            here, there = here[other] + at, there[other]
            links += np.bincount(here, weights=n[there], minlength=len(frame)).astype(np.int64)
            labels = merge_labels(labels, here, there)
        linked = (links > 0) | (labels != np.arange(len(frame)))
        return pd.DataFrame({"node": frame["node"][linked], "other": frame["node"].to_numpy()[labels[linked]], "links": links[linked]})

    node = dict(classes.dtypes)["node"]
    found = stage(met.groupBy(*by, "low", "high").applyInPandas(compare, f"node {node}, other {node}, links long"), "vector-links")
    groups = connected_components(found.select("node", "other")).select("node", F.col("component.least").alias("component_id"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    shared = stage(
        classes.join(counts, "node", "left").join(groups, "node", "left")
        .where("n > 1 or links is not null or component_id is not null")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id")),
        "linked-vectors",
    )
    return rows.join(shared, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )

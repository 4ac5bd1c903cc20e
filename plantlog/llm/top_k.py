"""Exact search for the vectors of largest inner product, by two cover trees.

The top level of the tree over the candidates is a set of cells: centres far from each other,
and for each the radius that covers the vectors nearest to it.  A query first searches the
cell that promises most.  Its k-th score there rules out every cell
whose best possible product is lower, before anything is shuffled to it.

Cells are searched in blocks of bounded size, each pair of a query block and a candidate
block in a task of its own.  There both are indexed by a cover tree.  A pair of
nodes is skipped if even its best possible product, by centres and radii, is
below the k-th score of every query in the query node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.llm.vectors import is_finite
from plantlog.sources.staging import stage

QUERY_BLOCK, DATA_BLOCK, LEAF = 4000, 8000, 256
# One cell for so many candidates, up to a number of cells; centres are chosen from a sample of so many vectors a cell.
CELL_ROWS, MAX_CELLS, SAMPLE_PER_CELL = 4000, 1024, 8
# Centres tried before vectors without near neighbours are given up on.
TRIES = 32
NONE = -(1 << 62)


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def _leaf(vectors: np.ndarray, rows: np.ndarray) -> Node:
    centre = vectors[rows].mean(axis=0)
    return Node(rows, centre, float(np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1)).max()))


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index vectors: each child covers vectors within half its parent's radius, and children's centres lie further apart than that.

    A node of up to ``LEAF`` vectors, or of equal ones, is a leaf.  Vectors with
    hardly any neighbour at half the radius would each need a child of their own;
    they share leaves instead, in the order of their length, which the bound depends on.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    node = Node(rows, own[0], float(np.sqrt(((own - own[0]) ** 2).sum(axis=1)).max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    left, lone, tried = rows, [], 0
    while len(left) and (tried < TRIES or sum(map(len, lone)) < len(rows) - len(left)):
        near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        group, left, tried = left[near], left[~near], tried + 1
        if len(group) * 8 >= LEAF:
            node.children.append(cover_tree(vectors, group))
        else:
            lone.append(group)
    rest = np.concatenate([*lone, left])
    rest = rest[np.argsort(-(vectors[rest] ** 2).sum(axis=1), kind="stable")]
    node.children += [_leaf(vectors, rest[at:at + LEAF]) for at in range(0, len(rest), LEAF)]
    return node


class Best:
    """The ``k`` best candidates of each query so far; of equal scores, the smaller ids."""

    def __init__(self, queries: int, k: int):
        self.score, self.id = np.full((queries, k), NONE), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Scores of the candidates ``ids`` for the queries ``rows``; ``NONE`` stands for no candidate."""
        some = (score >= self.score[rows, -1:]) & (score != NONE)
        used = some.any(axis=0)
        rows, score, ids = rows[some.any(axis=1)], score[some.any(axis=1)][:, used], ids[used]
        if not len(rows):
            return
        k = self.score.shape[1]
        score = np.hstack([self.score[rows], score])
        ids = np.hstack([self.id[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -score), axis=1)[:, :k]
        self.score[rows], self.id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int, floor: np.ndarray | None = None) -> Best:
    """The ``k`` largest inner products of each query with the rows of ``data`` of another id.

    Products below the query's ``floor`` may be left out.
    """
    best = Best(len(queries), k)
    floor = np.full(len(queries), NONE) if floor is None else floor
    pairs = [(cover_tree(queries), cover_tree(data))]

    def bound(q: Node, d: Node) -> float:
        lengths = np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius
        return float(q.centre @ d.centre + lengths + q.radius * d.radius) * (1 + 1e-12) + 1e-3

    while pairs:
        q, d = pairs.pop()
        if bound(q, d) < np.maximum(best.score[q.rows, -1], floor[q.rows]).min():
            continue
        if not q.children and not d.children:
            for at in range(0, len(d.rows), 1024):
                some = d.rows[at:at + 1024]
                score = (queries[q.rows] @ data[some].T).astype(np.int64)
                score[query_ids[q.rows][:, None] == data_ids[some][None, :]] = NONE
                best.add(q.rows, score, data_ids[some])
            continue
        split = [(c, d) for c in q.children] if q.children and (not d.children or q.radius > d.radius) else [(q, c) for c in d.children]
        pairs += sorted(split, key=lambda p: bound(*p))  # the most promising pair is taken next
    return best


def far_apart(sample: np.ndarray, cells: int) -> np.ndarray:
    """Up to ``cells`` different rows of ``sample``, each the one farthest from those before it."""
    chosen, gap = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < cells and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the matrix of the vectors of each length."""
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.stack(vectors.iloc[at].to_numpy()).astype(float)


def choose_centres(rows: DataFrame, count: int) -> np.ndarray:
    """Centres of the cells, from a sample whose size depends on ``MAX_CELLS`` only.  Shorter vectors count as ending in zeros."""
    cells = min(MAX_CELLS, -(-count // CELL_ROWS))
    sample = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(cells * SAMPLE_PER_CELL).toPandas()["vector"]
    wide = np.zeros((len(sample), max(map(len, sample), default=0)))
    for at, own in by_length(sample):
        wide[at, :own.shape[1]] = own
    return far_apart(wide, cells)


def products(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Inner products; the shorter side counts as ending in zeros."""
    width = min(vectors.shape[1], centres.shape[1])
    return vectors[:, :width] @ centres[:, :width].T


def with_cells(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre as ``cell`` and the distance from it as ``gap``."""
    lengths = (centres ** 2).sum(axis=1)

    @F.pandas_udf("cell int, gap double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        cell, gap = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for at, own in by_length(vectors):
            cell[at] = (lengths - 2 * products(own, centres)).argmin(axis=1)
            apart = own.copy() if own.shape[1] >= centres.shape[1] else np.pad(own, ((0, 0), (0, centres.shape[1] - own.shape[1])))
            apart[:, :centres.shape[1]] -= centres[cell[at]]
            gap[at] = np.linalg.norm(apart, axis=1)
        return pd.DataFrame({"cell": cell, "gap": gap})

    return rows.withColumn("nearest", nearest("vector")).select(*rows.columns, "nearest.*")


def home_cell(queries: DataFrame, centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """Add as ``cell`` the one whose centre has the largest product with the query.  ``radius`` is negative for a cell without vectors."""
    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        cell = np.zeros(len(vectors), np.int32)
        for at, own in by_length(vectors):
            cell[at] = np.where(radius >= 0, products(own, centres), -np.inf).argmax(axis=1)
        return pd.Series(cell)

    return queries.withColumn("cell", home("vector"))


def other_cells(queries: DataFrame, centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """A row for each query and cell, other than its present ``cell``, that may hold a product of at least its ``floor``."""
    @F.pandas_udf("array<int>")
    def near(vectors: pd.Series, floor: pd.Series, home: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        for at, own in by_length(vectors):
            middle, reach = products(own, centres), np.linalg.norm(own, axis=1)[:, None] * radius
            most = middle + reach + 1e-9 * (np.abs(middle) + np.abs(reach)) + 1e-3
            asked = (radius >= 0) & (most >= floor.to_numpy()[at][:, None])
            asked[np.arange(len(at)), home.to_numpy()[at]] = False
            for i, row in zip(at, asked):
                out[i] = np.flatnonzero(row).tolist()
        return pd.Series(out)

    return queries.withColumn("cells", near("vector", "floor", "cell")).withColumn("cell", F.explode("cells")).drop("cells")


def search_cells(asked: DataFrame, rows: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """The best candidates of each query in the cells it asks: ``query_id, id, score``, up to ``k`` from each block.

    ``sizes`` is the number of candidates of each cell.  Large cells are split, and so are the queries of a cell
    that many ask; candidates of a cell that none asks are not shuffled.
    """
    asking = {r["cell"]: r["count"] for r in asked.groupBy("cell").count().collect()}
    numbers = [(c, -(-n // QUERY_BLOCK), -(-sizes[c] // DATA_BLOCK)) for c, n in asking.items()]
    blocks = F.broadcast(asked.sparkSession.createDataFrame(numbers, "cell int, query_blocks int, data_blocks int"))
    dealt = F.xxhash64("id", "vector")

    def part(own: DataFrame, is_query: bool, mine: str, other: str) -> DataFrame:
        met = own.join(blocks, "cell").withColumns({
            mine: F.pmod(dealt, F.col(f"{mine}s")).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)), "is_query": F.lit(is_query),
        })
        return met.select("id", "vector", "size", "floor", "cell", "query_block", "data_block", "is_query")

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asked, data = frame[frame["is_query"]], frame[~frame["is_query"]]
        if not len(asked) or not len(data):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        ids, (q, d) = asked["id"].to_numpy(), (np.stack(x["vector"].to_numpy()).astype(float) for x in (asked, data))
        best = search(q, ids, d, data["id"].to_numpy(), k, asked["floor"].to_numpy())
        row, column = np.nonzero(best.score != NONE)
        return pd.DataFrame({"query_id": ids[row], "id": best.id[row, column], "score": best.score[row, column]})

    met = part(asked, True, "query_block", "data_block").unionByName(part(rows.withColumn("floor", F.lit(NONE)), False, "data_block", "query_block"))
    return met.groupBy("size", "cell", "query_block", "data_block").applyInPandas(run, "query_id long, id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(
    vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others of largest inner product.

    Components are turned into ``floor(scale * x)`` first, so scores are whole numbers and
    exact up to 2**53.  Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; ties go to the
    smaller id.  Vectors that are null or empty or hold nulls or non-finite numbers take no part,
    nor do candidates of another length than the query's.  Fewer candidates give fewer rows.
    Rows that repeat an id count as one query and as a candidate each.  An empty table gives an empty result.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = stage(
        vectors.where(is_finite(vector_col) & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.size(vector_col).alias("size")), "whole-vectors",
    )
    count = rows.count()
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.col("id").alias("score"))
    centres = choose_centres(rows, count)
    placed = stage(with_cells(rows, centres), "vector-cells")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("radius")).collect()}
    radius = np.array([cells[c]["radius"] if c in cells else -1.0 for c in range(len(centres))])
    sizes = {c: r["n"] for c, r in cells.items()}

    queries = placed.where(F.col("id") % every == 0).dropDuplicates(["id"]).select("id", "vector", "size")
    queries = stage(home_cell(queries, centres, radius).withColumn("floor", F.lit(NONE)), "queries")
    first = stage(ranked(search_cells(queries, placed, sizes, k), k), "first-products")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known"))
    asked = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("known", "floor")).drop("known")
    others = stage(other_cells(asked, centres, radius), "cells-to-search")
    found = first.drop("rank").unionByName(search_cells(others, placed, sizes, k))
    return ranked(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")

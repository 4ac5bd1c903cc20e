"""Whitening of integer vectors: uncorrelated components of unit variance.

Equal vectors are grouped first, so each distinct vector is fitted and whitened
once however many copies it has, and the results are joined back to the rows.
Tasks send sums and centred products, whose size depends on the vectors' length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.columns import free_names
from plantlog.llm.frequent import join_counted
from plantlog.sources.staging import stage

BATCH_ROWS = 4096
# A component whose variance is a smaller share of the largest one is rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What is fitted: ``n`` vectors with exact sums, unit components (columns) and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centre(self, x: np.ndarray) -> np.ndarray:
        """``x - mean``; the whole part of the mean is taken off as an integer, so large offsets cost no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - whole).astype(float) - part

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(n * x - sum)^2``."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        left = [s % self.n for s in self.sums]
        apart = x - whole
        bound = (int(np.abs(apart).max(initial=0)) + 1) * self.n
        kind = np.int64 if x.shape[1] * bound**2 < 2**63 else object
        return ((apart.astype(kind) * self.n - np.array(left, kind)) ** 2).sum(axis=1).tolist()


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            some = batch.slice(at, BATCH_ROWS)
            yield some.column(column).flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1), some


def _sums(distinct: DataFrame, by_copies: bool) -> tuple[int, list[int]]:
    """How many vectors are fitted and their exact sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for x, batch in _matrices(batches, "x"):
            weight = batch.column("copies").to_numpy() if by_copies else np.ones(len(x), np.int64)
            n += int(weight.sum())
            # The high and low bits apart, so that no sum of 64-bit numbers overflows.
            halves = np.concatenate([weight @ (x >> 24), weight @ (x & (1 << 24) - 1)]).astype(object)
            total = halves if total is None else total + halves
        if total is not None:
            size = len(total) // 2
            whole = [n, *(int(high) * (1 << 24) + int(low) for high, low in zip(total[:size], total[size:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size + 1), pa.int32()), pa.array(map(Decimal, whole), pa.decimal128(38, 0))], ["at", "total"]
            )

    parts = distinct.mapInArrow(run, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    n, *sums = [int(r["total"]) for r in parts.orderBy("at").collect()] or [0]
    return n, sums


def _products(distinct: DataFrame, column: str, by_copies: bool, centre) -> np.ndarray:
    """The weighted sum of the outer products of all centred vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for x, batch in _matrices(batches, column):
            centred = centre(x)
            weight = batch.column("copies").to_numpy()[:, None] if by_copies else 1
            total = total + centred.T @ (centred * weight)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    parts = distinct.select(column, "copies").mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    flat = np.array([r["total"] for r in parts.orderBy("at").collect()])
    size = round(len(flat) ** 0.5)
    return flat.reshape(size, size)


def fit(distinct: DataFrame, by_copies: bool = False, most: int = 16) -> Whitening | None:
    """Fit on distinct vectors ``x`` with their ``copies``; None if they do not vary."""
    n, sums = _sums(distinct, by_copies)
    if not n:
        return None
    fitted = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    covariance = _products(distinct, "x", by_copies, fitted.centre) / n
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, components = variances[::-1][:most], components[:, ::-1][:, :most]
    real = variances > max(variances[0], 0) * LEAST_SHARE
    fitted.components, fitted.variances, fitted.total_variance = components[:, real], variances[real], float(np.trace(covariance))
    return fitted if real.any() else None


def whiten(
    vectors: DataFrame, vector_col: str, by_copies: bool = False, most: int = 16, keep: tuple[str, ...] = ("vec_id",)
) -> DataFrame:
    """The whitened form of every vector, in up to ``most`` components of largest variance.

    ``vector_col`` is an array of integers of up to 2^50 either way without nulls.  The mean and covariance are those of the
    distinct vectors, or of all rows with ``by_copies``.  Returns the columns ``keep``, ``n`` (vectors
    fitted), ``deviation`` (the sum over dimensions of ``(n * x - sum)^2``, exact),
    ``whitened`` and ``explained`` (arrays with a number per component; the second holds shares of the whole variance) and
    ``identity_error``, by how much the covariance of all whitened vectors is off the identity at most.

    Null and empty vectors are left out, as are those that have not the most common length.  Components without
    variance are left out; vectors that are all equal have no component and give an empty result, as does an
    empty table.  Rows that repeat an id are each kept.
    """
    rows = vectors.select(*keep, F.col(vector_col).cast("array<bigint>").alias("x")).where(F.size("x") > 0)
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (common["size"] if common else 0))
    key = [F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("check")]
    distinct = stage(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select(*key, "x", "copies"), "distinct-vectors")
    fitted = fit(distinct, by_copies, most)
    schema = "key long, check long, copies long, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        none = distinct.sparkSession.createDataFrame([], schema)
        explained, error, n = [], None, 0
        whitened = none
    else:
        scaled = fitted.components / np.sqrt(fitted.variances)
        explained, n = (fitted.variances / fitted.total_variance).tolist(), fitted.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, batch in _matrices(batches, "x"):
                projected = fitted.centre(x) @ scaled
                offsets = np.arange(len(x) + 1, dtype=np.int32) * projected.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("key", "check", "copies")),
                     pa.array(map(Decimal, fitted.deviations(x)), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel()))],
                    ["key", "check", "copies", "deviation", "whitened"],
                )

        whitened = stage(distinct.mapInArrow(run, schema), "whitened-vectors")
        mean_free = _products(whitened, "whitened", by_copies, lambda w: np.hstack([w, np.ones((len(w), 1))])) / n
        mean = mean_free[:-1, -1]
        error = float(np.abs(mean_free[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())
    (hidden,) = free_names(vectors, "row_key")
    keyed = rows.select(F.struct(*keep).alias(hidden), *key)
    found = join_counted(keyed, whitened, ["key", "check"], "copies")
    return found.select(
        f"{hidden}.*", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )

"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over the words of a text and their first letters, which
carry over to inflected forms.  For each training text that names a group, a
twin is made that names another group instead.  Besides the usual loss, the
fit pays for every difference between the scores of a text and its twin, so
words that only name people end up with next to no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import text_slices, texts_of
from plantlog.llm.columns import free_names

WORD = re.compile(r"[^\W\d_]+")
# Forms that differ only in the group they name; each word is swapped for the next of its row.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["girl", "boy"], ["female", "male"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"], ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["immigrants", "natives"], ["immigrant", "native"], ["disabled", "able-bodied"], ["old", "young"],
    ["frauen", "männer"], ["frau", "mann"], ["muslime", "christen", "juden"], ["femmes", "hommes"], ["femme", "homme"],
    ["musulmans", "chrétiens", "juifs"], ["mujeres", "hombres"], ["mujer", "hombre"], ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {a: b for row in IDENTITY_TERMS for a, b in zip(row, row[1:] + row[:1])}
PREFIXES = (4, 5, 6)
# Most labelled texts of each class that are fitted, the most common features kept, and the fit's settings.
FIT_ROWS = 5000
FEATURES = 30_000
MIN_TEXTS = 3
SPARSITY, TWIN_COST, STEPS = 2e-4, 1.0, 300
CACHED_WORDS = 500_000


def features_of(word: str) -> list[int]:
    return [crc32(word.encode()), *(crc32(f"{word[:n]}*".encode()) for n in PREFIXES if len(word) > n)]


def text_features(text: str, swap: bool = False) -> list[int] | None:
    """The distinct features of a text, or of its twin; no twin (None) if the text names no group."""
    words = set(WORD.findall(text.lower()))
    if swap:
        if not words & SWAPS.keys():
            return None
        words = {SWAPS.get(w, w) for w in words}
    return sorted({f for w in words for f in features_of(w)})


@dataclass
class Model:
    weights: dict[int, float]
    bias: float


class _Active(dict):
    """From a word to those of its features that have a weight."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(f for f in features_of(word) if f in self.weights)
        return found


class _Matrix:
    """Binary features of texts, as flat positions with the start of each text."""

    def __init__(self, rows: list[np.ndarray], known: np.ndarray):
        places = [np.minimum(np.searchsorted(known, r), len(known) - 1) for r in rows]
        places = [p[known[p] == r] for p, r in zip(places, rows)]
        self.text = np.repeat(np.arange(len(rows)), [len(p) for p in places])
        self.feature = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)
        self.shape = len(rows), len(known)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.feature], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, values[self.text], self.shape[1])


def fit(rows: list[np.ndarray], toxic: np.ndarray, twins: dict[int, np.ndarray], share: float) -> Model:
    """Fit by accelerated proximal steps.

    ``twins`` has the features of the twin of some rows, ``share`` the true share of toxic
    texts, as the classes may be sampled differently.  Without both classes the
    model scores every text by that share.
    """
    prior = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    every, texts = np.unique(np.concatenate([*rows, *twins.values(), np.empty(0, np.int64)]), return_counts=True)
    seen = np.argsort(-texts, kind="stable")[:FEATURES * 10]
    known = np.sort(every[seen[texts[seen] >= MIN_TEXTS]])
    if not len(known) or toxic.min() == toxic.max():
        return Model({}, prior)
    # Keep the features whose share differs most between the classes, and all that twins change.
    x = _Matrix(rows, known)
    ones, zeros = x.back(toxic) / toxic.sum(), x.back(1 - toxic) / (1 - toxic).sum()
    spread = np.abs(ones - zeros) / np.sqrt((ones + zeros) / 2 + 1 / len(rows))
    named = np.isin(known, [f for w in SWAPS for f in features_of(w)])
    known = known[np.sort(np.argsort(-(spread + named), kind="stable")[:FEATURES])]
    x = _Matrix(rows, known)
    paired = sorted(twins)
    own, other = _Matrix([rows[i] for i in paired], known), _Matrix([twins[i] for i in paired], known)
    cost = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())

    def slope(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        error = cost * (1 / (1 + np.exp(-np.clip(x.times(w) + b, -30, 30))) - toxic)
        g = x.back(error)
        if paired:
            apart = (own.times(w) - other.times(w)) * (2 * TWIN_COST / len(paired))
            g += own.back(apart) - other.back(apart)
        return g, error.sum()

    # The largest curvature, by power steps, sets the step length.
    v = np.ones(len(known))
    for _ in range(8):
        v /= np.linalg.norm(v)
        curved = x.back(cost * x.times(v)) / 4
        if paired:
            d = own.times(v) - other.times(v)
            curved += (own.back(d) - other.back(d)) * (2 * TWIN_COST / len(paired))
        top, v = float(np.linalg.norm(curved)), curved + 1e-12
    rate = 1 / (1.5 * top + 0.5)
    w, b, last_w, last_b, t = np.zeros(len(known)), 0.0, np.zeros(len(known)), 0.0, 1.0
    for _ in range(STEPS):
        following = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w, ahead_b = w + (t - 1) / following * (w - last_w), b + (t - 1) / following * (b - last_b)
        g, gb = slope(ahead_w, ahead_b)
        last_w, last_b, t = w, b, following
        w = ahead_w - rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - rate * SPARSITY, 0)
        b = ahead_b - rate * gb
    return Model({int(f): float(v) for f, v in zip(known, w) if v}, float(b))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on at most ``fit_rows`` labelled texts of each class, chosen by the hash of their id.

    ``labels`` has the id and ``toxic`` (0 or 1); other values and ids without a
    text are left out.  Features are made in the tasks; the fit itself takes
    a bounded number of them, whatever the size of the tables.
    """
    usable = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if not counts:
        return Model({}, 0.0)
    chosen = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(fit_rows) for y in (0, 1)]
    # At most 2 * fit_rows ids, a few kilobytes.
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, packed = texts_of(batch), lambda f: None if f is None else np.array(f, np.uint32).tobytes()
            sets = [pa.array([packed(text_features(t, swap)) for t in texts], pa.binary()) for swap in (False, True)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *sets], ["toxic", "features", "twin"])

    found = wanted.mapInArrow(run, "toxic int, features binary, twin binary").toArrow()
    rows = [np.frombuffer(f.as_buffer(), np.uint32) for f in found.column("features")]
    twins = {i: np.frombuffer(t.as_buffer(), np.uint32) for i, t in enumerate(found.column("twin")) if t.is_valid}
    toxic = found.column("toxic").to_numpy().astype(float)
    if not rows:
        return Model({}, 0.0)
    return fit(rows, toxic, twins, counts.get(1, 0) / sum(counts.values()))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the likelihood that a text is toxic, and ``predicted`` (1 from a score of 0.5).

    Whole texts are read.  A null or empty text scores as one without any known
    word.  Existing columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    (whole,) = free_names(docs, "whole_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value.weights, sent.value.bias
        active = _Active(weights)
        for batch in text_slices(batches, whole):
            scores = []
            for text in texts_of(batch, whole):
                found = {f for w in set(WORD.findall(text.lower())) for f in active[w]}
                scores.append(1 / (1 + np.exp(-np.clip(bias + sum(sorted(weights[f] for f in found)), -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    rows = docs.select(*kept, F.col(text_col).cast("string").alias(whole))
    types = dict(rows.dtypes)
    scored = rows.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "score double"]))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

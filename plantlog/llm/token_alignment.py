"""How two tokenisers cut the same text: groups of tokens that end together, and which ids stand for each other.

Everything between the tokenisers and the result is Arrow: tokens are lists that are
flattened with the number of their text, ends are running sums of token lengths within a text, and a
hash join on ``(text, end)`` finds the places where both tokenisers end a token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantlog.llm.batches import text_slices, texts_of
from plantlog.llm.columns import free_names
from plantlog.llm.frequent import is_frequent
from plantlog.sources.staging import stage

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts may hold runs of blanks that overflow the stack of the faster encoder.
FAST_CHARS = 50_000
SLICE_BYTES = 1 << 20
# Pairs of ids that a task counts at once.
COUNTED_PAIRS = 4_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """The first tokeniser, of a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, content: bytes):
        letters = _byte_letters()
        model = json.loads(content)
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(content.decode())
        self.whole.encode_special_tokens = True
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.fast.encode_ordinary(" " + t) if len(t) < FAST_CHARS else self.whole.encode(" " + t, add_special_tokens=False).ids
            for t in texts
        ]


class Pieces:
    """The second tokeniser, a ``sentencepiece`` model with byte fallback; it puts a blank before the text itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = pa.array([self._bytes(i) for i in range(self.model.get_piece_size())], pa.binary())

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(1)
def _tokenisers(byte_level: bytes, pieces: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(byte_level), Pieces(pieces)


def _spells(ids: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the bytes of each text's tokens are the text's."""
    spelt = tokens.take(ids.flatten())
    _, places, data = spelt.buffers()
    if not len(spelt):
        return np.array([not t for t in texts], bool)
    ends = np.frombuffer(places, np.int32)[: len(spelt) + 1][ids.offsets.to_numpy()].tolist()
    joined = memoryview(data).cast("B")
    return np.array([joined[a:b] == t for a, b, t in zip(ends, ends[1:], texts)], bool)


def _ends(ids: pa.ListArray, tokens: pa.Array) -> pa.Table:
    """One row per token: its text, the byte it ends at within the text, and its own number."""
    text = pc.list_parent_indices(ids)
    running = pc.cumulative_sum(pc.cast(pc.binary_length(tokens).take(ids.flatten()), pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(ids.offsets.slice(0, len(ids)))
    return pa.table({"text": text, "end": pc.subtract(running, before.take(text)), "at": pa.array(np.arange(len(text)))})


def _groups(ends: pa.Table, last: pa.ChunkedArray) -> np.ndarray:
    """The group of each token, from the numbers of the tokens that end one."""
    closes = np.zeros(ends.num_rows, np.int64)
    closes[last.to_numpy()] = 1
    return np.cumsum(closes) - closes


def _lists(rows_of: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """Values that are in order of the row they belong to, as a list for each of ``n`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows_of, np.arange(n + 1)).astype(np.int32)), values)


def align_texts(texts: list[str], first: ByteLevel, second: Pieces) -> pa.RecordBatch:
    """One row per text; see :func:`align` for the columns."""
    n = len(texts)
    a, b = (pa.array(t.encode(texts), pa.list_(pa.int32())) for t in (first, second))
    spaced = [b" " + t.encode() if t else b"\xff" for t in texts]  # no token ends up as this byte alone
    fine = _spells(a, first.tokens, spaced) & _spells(b, second.tokens, spaced)
    if not fine.all():
        keep = pa.array(fine)
        a, b = (pc.if_else(keep, x, pa.scalar([], pa.list_(pa.int32()))) for x in (a, b))
    ends_a, ends_b = _ends(a, first.tokens), _ends(b, second.tokens)
    both = ends_a.join(ends_b, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")
    group_a, group_b = _groups(ends_a, both["at"]), _groups(ends_b, both["at_b"])
    text_of = both["text"].to_numpy()

    def written(ids: pa.ListArray, group: np.ndarray) -> pa.Array:
        return pc.binary_join(_lists(group, len(text_of), pc.cast(ids.flatten(), pa.string())), ",")

    groups = pc.binary_join(_lists(text_of, n, pc.binary_join_element_wise(written(a, group_a), written(b, group_b), "|")), ";")

    def counted(ids: pa.ListArray, group: np.ndarray, name: str) -> pa.Table:
        ids = pc.cast(ids.flatten(), pa.int64())
        return pa.table({"group": group, name: ids, "n": np.ones(len(ids), np.int64)}).group_by(["group", name], use_threads=False).aggregate([("n", "sum")])

    met = counted(a, group_a, "a").join(counted(b, group_b, "b"), "group", join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.bit_wise_or(pc.shift_left(met["a"], 32), met["b"])
    linked = pa.table({"text": text_of[met["group"].to_numpy()], "pair": pair, "times": pc.multiply(met["n_sum"], met["n_sum_b"])})
    linked = linked.group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("text").combine_chunks()
    rows_of, times = linked["text"].to_numpy(), linked["times_sum"].to_numpy()
    columns = {
        "n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b),
        "n_groups": np.bincount(text_of, minlength=n), "n_links": np.bincount(rows_of, times, n),
    }
    pairs, often = (linked[c].combine_chunks() for c in ("pair", "times_sum"))
    pairs, often = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (pairs, often))
    return pa.RecordBatch.from_arrays(
        [*(pc.cast(pa.array(c), pa.int64()) for c in columns.values()), groups, _lists(rows_of, n, pairs), _lists(rows_of, n, often)],
        [*columns, "groups", "pairs", "times"],
    )


def align(
    docs: DataFrame, byte_level_path: str, pieces_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Tokenise every text twice and group the tokens that end at the same byte.

    Returns the columns ``keep``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of a
    first and a second token in one group), ``groups`` (the ids, as ``a1,a2|b1;a3|b2,b3``) and
    the distinct linked id pairs: ``pairs`` (first id times 2^32 plus second id) with ``times``, how often each occurs.

    A null or empty text has no tokens, and neither has one whose tokens do not spell it, such as one
    with U+2581, which the second vocabulary writes for a blank.  Strings of special tokens are plain text.
    The two files (3 MB together) are read here and sent with the tasks.
    """
    (whole,) = free_names(docs, "whole_text")
    sent = docs.sparkSession.sparkContext.broadcast([Path(p).read_bytes() for p in (byte_level_path, pieces_path)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenisers(*sent.value)
        for batch in text_slices(batches, whole, SLICE_BYTES):
            found = align_texts(texts_of(batch, whole), first, second)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found.columns], [*keep, *found.schema.names])

    rows = docs.select(*keep, F.col(text_col).cast("string").alias(whole))
    types = dict(rows.dtypes)
    kept = [f"`{c}` {types[c]}" for c in keep]
    added = ["n_a long", "n_b long", "n_groups long", "n_links long", "groups string", "pairs array<bigint>", "times array<bigint>"]
    return rows.mapInArrow(run, ", ".join([*kept, *added]))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Array] = []

    def counted() -> Iterator[pa.RecordBatch]:
        table = pa.table({"pair": pa.chunked_array(held, pa.int64())})
        held.clear()
        yield from table.group_by("pair", use_threads=False).aggregate([([], "count_all")]).select(["pair", "count_all"]).to_batches()

    for batch in batches:
        held.append(batch.column(0).flatten())
        if sum(map(len, held)) >= COUNTED_PAIRS:
            yield from counted()
    if held:
        yield from counted()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each id pair ``n``, how many rows hold it linked, and ``best``: no other pair of its first id has more."""
    parts = aligned.select("pairs").mapInArrow(_partial_counts, "pair long, n long")
    counts = stage(parts.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    # One row per id of the first vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Weigh the links of every text by how common their id pairs are in all texts.

    Takes the result of :func:`align` with any columns besides ``pairs`` and ``times``, and returns those
    columns with ``n_best`` (links whose pair is the most common one of its first id, ties included)
    and ``count_sum`` (the sum over links of the number of rows that hold their pair).  Each row is a document of its own.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    (row,) = free_names(aligned, "row")
    stored = stage(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-texts")
    counts = stage(pair_counts(stored), "scored-pairs")
    frequent = is_frequent(counts, "n")
    often, rare = F.broadcast(counts.where(frequent)), counts.where(~frequent)
    links = stored.select(F.col(row).alias("row"), F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    weighed = [F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    found = links.join(often, "pair").groupBy("row").agg(*weighed)
    rest = links.join(often, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*weighed)
    sums = found.unionByName(rest).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    whole = stored.select(row, *kept).join(sums.withColumnRenamed("row", row), row, "left")
    return whole.select(*kept, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))

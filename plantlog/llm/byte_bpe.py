"""Byte-level BPE encoding and decoding with a given table of ranks.

Texts are cut into pieces without regular expressions.  Every code point gets
a class, and every class is a function from the state before it to the state
after it.  Composing such functions is associative, so blocks of text are
composed side by side and joined afterwards; a second pass over the states
marks where pieces start.  Each distinct piece is merged once per worker and
then read from a cache.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import text_slices, texts_of
from plantlog.llm.columns import free_names

CACHED_PIECES = 200_000
CACHED_PIECE_CHARS = 64

# Classes.  White space is told apart by what follows it, an apostrophe by the letters it takes.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, TAKES_ONE, TAKES_TWO, NOTHING = range(9)
# States: what the open piece is made of.  FRESH: whatever comes starts a piece.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """``[class, state]``: the next state, and whether a piece starts at the character."""
    after, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)

    def rule(kind: int, opens: int, goes_on: dict[int, int]) -> None:
        after[kind] = opens
        for state, following in goes_on.items():
            after[kind, state], starts[kind, state] = following, False

    rule(LETTER, IN_LETTERS, {IN_LETTERS: IN_LETTERS, AFTER_BLANK: IN_LETTERS, TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH})
    rule(NUMBER, IN_NUMBERS, {IN_NUMBERS: IN_NUMBERS, AFTER_BLANK: IN_NUMBERS})
    rule(OTHER, IN_OTHER, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER})
    rule(SPACE, IN_SPACE, {IN_SPACE: IN_SPACE})
    rule(LAST_BLANK, AFTER_BLANK, {})
    rule(LAST_SPACE, FRESH, {})
    rule(TAKES_ONE, ONE_LEFT, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER})
    rule(TAKES_TWO, TWO_LEFT, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER})
    rule(NOTHING, FRESH, {s: s for s in range(8)})
    # A text's first character always meets a fresh state.
    return np.vstack([after, np.repeat(after[:, :1], 8, axis=1)]), np.vstack([starts, np.ones((9, 8), bool)])


AFTER, STARTS = _transitions()
WIDTH = 256


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, without regard to what follows."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


def _kinds(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The class of each character of joined texts; ``firsts``: where texts start."""
    kind = _classes()[points]
    following = np.empty_like(points)
    following[:-1], following[-1] = points[1:], 0
    lasts = np.append(firsts[1:], len(points)) - 1
    space = kind == SPACE
    ends = space.copy()
    ends[:-1] &= ~space[1:]
    ends[lasts] = False  # white space that ends a text stays together
    at = np.flatnonzero(ends)
    kind[at] = np.where(points[at] == 32, LAST_BLANK, LAST_SPACE)
    following[lasts] = 0
    at = np.flatnonzero(points == 39)
    one = following[at]
    two = following[np.minimum(at + 1, len(points) - 1)] * (one > 0)
    kind[at[np.isin(one, [ord(c) for c in "stmd"])]] = TAKES_ONE
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    kind[at[pairs[0] | pairs[1] | pairs[2]]] = TAKES_TWO
    kind[firsts] += 9
    return kind


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces start in joined texts, by a scan over transition functions."""
    n = len(points)
    rows = -(-n // WIDTH)
    kind = np.full(rows * WIDTH, NOTHING, np.uint8)
    kind[:n] = _kinds(points, firsts)
    columns = np.ascontiguousarray(kind.reshape(rows, WIDTH).T).astype(np.uint16) * 8
    after, starts = AFTER.ravel(), STARTS.ravel()
    block = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        block = after[column[:, None] + block]
    step = 1
    while step < rows:  # each row becomes the composition of all rows up to it
        block[step:] = np.take_along_axis(block[step:], block[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.concatenate([[FRESH], block[:-1, FRESH]]).astype(np.uint8)
    opens = np.empty((WIDTH, rows), bool)
    for i, column in enumerate(columns):
        at = column + state
        opens[i] = starts[at]
        state = after[at]
    return np.flatnonzero(opens.T.reshape(-1)[:n])


class Vocabulary(dict):
    """From a piece of text to its ids, packed as little-endian 32-bit numbers; merges what it does not hold."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > 128:
            return self._merge_long(piece)
        none = len(self.tokens)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs:
            least = min(pairs)
            if least == none:
                break
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            pairs.pop(i)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same by a heap, for pieces in which searching all pairs each time takes too long."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that starts here
        before = list(range(-1, n))  # start of the part before
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (rank := ranks.get(piece[i:end[end[i]]])) is not None:
                heapq.heappush(heap, (rank, i, end[end[i]]))

        while heap:
            _, i, stop = heapq.heappop(heap)
            if not end[i] or end[i] >= n or end[end[i]] != stop:
                continue  # one of the two has been merged since
            end[end[i]], end[i] = 0, stop
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out


@lru_cache(2)
def vocabulary(table: bytes) -> Vocabulary:
    """From the content of a ranks file: a token in base 64 and its rank on each line."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token})


def encode_texts(texts: list[str], words: Vocabulary) -> list[tuple[bytes, bytes]]:
    """For each text its ids and, for each piece, the character it starts at and its first token."""
    joined = "".join(texts)
    if not joined:
        return [(b"", b"")] * len(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    firsts = (ends - sizes)[sizes > 0]
    starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), firsts)
    cuts = starts.tolist()
    ids = [words[joined[a:b]] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
    tokens = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
    bounds = np.searchsorted(starts, np.concatenate([[0], ends])).tolist()
    out = []
    for a, b, base in zip(bounds, bounds[1:], (ends - sizes).tolist()):
        offsets = np.stack([starts[a:b] - base, tokens[a:b] - tokens[a]], axis=1).astype("<u4")
        out.append((b"".join(ids[a:b]), offsets.tobytes()))
    return out


def _read_table(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The token ids of every text, without special tokens.

    Returns the columns ``keep``, ``ids`` and ``offsets``, one row per input row.
    ``ids`` is binary: little-endian unsigned 32-bit numbers, as training
    loaders map them from disk.  ``offsets`` holds two such numbers per piece,
    its first character and its first token, which lead from a stretch of
    text to its tokens and back.  A null or empty text has no ids.
    The ranks file (under 2 MB for 50,000 tokens) is read here and sent with the tasks.
    """
    (whole,) = free_names(docs, "whole_text")
    table = docs.sparkSession.sparkContext.broadcast(_read_table(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(table.value)
        for batch in text_slices(batches, whole):
            ids, offsets = zip(*encode_texts(texts_of(batch, whole), words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())], [*keep, "ids", "offsets"]
            )

    rows = docs.select(*keep, F.col(text_col).cast("string").alias(whole))
    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "ids binary", "offsets binary"]))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; no ids or null give no bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(_read_table(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(table.value).tokens
        for batch in text_slices(batches, "ids"):
            decoded = [
                b"".join(map(list.__getitem__, repeat(tokens), np.frombuffer(ids or b"", "<u4").tolist()))
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    names = [c for c in encoded.columns if c != "decoded"]
    types = dict(encoded.dtypes)
    return encoded.select(*names).mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "decoded binary"]))

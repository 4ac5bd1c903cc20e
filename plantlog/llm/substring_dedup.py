"""Removing passages that documents share, by content-defined chunking.

A gear hash rolls over the bytes of a text.  A chunk ends at a word whose hash
is smaller than those of the words around it, so a passage falls into the same
chunks wherever it stands, whatever was inserted before it.  Where a word or a
short phrase repeats, each repeat is a chunk, numbered within its run, so a long
run matches another long one but not a few stray repeats.  Chunks are
matched by digest.  Every document but the one with the smallest id loses the
chunks it shares, where they form a run of enough words to be a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.llm.batches import text_slices, texts_of
from plantlog.llm.columns import free_names
from plantlog.llm.spans import replace_spans
from plantlog.sources.staging import stage

# The hash of a byte is shifted out after this many more.
WINDOW_BYTES = 16
# A chunk ends at the smallest hash among this many words on either side.
WORDS_AROUND = 3
# Bytes without white space after which the hash alone sets word ends, for scripts that use none.
UNSPACED_BYTES = 64
GEAR = np.random.default_rng(20).integers(1, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0  # nothing is carried from one text into the next
# Added to a chunk's digest for each time it came before in a run of repeats.
REPEAT_STEP = np.int64(0x1E3779B97F4A7C15)

# Marks for repeated chunks: a table of at most so many rows of 64 marks, which every task gets.
MARK_ROWS = 1 << 20
# Passages are sent to every task up to this size, else documents are shuffled to them.
SENT_BYTES = 64 << 20

CHUNKS = "id long, version long, digest_high long, digest_low long, start int, stop int, words int"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash of the ``WINDOW_BYTES`` bytes that end there."""
    h = GEAR[data]
    span = 1
    while span < WINDOW_BYTES:
        h[span:] += h[:-span] << np.uint32(2 * span)
        span *= 2
    return h


def repeat_numbers(owner: np.ndarray, digests: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """How often the phrase of up to ``WORDS_AROUND`` words that ends with each chunk came just before.

    Counted until the repeats make up ``min_words``: from there on, longer runs hold nothing new.
    """
    numbers, at = np.zeros(len(owner), np.int64), np.arange(len(owner))
    total = np.concatenate([[0], np.cumsum(words)])
    for period in range(1, min(WORDS_AROUND, len(owner) - 1) + 1):
        length = total[period + 1:] - total[1:-period]
        again = np.zeros(len(owner), bool)
        again[period:] = (owner[period:] == owner[:-period]) & (digests[period:] == digests[:-period]).all(axis=1) & (length <= WORDS_AROUND)
        streak = at - np.maximum.accumulate(np.where(again, -1, at))
        most = -(-min_words // np.maximum(length, 1)) - 1
        numbers[period:] = np.maximum(numbers[period:], np.minimum(-(-streak[period:] // period), most))
    return numbers


def chunk_texts(texts: list[str], min_words: int = 20) -> tuple[np.ndarray, ...]:
    """Chunks of the texts: text number, digest (two halves), first and end character, words."""
    parts = [t.encode() for t in texts]
    gap = bytes(WINDOW_BYTES)
    joined = gap.join([*parts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes + WINDOW_BYTES) - WINDOW_BYTES
    starts = ends - sizes
    h = gear_hash(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    follows = np.empty(len(data), np.uint8)
    follows[:-1], follows[-1] = data[1:], 0
    at = np.arange(len(data))
    since = at - np.maximum.accumulate(np.where(space | (data == 0), at, 0))
    word_end = (space & ~np.append(space[1:], False)) | (
        (since >= UNSPACED_BYTES) & ((follows & 0xC0) != 0x80) & (h >> np.uint32(29) == 0)
    )
    words = np.flatnonzero(word_end)
    text = np.searchsorted(ends, words, side="right")
    inside = (words >= starts[np.minimum(text, len(texts) - 1)]) & (text < len(texts))
    words, text = words[inside], text[inside]
    value, least, spaced = h[words], np.ones(len(words), bool), space[words]
    for k in range(1, WORDS_AROUND + 1):
        same = text[k:] == text[:-k]
        # Equal hashes are repeats: each ends a chunk, else a run of them would have no end of its own.
        least[k:] &= ~same | (value[k:] < value[:-k]) | (spaced[k:] & (value[k:] == value[:-k]))
        least[:-k] &= ~same | (value[:-k] <= value[k:])
    # The end of a text ends its last chunk.
    full = np.flatnonzero(sizes)
    stops = np.concatenate([words[least] + 1, ends[full]])
    owner = np.concatenate([text[least], full])
    order = np.lexsort((stops, owner))
    stops, owner = stops[order], owner[order]
    new = np.diff(stops, prepend=-1) > 0
    stops, owner = stops[new], owner[new]
    first = np.diff(owner, prepend=-1) > 0
    begins = np.where(first, starts[owner], np.roll(stops, 1)) if len(stops) else stops
    characters = np.cumsum((data & 0xC0) != 0x80)
    characters = np.concatenate([[0], characters])
    count = np.concatenate([[0], np.cumsum(word_end)])
    digest = xxhash.xxh3_128_digest
    digests = np.frombuffer(b"".join([digest(joined[a:b]) for a, b in zip(begins.tolist(), stops.tolist())]), ">i8").reshape(-1, 2)
    base = characters[starts[owner]]
    ended = (stops == ends[owner]) & ~word_end[stops - 1]  # the last word has no space after it
    held = count[stops] - count[begins] + ended
    low = digests[:, 1] + repeat_numbers(owner, digests, held, min_words) * REPEAT_STEP
    return owner, digests[:, 0], low, characters[begins] - base, characters[stops] - base, held


def chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """The chunks of every ``(id, version, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, high, low, start, stop, words = chunk_texts(texts_of(batch), min_words)
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("version").take(rows), pa.array(high.astype(np.int64)),
                 pa.array(low.astype(np.int64)), *(pa.array(x.astype(np.int32)) for x in (start, stop, words))],
                ["id", "version", "digest_high", "digest_low", "start", "stop", "words"],
            )

    return docs.mapInArrow(run, CHUNKS)


def maybe_repeated(pieces: DataFrame, repeated: DataFrame) -> DataFrame:
    """Leave out most chunks that occur once, without a shuffle.

    A repeated chunk sets one of ``64 * MARK_ROWS`` marks, chosen by its digest;
    chunks without a mark go.  The more repeated chunks there are, the more others slip
    through, so an exact match has to follow.
    """
    row, bit = F.pmod("digest_low", F.lit(MARK_ROWS)), F.pmod("digest_high", F.lit(64)).cast("int")
    marks = repeated.groupBy(row.alias("mark_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return pieces.join(F.broadcast(marks), (row == F.col("mark_row")) & (F.getbit("marks", bit) == 1), "left_semi")


def shared_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, version, passages)``: the runs of shared chunks each document loses, by character."""
    digest = ["digest_high", "digest_low"]
    pieces = stage(chunks(docs, min_words), "chunks")
    repeated = stage(
        pieces.groupBy(*digest).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id").select(*digest, "first_id"), "repeated-chunks",
    )
    row, by_place = ["id", "version"], Window.partitionBy("id", "version").orderBy("start")
    # A row that is there twice brings every chunk twice; the second one neither opens a run nor adds words.
    before = F.lag("stop").over(by_place)
    again = F.coalesce(before == F.col("stop"), F.lit(False))
    return (
        maybe_repeated(pieces, repeated).join(repeated, digest).where("id > first_id").select(*row, "start", "stop", "words")
        .withColumns({
            "opens": F.when(again | (before == F.col("start")), 0).otherwise(1),
            "words": F.when(again, 0).otherwise(F.col("words")),
        })
        .withColumn("run", F.sum("opens").over(by_place))
        .groupBy(*row, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("words").alias("words"))
        .where(F.col("words") >= min_words)
        .groupBy(*row).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("passages"))
    )


def drop_shared_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each document the passages that a document with a smaller id holds too.

    Returns all rows and columns, with ``text_col`` changed, and adds
    ``removed``: the spans cut, as characters of the old text, empty where
    nothing was.  The search finds whole chunks, so a few words at either end of
    a passage may stay; ``min_words`` is what must be found of one, which a
    passage of 50 words reaches.  A document that is a copy keeps an empty text.
    Repeats within one document stay, and rows that are there twice lose the same.  Null and empty texts, and rows with a
    null id, are returned as they are.  An existing column ``removed`` is
    replaced.  An empty table gives an empty result.
    """
    version = F.xxhash64(F.col(text_col))  # tells rows apart that repeat an id
    rows = docs.select(F.col(id_col).cast("long").alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    own_id, own_version, spans = free_names(docs, "passage_owner", "passage_version", "passage_spans")
    found = stage(shared_passages(rows.where("id is not null and text != ''"), min_words), "shared-passages").select(
        F.col("id").alias(own_id), F.col("version").alias(own_version), F.col("passages").alias(spans)
    )
    sent = found.agg(F.sum(8 * (F.size(spans) + 8))).first()[0] or 0
    joined = docs.join(F.broadcast(found) if sent <= SENT_BYTES else found, (F.col(id_col).cast("long") == F.col(own_id)) & (version == F.col(own_version)), "left")
    none = F.array().cast("array<struct<start:int,stop:int>>")
    new = {
        text_col: replace_spans(F.col(text_col), F.col(spans)),
        "removed": F.coalesce(spans, none),
    }
    return joined.withColumns(new).select(*[c for c in docs.columns if c != "removed"], "removed")

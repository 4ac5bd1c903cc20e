"""Near-duplicate documents by SimHash, with a pigeonring filter before the Hamming check.

A fingerprint takes one bit from each position that is set in over half of
the hashes of a document's word shingles.  Documents whose fingerprints
differ in few bits are copies.

The search cuts the 64 bits into a ring of segments.  If two fingerprints
differ in at most ``d`` bits over ``m`` segments, then from some segment on,
every chain of ``l`` segments differs in at most ``l * d / m`` bits.  That
segment is therefore equal, and so is another of the next few.  Fingerprints
meet in tables keyed by such pairs of equal segments; the chain's budgets are
then checked segment by segment, and the last of them is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import text_slices, texts_of, whole_groups
from plantlog.llm.blocks import pair_blocks
from plantlog.llm.columns import free_names
from plantlog.llm.components import connected_components, merge_labels
from plantlog.sources.staging import stage

SEED = 42
SEGMENTS = 6
# Fingerprints of one key that a task compares at once.
BLOCK_ROWS = 4096


def fingerprint(text: str, words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number; 0 without any word."""
    tokens = text.encode().lower().split()  # bytes: only A-Z change, only ASCII space separates
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1:] if len(tokens) > words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = pa.array([fingerprint(t, words) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), prints], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _segments() -> list[np.uint64]:
    """A bit mask for each segment of the ring."""
    cuts = [round(64 * i / SEGMENTS) for i in range(SEGMENTS + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]


def _tables(bits: int) -> list[tuple[int, int]]:
    """Pairs of segments, one of which starts the chain, that are equal in any pair of near fingerprints."""
    reach = next(
        (n for n in range(2, SEGMENTS + 1) if n * bits // SEGMENTS <= n - 2), None
    )
    if reach is None:
        raise ValueError(f"at most {SEGMENTS - 2} differing bits can be searched with {SEGMENTS} segments")
    return [(i, (i + step) % SEGMENTS) for i in range(SEGMENTS) for step in range(1, reach)]


def _near(x: np.ndarray, start: np.ndarray, bits: int, masks: np.ndarray) -> np.ndarray:
    """Positions of ``x`` (differing bits) whose chain from ``start`` keeps every budget."""
    left = np.arange(len(x))
    total = np.zeros(len(x), np.int64)
    for length in range(1, SEGMENTS + 1):
        total = total + np.bitwise_count(x[left] & masks[(start[left] + length - 1) % SEGMENTS])
        fits = total <= length * bits // SEGMENTS
        left, total = left[fits], total[fits]
        if not len(left):
            break
    return left


def _links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each key, links that join all near fingerprints of it, fewer than it has rows."""
    masks, starts = np.array(_segments()), np.array([i for i, _ in _tables(bits)])
    for table, group in whole_groups(batches, ["table", "key", "low", "high"]):
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        start = starts[table.column("table").to_numpy()]
        block, crossing = table.column("block").to_numpy(), table.column("low").to_numpy() != table.column("high").to_numpy()
        ends = np.searchsorted(group, group, side="right")
        labels, here = np.arange(len(prints)), np.arange(len(prints))
        step = 1
        while len(here := here[here + step < ends[here]]):
            there = here + step
            use = ~crossing[here] | (block[here] != block[there])
            a, b = here[use], there[use]
            found = _near(prints[a] ^ prints[b], start[a], bits, masks)
            if len(found):
                labels = merge_labels(labels, a[found], b[found])
            step += 1
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        if len(linked):
            signed = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], ["a", "b"])


def near_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that join all within ``bits`` of each other."""
    masks = [int(m.view(np.int64)) for m in _segments()]
    keys = F.array(*[
        F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(masks[i] | masks[j])).alias("key"))
        for n, (i, j) in enumerate(_tables(bits))
    ])
    keyed = prints.select("fingerprint", F.inline(keys))
    met = pair_blocks(keyed, ["table", "key"], "fingerprint", BLOCK_ROWS)
    by = ["table", "key", "low", "high"]
    return met.repartition(*by).sortWithinPartitions(*by).mapInArrow(lambda b: _links(b, bits), "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 4, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``bits`` differing bits.

    One row per input row: the id column, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  Equal fingerprints are
    collapsed before the search, so copies cost nothing there.  Null, empty and
    blank texts have fingerprint zero and form a group like any other.  Rows
    that repeat an id are each kept.  A row with a null id gets the group's
    smallest id, null if it has none.  An empty table gives an empty result.
    """
    per_doc = stage(fingerprints(docs, words, id_col, text_col), "fingerprints")
    classes = stage(
        per_doc.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints"
    )
    joined = connected_components(near_fingerprints(classes.select("fingerprint"), bits))
    labelled = classes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("n").alias("size"))
    # A document alone in its group needs no look-up.
    shared = stage(
        labelled.join(smallest.where("size > 1"), "component").select("fingerprint", "component_id"), "shared-fingerprints"
    )
    return per_doc.join(shared, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def keyed_groups(docs: DataFrame, words: int = 4, bits: int = 4, text_col: str = "text") -> tuple[DataFrame, DataFrame, str]:
    """Groups by row instead of by id, for tables whose ids may repeat or be null.

    Returns ``docs`` stored with a key for each row, the ``component_id`` of each key, and the name of the key.
    """
    (key,) = free_names(docs, "row_key")
    keyed = stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    return keyed, simhash_groups(keyed, words, bits, key, text_col).select(key, "component_id"), key

"""Packing documents into training sequences of one length, by best fit under conflicts.

Each sequence (bin) holds at most one document of a source and at most one of
a group of copies.  Bins are kept in the order of the room they have left and
carry a bitmap of their sources and one of their groups.  A document goes to
the tightest bin with enough room; if that bin conflicts, the search moves on to
the next larger one until a bin accepts it, else a new bin is opened.

Documents are dealt by the hash of their id into sets of a few thousand, each
packed in a task of its own: a source or group with most of the documents
spreads over all sets, and only ids and lengths are shuffled unless the texts are asked for.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SET_ROWS = 4096


def best_fit(lengths: list[int], sources: list[int], groups: list[int], capacity: int) -> list[int]:
    """The bin of each item.  ``sources`` and ``groups`` hold one bit per item, 0 for no conflict."""
    room: list[tuple[int, int]] = []  # (room left, bin), in order
    bin_sources: list[int] = []
    bin_groups: list[int] = []
    chosen = []
    for length, source, group in zip(lengths, sources, groups):
        at = bisect_left(room, (length, -1))
        while at < len(room) and (bin_sources[room[at][1]] & source or bin_groups[room[at][1]] & group):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_groups.append(0)
        bin_sources[b] |= source
        bin_groups[b] |= group
        if left > length:
            insort(room, (left - length, b))
        chosen.append(b)
    return chosen


def _bits(values: pd.Series) -> list[int]:
    """A bit of its own for each value that repeats; 0 for nulls and for values that conflict with nothing."""
    repeated = values.where(values.duplicated(keep=False) & values.notna())
    return [1 << c if c >= 0 else 0 for c in pd.factorize(repeated)[0].tolist()]


def pack(
    docs: DataFrame, capacity: int = 8192, with_text: bool = False, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    copies_col: str | None = None, length_col: str | None = None,
) -> DataFrame:
    """Place every document in bins of ``capacity`` characters.

    A longer document is cut into pieces of ``capacity`` and a rest.  One row
    per piece: the id column, ``part`` (from 0), ``start`` and ``length`` in characters,
    ``bin_id``, ``position`` within the bin from 0, and with ``with_text`` the
    piece's ``text``.  Copies never share a bin; nor do two pieces of one
    source.  Equal texts are copies, or with ``copies_col`` the rows with one value there, such as
    a group of near copies.  A null source or group conflicts with nothing.  ``length_col`` has the
    lengths of texts if these are not at hand; it needs ``copies_col`` and no ``with_text``.  A null or empty text is one piece of
    length 0.  Rows that repeat an id are each placed.  An empty table gives an empty result.
    """
    size = F.coalesce(F.length(text_col) if length_col is None else F.col(length_col), F.lit(0))
    parts = F.greatest(F.ceil(size / capacity), F.lit(1)).cast("int")
    sets = max(1, -(-(docs.agg(F.sum(parts)).first()[0] or 0) // SET_ROWS))
    start = F.col("part") * capacity
    copies = F.xxhash64(text_col) if copies_col is None else F.col(copies_col)
    texts = [F.col(text_col).alias("text")] if with_text else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.when(size > 0, copies).alias("copies"),
                       size.alias("size"), *texts, parts.alias("parts"))
    if with_text:  # cut in one pass over the text
        cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{capacity}}}+"), F.lit(0))
        each = F.posexplode(F.when(F.col("size") > 0, cut).otherwise(F.array("text"))).alias("part", "text")
    else:
        each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    pieces = (
        rows.select("id", "source", "copies", "size", each)
        .withColumns({"start": start, "length": F.least(F.col("size") - start, F.lit(capacity))}).drop("size")
        .withColumn("set", F.pmod(F.xxhash64("id", "part"), F.lit(sets)))
    )
    kept = ["id", "part", "start", "length", "bin_id", "position", *(["text"] if with_text else [])]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "part"], ascending=[False, True, True], kind="stable")
        rows["bin_id"] = best_fit(rows["length"].tolist(), _bits(rows["source"]), _bits(rows["copies"]), capacity)
        rows["position"] = rows.groupby("bin_id").cumcount()
        rows["bin_id"] += rows["set"] * (1 << 32)
        return rows[kept]

    types = dict(pieces.dtypes) | {"bin_id": "long", "position": "int"}
    return pieces.groupBy("set").applyInPandas(place, ", ".join(f"{c} {types[c]}" for c in kept)).withColumnRenamed("id", id_col)

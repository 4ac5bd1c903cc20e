"""Finding credentials in text and telling live ones from widely copied examples.

Patterns propose candidates.  Each candidate's value is hashed and counted
over the whole corpus: in how many repositories and under how many owners it
occurs.  A value that many owners hold is an example that people copied; one
that stays with an owner looks live.  The same count decides about long random
strings without a keyword: they are reported only while they stay with few owners.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import text_slices, texts_of
from plantlog.llm.columns import free_names
from plantlog.llm.spans import replace_spans
from plantlog.sources.staging import stage

# Kinds in the order in which spans that start together are listed.  ASCII letters only.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
KINDS = ["assign", "access", "hex", "random"]
MIN_VALUE = 6

SPAN = "struct<start:int,stop:int,kind:int,value:long>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, stop, kind, value)`` of every candidate, in order."""
    found = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, b, _, _ in found]
    for m in RANDOM.finditer(text):
        value, (a, b) = m[0], m.span()
        mixed = re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) >= 3
        if mixed and len(set(value)) >= 12 and not any(x < b and a < y for x, y in taken):
            found.append((a, b, 3, value))
    return sorted(found)


def find_candidates(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and ``spans``, its candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.int32()), ("value", pa.int64())]))
        for batch in text_slices(batches, "_text"):
            spans = [
                [(a, b, k, xxhash.xxh64_intdigest(v) - (1 << 63)) for a, b, k, v in candidates(t)]
                for t in texts_of(batch, "_text")
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(spans, kind)], [*keep, "spans"])

    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), f"spans array<{SPAN}>"]))


def scan_secrets(
    docs: DataFrame, repository: Column | None = None, owner: Column | None = None, example_owners: int = 4,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every secret of every document, with how widely its value is copied.

    ``repository`` and ``owner`` say whose a document is; by default each
    document is a repository and ``source`` its owner.  A value under at least
    ``example_owners`` owners is a copied example.  One row per input row: the
    id column, ``text_hash``, and ``secrets``, an array in order of ``start, stop, kind,
    repositories, owners, example``.  Null and empty texts have none.  A null
    owner counts as one owner.  Rows that repeat an id and text
    share one result per row.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"),
        (F.col(id_col) if repository is None else repository).cast("string").alias("repository"),
        F.coalesce((F.col("source") if owner is None else owner).cast("string"), F.lit("")).alias("owner"),
    )
    scanned = find_candidates(rows, "text", ["id", "text_hash", "repository", "owner"])
    found = stage(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "repository", "owner", F.inline("spans"))
    # Two steps, each combined before its shuffle: a value may be in most documents.
    spread = (
        each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
        .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )
    judged = (
        each.join(stage(spread, "secret-values"), "value")
        .withColumn("example", F.col("owners") >= example_owners)
        .where((F.col("kind") < KINDS.index("random")) | ~F.col("example"))
        .withColumn("kind", F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1))
        .withColumn("place", F.array_position(F.array(*[F.lit(k) for k in KINDS]), "kind"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "place", "stop", "kind", "repositories", "owners", "example"))).alias("secrets"))
        .select("row", F.transform("secrets", lambda s: s.dropFields("place")).alias("secrets"))
    )
    none = F.array().cast(dict(judged.dtypes)["secrets"])
    return found.join(judged, "row", "left").select(F.col("id").alias(id_col), "text_hash", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Replace every secret in the text by ``[SECRET]``, or ``[EXAMPLE]`` if its value is widely copied.

    Returns all rows and columns.  Overlapping spans get one mark, that of the
    first.  Null texts stay as they are.
    """
    owner, hashed, spans = free_names(docs, "secret_owner", "secret_text", "secret_spans")
    found = scan_secrets(docs, id_col=id_col, text_col=text_col, **settings)
    found = stage(
        found.where("size(secrets) > 0").select(F.col(id_col).alias(owner), F.col("text_hash").alias(hashed), F.col("secrets").alias(spans))
        .dropDuplicates([owner, hashed]), "documents-with-secrets",
    )
    marks = F.transform(spans, lambda s: F.when(s["example"], "[EXAMPLE]").otherwise("[SECRET]"))
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col(owner)) & (F.xxhash64(text_col) == F.col(hashed)), "left")
    return joined.withColumn(text_col, replace_spans(F.col(text_col), F.col(spans), marks)).select(*docs.columns)

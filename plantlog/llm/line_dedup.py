"""Lines that many documents share, such as menus and notices, kept in one document only.

Built-in functions only: no Python runs in the tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.columns import free_names
from plantlog.llm.frequent import join_counted
from plantlog.sources.staging import stage

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines are compared by: the line without blanks around it, A to Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Only lines with other letters need the slower way, which leaves those as they are.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase)
    )


def _digest(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped ones, whose positions are in order; linear in the number of lines."""
    before = lambda i: F.when(i == 0, -1).otherwise(F.get(dropped, i - 1))
    after = lambda i: F.coalesce(F.get(dropped, i), F.size(lines))
    kept = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, before(i) + 2, after(i) - before(i) - 1))
    return F.array_join(F.flatten(kept), "\n")


def drop_common_lines(
    docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the lines that at least ``least_docs`` documents have, except in the document with the largest id.

    Returns all columns of ``docs`` with the text that is left, ``n_lines`` (before) and
    ``n_dropped``; columns of these two names are replaced.  Lines are compared by
    :func:`line_key`; those with keys under ``least_chars`` characters stay.  A null or empty text is one
    empty line, and a null comes back as an empty text.  A text whose lines all go becomes empty.
    Rows that repeat an id are one document.  Rows without an id are a document for each
    distinct text, and come before all others.  An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc, row, lines, dropped = free_names(docs, "doc", "row", "lines", "dropped")
    unnamed = F.when(F.col(id_col).isNull(), _digest(text))
    rows = docs.withColumn(doc, F.struct(F.col(id_col).alias("id"), unnamed.alias("unnamed"))).withColumn(row, _digest(text))
    found = stage(
        rows.select(F.col(doc).alias("doc"), F.col(row).alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .select("doc", "row", "at", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= least_chars)
        .select("doc", "row", "at", _digest(F.col("line")).alias("key")),
        "line-keys",
    )
    common = stage(
        found.groupBy("key").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("docs") >= least_docs).select("key", "last", "n"),
        "common-lines",
    )
    gone = join_counted(found, common, ["key"], "n").where(F.col("doc") != F.col("last"))
    per_row = gone.groupBy(F.col("doc").alias(doc), F.col("row").alias(row)).agg(F.sort_array(F.collect_set("at")).alias(dropped))
    split = rows.withColumn(lines, F.split(text, "\n"))
    cut = split.join(per_row, [doc, row], "left").withColumn(dropped, F.coalesce(dropped, F.array().cast("array<int>")))
    left = F.when(F.size(dropped) == 0, F.array_join(lines, "\n")).otherwise(_without(F.col(lines), F.col(dropped)))
    return cut.select(
        *[left.alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"), F.size(dropped).cast("long").alias("n_dropped"),
    )

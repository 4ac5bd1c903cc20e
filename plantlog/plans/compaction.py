"""Tidying the live table: few files, laid out so that lookups by tag, name or quality open only some of them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.schemas import READINGS, column_names
from plantlog.session import new_run_dir
from plantlog.sources import versions
from plantlog.sources.staging import stage
from plantlog.sources.store import append_readings, in_days, replace_days
from plantlog.sources.tables import read_table

LOOKED_UP_BY = ["node_id", "display_name", "quality"]
# Each column's values are split into 2^RANGE_BITS ranges of about equal numbers of values.
RANGE_BITS = 6
SAMPLED_VALUES = 20_000


def _bounds(readings: DataFrame, column: str) -> list[str]:
    """Where the ranges of a column start: values picked evenly from at most ``SAMPLED_VALUES`` distinct ones."""
    values = readings.select(column).filter(F.col(column).isNotNull()).distinct()
    picked = values.orderBy(F.xxhash64(column)).limit(SAMPLED_VALUES).collect()
    found = sorted(r[0].encode() for r in picked)
    ranges = 1 << RANGE_BITS
    return [b.decode() for b in sorted({found[i * len(found) // ranges] for i in range(1, ranges)})] if found else []


def curve_position(readings: DataFrame, columns: list[str]) -> Column:
    """A row's place on a curve that stays close in all ``columns`` at once: the bits of their ranges in turn."""
    place = F.lit(0).cast("bigint")
    for i, column in enumerate(columns):
        bounds = F.array(*map(F.lit, _bounds(readings, column))).cast("array<string>")
        own = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(column))), F.lit(0))
        for bit in range(RANGE_BITS):
            place = place + F.shiftleft(F.shiftright(own, bit).bitwiseAND(1).cast("bigint"), bit * len(columns) + i)
    return place


@dataclass
class Compaction:
    files_before: int
    files_after: int


def _folders(rows: DataFrame) -> DataFrame:
    return rows.select("reading_date", F.col("ingest_batch").cast("string").alias("ingest_batch")).distinct()


def compact(spark: SparkSession, root: str, rows_per_file: int = 5_000_000) -> Compaction:
    """Rewrite every day of the live table at ``root`` that has many more files than its rows need.

    The order of files follows a curve through tag, name and quality, so for a lookup by any one of
    them most files' value ranges lie elsewhere.  Readers see the old files until the new ones are complete.  Readings
    appended meanwhile are carried over afterwards, so none is lost.
    """
    old = versions.current(spark, root)
    table = read_table(spark, root, "readings", with_partitions=True)
    files = stage(table.groupBy("reading_date", F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n")), "files")
    needed = F.ceil(F.sum("n") / rows_per_file)
    days = files.groupBy("reading_date").agg(F.count(F.lit(1)).alias("files"), needed.alias("needed")).collect()  # one row a day
    before = sum(d["files"] for d in days)
    crowded = [d for d in days if d["files"] > d["needed"] + 1]
    if not crowded:
        return Compaction(before, before)
    dates = [d["reading_date"] for d in crowded]
    rows = table.filter(in_days(dates))
    seen = stage(_folders(rows), "folders")
    job = f"compaction-{uuid.uuid4().hex[:12]}"
    replace_days(spark, dates, rows.drop("ingest_batch"), root, job, curve_position(rows, LOOKED_UP_BY), sum(d["needed"] for d in crowded))
    folder = F.struct("reading_date", "ingest_batch")  # a struct, as the day may be null
    now = versions.rows_of(spark, root, READINGS, old).filter(in_days(dates))
    late = now.join(seen.select(folder.alias("seen")), folder == F.col("seen"), "left_anti")
    if not late.isEmpty():
        append_readings(late.select(*column_names(READINGS)), root, f"late-{job}")
    return Compaction(before, _file_count(spark, root))


def _file_count(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "readings").select(F.input_file_name()).distinct().count()


def compact_readings(spark: SparkSession, db: str, batches: int = 6) -> DataFrame:
    """The live table after it was appended in small batches and then tidied."""
    root = new_run_dir(spark, "compaction")
    readings = stage(read_table(spark, db, "readings"), "readings")
    for n in range(batches):
        append_readings(readings.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == n), root)
    compact(spark, root)
    return read_table(spark, root, "readings").select(*column_names(READINGS))


COMPACT_READINGS_SQL = "SELECT * FROM readings"

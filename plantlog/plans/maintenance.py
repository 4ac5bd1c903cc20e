"""Nightly maintenance jobs and the archive writers.

``maintain_in_place`` purges and archives the stored tables of a database.
The other jobs leave their input as it is: each reads the live table and the archive and writes its
results into a new output folder: the archived rows are appended to the
history table there first, then the new live table is written.  A crash
in between leaves rows in both tables until the rerun, and loses none.
The deleted and moved counts go to ``maintenance_log.parquet`` beside them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, time, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.functions.timeutil import ntz
from plantlog.operators import lifecycle
from plantlog.schemas import AS_OF, HISTORY, READINGS, column_names
from plantlog.session import new_run_dir
from plantlog.sources import versions
from plantlog.sources.staging import stage
from plantlog.sources.store import append_readings, highest_id, read_history, read_readings, replace_days, write_history
from plantlog.sources.tables import read_table, table_exists

STARTS = "job STRING, first_id BIGINT"


def _log(spark: SparkSession, root: str, operation: str, counts: DataFrame, as_of: datetime) -> None:
    counts.select(
        F.lit(operation).alias("operation"), F.col(counts.columns[0]).alias("row_count"), ntz(as_of).alias("as_of")
    ).write.mode("append").parquet(f"{root}/maintenance_log.parquet")


def _refuse_live_table(spark: SparkSession, root: str) -> None:
    """Maintenance writes the next version of the live table; beside the present one, rows would be there twice."""
    if table_exists(spark, root, "readings") and not read_readings(spark, root).isEmpty():
        raise ValueError(f"{root} already holds live readings: give maintenance a new folder")


def _live(spark: SparkSession, root: str) -> DataFrame:
    return read_readings(spark, root).select(*column_names(READINGS))


def purge_job(readings: DataFrame, root: str, as_of: datetime = AS_OF, days_to_keep: int = 30) -> int:
    """Purge into ``root``: log the count, then write the new live table. Returns the count."""
    spark = readings.sparkSession
    _refuse_live_table(spark, root)
    result = lifecycle.purge_readings(readings, as_of, days_to_keep)
    deleted = result.deleted.first()["deleted"]
    _log(spark, root, "purge", spark.createDataFrame([(deleted,)], "deleted BIGINT"), as_of)
    append_readings(result.live, root)
    return deleted


def archive_job(readings: DataFrame, history: DataFrame, root: str, as_of: datetime = AS_OF, days_old: int = 7) -> int:
    """Archive into ``root``: history first, then the live rows that stay. Returns the count."""
    spark = readings.sparkSession
    _refuse_live_table(spark, root)
    result = lifecycle.archive_readings(readings, history, as_of, days_old)
    moved = write_history(result.moved, root)
    _log(spark, root, "archive", spark.createDataFrame([(moved,)], "moved BIGINT"), as_of)
    append_readings(result.live, root)
    return moved


def maintenance_job(
    readings: DataFrame, history: DataFrame, root: str, as_of: datetime = AS_OF, days_to_keep: int = 30, days_old: int = 7
) -> tuple[int, int]:
    """Purge then archive into ``root``. Returns the purge and archive counts."""
    spark = readings.sparkSession
    _refuse_live_table(spark, root)
    result = lifecycle.daily_maintenance(readings, history, as_of, days_to_keep, days_old)
    deleted = result.deleted.first()["deleted"]
    moved = write_history(result.moved, root)
    counts = spark.createDataFrame([("purge", deleted), ("archive", moved)], "operation STRING, row_count BIGINT")
    counts.withColumn("as_of", ntz(as_of)).write.mode("append").parquet(f"{root}/maintenance_log.parquet")
    append_readings(result.live, root)
    return deleted, moved


def _first_history_id(spark: SparkSession, root: str, job: str) -> tuple[int, bool]:
    """The first id a job gives to archived rows, and whether an earlier attempt of it has begun to write them."""
    path = f"{root}/maintenance_starts.parquet"
    try:
        begun = spark.read.schema(STARTS).parquet(path).where(F.col("job") == job).first()
        if begun:
            return begun["first_id"], True
    except AnalysisException:
        pass
    first = highest_id(spark, root, "history") + 1
    versions.write_note(spark, root, "maintenance_starts", job=F.lit(job), first_id=F.lit(first).cast("long"))
    return first, False


def maintain_in_place(
    spark: SparkSession, root: str, as_of: datetime = AS_OF, days_to_keep: int = 30, days_old: int = 7, job: str | None = None
) -> tuple[int, int]:
    """Purge, then archive, the live table stored at ``root``. Returns the purge and archive counts.

    Only the days that lose rows are read.  Archived rows are appended to the stored history first,
    then the audit row to the live table; last, the days that lost rows are replaced by what stays on
    them, for all but the newest of them nothing.  A run that stops before that last step changes nothing that is live but for
    the audit row, and a run with the same ``job`` goes on with it: it archives what is missing
    and writes the audit row over.  A ``job`` that has finished is not repeated.
    """
    job = job or f"maintenance-{uuid.uuid4().hex[:12]}"
    if versions.finished(spark, root, job):
        done = spark.read.parquet(f"{root}/maintenance_log.parquet").where(F.col("job") == job)
        counts = {r["operation"]: r["row_count"] for r in done.collect()}
        return counts["purge"], counts["archive"]
    purge_before, archive_before = as_of - timedelta(days=days_to_keep), as_of - timedelta(days=days_old)
    leave_before = max(purge_before, archive_before)
    last_day = (leave_before - timedelta(microseconds=1)).date()
    touched = read_readings(spark, root).filter(F.col("reading_date") <= F.lit(last_day))
    spans = touched.groupBy("reading_date").agg(
        F.count_if(lifecycle.older_than(purge_before)).alias("purged"), F.min("id").alias("low"), F.max("id").alias("high")
    ).collect()  # one row a day
    deleted = sum(r["purged"] for r in spans)
    moved = 0
    first, begun = _first_history_id(spark, root, job)
    leaving = touched.filter(~lifecycle.older_than(purge_before))
    if spans:
        before_first = spark.createDataFrame([(first - 1,)], "id BIGINT")
        rows = lifecycle.archive_readings(leaving, before_first, as_of, days_old).moved
        if begun:
            there = read_history(spark, root).filter(F.col("id") >= first)
            moved = there.count()
            rows = rows.join(there.select("id"), "id", "left_anti")
        moved += write_history(rows, root, highest=first + max(r["high"] for r in spans) - min(r["low"] for r in spans))
    top = highest_id(spark, root, "readings", but=job)
    audit = lifecycle.audit_row(spark.createDataFrame([(deleted, top)], "deleted BIGINT, top BIGINT"), as_of)
    append_readings(audit, root, job, top + 1, True)
    counts = F.create_map(F.lit("purge"), F.lit(deleted).cast("long"), F.lit("archive"), F.lit(moved).cast("long"))
    logged = spark.range(0, 1, 1, 1).select(F.explode(counts).alias("operation", "row_count"), ntz(as_of).alias("as_of"), F.lit(job).alias("job"))
    logged.write.mode("append").parquet(f"{root}/maintenance_log.parquet")
    stay = touched.filter(F.col("reading_date") == F.lit(last_day)).filter(~lifecycle.older_than(leave_before))
    part_of_day = leave_before.time() != time.min
    replace_days(spark, [r["reading_date"] for r in spans] or [last_day], stay if part_of_day else None, root, job)
    return deleted, moved


def catch_up(spark: SparkSession, root: str, nights: list[datetime], days_to_keep: int = 30, days_old: int = 7) -> list[tuple[int, int]]:
    """Run the maintenance of each missed night in order; the purge and archive counts of every night.

    Nights that were finished before are not repeated, and one that was stopped goes on where it was.
    """
    return [maintain_in_place(spark, root, night, days_to_keep, days_old, f"night-{night:%Y%m%d-%H%M%S}") for night in nights]


def purge_readings(spark: SparkSession, db: str) -> DataFrame:
    """The live table after a 30-day purge, with its audit row."""
    root = new_run_dir(spark, "purge")
    purge_job(read_table(spark, db, "readings"), root)
    return _live(spark, root)


def archive_readings(spark: SparkSession, db: str) -> DataFrame:
    """The rows a 7-day archive appends to history."""
    root = new_run_dir(spark, "archive")
    archive_job(read_table(spark, db, "readings"), read_table(spark, db, "history"), root)
    return read_history(spark, root).select(*column_names(HISTORY))


def daily_maintenance(spark: SparkSession, db: str) -> DataFrame:
    """The live table after the nightly purge and archive."""
    root = new_run_dir(spark, "maintenance")
    maintenance_job(read_table(spark, db, "readings"), read_table(spark, db, "history"), root)
    return _live(spark, root)


def dedupe_in_place(spark: SparkSession, root: str) -> int:
    """Remove archive copies under ``root``, rewriting only the days that hold copies.

    The rows of those days are staged before the dynamic partition overwrite
    replaces exactly those day folders.  The days with copies are at most
    the days of the archive, a few hundred per year, so they are broadcast.
    Returns the number of copies removed.
    """
    history = read_history(spark, root)
    copies = stage(lifecycle.history_copies(history), "history-copies")
    removed = copies.count()
    if removed:
        days = copies.select("archive_date").distinct()
        kept = stage(
            history.join(F.broadcast(days), "archive_date", "left_semi").join(copies.select("id"), "id", "left_anti"),
            "history-kept",
        )
        write_history(kept, root, mode="overwrite")
    return removed


def dedupe_history(spark: SparkSession, db: str) -> DataFrame:
    """The archive after removing copies left by a re-run archive."""
    root = new_run_dir(spark, "dedupe")
    write_history(read_table(spark, db, "history"), root)
    dedupe_in_place(spark, root)
    return read_history(spark, root).select(*column_names(HISTORY))


def write_history_job(spark: SparkSession, db: str) -> DataFrame:
    """Persist the archive by year and day into a new folder and read it back."""
    root = new_run_dir(spark, "history")
    write_history(read_table(spark, db, "history"), root, mode="overwrite")
    return read_history(spark, root).select(*column_names(HISTORY), "archive_year")


def write_readings_job(spark: SparkSession, db: str) -> DataFrame:
    """Append the live rows to an empty table partitioned by day and read them back."""
    root = new_run_dir(spark, "readings")
    append_readings(read_table(spark, db, "readings"), root)
    return read_readings(spark, root).select(*column_names(READINGS), "reading_date")

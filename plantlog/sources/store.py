"""Writing the historian's tables.

Live readings are partitioned by ``reading_date`` (the date of
``timestamp``; null times get a partition of their own) and history by
``archive_year`` and ``archive_date``, so the maintenance cutoffs and
time-range reads touch whole folders.  Within a file, rows are sorted by
node and time, which keeps row-group statistics tight for the node-and-time
lookups.  Writes are range-partitioned by day, node and time first: a day
spreads over several tasks however large it is, and each day ends up in a few
sorted files rather than one file per task.

Every append to the live table, from a batch job or a micro-batch, goes to
``ingest_batch=<name>`` within the day, so all writers share one table.

Each write first notes the highest id it may use in ``highest_ids.parquet``, so the next
writer need not search the whole table for it.  One writer at a time appends to a table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantlog.sources import versions
from plantlog.sources.tables import conform, read_table, table_exists, table_path


def with_reading_date(readings: DataFrame) -> DataFrame:
    return conform(readings, "readings").withColumn("reading_date", F.to_date("timestamp"))


def append_readings(readings: DataFrame, root: str, batch: str | None = None, highest: int | None = None, few: bool = False) -> str:
    """Append rows to the live table of the database at ``root``; no key is checked.

    Their ids must be above every stored one, as those of all ingest jobs are.
    ``highest`` is the largest id they may have, if it is known; otherwise it is looked up.
    ``few`` rows, such as a single one, are written by one task without being spread first.

    With ``batch`` the rows replace whatever an earlier attempt of that batch
    wrote, so writing a batch again leaves the table as one write would.  A table
    that holds rows outside day folders is refused, since Spark would no
    longer read those rows once day folders stand beside them.
    """
    spark, path = readings.sparkSession, table_path(root, "readings")
    if _noted_ids(spark, root, "readings") is None and has_rows_outside_days(spark, root):
        raise ValueError(f"{path} is not partitioned by day: write its rows to a new database with append_readings first")
    batch = batch or f"load-{uuid.uuid4().hex[:12]}"
    note_highest_id(readings, root, "readings", batch, highest)
    by = ["reading_date", "node_id", "timestamp"]
    dated = with_reading_date(readings)
    rows = (dated.coalesce(1) if few else dated.repartitionByRange(*by)).sortWithinPartitions(*by)
    write_batch(rows, path, versions.batch_name(versions.current(spark, root), batch), ["reading_date"])
    return path


def in_days(days: list[date | None]) -> Column:
    """True for rows of the live table on these days; ``None`` stands for rows without a time."""
    return F.col("reading_date").isin([d for d in days if d is not None]) | (F.col("reading_date").isNull() & F.lit(None in days))


def replace_days(
    spark: SparkSession, days: list[date | None], rows: DataFrame | None, root: str, job: str, place: Column | None = None, files: int | None = None
) -> None:
    """Make ``rows``, which keep their ids, all that the live table has on ``days``; None: nothing.

    Readers see the old rows until the last step and the new ones from then on, so a run that
    stops before leaves the table as it was.  Within a day rows are laid out by ``place``, if given, then by node
    and time, in about ``files`` files altogether.
    """
    version = versions.new_version()
    if rows is not None:
        by = ["reading_date", "_place", "node_id", "timestamp"]
        placed = with_reading_date(rows).withColumn("_place", F.lit(0)) if place is None else rows.withColumn("_place", place)
        spread = placed.repartitionByRange(files, *by) if files else placed.repartitionByRange(*by)
        laid_out = spread.sortWithinPartitions(*by).drop("_place")
        write_batch(laid_out, table_path(root, "readings"), f"{versions.prefix(version)}{job}", ["reading_date"])
    versions.publish(spark, root, days, version, job)


HIGHEST = "table STRING, batch STRING, up_to BIGINT"


def _noted_ids(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The notes on a table, one small file per write and all in one folder; None if nothing is noted."""
    try:
        notes = spark.read.schema(HIGHEST).parquet(table_path(root, "highest_ids")).where(F.col("table") == table)
    except AnalysisException:
        return None
    return None if notes.isEmpty() else notes


def note_highest_id(rows: DataFrame, root: str, table: str, batch: str, highest: int | None = None) -> None:
    """Note the largest id that a write will use, before it starts."""
    if highest is None:
        highest = rows.agg(F.max("id")).first()[0] or 0
    up_to = F.lit(highest).cast("long")
    versions.write_note(rows.sparkSession, root, "highest_ids", table=F.lit(table), batch=F.lit(batch), up_to=up_to)


def highest_id(spark: SparkSession, root: str, table: str, but: str | None = None) -> int:
    """An id that no row of the stored table is above; what the batch ``but`` wrote does not count."""
    try:
        notes = spark.read.schema(HIGHEST).parquet(table_path(root, "highest_ids")).where(F.col("table") == table)
        noted, highest = notes.agg(F.count(F.lit(1)), F.max(F.when(F.col("batch") != (but or ""), F.col("up_to")))).first()
    except AnalysisException:
        noted, highest = 0, None
    if noted:
        return highest or 0
    return read_table(spark, root, table).agg(F.max("id")).first()[0] or 0 if table_exists(spark, root, table) else 0


def has_rows_outside_days(spark, root: str, table: str = "readings", day: str = "reading_date") -> bool:
    """True if the table exists with rows but without the folders of its column ``day``."""
    try:
        stored = read_table(spark, root, table, with_partitions=True)
    except AnalysisException:
        return False
    return day not in stored.columns and not stored.isEmpty()


def write_batch(rows: DataFrame, path: str, batch: str | Column, partitions: list[str] | None = None) -> None:
    """Write one batch's rows under ``ingest_batch=<batch>``, replacing an earlier attempt's."""
    (
        rows.withColumn("ingest_batch", batch if isinstance(batch, Column) else F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partitions or []), "ingest_batch")
        .parquet(path)
    )


def with_archive_year(history: DataFrame) -> DataFrame:
    return conform(history, "history").withColumn("archive_year", F.year("archive_date"))


def write_history(history: DataFrame, root: str, mode: str = "append", highest: int | None = None) -> int:
    """Write archived rows by year and day; any year gets its partition on demand.  Returns their number.

    ``mode="overwrite"`` replaces only the days present in ``history``
    (dynamic partition overwrite), so rewriting a set of days twice leaves
    the table as one write would.
    """
    path = table_path(root, "history")
    if _noted_ids(history.sparkSession, root, "history") is None and has_rows_outside_days(history.sparkSession, root, "history", "archive_year"):
        raise ValueError(f"{path} is not partitioned by year and day: write its rows to a new database with write_history first")
    if mode == "append":
        note_highest_id(history, root, "history", f"history-{uuid.uuid4().hex[:12]}", highest)
    written = Observation()
    writer = (
        with_archive_year(history)
        .repartitionByRange("archive_year", "archive_date", "node_id", "timestamp")
        .sortWithinPartitions("archive_year", "archive_date", "node_id", "timestamp")
        .observe(written, F.count(F.lit(1)).alias("rows"))  # last, as choosing the ranges reads the rows once more
        .write.mode(mode)
        .partitionBy("archive_year", "archive_date")
    )
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return written.get["rows"]


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> str:
    """Write an unpartitioned table (servers, nodes, alarms) in its declared columns."""
    path = table_path(root, name)
    conform(df, name).write.mode(mode).parquet(path)
    return path


def read_readings(spark, root: str) -> DataFrame:
    """The live table with ``reading_date``, by which its folders are named if it has any."""
    rows = read_table(spark, root, "readings", with_partitions=True).drop("ingest_batch")
    return rows if "reading_date" in rows.columns else rows.withColumn("reading_date", F.to_date("timestamp"))


def read_history(spark, root: str) -> DataFrame:
    """The archive with ``archive_year``, by which its folders are named if it has any."""
    rows = read_table(spark, root, "history", with_partitions=True)
    return rows if "archive_year" in rows.columns else rows.withColumn("archive_year", F.year("archive_date"))

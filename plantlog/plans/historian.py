"""A historian's day on one stored database: load by batch and stream, then maintain in place."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.operators.ingest import INGEST_SAMPLES_SQL
from plantlog.operators.lifecycle import ARCHIVED_COLUMNS, PURGE_READINGS_SQL
from plantlog.plans.ingest import run_ingest
from plantlog.plans.maintenance import catch_up, maintain_in_place
from plantlog.schemas import AS_OF
from plantlog.session import new_run_dir
from plantlog.sources.store import append_readings, write_history
from plantlog.sources.tables import empty_table, read_table
from plantlog.streaming import jobs


@dataclass
class DayCounts:
    stored: int
    purged: int
    archived: int


def run_day(samples: DataFrame, stream: DataFrame, root: str, as_of: datetime = AS_OF, start: int = 0) -> DayCounts:
    """Load ``samples``, then what ``stream`` delivers, into the live table at ``root``, then purge and archive there.

    The stream is stored in arrival order from the number after ``start`` on, whatever the order of its files.  Rejects go to the quarantine with their reason.  Samples that were delivered
    before, on an earlier day too, are skipped.
    """
    spark = samples.sparkSession
    none = empty_table(spark, "readings")
    before = _stored_so_far(spark, root)
    run_ingest(samples, none, root)
    jobs.collect_stream(stream, none, root, f"{root}/_checkpoint", start=start).query.awaitTermination()
    jobs.give_up_gaps(spark, none, root, start)
    stored = _stored_so_far(spark, root) - before
    return DayCounts(stored, *maintain_in_place(spark, root, as_of))


def _stored_so_far(spark: SparkSession, root: str) -> int:
    """How many samples all ingests together have stored, from their own counts."""
    try:
        return jobs.summed_counts(spark, root).first()["stored"]
    except AnalysisException:
        return 0


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the live table and the archive, with the table it is in as ``source``."""
    live, history = (
        read_table(spark, root, table).select(F.lit(source).alias("source"), *ARCHIVED_COLUMNS)
        for source, table in (("live", "readings"), ("history", "history"))
    )
    return live.unionByName(history)


def run_historian(spark: SparkSession, db: str, files_per_trigger: int = 1000) -> DataFrame:
    """Both stored tables after a day that starts with those of ``db`` and loads its landed samples.

    The batch load takes the lower half of the arrival numbers and the stream the rest.
    """
    root = new_run_dir(spark, "historian")
    append_readings(read_table(spark, db, "readings"), root)
    write_history(read_table(spark, db, "history"), root)
    samples = read_table(spark, db, "raw_samples")
    middle = samples.agg(F.floor((F.min("seq") + F.max("seq")) / 2)).first()[0] or 0
    stream = jobs.landed_table(spark, db, "raw_samples", files_per_trigger=files_per_trigger)
    run_day(samples.where(F.col("seq") <= middle), stream.where(F.col("seq") > middle), root, start=middle)
    return stored_rows(spark, root)


MISSED_NIGHTS = [AS_OF - timedelta(days=d) for d in range(14, -1, -1)]


def catch_up_maintenance(spark: SparkSession, db: str, nights: list[datetime] = MISSED_NIGHTS) -> DataFrame:
    """Both stored tables after the maintenance of missed ``nights``, by default two weeks of them.

    One late run would purge readings that are archived this way.
    """
    root = new_run_dir(spark, "catch-up")
    append_readings(read_table(spark, db, "readings"), root)
    write_history(read_table(spark, db, "history"), root)
    catch_up(spark, root, nights)
    return stored_rows(spark, root)


_COLUMNS = ", ".join(ARCHIVED_COLUMNS)

RUN_HISTORIAN_SQL = f"""
WITH loaded AS (SELECT * FROM readings UNION ALL SELECT * FROM ({INGEST_SAMPLES_SQL})),
kept AS (SELECT * FROM ({PURGE_READINGS_SQL.replace("FROM readings", "FROM loaded")}))
SELECT CASE WHEN timestamp < TIMESTAMP '2024-01-24 00:00:00' THEN 'history' ELSE 'live' END AS source, {_COLUMNS} FROM kept
UNION ALL SELECT 'history', {_COLUMNS} FROM history
"""

CATCH_UP_MAINTENANCE_SQL = f"""
WITH nights AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-17', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS night),
purged AS (SELECT count(*) AS n FROM readings WHERE timestamp < TIMESTAMP '2023-12-18 00:00:00'),
kept AS (
  SELECT {_COLUMNS} FROM readings WHERE NOT coalesce(timestamp < TIMESTAMP '2023-12-18 00:00:00', false)
  UNION ALL SELECT 'system', 'data_cleanup', CASE WHEN night = TIMESTAMP '2024-01-17' THEN (SELECT n FROM purged) ELSE 0 END::VARCHAR,
    'Integer', night, 'Good', NULL FROM nights
)
SELECT CASE WHEN timestamp < TIMESTAMP '2024-01-24 00:00:00' THEN 'history' ELSE 'live' END AS source, {_COLUMNS} FROM kept
UNION ALL SELECT 'history', {_COLUMNS} FROM history
"""

"""Read-only jobs: latest values, alarms, monitoring figures and lookups.

Each job takes a Spark session and the folder of a historian database (one
``<table>.parquet`` per table) and returns a lazy DataFrame.  Parameters
default to the historian's standard run instant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantlog.operators import alarms, fleet, latest, lookups, monitoring, outages, samples, series, validate
from plantlog.schemas import AS_OF, HISTORY, READINGS, column_names
from plantlog.sources.store import read_history, read_readings
from plantlog.sources.tables import ensure_tables, read_table


def current_good_values(spark: SparkSession, db: str) -> DataFrame:
    """The current good value of every tag, straight from landed samples."""
    return latest.current_good_values(read_table(spark, db, "raw_samples"))


def quality_gate(spark: SparkSession, db: str) -> DataFrame:
    return samples.quality_gate(read_table(spark, db, "raw_samples"))


def rejected_samples(spark: SparkSession, db: str) -> DataFrame:
    return samples.rejected_samples(read_table(spark, db, "raw_samples"))


def normalize_readings(spark: SparkSession, db: str) -> DataFrame:
    return samples.normalize_readings(read_table(spark, db, "raw_samples"))


def latest_per_node(spark: SparkSession, db: str) -> DataFrame:
    return latest.latest_per_node(read_table(spark, db, "readings"))


def latest_per_server_node(spark: SparkSession, db: str) -> DataFrame:
    return latest.latest_per_server_node(read_table(spark, db, "raw_samples"))


def latest_with_history(spark: SparkSession, db: str) -> DataFrame:
    return latest.latest_with_history(read_table(spark, db, "readings"), read_table(spark, db, "history"))


def values_as_of(spark: SparkSession, db: str, at: datetime | str = datetime(2024, 1, 30, 12, 0, 0)) -> DataFrame:
    return latest.values_as_of(read_table(spark, db, "readings"), at)


def recent_readings(spark: SparkSession, db: str) -> DataFrame:
    """The ten newest live rows, as the collector reads them back after a run."""
    return lookups.recent_readings(read_table(spark, db, "readings"), 10)


def table_stats(spark: SparkSession, db: str) -> DataFrame:
    return monitoring.table_stats(read_table(spark, db, "readings"))


def daily_stats(spark: SparkSession, db: str) -> DataFrame:
    return monitoring.daily_stats(read_table(spark, db, "readings"))


def history_stats(spark: SparkSession, db: str) -> DataFrame:
    return monitoring.history_stats(read_table(spark, db, "history"))


def top_producers(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    return monitoring.top_producers(read_table(spark, db, "readings"), as_of)


def catalogue_counts(spark: SparkSession, db: str) -> DataFrame:
    return monitoring.catalogue_counts(read_table(spark, db, "nodes"))


def monitored_without_data(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    return monitoring.monitored_without_data(read_table(spark, db, "nodes"), read_table(spark, db, "readings"), as_of)


def failing_tags(spark: SparkSession, db: str) -> DataFrame:
    return monitoring.failing_tags(read_table(spark, db, "raw_samples"))


def maintenance_preview(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    return monitoring.maintenance_preview(read_table(spark, db, "readings"), as_of, 30, 7)


def active_alarms(spark: SparkSession, db: str) -> DataFrame:
    return alarms.active_alarms(read_table(spark, db, "alarms"), read_table(spark, db, "servers"))


def active_alarm_counts(spark: SparkSession, db: str) -> DataFrame:
    return alarms.active_alarm_counts(read_table(spark, db, "alarms"), read_table(spark, db, "servers"))


def orphan_alarms(spark: SparkSession, db: str) -> DataFrame:
    return alarms.orphan_alarms(read_table(spark, db, "alarms"), read_table(spark, db, "servers"))


def readings_for_node(
    spark: SparkSession,
    db: str,
    node_id: str = "ns=2;s=Utilities.Steam.Header01.Pressure",
    start: datetime | str = datetime(2024, 1, 30),
    end: datetime | str = datetime(2024, 1, 31),
) -> DataFrame:
    """One tag's readings over ``[start, end)``, newest first."""
    rows = lookups.filter_readings(read_readings(spark, db), node_id=node_id, start=start, end=end)
    return lookups.newest_first(rows).select(*column_names(READINGS))


def readings_for_name(
    spark: SparkSession,
    db: str,
    display_name: str = "Temperature",
    quality: str = "Good",
    start: datetime | str = datetime(2024, 1, 29),
    end: datetime | str = datetime(2024, 1, 30),
) -> DataFrame:
    """Readings of one display name and quality over ``[start, end)``, newest first."""
    rows = lookups.filter_readings(
        read_readings(spark, db), display_name=display_name, quality=quality, start=start, end=end
    )
    return lookups.newest_first(rows).select(*column_names(READINGS))


def invalid_readings(spark: SparkSession, db: str) -> DataFrame:
    return validate.invalid_readings(read_table(spark, db, "readings"))


def load_history(
    spark: SparkSession, db: str, start: datetime | str = datetime(2023, 12, 1), end: datetime | str = datetime(2024, 1, 1)
) -> DataFrame:
    """Archived readings of ``[start, end)``, reading only the partitions the range needs."""
    return lookups.load_history(read_history(spark, db), start, end).select(*column_names(HISTORY))


def setup_tables(spark: SparkSession, db: str) -> DataFrame:
    """Declare the five stored tables of ``db``, creating missing ones, with row counts."""
    return ensure_tables(spark, db)


def stale_tags(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    """Monitored Variables silent for more than three sampling intervals at ``as_of``."""
    return monitoring.stale_tags(read_table(spark, db, "nodes"), read_table(spark, db, "readings"), as_of)


def quality_by_hour(spark: SparkSession, db: str) -> DataFrame:
    """Per server, tag and hour, how many landed samples passed the quality gate."""
    return monitoring.quality_by_hour(read_table(spark, db, "raw_samples"))


def all_readings(spark: SparkSession, db: str) -> DataFrame:
    """Live readings and archive as one series, each reading once."""
    return series.all_readings(read_table(spark, db, "readings"), read_table(spark, db, "history"))


def value_ranges(spark: SparkSession, db: str) -> DataFrame:
    """Smallest and largest value of every numeric tag per day."""
    return series.value_ranges(read_table(spark, db, "readings"), read_table(spark, db, "history"))


def daily_averages(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    """Time-weighted average of every numeric tag per day, up to ``as_of``."""
    return series.daily_averages(read_table(spark, db, "readings"), read_table(spark, db, "history"), as_of)


def out_of_range_readings(spark: SparkSession, db: str) -> DataFrame:
    """Live readings outside the limits stored with them."""
    return series.out_of_range_readings(read_table(spark, db, "readings"))


def alarm_context(spark: SparkSession, db: str) -> DataFrame:
    """What the source tag of every alarm last read when the alarm was raised."""
    return series.alarm_context(*[read_table(spark, db, name) for name in ("alarms", "readings", "history")])


def outage_periods(spark: SparkSession, db: str) -> DataFrame:
    """When each tag delivered no good value, and for how long."""
    return outages.outage_periods(read_table(spark, db, "raw_samples"))


def register_views(spark: SparkSession, db: str) -> list[str]:
    """Expose the database to SQL: every table, plus ``latest_values`` and ``open_alarms``.

    Creates session-scoped temporary views over the declared-schema scans and
    the two standing views, so ``spark.sql("SELECT ... FROM latest_values")``
    plans exactly like the DataFrame jobs.  Returns the view names.
    """
    names = []
    for table in ("readings", "history", "servers", "nodes", "alarms", "raw_samples", "edges", "namespaces"):
        read_table(spark, db, table).createOrReplaceTempView(table)
        names.append(table)
    latest.latest_per_node(read_table(spark, db, "readings")).createOrReplaceTempView("latest_values")
    alarms.active_alarms_unranked(read_table(spark, db, "alarms"), read_table(spark, db, "servers")).createOrReplaceTempView(
        "open_alarms"
    )
    return names + ["latest_values", "open_alarms"]


def fleet_report(spark: SparkSession, db: str, as_of: datetime | str = AS_OF) -> DataFrame:
    """The morning report: what every registered server delivered in the last day, its silent tags and its open alarms."""
    return fleet.fleet_report(*(read_table(spark, db, t) for t in ("servers", "nodes", "raw_samples", "alarms")), as_of)


def abnormal_readings(spark: SparkSession, db: str) -> DataFrame:
    """Live readings far outside what their tag delivered in the archive."""
    return fleet.abnormal_readings(read_table(spark, db, "readings"), read_table(spark, db, "history"))

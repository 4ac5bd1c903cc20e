"""Monitoring figures over live readings, the archive and the catalogue.

All are grouped or global aggregations, which Spark computes partially in
every task before one shuffle of the per-task results.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.ordering import global_rank
from plantlog.functions.status import is_good, is_uncertain
from plantlog.functions.timeutil import as_datetime, ntz


def table_stats(readings: DataFrame) -> DataFrame:
    """One row: all rows, and the newest and oldest non-null times."""
    return readings.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.max("timestamp").alias("latest_data"),
        F.min("timestamp").alias("oldest_data"),
    )


def daily_stats(readings: DataFrame) -> DataFrame:
    """Row counts and time range per calendar day; null times form their own day."""
    return readings.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def history_stats(history: DataFrame) -> DataFrame:
    """Row counts and time range per year of the archive; copies count twice."""
    return history.groupBy(F.year("timestamp").alias("archive_year")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("timestamp").alias("oldest_data"),
        F.max("timestamp").alias("latest_data"),
    )


def top_producers(readings: DataFrame, as_of: datetime | str, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Readings per display name strictly after ``as_of - lookback``, largest first.

    There is no upper bound, so rows after ``as_of`` count.  Nodes sharing a
    name are one producer; null names form one group, ranked last on ties.
    """
    since = as_datetime(as_of) - lookback
    counts = (
        readings.filter(F.col("timestamp") > ntz(since))
        .groupBy("display_name")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return global_rank(counts, [F.desc("record_count"), F.asc_nulls_last("display_name")])


def catalogue_counts(nodes: DataFrame) -> DataFrame:
    """Per server of the catalogue: nodes, Variables and monitored nodes."""
    return nodes.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("node_count"),
        F.count_if(F.coalesce(F.col("node_class") == "Variable", F.lit(False))).alias("variable_count"),
        F.count_if(F.coalesce(F.col("is_monitored"), F.lit(False))).alias("monitored_count"),
    )


def monitored_without_data(
    nodes: DataFrame, readings: DataFrame, as_of: datetime | str, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Monitored catalogue nodes with no reading in ``[as_of - window, as_of]``.

    The recent node ids are reduced to distinct values before the anti join,
    so a tag with many recent readings ships one row per task, not all.
    """
    end = as_datetime(as_of)
    recent = (
        readings.filter((F.col("timestamp") >= ntz(end - window)) & (F.col("timestamp") <= ntz(end)))
        .select("node_id")
        .distinct()
    )
    monitored = nodes.filter(F.col("is_monitored") == F.lit(True))
    return monitored.join(recent, "node_id", "left_anti").select(
        "id", "server_id", "node_id", "display_name", "sampling_interval"
    )


def failing_tags(samples: DataFrame) -> DataFrame:
    """Per (server, tag) with a sample failing the gate: failures, Uncertain ones, all samples, last failure.

    Repeated deliveries of one ``seq`` count once; a null node id is its own
    group per server.
    """
    once = samples.select("seq", "server_id", "node_id", "status_code", "collected_at").dropDuplicates(["seq"])
    failed = ~is_good("status_code")
    per_tag = once.groupBy("server_id", "node_id").agg(
        F.count_if(failed).alias("failed"),
        F.count_if(is_uncertain("status_code")).alias("uncertain"),
        F.count(F.lit(1)).alias("total"),
        F.max(F.when(failed, F.col("collected_at"))).alias("last_failure"),
    )
    return per_tag.filter(F.col("failed") > 0)


def maintenance_preview(
    readings: DataFrame, as_of: datetime | str, days_to_keep: int = 30, days_old: int = 7
) -> DataFrame:
    """How many live rows the nightly maintenance would lose, archive and keep.

    ``to_keep`` counts the audit row the purge adds.
    """
    at = as_datetime(as_of)
    purge_cut = ntz(at - timedelta(days=days_to_keep))
    archive_cut = ntz(at - timedelta(days=days_old))
    ts = F.col("timestamp")
    lost = F.coalesce(ts < purge_cut, F.lit(False))
    moved = F.coalesce((ts >= purge_cut) & (ts < archive_cut), F.lit(False))
    return readings.agg(
        F.count_if(lost).alias("to_delete"),
        F.count_if(moved).alias("to_archive"),
        (F.count_if(~lost & ~moved) + 1).alias("to_keep"),
    )


TABLE_STATS_SQL = """
SELECT count(*) AS total_records, max(timestamp) AS latest_data, min(timestamp) AS oldest_data FROM readings
"""

DAILY_STATS_SQL = """
SELECT CAST(timestamp AS DATE) AS reading_date, count(*) AS record_count,
  min(timestamp) AS first_time, max(timestamp) AS last_time
FROM readings GROUP BY 1
"""

HISTORY_STATS_SQL = """
SELECT CAST(year(timestamp) AS INTEGER) AS archive_year, count(*) AS total_records,
  min(timestamp) AS oldest_data, max(timestamp) AS latest_data
FROM history GROUP BY 1
"""

TOP_PRODUCERS_SQL = """
SELECT display_name, record_count,
  CAST(row_number() OVER (ORDER BY record_count DESC, display_name ASC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT display_name, count(*) AS record_count FROM readings
  WHERE timestamp > TIMESTAMP '2024-01-30 23:00:00' GROUP BY display_name
)
"""

CATALOGUE_COUNTS_SQL = """
SELECT server_id, count(*) AS node_count,
  count(*) FILTER (WHERE node_class = 'Variable') AS variable_count,
  count(*) FILTER (WHERE is_monitored) AS monitored_count
FROM nodes GROUP BY server_id
"""

MONITORED_WITHOUT_DATA_SQL = """
SELECT n.id, n.server_id, n.node_id, n.display_name, n.sampling_interval FROM nodes n
WHERE n.is_monitored = true AND NOT EXISTS (
  SELECT 1 FROM readings r WHERE r.node_id = n.node_id
    AND r.timestamp >= TIMESTAMP '2024-01-30 00:00:00' AND r.timestamp <= TIMESTAMP '2024-01-31 00:00:00')
"""

FAILING_TAGS_SQL = """
SELECT server_id, node_id,
  count(*) FILTER (WHERE NOT good) AS failed,
  count(*) FILTER (WHERE status_code >= 1073741824 AND status_code < 2147483648) AS uncertain,
  count(*) AS total,
  max(collected_at) FILTER (WHERE NOT good) AS last_failure
FROM (
  SELECT DISTINCT seq, server_id, node_id, status_code, collected_at,
    coalesce(status_code >= 0 AND status_code < 1073741824, false) AS good
  FROM raw_samples
)
GROUP BY server_id, node_id
HAVING count(*) FILTER (WHERE NOT good) > 0
"""

MAINTENANCE_PREVIEW_SQL = """
SELECT
  count(*) FILTER (WHERE timestamp < TIMESTAMP '2024-01-01 00:00:00') AS to_delete,
  count(*) FILTER (WHERE timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp < TIMESTAMP '2024-01-24 00:00:00') AS to_archive,
  count(*) FILTER (WHERE timestamp IS NULL OR timestamp >= TIMESTAMP '2024-01-24 00:00:00') + 1 AS to_keep
FROM readings
"""


def stale_tags(nodes: DataFrame, readings: DataFrame, as_of: datetime | str, periods: int = 3) -> DataFrame:
    """Monitored catalogue Variables that have gone silent.

    A tag is stale when its newest reading at or before ``as_of`` is older
    than ``periods`` sampling intervals (milliseconds; 1000 when unset), or
    when it has no reading at all.  Readings carry no server, so a reading
    of the node id from any server counts.  The newest time per node is a
    partial aggregate, so a hot tag costs one row per task.
    """
    at = ntz(as_of)
    last = (
        readings.filter(F.col("timestamp") <= at)
        .groupBy("node_id")
        .agg(F.max("timestamp").alias("last_reading"))
    )
    tags = nodes.filter((F.col("is_monitored") == F.lit(True)) & (F.col("node_class") == "Variable"))
    interval_ms = F.coalesce(F.col("sampling_interval"), F.lit(1000)).cast("bigint")
    silent_ms = F.timestamp_diff("MICROSECOND", F.col("last_reading"), at) / 1000
    joined = tags.join(last, "node_id", "left")
    return joined.filter(F.col("last_reading").isNull() | (silent_ms > interval_ms * periods)).select(
        "id",
        "server_id",
        "node_id",
        "display_name",
        "sampling_interval",
        "last_reading",
        F.floor(silent_ms / 1000).cast("bigint").alias("silent_seconds"),
    )


STALE_TAGS_SQL = """
WITH last AS (
  SELECT node_id, max(timestamp) AS last_reading FROM readings
  WHERE timestamp <= TIMESTAMP '2024-01-31 00:00:00' GROUP BY node_id
)
SELECT n.id, n.server_id, n.node_id, n.display_name, n.sampling_interval, l.last_reading,
  CAST(floor(date_diff('microsecond', l.last_reading, TIMESTAMP '2024-01-31 00:00:00') / 1000000.0) AS BIGINT) AS silent_seconds
FROM nodes n LEFT JOIN last l ON l.node_id = n.node_id
WHERE n.is_monitored = true AND n.node_class = 'Variable'
  AND (l.last_reading IS NULL
       OR date_diff('microsecond', l.last_reading, TIMESTAMP '2024-01-31 00:00:00') / 1000.0
          > coalesce(n.sampling_interval, 1000) * 3)
"""


def quality_by_hour(samples: DataFrame) -> DataFrame:
    """Per (server, tag, hour of collection): samples, Good, Uncertain and Bad ones, and the Good share.

    Repeated deliveries of one ``seq`` count once; a null time or node id
    forms its own group.  The share is Good samples over all samples.
    """
    once = samples.select("seq", "server_id", "node_id", "status_code", "collected_at").dropDuplicates(["seq"])
    # date_trunc would pass through the session's time zone, which may skip an hour.
    past_hour = F.make_dt_interval(mins=F.minute("collected_at"), secs=F.extract(F.lit("SECOND"), "collected_at"))
    counts = once.groupBy("server_id", "node_id", (F.col("collected_at") - past_hour).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(is_good("status_code")).alias("good"),
        F.count_if(is_uncertain("status_code")).alias("uncertain"),
    )
    return counts.select(
        "server_id",
        "node_id",
        "hour",
        "samples",
        "good",
        "uncertain",
        (F.col("samples") - F.col("good") - F.col("uncertain")).alias("bad"),
        (F.col("good") / F.col("samples")).alias("good_share"),
    )


QUALITY_BY_HOUR_SQL = """
SELECT server_id, node_id, date_trunc('hour', collected_at) AS hour, count(*) AS samples,
  count(*) FILTER (WHERE coalesce(status_code >= 0 AND status_code < 1073741824, false)) AS good,
  count(*) FILTER (WHERE coalesce(status_code >= 1073741824 AND status_code < 2147483648, false)) AS uncertain,
  count(*) - count(*) FILTER (WHERE coalesce(status_code >= 0 AND status_code < 2147483648, false)) AS bad,
  count(*) FILTER (WHERE coalesce(status_code >= 0 AND status_code < 1073741824, false)) / count(*) AS good_share
FROM (SELECT DISTINCT seq, server_id, node_id, status_code, collected_at FROM raw_samples)
GROUP BY ALL
"""

"""Data lifecycle: purge old live readings, archive them, repair the archive.

Cutoffs are strict: a row exactly at a cutoff stays, and so does a row with
a null timestamp.  The operators are lazy frame transformations; the jobs
in :mod:`plantlog.plans.maintenance` persist them, history first.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.timeutil import as_datetime, ntz
from plantlog.operators.keys import max_id
from plantlog.schemas import HISTORY, READINGS, column_names
from plantlog.sources.tables import conform

READING_COLUMNS = column_names(READINGS)
HISTORY_COLUMNS = column_names(HISTORY)
ARCHIVED_COLUMNS = ["node_id", "display_name", "value", "data_type", "timestamp", "quality", "server_timestamp"]


def older_than(cutoff: datetime) -> Column:
    """Strictly before the cutoff; null times are never old."""
    return F.coalesce(F.col("timestamp") < ntz(cutoff), F.lit(False))


@dataclass
class Purge:
    live: DataFrame  # survivors plus the audit row
    deleted: DataFrame  # one row: deleted
    audit: DataFrame  # the audit row alone


def audit_row(totals: DataFrame, at: datetime) -> DataFrame:
    """The reading that records a purge, from one row: ``deleted`` and ``top``, the highest id so far."""
    audit = totals.select(
        (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("bigint").alias("id"),
        F.lit("system").alias("node_id"),
        F.lit("data_cleanup").alias("display_name"),
        F.col("deleted").cast("string").alias("value"),
        F.lit("Integer").alias("data_type"),
        ntz(at).alias("timestamp"),
        F.lit("Good").alias("quality"),
    )
    return conform(audit, "readings")


def purge_readings(readings: DataFrame, as_of: datetime | str, days_to_keep: int = 30) -> Purge:
    """Delete rows older than ``as_of - days_to_keep`` and append an audit reading.

    The audit row (node ``system``, name ``data_cleanup``) holds the count as
    text, is written even for zero, and takes the next id.  It comes from one
    global aggregate, so an empty table still yields it.
    """
    at = as_datetime(as_of)
    expired = older_than(at - timedelta(days=days_to_keep))
    totals = readings.agg(F.count_if(expired).alias("deleted"), F.max("id").alias("top"))
    audit = audit_row(totals, at)
    live = conform(readings.filter(~expired), "readings").unionByName(audit)
    return Purge(live, totals.select("deleted"), audit)


@dataclass
class Archive:
    live: DataFrame  # rows that stay live
    moved: DataFrame  # rows as appended to history


def archive_readings(readings: DataFrame, history: DataFrame, as_of: datetime | str, days_old: int = 7) -> Archive:
    """Copy rows older than ``as_of - days_old`` to history and drop them from live.

    The copy keeps seven columns, adds ``archive_date`` and takes new ids
    above every history id, in the order of the live ids.  No audit row.
    """
    old = older_than(as_datetime(as_of) - timedelta(days=days_old))
    leaving = readings.filter(old)
    first_live_id = leaving.agg(F.min("id")).scalar()
    moved = leaving.select(
        (max_id(history) + 1 + F.col("id") - first_live_id).cast("bigint").alias("id"),
        *ARCHIVED_COLUMNS,
        F.to_date("timestamp").alias("archive_date"),
    )
    return Archive(conform(readings.filter(~old), "readings"), moved)


@dataclass
class Maintenance:
    live: DataFrame
    moved: DataFrame
    deleted: DataFrame


def daily_maintenance(
    readings: DataFrame, history: DataFrame, as_of: datetime | str, days_to_keep: int = 30, days_old: int = 7
) -> Maintenance:
    """Purge, then archive: rows already past the purge age are lost, not archived."""
    purged = purge_readings(readings, as_of, days_to_keep)
    archived = archive_readings(purged.live, history, as_of, days_old)
    return Maintenance(archived.live, archived.moved, purged.deleted)


def history_copies(history: DataFrame) -> DataFrame:
    """Rows repeating an earlier (smallest-id) row's node and time: ``id``, ``archive_date``."""
    groups = (
        history.groupBy("node_id", "timestamp")
        .agg(F.min("id").alias("_keep"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return (
        history.select("id", "node_id", "timestamp", "archive_date")
        .join(groups, ["node_id", "timestamp"])
        .filter(F.col("id") != F.col("_keep"))
        .select("id", "archive_date")
    )


def dedupe_history(history: DataFrame) -> DataFrame:
    """The archive with one row per (node, time), the smallest id kept."""
    return history.join(history_copies(history).select("id"), "id", "left_anti")


_AUDIT_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM readings) + 1 AS id, 'system' AS node_id, 'data_cleanup' AS display_name,
  CAST((SELECT count(*) FROM readings WHERE timestamp < TIMESTAMP '2024-01-01 00:00:00') AS VARCHAR) AS value,
  'Integer' AS data_type, TIMESTAMP '2024-01-31 00:00:00' AS timestamp, 'Good' AS quality,
  NULL AS server_timestamp, NULL AS namespace_uri, NULL AS browse_name, NULL AS unit_of_measure,
  NULL AS min_value, NULL AS max_value
"""

PURGE_READINGS_SQL = f"""
SELECT * FROM readings WHERE NOT coalesce(timestamp < TIMESTAMP '2024-01-01 00:00:00', false)
UNION ALL {_AUDIT_SQL}
"""

ARCHIVE_READINGS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM history) + 1 + id
         - (SELECT min(id) FROM readings WHERE timestamp < TIMESTAMP '2024-01-24 00:00:00') AS id,
  node_id, display_name, value, data_type, timestamp, quality, server_timestamp,
  CAST(timestamp AS DATE) AS archive_date
FROM readings WHERE timestamp < TIMESTAMP '2024-01-24 00:00:00'
"""

DAILY_MAINTENANCE_SQL = f"""
SELECT * FROM readings WHERE NOT coalesce(timestamp < TIMESTAMP '2024-01-24 00:00:00', false)
UNION ALL {_AUDIT_SQL}
"""

DEDUPE_HISTORY_SQL = """
SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY id) = 1
"""

SETUP_TABLES_SQL = """
SELECT 'readings' AS table_name, 13 AS column_count, count(*) AS row_count FROM readings
UNION ALL SELECT 'history', 9, count(*) FROM history
UNION ALL SELECT 'servers', 10, count(*) FROM servers
UNION ALL SELECT 'nodes', 16, count(*) FROM nodes
UNION ALL SELECT 'alarms', 12, count(*) FROM alarms
"""

WRITE_HISTORY_SQL = "SELECT *, CAST(year(archive_date) AS INTEGER) AS archive_year FROM history"

WRITE_READINGS_SQL = "SELECT *, CAST(timestamp AS DATE) AS reading_date FROM readings"

"""The alarm log: active alarms with server details, per-server counts, orphans.

Alarms join the server registry on ``server_id = servers.id``.  The registry
is broadcast once its size is proven small, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.joins import lookup_join
from plantlog.functions.ordering import global_rank
from plantlog.schemas import ALARMS, column_names

ALARM_COLUMNS = column_names(ALARMS)


def open_alarms(alarms: DataFrame) -> DataFrame:
    """Active and unacknowledged; a null in either flag excludes the alarm."""
    return alarms.filter((F.col("active_state") == F.lit(True)) & (F.col("acknowledged") == F.lit(False)))


def with_server(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    """Alarms whose server is registered, with its name and endpoint; inactive servers count."""
    registry = servers.select(F.col("id").alias("server_id"), "server_name", "endpoint_url")
    return lookup_join(alarms, registry, ["server_id"], "inner")


def active_alarms_unranked(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    return with_server(open_alarms(alarms), servers).select(*ALARM_COLUMNS, "server_name", "endpoint_url")


def active_alarms(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    """Open alarms of registered servers, ranked by severity then event time, newest first.

    A null severity or event time sorts before every value; ties go to the
    higher id.
    """
    rows = active_alarms_unranked(alarms, servers)
    order = [F.desc_nulls_first("severity"), F.desc_nulls_first("event_time"), F.desc("id")]
    return global_rank(rows, order)


def active_alarm_counts(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    """Per server with open alarms: how many, and the highest non-null severity."""
    rows = active_alarms_unranked(alarms, servers)
    return rows.groupBy("server_id", "server_name", "endpoint_url").agg(
        F.count(F.lit(1)).alias("alarm_count"), F.max("severity").alias("top_severity")
    )


def orphan_alarms(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    """Alarms naming a server that is not registered; a null server is allowed."""
    registry = servers.select(F.col("id").alias("server_id"))
    return lookup_join(alarms.filter(F.col("server_id").isNotNull()), registry, ["server_id"], "left_anti").select(*alarms.columns)


ACTIVE_ALARMS_SQL = """
SELECT a.*, s.server_name, s.endpoint_url,
  CAST(row_number() OVER (ORDER BY a.severity DESC NULLS FIRST, a.event_time DESC NULLS FIRST, a.id DESC) AS INTEGER) AS rank
FROM alarms a JOIN servers s ON a.server_id = s.id
WHERE a.active_state = true AND a.acknowledged = false
"""

ACTIVE_ALARM_COUNTS_SQL = """
SELECT a.server_id, s.server_name, s.endpoint_url, count(*) AS alarm_count, max(a.severity) AS top_severity
FROM alarms a JOIN servers s ON a.server_id = s.id
WHERE a.active_state = true AND a.acknowledged = false
GROUP BY a.server_id, s.server_name, s.endpoint_url
"""

ORPHAN_ALARMS_SQL = """
SELECT a.* FROM alarms a
WHERE a.server_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servers s WHERE s.id = a.server_id)
"""

ACTIVE_ALARMS_UNRANKED_SQL = """
SELECT a.*, s.server_name, s.endpoint_url
FROM alarms a JOIN servers s ON a.server_id = s.id
WHERE a.active_state = true AND a.acknowledged = false
"""

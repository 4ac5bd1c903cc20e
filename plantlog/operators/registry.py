"""The server registry, the node catalogue and the alarm log.

Registration inserts servers with a new endpoint and never changes existing
ones; catalogue edits merge into matching nodes and stamp ``updated_at``;
alarm loading refuses events of unknown servers or with over-long fields.
Every check is a join or an aggregate, so the tables can grow with the fleet.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.joins import lookup_join
from plantlog.functions.timeutil import ntz
from plantlog.schemas import ALARMS, NODES, SERVERS, column_names
from plantlog.sources.tables import conform

SERVER_COLUMNS = column_names(SERVERS)
NODE_COLUMNS = column_names(NODES)
ALARM_COLUMNS = column_names(ALARMS)

# Catalogue columns an edit may change.
EDITABLE = ["display_name", "description", "is_monitored", "sampling_interval"]


@dataclass
class Registration:
    registry: DataFrame  # every server afterwards
    inserted: DataFrame  # the new rows
    quarantined: DataFrame  # invalid requests with reject_reason


@dataclass
class CatalogueUpdate:
    nodes: DataFrame  # the catalogue afterwards
    unmatched: DataFrame  # edits matching no catalogue row


def update_nodes(nodes: DataFrame, changes: DataFrame, as_of: datetime | str) -> CatalogueUpdate:
    """Merge edits into matching catalogue rows in ``change_seq`` order.

    For each editable column the last non-null value wins; every matched row
    gets ``updated_at = as_of``, even when nothing changes.  Edits are first
    reduced to one row per node by a partial aggregate, so a node edited
    many times costs one row per task.
    """
    keyed = changes.filter(F.col("server_id").isNotNull())
    merged = keyed.groupBy("server_id", "node_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("change_seq"))).alias(f"_new_{c}") for c in EDITABLE],
        F.lit(True).alias("_matched"),
    )
    joined = lookup_join(nodes, merged, ["server_id", "node_id"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    updated = joined.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c)
            if c in EDITABLE
            else F.when(matched, ntz(as_of)).otherwise(F.col(c)).alias(c)
            if c == "updated_at"
            else F.col(c)
            for c in NODE_COLUMNS
        ]
    )
    catalogue_keys = nodes.select("server_id", "node_id").filter(F.col("server_id").isNotNull())
    unmatched = changes.filter(F.col("server_id").isNull()).unionByName(
        keyed.join(catalogue_keys, ["server_id", "node_id"], "left_anti")
    )
    return CatalogueUpdate(updated, unmatched)


@dataclass
class AlarmLoad:
    admitted: DataFrame
    quarantined: DataFrame  # refused alarms with reason 'orphan' or 'invalid'


REGISTER_SERVERS_SQL = """
WITH valid AS (
  SELECT * FROM server_requests
  WHERE server_name IS NOT NULL AND endpoint_url IS NOT NULL
    AND length(server_name) <= 200 AND length(endpoint_url) <= 500
),
firsts AS (
  SELECT endpoint_url, min(request_seq) AS request_seq FROM valid GROUP BY endpoint_url
),
inserted AS (
  SELECT v.* FROM valid v JOIN firsts f USING (endpoint_url, request_seq)
  WHERE NOT EXISTS (SELECT 1 FROM servers s WHERE s.endpoint_url = v.endpoint_url)
)
SELECT * FROM servers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM servers) + 1 + request_seq - (SELECT min(request_seq) FROM inserted) AS id,
  server_name, endpoint_url, server_uri, product_name, product_version, last_connected, is_active,
  connection_status, certificate_thumbprint
FROM inserted
"""

UPDATE_NODES_SQL = """
WITH edits AS (
  SELECT server_id, node_id,
    arg_max(display_name, change_seq) FILTER (WHERE display_name IS NOT NULL) AS new_display_name,
    arg_max(description, change_seq) FILTER (WHERE description IS NOT NULL) AS new_description,
    arg_max(is_monitored, change_seq) FILTER (WHERE is_monitored IS NOT NULL) AS new_is_monitored,
    arg_max(sampling_interval, change_seq) FILTER (WHERE sampling_interval IS NOT NULL) AS new_sampling_interval
  FROM node_changes WHERE server_id IS NOT NULL GROUP BY server_id, node_id
)
SELECT n.id, n.server_id, n.node_id,
  coalesce(e.new_display_name, n.display_name) AS display_name,
  n.browse_name, n.node_class, n.data_type, n.access_level, n.user_access_level, n.namespace_index,
  n.namespace_uri,
  coalesce(e.new_description, n.description) AS description,
  coalesce(e.new_is_monitored, n.is_monitored) AS is_monitored,
  coalesce(e.new_sampling_interval, n.sampling_interval) AS sampling_interval,
  n.created_at,
  CASE WHEN e.node_id IS NOT NULL THEN TIMESTAMP '2024-01-31 00:00:00' ELSE n.updated_at END AS updated_at
FROM nodes n LEFT JOIN edits e ON n.server_id = e.server_id AND n.node_id = e.node_id
"""

LOAD_ALARMS_SQL = """
SELECT a.* FROM alarms a
WHERE (a.server_id IS NULL OR EXISTS (SELECT 1 FROM servers s WHERE s.id = a.server_id))
  AND coalesce(length(a.source_node) <= 200, true)
  AND coalesce(length(a.alarm_type) <= 100, true)
  AND coalesce(length(a.condition_name) <= 200, true)
"""

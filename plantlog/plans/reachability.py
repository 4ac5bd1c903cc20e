"""The stored list of reachable nodes of every server, updated after each change of references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.functions.joins import by_size, few_rows
from plantlog.operators import discovery, reachability
from plantlog.operators.discovery import RESOLVE_NODE_IDS_SQL
from plantlog.plans.discovery import resolved_edges
from plantlog.schemas import OBJECTS_FOLDER
from plantlog.session import new_run_dir
from plantlog.sources.published import publish, published
from plantlog.sources.staging import stage
from plantlog.sources.tables import table_path

NODES = "server_id BIGINT, node_id STRING, reachable BOOLEAN"


def _store(changed: DataFrame, root: str, now: bool) -> None:
    rows = stage(changed.select(*reachability.NODE).withColumn("reachable", F.lit(now)), "reachable-changes")
    publish(rows, table_path(root, "reachable_nodes"), NODES, reachability.NODE)


def reachable_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The nodes that references lead to from the start, as last stored."""
    return published(spark, table_path(root, "reachable_nodes"), NODES).filter("reachable").select(*reachability.NODE)


def store_reachable(edges: DataFrame, root: str) -> None:
    """Walk the whole address space once and store what it reaches."""
    _store(discovery.walk(edges), root, True)


def remove_references(edges: DataFrame, removed: DataFrame, root: str) -> None:
    """Take the nodes off the stored list that are lost with ``removed``; ``edges`` are the references left."""
    _store(reachability.lost_nodes(stage(reachable_nodes(edges.sparkSession, root), "reachable"), edges, removed), root, False)


def add_references(edges: DataFrame, added: DataFrame, root: str) -> None:
    """Put the nodes on the stored list that ``added`` leads to; ``edges`` contains them."""
    _store(reachability.found_nodes(stage(reachable_nodes(edges.sparkSession, root), "reachable"), edges, added), root, True)


def update_reachable_nodes(spark: SparkSession, db: str) -> DataFrame:
    """What each server's nodes lose when every first reference of a parent goes, and regain when those of the start return."""
    root = new_run_dir(spark, "reachable")
    given = resolved_edges(spark, db).filter(F.col("parent_id").isNotNull() & F.col("node_id").isNotNull()).distinct()
    edges = stage(given, "references")
    first = F.col("ordinal") == 1
    store_reachable(edges, root)
    before = stage(reachable_nodes(spark, root), "reachable-before")
    left = edges.filter(~first)
    remove_references(left, edges.filter(first), root)
    removal = stage(reachable_nodes(spark, root), "reachable-after").withColumn("after_removal", F.lit(True))
    returned = edges.filter(first & (F.col("parent_id") == OBJECTS_FOLDER))
    add_references(left.unionByName(returned), returned, root)
    back = reachable_nodes(spark, root).withColumn("after_return", F.lit(True))
    rows = few_rows(before)  # the later lists are parts of it
    both = before.join(by_size(removal, rows), reachability.NODE, "left").join(by_size(back, rows), reachability.NODE, "left")
    return both.select(*reachability.NODE, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("after_removal", "after_return")])


RESOLVED_EDGES_SQL = f"SELECT DISTINCT * FROM ({RESOLVE_NODE_IDS_SQL}) WHERE parent_id IS NOT NULL AND node_id IS NOT NULL"
_LEFT = f"SELECT * FROM ({RESOLVED_EDGES_SQL}) WHERE ordinal <> 1"

UPDATE_REACHABLE_NODES_SQL = f"""
SELECT b.server_id, b.node_id, a.node_id IS NOT NULL AS after_removal, r.node_id IS NOT NULL AS after_return
FROM ({reachability.reachable_sql(RESOLVED_EDGES_SQL)}) b
LEFT JOIN ({reachability.reachable_sql(_LEFT)}) a USING (server_id, node_id)
LEFT JOIN ({reachability.reachable_sql(f"SELECT * FROM ({RESOLVED_EDGES_SQL}) WHERE ordinal <> 1 OR parent_id = 'i=85'")}) r USING (server_id, node_id)
"""

"""Keeping the set of reachable nodes current as references come and go.

A change is followed only as far as it leads.  A removed reference puts the nodes below it in doubt; those that
another reference still leads to, from a node not in doubt, come back, and so do the nodes
below them.  What remains is gone, cycles included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.joins import FEW_ROWS, by_size, few_rows
from plantlog.schemas import OBJECTS_FOLDER
from plantlog.sources.staging import stage

NODE = ["server_id", "node_id"]


def _from(edges: DataFrame, parents: DataFrame, rows: int | None) -> DataFrame:
    """The references that start at ``parents``."""
    return edges.join(by_size(parents.select("server_id", F.col("node_id").alias("parent_id")), rows), ["server_id", "parent_id"], "left_semi")


def _only(nodes: DataFrame, others: DataFrame, rows: int | None, how: str = "left_semi") -> DataFrame:
    return nodes.join(by_size(others.select(*NODE), rows), NODE, how)


def _spread(edges: DataFrame, first: DataFrame, within: DataFrame | None = None, but: DataFrame | None = None) -> DataFrame:
    """``first`` and all nodes below it, as far as they lie ``within`` one set and not in another."""
    found = level = stage(first, "spread")
    rows = total = few_rows(level)
    inside, outside = (None if nodes is None else few_rows(nodes) for nodes in (within, but))
    while rows != 0:
        reached = _only(_from(edges, level, rows).select(*NODE).distinct(), found, total, "left_anti")
        if within is not None:
            reached = _only(reached, within, inside)
        if but is not None:
            reached = _only(reached, but, outside, "left_anti")
        level = stage(reached, "spread")
        found = found.unionByName(level)
        rows = few_rows(level)
        total = None if rows is None or total is None or total + rows > FEW_ROWS else total + rows
    return stage(found, "spread")


def _started(reachable: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """The reachable nodes and the start of every server, from which references lead on."""
    return reachable.unionByName(edges.select("server_id", F.lit(start).alias("node_id")).distinct())


def lost_nodes(reachable: DataFrame, edges: DataFrame, removed: DataFrame, start: str = OBJECTS_FOLDER) -> DataFrame:
    """Nodes of ``reachable`` that nothing leads to any more; ``edges`` are the references left after ``removed`` went.

    All frames have ``server_id`` and ``node_id``, references also ``parent_id``; there are no nulls.
    """
    known = few_rows(reachable)
    doubtful = _spread(edges, _only(removed.select(*NODE).distinct(), reachable, known), within=reachable)
    rows = few_rows(doubtful)
    sure = _started(_only(reachable, doubtful, rows, "left_anti"), edges, start)
    led_to = _from(_only(edges, doubtful, rows), sure, None)
    kept = _spread(edges, led_to.select(*NODE).distinct(), within=doubtful)
    return _only(doubtful, kept, few_rows(kept), "left_anti")


def found_nodes(reachable: DataFrame, edges: DataFrame, added: DataFrame, start: str = OBJECTS_FOLDER) -> DataFrame:
    """Nodes that become reachable by ``added``, which ``edges`` already contains."""
    led_to = _from(added, _started(reachable, added, start), None)
    known = stage(_started(reachable, edges, start), "known")
    return _spread(edges, _only(led_to.select(*NODE).distinct(), known, few_rows(known), "left_anti"), but=known)


# DuckDB statement of the same rules, used to check the Spark plans.
def reachable_sql(edges: str) -> str:
    """A full walk over ``edges``."""
    return f"""
SELECT DISTINCT server_id, node_id FROM (
  WITH RECURSIVE walk AS (
    SELECT DISTINCT server_id, node_id FROM ({edges}) WHERE parent_id = 'i=85'
    UNION
    SELECT e.server_id, e.node_id FROM walk w JOIN ({edges}) e ON e.server_id = w.server_id AND e.parent_id = w.node_id
  ) SELECT * FROM walk) WHERE node_id <> 'i=85'
"""

"""The node catalogue as it was at any time: versions of each node, and samples matched with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.joins import SALT_BUCKETS, is_small, lookup_join
from plantlog.functions.ordering import last_known
from plantlog.functions.timeutil import DAY_MICROS, MINUTE_MICROS, micros
from plantlog.sources.staging import stage

NODE = ["server_id", "node_id"]
SETTINGS = ["display_name", "is_monitored", "sampling_interval"]
FIRST = -(1 << 60)  # before any time
SPREAD = 8  # tasks that share the samples of one node
MANY_VERSIONS = 64  # with more versions a node's samples are put in order with them instead of compared with each


def catalogue_versions(nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each catalogue node's settings, valid from ``valid_from`` until just before ``valid_until``.

    A node starts with its row in ``nodes`` (the smallest id, if several), whose ``valid_from`` is null.
    Edits apply in order of ``updated_at``, then ``change_seq``; a null field leaves the value alone.  The
    newest version has no ``valid_until``.  Only nodes with edits are put in order, and those day by day, so one that is
    edited all the time does not end up in a single task.
    """
    dated = changes.filter(F.col("updated_at").isNotNull())
    edited = dated.select(*NODE, F.lit(True).alias("edited")).distinct()
    first = nodes.filter(F.col("server_id").isNotNull()).groupBy(*NODE).agg(F.min(F.struct("id", *SETTINGS)).alias("own")).join(edited, NODE, "left")
    no_time = F.lit(None).cast("timestamp_ntz")
    unedited = first.filter("edited IS NULL").select("own.id", *NODE, *[f"own.{c}" for c in SETTINGS], no_time.alias("valid_from"), no_time.alias("valid_until"))
    begin = first.filter("edited").select(*NODE, F.lit(FIRST).alias("at"), F.lit(FIRST).alias("turn"), no_time.alias("valid_from"), "own.*")
    edits = dated.select(*NODE, micros(F.col("updated_at")).alias("at"), F.col("change_seq").alias("turn"), F.col("updated_at").alias("valid_from"), *SETTINGS)
    begin = stage(begin, "first-versions")
    rows = begin.unionByName(edits.join(begin.select(*NODE, "id"), NODE).select(*begin.columns))
    rows = stage(last_known(rows, NODE, ["at", "turn"], SETTINGS, DAY_MICROS), "versions")
    # Read backwards, the last known start of a version is that of the next one.
    back = rows.withColumns({"at": -F.col("at"), "turn": -F.col("turn"), "step": F.lit(0), "valid_until": no_time})
    starts = back.withColumns({"step": F.lit(1), "valid_until": F.col("valid_from")})
    ended = last_known(back.unionByName(starts), NODE, ["at", "turn", "step"], "valid_until", DAY_MICROS).filter("step = 0")
    lasting = F.col("valid_until").isNull() | F.col("valid_from").isNull() | (F.col("valid_from") < F.col("valid_until"))
    return ended.filter(lasting).select(*unedited.columns).unionByName(unedited)


def samples_as_catalogued(samples: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct sample with the settings its node had when it was collected.

    ``versions`` is a stored result of :func:`catalogue_versions`.  If it is small enough it is broadcast and the samples stay where they
    are.  Otherwise the samples are shuffled once, to the versions of their node; only those of nodes that are edited very often
    are put in order together with the versions, within minutes of a node.
    """
    landed = samples.select("seq", *NODE, "collected_at")
    if is_small(versions):
        return _compared(landed.dropDuplicates(["seq"]), F.broadcast(versions), [])
    often = versions.groupBy(*NODE).count().filter(F.col("count") > MANY_VERSIONS).select(*NODE)
    if often.isEmpty():
        return _beside_versions(landed, versions)
    often = stage(often, "often-edited")
    seldom = _beside_versions(lookup_join(landed, often, NODE, "left_anti"), lookup_join(versions, often, NODE, "left_anti"))
    return seldom.unionByName(_in_order(lookup_join(landed, often, NODE, "left_semi"), lookup_join(versions, often, NODE, "left_semi")))


def _shown() -> list[Column]:
    return [F.col("id").alias("catalogue_id"), F.col("display_name").alias("catalogue_name"), F.col("is_monitored"), F.col("sampling_interval")]


def _compared(once: DataFrame, versions: DataFrame, parts: list[str]) -> DataFrame:
    """Each sample with the one version of its node that was valid then; ``parts`` are further columns to match."""
    keys = [*NODE, *parts]
    other = versions.select(*[F.col(c).alias(f"_{c}") for c in keys], "valid_from", "valid_until", *_shown())
    at = F.col("collected_at")
    match = at.isNotNull() & (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_until").isNull() | (at < F.col("valid_until")))
    for c in keys:
        match = match & (F.col(c) == F.col(f"_{c}"))
    return once.join(other, match, "left").select("seq", *NODE, "collected_at", *other.columns[len(keys) + 2 :])


def _beside_versions(landed: DataFrame, versions: DataFrame) -> DataFrame:
    """Samples and versions of a node in the same tasks, ``SPREAD`` of them, where repeated samples meet as well."""
    unplaced = F.col("server_id").isNull() | F.col("node_id").isNull()
    part = F.pmod(F.xxhash64("seq"), F.when(unplaced, SALT_BUCKETS).otherwise(SPREAD)).cast("int")
    keys = [*NODE, "part"]
    once = landed.withColumn("part", part).repartition(*keys).dropDuplicates(["seq", *keys])
    return _compared(once, versions.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["part"])


def _in_order(landed: DataFrame, versions: DataFrame) -> DataFrame:
    once = landed.filter(F.col("collected_at").isNotNull()).dropDuplicates(["seq"])
    starts = versions.select(
        *NODE, F.coalesce(micros(F.col("valid_from")), F.lit(FIRST)).alias("at"), F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("collected_at"), F.struct(*_shown()).alias("state"),
    )
    series = once.select(
        *NODE, micros(F.col("collected_at")).alias("at"), F.lit(1).alias("step"), "seq", "collected_at", F.lit(None).cast(starts.schema["state"].dataType).alias("state")
    )
    found = last_known(series.unionByName(starts), NODE, ["at", "step"], "state", MINUTE_MICROS).filter("step = 1")
    untimed = landed.filter(F.col("collected_at").isNull()).dropDuplicates(["seq"])
    return found.select("seq", *NODE, "collected_at", "state.*").unionByName(untimed, allowMissingColumns=True)


# DuckDB statement of the same rules, used to check the Spark plan.
def _setting(field: str) -> str:
    return f"""coalesce((SELECT arg_max(c.{field}, (c.updated_at, c.change_seq)) FROM node_changes c
      WHERE c.server_id = n.server_id AND c.node_id = n.node_id AND c.updated_at <= s.collected_at AND c.{field} IS NOT NULL), n.{field})"""


SAMPLES_AS_CATALOGUED_SQL = f"""
WITH s AS (SELECT DISTINCT seq, server_id, node_id, collected_at FROM raw_samples),
n AS (SELECT * FROM nodes WHERE server_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY id) = 1)
SELECT s.seq, s.server_id, s.node_id, s.collected_at, n.id AS catalogue_id, {_setting("display_name")} AS catalogue_name,
  {_setting("is_monitored")} AS is_monitored, {_setting("sampling_interval")} AS sampling_interval
FROM s LEFT JOIN n ON s.server_id = n.server_id AND s.node_id = n.node_id AND s.collected_at IS NOT NULL
"""

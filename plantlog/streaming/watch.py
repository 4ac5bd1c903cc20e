"""Lists that are kept current while events stream in: silent tags and open alarm conditions.

Events may come in any order, late or twice.  Each trigger merges what its events change into
a published table, and a merge done twice changes nothing, so a restart from the checkpoint ends as one run would.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlog.functions.timeutil import ntz
from plantlog.sources.published import publish, published, touched_buckets
from plantlog.sources.staging import stage
from plantlog.sources.tables import table_path
from plantlog.streaming.jobs import StreamRun, start_query

TAG = ["server_id", "node_id"]
RUNS = "server_id BIGINT, node_id STRING, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ"
# Samples of a tag are summed up by such slices before its runs are put in order.
SLICE = "HOUR"

CONDITION = ["server_id", "source_node", "condition_name"]
CONDITIONS = (
    "server_id BIGINT, source_node STRING, condition_name STRING, id BIGINT, alarm_type STRING, severity INT, message STRING, "
    "event_time TIMESTAMP_NTZ, active_state BOOLEAN, acknowledged BOOLEAN, events BIGINT"
)
OPEN_COLUMNS = ["id", *CONDITION, "alarm_type", "severity", "message", "event_time", "events"]


def activity_runs(runs: DataFrame, limit: timedelta) -> DataFrame:
    """Join the runs of a tag that are at most ``limit`` apart; the order they come in does not matter."""
    by_tag = Window.partitionBy(*TAG).orderBy("since", "until")
    reach = F.max("until").over(by_tag.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("since") > reach + F.lit(limit)), 1).otherwise(0)
    numbered = runs.select(*TAG, "since", "until", starts.alias("starts")).withColumn("run", F.sum("starts").over(by_tag))
    return numbered.groupBy(*TAG, "run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")


def silent_tags_stream(
    samples: DataFrame, root: str, checkpoint: str, limit: timedelta = timedelta(hours=3), trigger: str = "once"
) -> StreamRun:
    """Keep the periods in which each tag sent samples, with pauses of at most ``limit``, in ``tag_activity.parquet``.

    A tag that holds most samples costs no more than others: tasks send one row for each tag and
    hour.  The table has a row per tag and silence, not per sample.  ``limit`` must not be under an hour.
    """
    if limit < timedelta(hours=1):
        raise ValueError("limit must be an hour or more")
    spark, target = samples.sparkSession, table_path(root, "tag_activity")

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = batch.filter(F.col("node_id").isNotNull() & F.col("collected_at").isNotNull())
        hours = stage(
            seen.groupBy(*TAG, F.date_trunc(SLICE, "collected_at").alias("slice"))
            .agg(F.min("collected_at").alias("since"), F.max("collected_at").alias("until")).drop("slice"),
            "tag-hours",
        )
        known = published(spark, target, RUNS, touched_buckets(hours, TAG)).drop("bucket")
        own = known.join(hours.select(*TAG).distinct(), TAG, "left_semi")
        publish(stage(activity_runs(own.unionByName(hours), limit), "tag-runs"), target, RUNS, TAG)

    return StreamRun(start_query(samples.writeStream.foreachBatch(each), checkpoint, trigger), root)


def silences(spark: SparkSession, root: str, as_of: datetime | None = None, limit: timedelta = timedelta(hours=3)) -> DataFrame:
    """Silences longer than ``limit`` that are known at ``as_of``, by default the newest time any tag has sent.

    A tag that just stopped is listed as soon as the time has passed, as other tags or the clock tell;
    no sample of its own is needed.  ``resumed_at`` is null while it is silent.
    """
    runs = published(spark, table_path(root, "tag_activity"), RUNS)
    now = ntz(as_of) if as_of else runs.agg(F.max("until")).scalar()
    resumed = F.lead("since").over(Window.partitionBy(*TAG).orderBy("since"))
    listed = runs.select(*TAG, F.col("until").alias("silent_since"), resumed.alias("resumed_at"))
    return listed.filter(F.col("silent_since") + F.lit(limit) <= now)


def open_conditions_stream(alarms: DataFrame, root: str, checkpoint: str, trigger: str = "once") -> StreamRun:
    """Keep the state of every alarm condition in ``conditions.parquet``, open or not.

    Spark's state holds the ids seen and one row per condition, so an event that comes again is
    not counted again.  A trigger publishes only the conditions its events belong to.
    """
    target = table_path(root, "conditions")
    payload = ["alarm_type", "severity", "message", "active_state", "acknowledged"]
    state = F.max(F.struct("event_time", "id", *payload)).alias("state")  # a null time is the smallest
    latest = alarms.dropDuplicates(["id"]).groupBy(*CONDITION).agg(state, F.count(F.lit(1)).alias("events"))

    def each(batch: DataFrame, batch_id: int) -> None:
        publish(stage(batch.select(*CONDITION, "state.*", "events"), "conditions"), target, CONDITIONS, CONDITION)

    return StreamRun(start_query(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint, trigger), root)


def open_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions whose latest event is active and not acknowledged."""
    rows = published(spark, table_path(root, "conditions"), CONDITIONS)
    return rows.filter(F.col("active_state") & ~F.col("acknowledged")).select(*OPEN_COLUMNS)


# DuckDB statements of the same rules, used to check the streams.
SILENT_TAGS_SQL = """
WITH times AS (
  SELECT DISTINCT server_id, node_id, collected_at AS silent_since FROM raw_samples WHERE node_id IS NOT NULL AND collected_at IS NOT NULL
), pauses AS (SELECT *, lead(silent_since) OVER (PARTITION BY server_id, node_id ORDER BY silent_since) AS resumed_at FROM times)
SELECT * FROM pauses WHERE silent_since + INTERVAL 3 HOUR <= TIMESTAMP '2024-01-31 00:00:00'
  AND (resumed_at IS NULL OR resumed_at > silent_since + INTERVAL 3 HOUR)
"""

OPEN_CONDITIONS_SQL = """
SELECT id, server_id, source_node, condition_name, alarm_type, severity, message, event_time, events FROM (
  SELECT *, count(*) OVER (PARTITION BY server_id, source_node, condition_name) AS events
  FROM (SELECT DISTINCT ON (id) * FROM alarms)
  QUALIFY row_number() OVER (PARTITION BY server_id, source_node, condition_name ORDER BY event_time DESC NULLS LAST, id DESC) = 1
) WHERE active_state AND NOT acknowledged
"""

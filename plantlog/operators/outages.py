"""Periods in which a tag delivered no good value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.ordering import last_known
from plantlog.functions.status import is_good
from plantlog.functions.timeutil import MINUTE_MICROS, micros


def outage_periods(samples: DataFrame) -> DataFrame:
    """One row per unbroken run of failing samples of a (server, tag), in order of collection.

    Failing samples that wait for the same good one form a period, so each only
    needs the next good sample: the last known one when time runs backwards.
    Repeated deliveries count once; samples without a tag or a time take no part.
    """
    once = (
        samples.filter(F.col("node_id").isNotNull() & F.col("collected_at").isNotNull())
        .select("seq", "server_id", "node_id", "collected_at", is_good("status_code").alias("good"))
        .dropDuplicates(["seq"])
    )
    backwards = once.select(
        "server_id", "node_id", "seq", "collected_at", "good", (-micros(F.col("collected_at"))).alias("before"), (-F.col("seq")).alias("turn"),
        F.when(F.col("good"), F.struct(F.col("collected_at").alias("at"), F.col("seq").alias("seq"))).alias("recovery"),
    )
    known = last_known(backwards, ["server_id", "node_id"], ["before", "turn"], "recovery", MINUTE_MICROS)
    periods = known.filter(~F.col("good")).groupBy("server_id", "node_id", "recovery").agg(
        F.min(F.struct("collected_at", "seq")).alias("first"), F.count(F.lit(1)).alias("failed_samples")
    )
    return periods.select(
        "server_id",
        "node_id",
        F.col("first.seq").alias("first_seq"),
        F.col("first.collected_at").alias("started_at"),
        F.col("recovery.at").alias("ended_at"),
        "failed_samples",
    )


# DuckDB statement of the same rules, used to check the Spark plan.
OUTAGE_PERIODS_SQL = """
WITH once AS (
  SELECT DISTINCT seq, server_id, node_id, collected_at, coalesce(status_code >= 0 AND status_code < 1073741824, false) AS good
  FROM raw_samples WHERE node_id IS NOT NULL AND collected_at IS NOT NULL
), runs AS (
  SELECT *, count_if(good) OVER w AS run, lead(collected_at) OVER w AS next_at
  FROM once WINDOW w AS (PARTITION BY server_id, node_id ORDER BY collected_at, seq)
)
SELECT server_id, node_id, arg_min(seq, (collected_at, seq)) AS first_seq, min(collected_at) AS started_at,
  arg_max(struct_pack(t := next_at), (collected_at, seq)).t AS ended_at, count(*) AS failed_samples
FROM runs WHERE NOT good GROUP BY server_id, node_id, run
"""

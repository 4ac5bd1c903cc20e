"""Reports that look at the whole fleet: servers with all they deliver, and readings unlike the past of their tag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.functions.joins import lookup_join
from plantlog.functions.status import is_good
from plantlog.functions.timeutil import as_datetime, ntz
from plantlog.operators.alarms import ACTIVE_ALARM_COUNTS_SQL, active_alarm_counts
from plantlog.operators.lifecycle import DEDUPE_HISTORY_SQL, dedupe_history
from plantlog.operators.samples import NORMALIZED_SAMPLES_SQL
from plantlog.operators.series import NUMERIC_SQL, numeric_value

# How finely the sketch that brackets a quartile splits a tag's values.
ACCURACY = 10_000


def fleet_report(servers: DataFrame, nodes: DataFrame, samples: DataFrame, alarms: DataFrame, as_of: datetime | str) -> DataFrame:
    """One row per registered server: its samples of the 24 hours before ``as_of``, its silent tags and open alarms.

    Samples delivered twice count once.  A monitored Variable is silent if it had no good sample.
    """
    end = as_datetime(as_of)
    day = samples.filter((F.col("collected_at") >= ntz(end - timedelta(hours=24))) & (F.col("collected_at") < ntz(end)))
    once = day.select("seq", "server_id", "node_id", "collected_at", is_good("status_code").alias("good")).dropDuplicates(["seq"])
    # One row per tag first: both the server's figures and its silent tags follow from these.
    tags = once.groupBy("server_id", "node_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("good").alias("good_samples"), F.max(F.when(F.col("good"), F.col("collected_at"))).alias("last_good")
    )
    delivered = tags.groupBy("server_id").agg(F.sum("samples").alias("samples"), F.sum("good_samples").alias("good_samples"), F.max("last_good").alias("last_good"))
    heard = tags.filter("good_samples > 0").select("server_id", "node_id", F.lit(True).alias("heard"))
    monitored = nodes.filter((F.col("node_class") == "Variable") & F.col("is_monitored") & F.col("server_id").isNotNull())
    watched = monitored.join(heard, ["server_id", "node_id"], "left").groupBy("server_id").agg(
        F.count(F.lit(1)).alias("monitored_tags"), F.count_if(F.col("heard").isNull()).alias("silent_tags")
    )
    open_now = active_alarm_counts(alarms, servers).select("server_id", F.col("alarm_count").alias("open_alarms"), "top_severity")
    report = servers.select(F.col("id").alias("server_id"), "server_name")
    for part in (delivered, watched, open_now):
        report = report.join(part, "server_id", "left")
    counts = ["samples", "good_samples", "monitored_tags", "silent_tags", "open_alarms"]
    return report.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts})


def quartiles(numbers: DataFrame) -> DataFrame:
    """Per ``node_id`` the exact quartiles of ``number`` as ``lower`` and ``upper``, and how many ``values`` it has.

    A sketch brackets each quartile between two values; only numbers between them are put in order, so
    a tag with most of the rows needs no task that sorts them all.
    """
    shares, reach = (0.25, 0.75), 2 / ACCURACY
    ends = [s + d for s in shares for d in (-reach, reach)]
    sketch = numbers.groupBy("node_id").agg(F.percentile_approx("number", ends, ACCURACY).alias("ends"), F.count(F.lit(1)).alias("values"))
    brackets = F.array(*[
        F.struct(F.lit(s).alias("share"), F.col("ends")[2 * i].alias("low"), F.col("ends")[2 * i + 1].alias("high")) for i, s in enumerate(shares)
    ])
    placed = lookup_join(numbers, sketch, ["node_id"], "inner").select("node_id", "values", "number", F.inline(brackets)).filter(F.col("number") <= F.col("high"))
    counted = placed.groupBy("node_id", "values", "share", F.greatest("number", F.col("low")).alias("number")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("node_id", "share").orderBy("number"))
    reached = counted.withColumn("so_far", so_far).filter(F.col("so_far") >= F.col("share") * F.col("values"))
    one = lambda share: F.min(F.when(F.col("share") == share, F.col("number")))
    return reached.groupBy("node_id", "values").agg(one(shares[0]).alias("lower"), one(shares[1]).alias("upper"))


def abnormal_readings(readings: DataFrame, history: DataFrame, least_values: int = 10) -> DataFrame:
    """Live numbers more than one and a half quartile distances outside the quartiles of their tag's archive.

    Tags with fewer than ``least_values`` archived numbers are left out.
    """
    past = dedupe_history(history).select("node_id", numeric_value().alias("number")).filter(F.col("number").isNotNull())
    apart = (F.col("upper") - F.col("lower")) * 1.5
    limits = quartiles(past).filter(F.col("values") >= least_values).select(
        "node_id", (F.col("lower") - apart).alias("low_limit"), (F.col("upper") + apart).alias("high_limit")
    )
    live = readings.select("id", "node_id", "timestamp", "value", numeric_value().alias("number")).filter(F.col("number").isNotNull())
    outside = (F.col("number") < F.col("low_limit")) | (F.col("number") > F.col("high_limit"))
    return lookup_join(live, limits, ["node_id"], "inner").filter(outside).select("id", "node_id", "timestamp", "value", "low_limit", "high_limit")


# DuckDB statements of the same rules, used to check the Spark plans.
FLEET_REPORT_SQL = f"""
WITH day AS (
  SELECT DISTINCT s.* FROM ({NORMALIZED_SAMPLES_SQL}) s
  WHERE timestamp >= TIMESTAMP '2024-01-30 00:00:00' AND timestamp < TIMESTAMP '2024-01-31 00:00:00'
), watched AS (
  SELECT server_id, node_id IN (SELECT node_id FROM day d WHERE d.good AND d.server_id = n.server_id) IS NOT TRUE AS silent
  FROM nodes n WHERE node_class = 'Variable' AND is_monitored
)
SELECT s.id AS server_id, s.server_name,
  (SELECT count(*) FROM day WHERE day.server_id = s.id) AS samples,
  (SELECT count(*) FROM day WHERE day.server_id = s.id AND good) AS good_samples,
  (SELECT max(timestamp) FROM day WHERE day.server_id = s.id AND good) AS last_good,
  (SELECT count(*) FROM watched w WHERE w.server_id = s.id) AS monitored_tags,
  (SELECT count(*) FROM watched w WHERE w.server_id = s.id AND silent) AS silent_tags,
  coalesce(a.alarm_count, 0) AS open_alarms, a.top_severity
FROM servers s LEFT JOIN ({ACTIVE_ALARM_COUNTS_SQL}) a ON a.server_id = s.id
"""

ABNORMAL_READINGS_SQL = f"""
WITH past AS (SELECT node_id, {NUMERIC_SQL} AS number FROM ({DEDUPE_HISTORY_SQL})),
limits AS (
  SELECT node_id, quantile_disc(number, 0.25) AS lower, quantile_disc(number, 0.75) AS upper
  FROM past WHERE number IS NOT NULL GROUP BY node_id HAVING count(*) >= 10
)
SELECT id, node_id, timestamp, value, lower - (upper - lower) * 1.5 AS low_limit, upper + (upper - lower) * 1.5 AS high_limit
FROM (SELECT *, {NUMERIC_SQL} AS number FROM readings) JOIN limits USING (node_id)
WHERE number < lower - (upper - lower) * 1.5 OR number > upper + (upper - lower) * 1.5
"""

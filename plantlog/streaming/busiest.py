"""The tags that send most in a sliding hour, to catch a flooding device within minutes.

Each trigger counts its samples in ten-minute slices.  A slice keeps the exact number of its samples and a
frequent-items sketch of their tags, whose size does not grow with the number of tags.  Slices of
several triggers, and the six slices of an hour, are merged when the list is read, so late
samples count wherever they belong.

A sketch of ``TRACKED`` tags is off by at most 3.5 / 2048 (0.17%) of the samples it has seen, merged or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.sources.store import write_batch
from plantlog.sources.tables import table_path
from plantlog.streaming.jobs import StreamRun, start_query

SLICE_MINUTES, WINDOW_SLICES = 10, 6
TRACKED = 1000
# With the error of a sketch, tags of 1% of a window are always listed and tags of under 0.5% never.
LISTED_SHARE = 0.0075
# More tags than this cannot each have the listed share, whatever the error.
MOST_LISTED = 200


def busiest_tags_stream(samples: DataFrame, root: str, checkpoint: str, trigger: str = "once") -> StreamRun:
    """Add the samples of every trigger to ``tag_traffic.parquet``: a row per ten minutes and trigger.

    A sample that comes again, by its ``seq``, counts once: Spark's state holds the numbers seen.
    Samples without a node id or time are left out.  A repeated trigger replaces what it wrote before.
    """
    target = table_path(root, "tag_traffic")
    sent = samples.filter(F.col("node_id").isNotNull() & F.col("collected_at").isNotNull()).dropDuplicates(["seq"])

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = F.concat(F.coalesce(F.col("server_id").cast("string"), F.lit("")), F.lit(" "), "node_id")
        slices = (
            batch.select(F.window("collected_at", f"{SLICE_MINUTES} minutes").getField("end").alias("slice_end"), tag.alias("tag"))
            .groupBy("slice_end").agg(F.count(F.lit(1)).alias("samples"), F.expr(f"approx_top_k_accumulate(tag, {TRACKED})").alias("tags"))
        )
        write_batch(slices, target, str(batch_id))

    return StreamRun(start_query(sent.select("seq", "server_id", "node_id", "collected_at").writeStream.foreachBatch(each), checkpoint, trigger), root)


def busiest_tags(spark: SparkSession, root: str) -> DataFrame:
    """For each hour that ends at a full ten minutes, the tags with at least ``LISTED_SHARE`` of its samples.

    ``samples`` is the sketch's estimate, ``window_samples`` the exact number of all samples.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SLICES - 1)))
    windows = (
        spark.read.parquet(table_path(root, "tag_traffic")).select("samples", "tags", "slice_end", later.alias("later"))
        .groupBy((F.col("slice_end") + F.col("later") * F.expr(f"INTERVAL {SLICE_MINUTES} MINUTES")).alias("window_end"))
        .agg(F.sum("samples").alias("window_samples"), F.expr(f"approx_top_k_combine(tags, {TRACKED})").alias("tags"))
    )
    listed = windows.select("window_end", "window_samples", F.inline(F.expr(f"approx_top_k_estimate(tags, {MOST_LISTED})")))
    space = F.instr("item", " ")
    return listed.filter(F.col("count") >= F.col("window_samples") * LISTED_SHARE).select(
        "window_end", F.expr("nullif(substring_index(item, ' ', 1), '')").cast("bigint").alias("server_id"),
        F.substring("item", space + 1, F.length("item")).alias("node_id"), F.col("count").alias("samples"), "window_samples",
    )


# The exact counts, used to check the estimates: all tags with at least 0.5% of a window.
BUSIEST_TAGS_SQL = """
WITH sent AS (
  SELECT DISTINCT ON (seq) server_id, node_id, time_bucket(INTERVAL 10 MINUTE, collected_at) AS slice
  FROM raw_samples WHERE node_id IS NOT NULL AND collected_at IS NOT NULL
), counted AS (
  SELECT slice + later * INTERVAL 10 MINUTE AS window_end, server_id, node_id, count(*) AS samples
  FROM sent, range(1, 7) AS r(later) GROUP BY ALL
)
SELECT window_end, server_id, node_id, samples, window_samples
FROM (SELECT *, CAST(sum(samples) OVER (PARTITION BY window_end) AS BIGINT) AS window_samples FROM counted)
WHERE samples >= 0.005 * window_samples
"""

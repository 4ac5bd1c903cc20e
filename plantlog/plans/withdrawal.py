"""Taking faulty readings out of the live table, with latest values that fall back at once.

``newest_readings.parquet`` holds the few newest readings of every tag.  When the newest one is
withdrawn, the next is already there; only a tag that loses all of them is looked up in the live table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlog.operators.latest import LATEST_COLUMNS, LATEST_PER_NODE_SQL, LATEST_SCHEMA
from plantlog.operators.series import OUT_OF_RANGE_READINGS_SQL, side_of_limits
from plantlog.schemas import READINGS, column_names
from plantlog.session import new_run_dir
from plantlog.sources.published import publish, published, touched_buckets
from plantlog.sources.staging import stage
from plantlog.sources.store import append_readings, in_days, read_readings, replace_days, write_batch
from plantlog.sources.tables import read_table, table_path

KEPT = 8
# ``more``: the tag has readings beyond those kept here.  A tag without readings has one row without an id.
NEWEST = f"{LATEST_SCHEMA}, id BIGINT, place INT, more BOOLEAN"


def newest_readings(readings: DataFrame) -> DataFrame:
    """The ``KEPT`` newest readings of every tag; each task sends no more than that for a tag."""
    newest = Window.partitionBy("node_id").orderBy(F.desc_nulls_first("timestamp"), F.desc("id"))
    ranked = readings.select(*LATEST_COLUMNS, "id", F.row_number().over(newest).alias("place")).filter(F.col("place") <= KEPT + 1)
    beyond = F.max("place").over(Window.partitionBy("node_id")) > KEPT
    return ranked.withColumn("more", beyond).filter(F.col("place") <= KEPT)


def publish_newest(spark: SparkSession, root: str) -> None:
    """Publish the newest readings of every tag of the live table at ``root``."""
    publish(stage(newest_readings(read_table(spark, root, "readings")), "newest"), table_path(root, "newest_readings"), NEWEST, ["node_id"])


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every tag, from the published table."""
    rows = published(spark, table_path(root, "newest_readings"), NEWEST)
    return rows.filter((F.col("place") == 1) & F.col("id").isNotNull()).select(*LATEST_COLUMNS)


def _fall_back(spark: SparkSession, root: str, faulty: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is newest for the affected tags before, and what is now; the second is published."""
    path = table_path(root, "newest_readings")
    tags = faulty.select("node_id").distinct()
    before = stage(published(spark, path, NEWEST, touched_buckets(tags, ["node_id"])).join(tags, "node_id", "left_semi"), "newest-before")
    newest = Window.partitionBy("node_id").orderBy("place")
    left = before.join(faulty.select("id"), "id", "left_anti").withColumn("place", F.row_number().over(newest))
    gone = tags.join(left, "node_id", "left_anti").join(before.groupBy("node_id").agg(F.max("more").alias("more")), "node_id")
    unknown = stage(gone.filter("more").select("node_id"), "newest-unknown")
    rows = left.select(*LATEST_COLUMNS, "id", "place", "more")
    if not unknown.isEmpty():
        rows = rows.unionByName(newest_readings(read_table(spark, root, "readings").join(unknown, "node_id", "left_semi")))
    empty = tags.join(rows, "node_id", "left_anti").withColumns({"place": F.lit(1), "more": F.lit(False)})
    now = stage(rows.unionByName(empty, allowMissingColumns=True), "newest-now")
    publish(now, path, NEWEST, ["node_id"])
    return before, now


def withdraw(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Move the live readings outside their own limits to ``withdrawn_readings.parquet``.

    The quarantine is written first, then the days that hold such readings are replaced, then latest values
    fall back.  One row per affected tag: ``withdrawn``, whether its newest reading was among them, and
    its newest reading now.  :func:`publish_newest` must have run on the table.
    """
    job = job or f"withdrawal-{uuid.uuid4().hex[:12]}"
    live = read_readings(spark, root)
    columns = column_names(READINGS)
    faulty = stage(live.filter(side_of_limits().isNotNull()), "faulty-readings")
    days = [r[0] for r in faulty.select("reading_date").distinct().collect()]
    if days:
        write_batch(faulty.select(*columns), table_path(root, "withdrawn_readings"), job)
        replace_days(spark, days, live.filter(in_days(days)).filter(side_of_limits().isNull()), root, job)
    before, now = _fall_back(spark, root, faulty)
    counts = faulty.groupBy("node_id").agg(F.count(F.lit(1)).alias("withdrawn"))
    top = before.filter("place = 1").select("node_id", "id").join(faulty.select("id", F.lit(True).alias("faulty")), "id", "left")
    return (
        counts.join(top.select("node_id", F.coalesce("faulty", F.lit(False)).alias("latest_withdrawn")), "node_id")
        .join(now.filter("place = 1").select("node_id", "value", "data_type", "quality", "timestamp"), "node_id")
    )


def withdraw_readings(spark: SparkSession, db: str) -> DataFrame:
    """The tags that lose faulty readings, and what they show afterwards, on a copy of the live table."""
    root = new_run_dir(spark, "withdrawal")
    append_readings(read_table(spark, db, "readings"), root)
    publish_newest(spark, root)
    return withdraw(spark, root)


WITHDRAW_READINGS_SQL = f"""
WITH faulty AS (SELECT id, node_id FROM ({OUT_OF_RANGE_READINGS_SQL})),
newest AS (
  SELECT id, node_id FROM readings QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC NULLS FIRST, id DESC) = 1
),
now AS ({LATEST_PER_NODE_SQL.replace("SELECT * FROM readings", "SELECT * FROM readings WHERE id NOT IN (SELECT id FROM faulty)")})
SELECT f.node_id, f.withdrawn, n.id IN (SELECT id FROM faulty) AS latest_withdrawn, w.value, w.data_type, w.quality, w.timestamp
FROM (SELECT node_id, count(*) AS withdrawn FROM faulty GROUP BY node_id) f JOIN newest n USING (node_id) LEFT JOIN now w USING (node_id)
"""

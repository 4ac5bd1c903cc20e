"""The busiest tags of a sliding hour stay within the stated error of exact counts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_duck, sf_dir
from plantlog import schemas
from plantlog.plans import streams
from plantlog.sources.tables import read_table
from plantlog.streaming import busiest

COLUMNS = ["window_end", "server_id", "node_id", "samples", "window_samples"]


def assert_within_bounds(got, folder):
    listed = {(r.window_end.isoformat(sep=" "), r.server_id, r.node_id): (r.samples, r.window_samples) for r in got.collect()}
    exact = {tuple(r[:3]): r[3:] for r in rows_of_duck(busiest.BUSIEST_TAGS_SQL, folder, COLUMNS)}
    assert exact and listed.keys() <= exact.keys()
    assert {tag for tag, (n, total) in exact.items() if n >= 0.01 * total} <= listed.keys()
    assert all(total == exact[tag][1] and abs(n - exact[tag][0]) <= 0.005 * total for tag, (n, total) in listed.items())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_one_pass_is_within_bounds(spark, scale):
    assert_within_bounds(streams.stream_busiest_tags(spark, sf_dir(scale)), sf_dir(scale))


def _run(spark, scratch):
    samples = spark.readStream.schema(schemas.RAW_SAMPLES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    busiest.busiest_tags_stream(samples, f"{scratch}/out", f"{scratch}/ckpt").query.awaitTermination()


def test_restart_with_shuffled_and_repeated_files(spark, scratch):
    rows = read_table(spark, sf_dir("odd"), "raw_samples")
    for parts in ((2, 0), (1, 2, 3)):
        for part in parts:
            rows.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        _run(spark, scratch)
    assert_within_bounds(busiest.busiest_tags(spark, f"{scratch}/out"), sf_dir("odd"))


def test_one_flooding_tag_among_more_than_a_sketch_holds(spark, scratch):
    # Samples made up for the test: one tag sends every tenth sample, 20,000 others share the rest.
    start = datetime(2024, 1, 1, 12)
    seq = F.col("id")
    made = spark.range(60_000).select(
        seq.alias("seq"), F.lit(1).cast("bigint").alias("server_id"),
        F.when(seq % 10 == 0, "flood it").otherwise(F.concat(F.lit("tag "), F.xxhash64(seq) % 20_000)).alias("node_id"),
        (F.lit(start) + F.expr("make_dt_interval(0, 0, 0, CAST(id % 3600 AS DECIMAL(18, 6)))")).cast("timestamp_ntz").alias("collected_at"),
    )
    rows = made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_SAMPLES])
    rows.repartition(3).write.parquet(f"{scratch}/in")
    _run(spark, scratch)
    got = busiest.busiest_tags(spark, f"{scratch}/out").collect()
    assert {r.node_id for r in got} == {"flood it"} and len(got) == 11
    full = next(r for r in got if r.window_end == start + timedelta(hours=1))
    assert full.window_samples == 60_000 and abs(full.samples - 6_000) <= 300

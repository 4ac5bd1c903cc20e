from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from plantlog import schemas
from plantlog.plans import ingest
from plantlog.sources.store import read_readings


def _sample(seq, node, ts, code=0, v=1.0, name="T", server=1):
    return (seq, server, node, name, "Double", v, None, None, None, code, ts, ts)


def test_rerun_stores_nothing_more(spark, scratch):
    db = sf_dir("sf0.001")
    samples = spark.read.schema(schemas.RAW_SAMPLES).parquet(f"{db}/raw_samples.parquet")
    readings = spark.read.schema(schemas.READINGS).parquet(f"{db}/readings.parquet")
    first = ingest.run_ingest(samples, readings, scratch)
    counts = spark.read.parquet(first.counts).first()
    stored = read_readings(spark, first.root).count()
    assert stored == counts.stored > 0
    assert counts.samples_read == stored + spark.read.parquet(first.quarantine).count()
    ingest.run_ingest(samples, readings, scratch)
    assert read_readings(spark, first.root).count() == stored
    runs = spark.read.parquet(first.counts).collect()
    assert sorted(r.stored for r in runs) == [0, stored]


def test_null_time_rows_stored_again_only_without_log(spark, scratch):
    t = None
    samples = spark.createDataFrame([_sample(1, "A", t)], schemas.RAW_SAMPLES)
    readings = spark.createDataFrame([], schemas.READINGS)
    ingest.run_ingest(samples, readings, scratch)
    ingest.run_ingest(samples, readings, scratch)
    assert read_readings(spark, scratch).count() == 1


def _partition_filters(df):
    """The filters on ``reading_date`` that choose the folders of a scan, in full."""
    setting = "spark.sql.maxMetadataStringLength"
    df.sparkSession.conf.set(setting, "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset(setting)
    found = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "isnotnull(reading_date" in found
    return found


def test_partitioned_by_reading_date(spark, scratch):
    db = sf_dir("sf0.001")
    run = ingest.run_ingest(
        spark.read.schema(schemas.RAW_SAMPLES).parquet(f"{db}/raw_samples.parquet"),
        spark.read.schema(schemas.READINGS).parquet(f"{db}/readings.parquet"),
        scratch,
    )
    back = read_readings(spark, run.root)
    assert back.filter(F.col("reading_date") != F.to_date("timestamp")).count() == 0
    assert "= 2024-01-30)" in _partition_filters(back.filter(F.col("reading_date") == "2024-01-30"))


def test_key_check_reads_only_the_batch_days(spark, scratch):
    db = sf_dir("sf0.001")
    samples = spark.read.schema(schemas.RAW_SAMPLES).parquet(f"{db}/raw_samples.parquet")
    readings = spark.read.schema(schemas.READINGS).parquet(f"{db}/readings.parquet")
    ingest.run_ingest(samples.filter(F.to_date("collected_at") == "2024-01-29"), readings, scratch)
    stored = read_readings(spark, scratch)
    days = ingest.batch_days(samples.filter(F.to_date("collected_at") == "2024-01-30"))
    pruned = ingest.on_days(stored, days)
    assert "= 2024-01-30)" in _partition_filters(pruned)
    assert pruned.count() == 0 and stored.count() > 0


def test_new_ids_exceed_ids_stored_on_other_days(spark, scratch):
    t = datetime(2024, 1, 30, 10)
    samples = spark.createDataFrame([_sample(1, "A", t), _sample(2, "B", t)], schemas.RAW_SAMPLES)
    old_day = datetime(2023, 12, 20, 8)
    readings = spark.createDataFrame(
        [(500, "Z", "T", "1", "Double", old_day, "Good", None, None, None, None, None, None),
         (7, "A", "T", "1", "Double", datetime(2024, 1, 30, 9), "Good", None, None, None, None, None, None)],
        schemas.READINGS,
    )
    run = ingest.run_ingest(samples, readings, scratch)
    ids = sorted(r.id for r in read_readings(spark, run.root).collect())
    assert len(ids) == 2 and min(ids) > 500

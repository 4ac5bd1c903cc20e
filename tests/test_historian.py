"""One stored database over several days, and the catalogue against the address space."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from plantlog import schemas
from plantlog.plans import historian, maintenance
from plantlog.sources import versions
from plantlog.sources.store import append_readings, write_history
from plantlog.sources.tables import empty_table, read_table
from plantlog.streaming import jobs

AS_OF = datetime(2024, 1, 31)


def _reading(i, node, ts):
    return (i, node, node, "1", "Double", ts, "Good", *[None] * 6)


def _live(spark, root):
    return sorted(r.id for r in read_table(spark, root, "readings").collect())


def _files_read(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def _stored(spark, root, times):
    """A database with an empty archive and one reading, made up for the test, at each time."""
    empty_table(spark, "history").write.parquet(f"{root}/history.parquet")
    append_readings(spark.createDataFrame([_reading(i, "A", t) for i, t in enumerate(times, 1)], schemas.READINGS), root)


def test_maintenance_in_place(spark, scratch):
    """One reading to purge, one to archive, two that stay, one that comes late."""
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/readings.parquet") for f in names if f.startswith("part")}

    _stored(spark, scratch, [datetime(2023, 12, 1), datetime(2024, 1, 10), datetime(2024, 1, 24), None])
    before = files()
    assert maintenance.maintain_in_place(spark, scratch, AS_OF) == (1, 1)
    assert _live(spark, scratch) == [3, 4, 5] and before < files()
    append_readings(spark.createDataFrame([_reading(6, "A", datetime(2024, 1, 9))], schemas.READINGS), scratch)
    assert _live(spark, scratch) == [3, 4, 5, 6]
    assert maintenance.maintain_in_place(spark, scratch, AS_OF + timedelta(days=1)) == (0, 2)
    assert _live(spark, scratch) == [4, 5, 7]
    assert sorted(r.timestamp.day for r in read_table(spark, scratch, "history").collect()) == [9, 10, 24]


def test_a_night_takes_few_spark_jobs(spark, scratch):
    """Most of a night's time is the start of its jobs, whatever the size of the table."""
    _stored(spark, scratch, [datetime(2024, 1, d, 12) for d in range(20, 31)])
    maintenance.maintain_in_place(spark, scratch, AS_OF)
    spark.sparkContext.setJobGroup("one-night", "one night")
    try:
        assert maintenance.maintain_in_place(spark, scratch, AS_OF + timedelta(days=1)) == (0, 1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-night")) <= 30


def test_scans_skip_the_days_that_left(spark, scratch):
    days = [datetime(2024, 1, d, 12) for d in range(2, 31)]
    _stored(spark, scratch, days)
    assert maintenance.maintain_in_place(spark, scratch, AS_OF + timedelta(hours=18)) == (0, 23)
    live = read_table(spark, scratch, "readings")
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_batch" in plan
    assert _live(spark, scratch) == [24, 25, 26, 27, 28, 29, 30]
    replaced = {(r.reading_date.day, r.ingest_batch) for r in versions.replaced_folders(spark, scratch).collect()}
    assert {d for d, _ in replaced} == set(range(2, 25))
    assert not any(f"reading_date=2024-01-{d:02d}/ingest_batch={b}/" in f for f in _files_read(live) for d, b in replaced)


@pytest.mark.parametrize("step", ["append_readings", "replace_days"])
def test_maintenance_goes_on_after_a_stop(spark, scratch, monkeypatch, step):
    times = [datetime(2023, 12, 1), datetime(2024, 1, 10), datetime(2024, 1, 24, 1), datetime(2024, 1, 24, 9), datetime(2024, 1, 30)]
    _stored(spark, scratch, times)
    night = AS_OF + timedelta(hours=6)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.maintain_in_place(spark, scratch, night, job="night")
    assert set(_live(spark, scratch)) - {6} == {1, 2, 3, 4, 5}
    for _ in range(2):
        assert maintenance.maintain_in_place(spark, scratch, night, job="night") == (1, 2)
        assert _live(spark, scratch) == [4, 5, 6]
        assert read_table(spark, scratch, "history").count() == 2


def test_samples_delivered_again_after_maintenance(spark, scratch):
    db = sf_dir("odd")
    empty_table(spark, "history").write.parquet(f"{scratch}/history.parquet")
    append_readings(read_table(spark, db, "readings"), scratch)
    samples = read_table(spark, db, "raw_samples")
    stream = jobs.landed_table(spark, db, "raw_samples")
    first = historian.run_day(samples.where("seq % 2 = 0"), stream, scratch, AS_OF)
    assert first.stored > 0
    assert historian.run_day(samples, stream, scratch, AS_OF + timedelta(days=30)).stored == 0


def test_a_day_does_not_depend_on_how_samples_land(spark, scratch):
    """One file per micro-batch, in shuffled order, one delivered twice; the first sample of a key is stored, not the first to land."""
    db, landed = sf_dir("sf0.001"), f"{scratch}/db"
    for name in ("readings", "history"):
        read_table(spark, db, name).write.parquet(f"{landed}/{name}.parquet")
    samples = read_table(spark, db, "raw_samples")
    kept = "seq % 97 != 5"  # some numbers never arrive
    for part in (4, 1, 3, 1, 0, 2):
        samples.where(kept).where(F.col("seq") % 5 == part).coalesce(1).write.mode("append").parquet(f"{landed}/raw_samples.parquet")
    sql = historian.RUN_HISTORIAN_SQL.replace("raw_samples", f"(SELECT * FROM raw_samples WHERE {kept})")
    assert_matches_sql(historian.run_historian(spark, landed, files_per_trigger=1), sql, db)


def test_archive_without_day_folders_is_refused(spark, scratch):
    history = read_table(spark, sf_dir("odd"), "history")
    history.write.parquet(f"{scratch}/history.parquet")
    with pytest.raises(ValueError, match="not partitioned"):
        write_history(history, scratch)
    assert read_table(spark, scratch, "history").count() == history.count()

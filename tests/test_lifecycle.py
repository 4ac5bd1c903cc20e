from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from plantlog import schemas
from plantlog.operators import lifecycle, monitoring
from plantlog.plans import maintenance
from plantlog.sources.store import read_history, read_readings, write_history

AS_OF = datetime(2024, 1, 31)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.purge_readings, lifecycle.PURGE_READINGS_SQL),
        (maintenance.archive_readings, lifecycle.ARCHIVE_READINGS_SQL),
        (maintenance.daily_maintenance, lifecycle.DAILY_MAINTENANCE_SQL),
        (maintenance.dedupe_history, lifecycle.DEDUPE_HISTORY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, scale, job, sql):
    db = sf_dir(scale)
    assert_matches_sql(job(spark, db), sql, db)


def _boundary_rows(spark):
    def r(i, node, name, ts):
        return (i, node, name, "1", "Double", ts, "Good", None, None, None, None, None, None)

    rows = [
        r(1, "A", "Temp", datetime(2023, 12, 31, 23, 59, 59)),
        r(2, "A", "Temp", datetime(2024, 1, 1, 0, 0, 0)),
        r(3, "A", "Temp", datetime(2024, 1, 24, 0, 0, 0)),
        r(4, "B", "Temp", datetime(2024, 1, 30, 23, 0, 0)),
        r(5, "B", "Temp", datetime(2024, 1, 30, 23, 30, 0)),
        r(6, "C", None, datetime(2024, 1, 30, 23, 45, 0)),
        r(7, "C", None, None),
        r(8, "A", "Temp", datetime(2024, 1, 31, 0, 10, 0)),
    ]
    return spark.createDataFrame(rows, schemas.READINGS)


def test_boundaries(spark, scratch):
    readings = _boundary_rows(spark)
    history = spark.createDataFrame([], schemas.HISTORY)
    purged = lifecycle.purge_readings(readings, AS_OF, 30)
    assert purged.deleted.first().deleted == 1
    live = {r.id: r for r in purged.live.collect()}
    assert sorted(live) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert (live[9].node_id, live[9].display_name, live[9].value, live[9].data_type) == ("system", "data_cleanup", "1", "Integer")
    archived = lifecycle.archive_readings(readings, history, AS_OF, 7)
    moved = archived.moved.collect()
    assert sorted(r.timestamp.year for r in moved) == [2023, 2024]
    deleted, moved_n = maintenance.maintenance_job(readings, history, scratch, AS_OF)
    assert (deleted, moved_n) == (1, 1)
    after = read_readings(spark, scratch)
    assert sorted(r.id for r in after.collect()) == [3, 4, 5, 6, 7, 8, 9]
    hist = read_history(spark, scratch).collect()
    assert [(r.node_id, r.timestamp, r.archive_year) for r in hist] == [("A", datetime(2024, 1, 1), 2024)]
    stats = monitoring.top_producers(readings, AS_OF).collect()
    assert [(r.display_name, r.record_count, r.rank) for r in stats] == [("Temp", 2, 1), (None, 1, 2)]


def test_purge_empty_table_writes_zero_audit(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    purged = lifecycle.purge_readings(empty, AS_OF)
    rows = purged.live.collect()
    assert len(rows) == 1 and rows[0].value == "0" and rows[0].id == 1
    stats = monitoring.table_stats(empty).first()
    assert (stats.total_records, stats.latest_data, stats.oldest_data) == (0, None, None)


def test_archive_conserves_rows(spark):
    db = sf_dir("odd")
    readings = spark.read.schema(schemas.READINGS).parquet(f"{db}/readings.parquet")
    history = spark.read.schema(schemas.HISTORY).parquet(f"{db}/history.parquet")
    result = lifecycle.archive_readings(readings, history, AS_OF, 7)
    assert result.live.count() + result.moved.count() == readings.count()
    ids = result.moved.select("id")
    assert ids.distinct().count() == ids.count()
    assert result.moved.agg(F.min("id")).first()[0] > history.agg(F.max("id")).first()[0]


def test_dedupe_rewrites_only_days_with_copies(spark, scratch):
    db = sf_dir("odd")
    history = spark.read.schema(schemas.HISTORY).parquet(f"{db}/history.parquet")
    write_history(history, scratch)
    copies = lifecycle.history_copies(read_history(spark, scratch))
    days = {r.archive_date for r in copies.select("archive_date").distinct().collect()}
    n_copies = copies.count()
    import os

    def files(day):
        folder = f"{scratch}/history.parquet/archive_year={day.year}/archive_date={day.isoformat()}"
        return sorted(os.listdir(folder))

    all_days = {r.archive_date for r in history.select("archive_date").distinct().collect()}
    untouched = sorted(all_days - days)[:3]
    before = {d: files(d) for d in untouched}
    removed = maintenance.dedupe_in_place(spark, scratch)
    assert removed == n_copies > 0
    assert {d: files(d) for d in untouched} == before
    after = read_history(spark, scratch)
    assert after.count() == history.count() - removed
    assert after.groupBy("node_id", "timestamp").count().filter("count > 1").count() == 0


def test_write_history_twice_replaces(spark, scratch):
    db = sf_dir("sf0.001")
    history = spark.read.schema(schemas.HISTORY).parquet(f"{db}/history.parquet")
    write_history(history, scratch, mode="overwrite")
    write_history(history, scratch, mode="overwrite")
    back = read_history(spark, scratch)
    assert back.count() == history.count()
    assert back.filter(F.col("archive_year") != F.year("archive_date")).count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.write_history_job, lifecycle.WRITE_HISTORY_SQL),
        (maintenance.write_readings_job, lifecycle.WRITE_READINGS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_writers_round_trip(spark, job, sql):
    db = sf_dir("odd")
    assert_matches_sql(job(spark, db), sql, db)

import os

from conftest import assert_matches_sql, sf_dir
from plantlog import schemas
from plantlog.operators import lifecycle
from plantlog.plans import views
from plantlog.sources.tables import ensure_tables, read_table


def test_matches_sql(spark):
    db = sf_dir("odd")
    assert_matches_sql(views.setup_tables(spark, db), lifecycle.SETUP_TABLES_SQL, db)


def test_creates_missing_and_keeps_existing(spark, scratch):
    db = sf_dir("sf0.001")
    narrow = read_table(spark, db, "readings").select(*schemas.READINGS_NARROW)
    narrow.write.parquet(f"{scratch}/readings.parquet")
    first = {r.table_name: (r.column_count, r.row_count) for r in ensure_tables(spark, scratch).collect()}
    assert first == {"readings": (13, narrow.count()), "history": (9, 0), "servers": (10, 0), "nodes": (16, 0), "alarms": (12, 0)}
    listing = sorted(os.listdir(f"{scratch}/readings.parquet"))
    second = {r.table_name: (r.column_count, r.row_count) for r in ensure_tables(spark, scratch).collect()}
    assert second == first
    assert sorted(os.listdir(f"{scratch}/readings.parquet")) == listing
    wide = read_table(spark, scratch, "readings")
    assert wide.columns == schemas.column_names(schemas.READINGS)
    assert wide.filter("namespace_uri IS NOT NULL OR min_value IS NOT NULL").count() == 0

"""Jobs give the same rows however a table is stored, and writers share one live table."""

from decimal import Decimal

import pytest
from conftest import rows_of_spark, sf_dir
from pyspark.sql import functions as F

from plantlog import schemas
from plantlog.functions.values import double_text
from plantlog.operators import alarms, monitoring
from plantlog.plans import maintenance, streams, views
from plantlog.plans.ingest import run_ingest
from plantlog.sources.store import append_readings, read_readings, write_history
from plantlog.sources.tables import read_table

DB = sf_dir("sf0.001")


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The database with its landed and stored tables as folders, the stored ones partitioned."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("raw_samples", "alarms", "servers"):
        read_table(spark, DB, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    append_readings(read_table(spark, DB, "readings"), root)
    write_history(read_table(spark, DB, "history").where("month(archive_date) in (11, 12, 1)"), root)
    return root


@pytest.mark.parametrize("job", [streams.collect_stream, streams.stream_ingest_counts, streams.stream_latest_values, streams.stream_active_alarms])
def test_streams_read_folders_as_they_read_files(spark, parts, job):
    assert rows_of_spark(job(spark, parts)) == rows_of_spark(job(spark, DB))


@pytest.mark.parametrize("job", [views.load_history, views.readings_for_node, views.readings_for_name, views.recent_readings])
def test_lookups_return_the_declared_columns(spark, parts, job):
    stored, flat = job(spark, parts), job(spark, DB)
    assert stored.columns == flat.columns and rows_of_spark(stored) == rows_of_spark(flat)


def test_batch_and_stream_ingest_share_a_table(spark, parts, scratch):
    samples, stored = read_table(spark, DB, "raw_samples"), read_table(spark, parts, "readings")
    root = f"{scratch}/ingested"
    run_ingest(samples.where("seq % 3 = 0"), stored, root)
    for n in (1, 2):
        run_ingest(samples.where(F.col("seq") % 3 == n), stored, root, batch=str(n))
    ids = [r["id"] for r in read_readings(spark, root).select("id").collect()]
    assert len(ids) == len(set(ids)) > 0


def test_rows_outside_day_folders_are_not_hidden(spark, scratch):
    rows = read_table(spark, DB, "readings")
    rows.write.parquet(f"{scratch}/readings.parquet")
    with pytest.raises(ValueError, match="not partitioned by day"):
        append_readings(rows.limit(5), scratch)
    assert read_table(spark, scratch, "readings").count() == rows.count()


def test_maintenance_refuses_the_folder_of_the_live_table(spark, parts):
    with pytest.raises(ValueError, match="already holds live readings"):
        maintenance.purge_job(read_table(spark, parts, "readings"), parts)


def test_appends_leave_few_files_a_day(spark, scratch):
    append_readings(read_table(spark, DB, "readings").repartition(40), scratch)
    stored = read_table(spark, scratch, "readings", with_partitions=True)
    assert len(stored.inputFiles()) <= 2 * stored.select("reading_date").distinct().count()


def test_orphan_alarms_keep_their_columns(spark):
    found = alarms.orphan_alarms(read_table(spark, DB, "alarms"), read_table(spark, DB, "servers"))
    assert found.columns == schemas.column_names(schemas.TABLES["alarms"])


def test_powers_of_two_are_shortest(spark):
    values = [2.0**-24, 2.0**-44, 2.0**70, 0.1, 1.0, 123456.789, 1e-5, 2.0**-1022]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    assert got == [format(Decimal(repr(v)), "f").removesuffix(".0") for v in values]


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sample = spark.sql("SELECT 1L seq, 1L server_id, 'a' node_id, 0L status_code, TIMESTAMP_NTZ '2024-03-10 02:30:15.5' collected_at")
        assert str(monitoring.quality_by_hour(sample).first()["hour"]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

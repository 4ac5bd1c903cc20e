"""Lists kept current on a stream: late, repeated and shuffled events end as one batch would."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of_duck, rows_of_spark, sf_dir
from plantlog import schemas
from plantlog.plans import streams
from plantlog.sources.tables import read_table
from plantlog.streaming import watch


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(streams.stream_silent_tags, watch.SILENT_TAGS_SQL), (streams.stream_open_conditions, watch.OPEN_CONDITIONS_SQL)])
def test_one_pass_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("table, start, read, sql", [
    ("raw_samples", watch.silent_tags_stream, lambda s, r: watch.silences(s, r, datetime(2024, 1, 31)), watch.SILENT_TAGS_SQL),
    ("alarms", watch.open_conditions_stream, watch.open_conditions, watch.OPEN_CONDITIONS_SQL),
])
def test_restart_with_shuffled_and_repeated_files(spark, scratch, table, start, read, sql):
    db = sf_dir("odd")
    rows = read_table(spark, db, table)
    for parts in ((2, 0), (1, 2, 3)):
        for part in parts:
            rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start(_stream(spark, f"{scratch}/in", schemas.TABLES[table]), f"{scratch}/out", f"{scratch}/ckpt").query.awaitTermination()
    got = read(spark, f"{scratch}/out")
    assert rows_of_spark(got) == rows_of_duck(sql, db, got.columns)


def _land(spark, folder, table, rows, columns):
    """Events made up for the test."""
    given = spark.createDataFrame(rows, ", ".join(f"{c} {schemas.TABLES[table][c].dataType.simpleString()}" for c in columns))
    given.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.TABLES[table]]) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_a_silent_tag_is_reported_without_a_sample_of_its_own(spark, scratch):
    noon = datetime(2024, 1, 1, 12)

    def after(*samples):
        _land(spark, f"{scratch}/in", "raw_samples", [(i, 1, n, noon + timedelta(hours=h)) for i, (n, h) in enumerate(samples)], ["seq", "server_id", "node_id", "collected_at"])
        watch.silent_tags_stream(_stream(spark, f"{scratch}/in", schemas.RAW_SAMPLES), f"{scratch}/out", f"{scratch}/ckpt").query.awaitTermination()
        hour = lambda t: t and (t - noon) / timedelta(hours=1)
        return sorted((r.node_id, hour(r.silent_since), hour(r.resumed_at)) for r in watch.silences(spark, f"{scratch}/out").collect())

    assert after(("A", 0), ("B", 0)) == []
    assert after(("B", 3)) == [("A", 0, None)]
    assert after(("B", 9)) == [("A", 0, None), ("B", 3, 9)]
    assert after(("A", 8), ("B", 6)) == [("A", 0, 8)]  # late samples: B was not silent, and A is again only at 11
    assert after(("B", 10), ("A", 2.5)) == [("A", 2.5, 8)]


def test_a_later_event_takes_a_condition_off_the_list(spark, scratch):
    noon = datetime(2024, 1, 1, 12)

    def after(*events):
        rows = [(i, 1, "pump", "hot", active, acked, t and noon + timedelta(minutes=t)) for i, active, acked, t in events]
        _land(spark, f"{scratch}/in", "alarms", rows, ["id", *watch.CONDITION, "active_state", "acknowledged", "event_time"])
        watch.open_conditions_stream(_stream(spark, f"{scratch}/in", schemas.ALARMS), f"{scratch}/out", f"{scratch}/ckpt").query.awaitTermination()
        return [(r.id, r.events) for r in watch.open_conditions(spark, f"{scratch}/out").collect()]

    assert after((1, True, False, 5)) == [(1, 1)]
    assert after((2, True, True, 9)) == []
    assert after((3, True, False, 7), (1, True, False, 5)) == []
    assert after((4, True, False, 11), (9, True, None, None)) == [(4, 5)]
    assert after((5, False, None, 12)) == []

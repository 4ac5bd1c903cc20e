"""Jobs that change a stored database in place, against a statement of what must be left."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of_spark, sf_dir
from plantlog import schemas
from plantlog.functions import joins
from plantlog.functions.joins import BROADCAST_ROWS_SETTING
from plantlog.operators import catalogue, reachability as reach_ops
from plantlog.operators.latest import latest_per_node
from plantlog.operators.series import out_of_range_readings
from plantlog.plans import compaction, historian, reachability, registry, withdrawal
from plantlog.sources.staging import stage
from plantlog.sources.store import append_readings
from plantlog.sources.tables import read_table

JOBS = [
    (withdrawal.withdraw_readings, withdrawal.WITHDRAW_READINGS_SQL),
    (compaction.compact_readings, compaction.COMPACT_READINGS_SQL),
    (registry.samples_as_catalogued, catalogue.SAMPLES_AS_CATALOGUED_SQL),
    (reachability.update_reachable_nodes, reachability.UPDATE_REACHABLE_NODES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, sf_dir("odd")), sql, sf_dir("odd"))


def test_missed_nights_are_caught_up(spark):
    """The last three nights only; the statement covers fifteen."""
    sql = historian.CATCH_UP_MAINTENANCE_SQL.replace("2024-01-17", "2024-01-29").replace("2023-12-18", "2023-12-30")
    assert_matches_sql(historian.catch_up_maintenance(spark, sf_dir("odd"), historian.MISSED_NIGHTS[-3:]), sql, sf_dir("odd"))


def test_large_catalogues_are_not_broadcast(spark):
    db = sf_dir("sf0.001")
    spark.conf.set(BROADCAST_ROWS_SETTING, "0")
    try:
        assert_matches_sql(registry.samples_as_catalogued(spark, db), catalogue.SAMPLES_AS_CATALOGUED_SQL, db)
    finally:
        spark.conf.unset(BROADCAST_ROWS_SETTING)


def test_long_node_lists_do_not_pass_through_the_driver(spark, monkeypatch):
    """Only right sides of few rows are broadcast, whatever Spark makes of their files; without any the walk finds the same."""
    def plan(rows):
        right = stage(spark.range(rows), "test-nodes")
        return spark.range(5).join(joins.by_size(right, joins.few_rows(right)), "id", "left_semi")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastExchange" in plan(joins.FEW_ROWS) and "BroadcastExchange" not in plan(joins.FEW_ROWS + 1)
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    edges = spark.createDataFrame([(1, "i=85", "a"), (1, "a", "b"), (1, "b", "a"), (1, "x", "y")], "server_id BIGINT, parent_id STRING, node_id STRING")
    nodes = spark.createDataFrame([(1, "a"), (1, "b")], "server_id BIGINT, node_id STRING")
    lost = reach_ops.lost_nodes(nodes, edges.filter("parent_id <> 'i=85'"), edges.filter("parent_id = 'i=85'"))
    assert sorted(r.node_id for r in lost.collect()) == ["a", "b"]
    found = reach_ops.found_nodes(nodes.limit(0), edges, edges.filter("parent_id = 'i=85'"))
    assert sorted(r.node_id for r in found.collect()) == ["a", "b"]


def _catalogue(spark, edits_of_a):
    """Two nodes, edits made up for the test at every full minute, and samples at every half; one is delivered twice."""
    def at(minutes):
        return datetime(2024, 1, 1) + timedelta(minutes=minutes)

    nodes = spark.createDataFrame([(1, 1, "a", "A0", True, 5), (2, 1, "b", "B", True, 5)], "id BIGINT, server_id BIGINT, node_id STRING, display_name STRING, is_monitored BOOLEAN, sampling_interval INT")
    edits = [(i, 1, "a", f"A{i}", None, i if i % 9 == 0 else None, at(i)) for i in range(1, edits_of_a + 1)]
    changes = spark.createDataFrame(edits, "change_seq BIGINT, server_id BIGINT, node_id STRING, display_name STRING, is_monitored BOOLEAN, sampling_interval INT, updated_at TIMESTAMP_NTZ")
    rows = [(i, 1, "a", at(i + 0.5)) for i in range(edits_of_a + 1)] + [(900, 1, "b", at(3)), (900, 1, "b", at(3)), (901, 1, "a", None), (902, None, "a", at(3)), (903, 1, None, at(3))]
    samples = spark.createDataFrame(rows, "seq BIGINT, server_id BIGINT, node_id STRING, collected_at TIMESTAMP_NTZ")
    versions = stage(catalogue.catalogue_versions(nodes, changes), "test-versions")
    spark.conf.set(BROADCAST_ROWS_SETTING, "0")
    try:
        return catalogue.samples_as_catalogued(samples, versions)
    finally:
        spark.conf.unset(BROADCAST_ROWS_SETTING)


@pytest.mark.parametrize("edits", [3, catalogue.MANY_VERSIONS + 5])
def test_samples_meet_a_large_catalogue(spark, edits):
    got = {r.seq: (r.catalogue_id, r.catalogue_name, r.sampling_interval) for r in _catalogue(spark, edits).collect()}
    want = {i: (1, f"A{i}", i // 9 * 9 or 5) for i in range(edits + 1)}
    assert got == want | {900: (2, "B", 5)} | {i: (None, None, None) for i in (901, 902, 903)}


def test_samples_are_shuffled_once_to_a_large_catalogue(spark):
    plan = _catalogue(spark, 3)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) <= 2  # samples, versions


def _reading(i, node, hour, value="1", high=None):
    """A reading made up for the test."""
    return (i, node, node, value, "Double", datetime(2024, 1, 1) + timedelta(hours=hour), "Good", *[None] * 4, None, high)


def test_latest_values_fall_back_without_a_scan(spark, scratch, monkeypatch):
    from decimal import Decimal

    high = Decimal(5)
    rows = [_reading(i, "A", i, "9" if i >= 10 else "1", high) for i in range(12)]
    rows += [_reading(20 + i, "B", i, "9" if i > 2 else "1", high) for i in range(20)] + [_reading(50, "C", 1, "9", high), _reading(60, "D", 1)]
    append_readings(spark.createDataFrame(rows, schemas.READINGS), scratch)
    withdrawal.publish_newest(spark, scratch)
    looked_up = []
    whole = withdrawal.newest_readings
    monkeypatch.setattr(withdrawal, "newest_readings", lambda r: looked_up.extend(x[0] for x in r.select("node_id").distinct().collect()) or whole(r))
    got = {r.node_id: (r.withdrawn, r.latest_withdrawn, r.timestamp and r.timestamp.hour) for r in withdrawal.withdraw(spark, scratch).collect()}
    assert got == {"A": (2, True, 9), "B": (17, True, 2), "C": (1, True, None)}
    assert looked_up == ["B"]
    live = read_table(spark, scratch, "readings")
    assert rows_of_spark(withdrawal.latest_values(spark, scratch)) == rows_of_spark(latest_per_node(live))
    assert out_of_range_readings(live).isEmpty() and withdrawal.withdraw(spark, scratch).collect() == []
    assert read_table(spark, scratch, "withdrawn_readings".replace("withdrawn_", "")).count() + 20 == len(rows)
    assert spark.read.parquet(f"{scratch}/withdrawn_readings.parquet").count() == 20


def test_compaction_lets_lookups_skip_files(spark, scratch, monkeypatch):
    rows = [(i, f"tag{i % 40}", f"name{i * 7 % 50}", "1", "Double", datetime(2024, 1, 1 + i % 2), f"Good{i * 3 % 20}", *[None] * 6) for i in range(8000)]
    given = spark.createDataFrame(rows, schemas.READINGS)
    parts = {"reading_date": F.to_date("timestamp"), "ingest_batch": F.concat(F.lit("b"), (F.col("id") / 2).cast("int") % 20)}
    given.withColumns(parts).repartition(1).write.partitionBy(*parts).parquet(f"{scratch}/readings.parquet")
    late = spark.createDataFrame([(9000, "late", None, "1", "Double", t, "Good", *[None] * 6) for t in (datetime(2024, 1, 1), None)], schemas.READINGS)
    replace = compaction.replace_days
    monkeypatch.setattr(compaction, "replace_days", lambda *a: (append_readings(late, scratch), replace(*a)))
    done = compaction.compact(spark, scratch, rows_per_file=250)
    assert done.files_before == 40 and 25 < done.files_after < 40
    stored = read_table(spark, scratch, "readings")
    assert rows_of_spark(stored) == rows_of_spark(given.unionByName(late))
    files = [f.removeprefix("file://") for (f,) in stored.select(F.input_file_name()).distinct().collect()]
    for column, value in (("node_id", "tag7"), ("display_name", "name7"), ("quality", "Good7")):
        spans = []
        for f in files:
            groups = pq.ParquetFile(f).metadata
            at = groups.schema.to_arrow_schema().get_field_index(column)
            spans.append(any((s := groups.row_group(g).column(at).statistics).has_min_max and s.min <= value <= s.max for g in range(groups.num_row_groups)))
        assert sum(spans) < 0.6 * len(files), column
    monkeypatch.undo()
    again = compaction.compact(spark, scratch, rows_per_file=100_000)
    assert again.files_after < 8 and rows_of_spark(read_table(spark, scratch, "readings")) == rows_of_spark(stored)

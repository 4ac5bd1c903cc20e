"""The series across live table and archive, on rows with known results."""

import math
from datetime import date, datetime

import pytest

from conftest import rows_of_duck, rows_of_spark, sf_dir
from plantlog.functions.values import number_in
from plantlog.operators import outages, series
from plantlog.plans import views
from plantlog.sources.tables import conform


def _at(day, hour=0, minute=0, second=0):
    return datetime(2024, 3, day, hour, minute, second)


def _readings(spark, rows, table="readings"):
    """Readings of (id, node_id, timestamp, value, data_type)."""
    frame = spark.createDataFrame(rows, "id BIGINT, node_id STRING, timestamp TIMESTAMP_NTZ, value STRING, data_type STRING")
    return conform(frame, table)


def test_live_rows_win_and_null_times_stay(spark):
    live = _readings(spark, [(9, "a", _at(1), "1", "Double"), (2, "a", None, "2", "Double"), (3, "a", None, "2", "Double")])
    old = _readings(
        spark, [(1, "a", _at(1), "old", "Double"), (5, "b", _at(1), "late copy", "Double"), (4, "b", _at(1), "first", "Double")], "history"
    )
    got = {(r.source, r.id, r.value) for r in series.all_readings(live, old).collect()}
    assert got == {("live", 9, "1"), ("live", 2, "2"), ("live", 3, "2"), ("history", 4, "first")}


def test_numbers_in_texts(spark):
    texts = {
        " 1.5 ": 1.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0, "1E-2": 0.01, "1e999": None, "NaN": None, "null": None,
        "Infinity": None, "1.5d": None, "0x10": None, "1\n": None, "\t1": None, "": None, ".": None, "1 2": None, "١": None, None: None,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert {r[0]: r[1] for r in frame.select("t", number_in(frame.t)).collect()} == texts


def test_averages_weigh_values_by_the_time_they_hold(spark):
    rows = [
        (1, "a", _at(1, 12), "10", "Double"), (2, "a", _at(1, 18), "20", "Double"), (3, "a", _at(3, 6), "0", "Int32"),
        (4, "a", _at(1, 13), "99", "String"), (5, "a", None, "99", "Double"), (6, "a", _at(4), "99", "Double"),
        (7, "big", _at(3), "1.7e308", "Double"),
    ]
    none = _readings(spark, [], "history")
    got = {(r.node_id, r.day): (r.average, r.held_seconds) for r in series.daily_averages(_readings(spark, rows), none, _at(4)).collect()}
    assert got == {
        ("a", date(2024, 3, 1)): (15.0, 43200.0),
        ("a", date(2024, 3, 2)): (20.0, 86400.0),
        ("a", date(2024, 3, 3)): (5.0, 86400.0),
        ("big", date(2024, 3, 3)): (1.7e308, 86400.0),
    }


def test_days_without_a_reading_are_added_last(spark):
    """They are many times the days with readings, so no aggregate may hold them; the last day ends at noon."""
    rows = [(1, "a", _at(1, 12), "10", "Double"), (2, "a", _at(4), "20", "Double"), (3, "a", _at(4, 6), "40", "Double")]
    frame = series.daily_averages(_readings(spark, rows), _readings(spark, [], "history"), _at(6, 12))
    got = {r.day.day: (r.average, r.held_seconds) for r in frame.collect()}
    assert got == {1: (10.0, 43200.0), 2: (10.0, 86400.0), 3: (10.0, 86400.0), 4: (35.0, 86400.0), 5: (40.0, 86400.0), 6: (40.0, 43200.0)}
    above = frame._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "Aggregate" not in above


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_averages_match_sql(spark, scale):
    """Sums of doubles depend on their order in the last digits, so averages are compared relatively."""
    frame = views.daily_averages(spark, sf_dir(scale))
    got, want = rows_of_spark(frame), rows_of_duck(series.DAILY_AVERAGES_SQL, sf_dir(scale), frame.columns)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for g, w in zip(got, want):
        assert math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9) and math.isclose(g[3], w[3], rel_tol=1e-9)


def test_alarms_see_the_last_reading_before_them(spark):
    live = _readings(spark, [(1, "a", _at(1, 1), "old", "String"), (2, "a", _at(2, 1, 0, 5), "new", "String"), (3, "a", _at(2, 1, 0, 9), "later", "String")])
    archived = _readings(spark, [(1, "a", _at(2, 1, 0, 5), "archived", "String")], "history")
    events = [(1, "a", _at(2, 1, 0, 5)), (2, "a", _at(2, 1, 0, 4)), (3, "a", _at(1)), (4, "b", _at(2)), (5, None, _at(2)), (6, "a", None)]
    alarms = conform(spark.createDataFrame(events, "id BIGINT, source_node STRING, event_time TIMESTAMP_NTZ"), "alarms")
    got = {r.id: r.value for r in series.alarm_context(alarms, live, archived).collect()}
    assert got == {1: "new", 2: "old", 3: None, 4: None, 5: None, 6: None}


def test_limits_are_inside(spark):
    frame = spark.sql("""
        SELECT id, 'a' AS node_id, value, 'Double' AS data_type, CAST(low AS DECIMAL(15,6)) AS min_value, CAST(high AS DECIMAL(15,6)) AS max_value
        FROM VALUES (1, '1', 1, 2), (2, '2', 1, 2), (3, '0.9', 1, 2), (4, '2.1', 1, 2), (5, '-9', NULL, 2), (6, 'NaN', 1, 2) AS t(id, value, low, high)
    """)
    got = {r.id: r.side for r in series.out_of_range_readings(conform(frame, "readings")).collect()}
    assert got == {3: "low", 4: "high"}


def test_outages_join_runs_across_hours_and_repeated_deliveries(spark):
    good, bad = 0, 2147483648
    rows = [
        (1, 1, "a", _at(1, 1), good), (2, 1, "a", _at(1, 2), bad), (2, 1, "a", _at(1, 2), bad), (5, 1, "a", _at(1, 9), None),
        (4, 1, "a", _at(2, 1), good), (3, 1, "a", _at(2, 2), bad), (6, 2, "a", _at(1, 3), bad), (7, None, "a", _at(1, 3), bad), (8, 1, None, _at(1), bad),
    ]
    samples = spark.createDataFrame(rows, "seq BIGINT, server_id BIGINT, node_id STRING, collected_at TIMESTAMP_NTZ, status_code BIGINT")
    got = {(r.server_id, r.first_seq, r.started_at, r.ended_at, r.failed_samples) for r in outages.outage_periods(samples).collect()}
    assert got == {
        (1, 2, _at(1, 2), _at(2, 1), 2), (1, 3, _at(2, 2), None, 1), (2, 6, _at(1, 3), None, 1), (None, 7, _at(1, 3), None, 1),
    }


def test_text_is_made_only_of_the_newest_samples(spark):
    plan = views.current_good_values(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "Unknown" in above and "Unknown" not in below

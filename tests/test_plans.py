"""Physical-plan checks: the strategies the operators are written for actually appear."""


import pytest

from conftest import sf_dir
from plantlog.plans import views


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_readings_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in _plan(views.recent_readings(spark, sf_dir("sf0.001")))


def test_latest_values_aggregate_before_the_shuffle(spark):
    plan = _plan(views.current_good_values(spark, sf_dir("sf0.001")))
    assert "partial_max" in plan and plan.count("Exchange") == 1
    assert "Window" not in plan


def test_lookups_push_filters_into_the_scan(spark):
    plan = _plan(views.readings_for_node(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(node_id), IsNotNull(timestamp), EqualTo(node_id," in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(views.table_stats(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp_ntz>" in plan


def test_small_registry_is_broadcast_at_run_time(spark):
    df = views.active_alarm_counts(spark, sf_dir("sf0.01"))
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_command_line_lists_every_job(capsys):
    from plantlog.__main__ import JOBS, main

    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from conftest import assert_matches_sql

    from plantlog.operators import lifecycle, monitoring

    db = sf_dir("odd")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_matches_sql(views.quality_by_hour(spark, db), monitoring.QUALITY_BY_HOUR_SQL, db)
        assert_matches_sql(views.daily_stats(spark, db), monitoring.DAILY_STATS_SQL, db)
        assert_matches_sql(views.stale_tags(spark, db), monitoring.STALE_TAGS_SQL, db)
        assert_matches_sql(views.top_producers(spark, db), monitoring.TOP_PRODUCERS_SQL, db)
        assert_matches_sql(views.maintenance_preview(spark, db), monitoring.MAINTENANCE_PREVIEW_SQL, db)
        from plantlog.plans import maintenance

        assert_matches_sql(maintenance.archive_readings(spark, db), lifecycle.ARCHIVE_READINGS_SQL, db)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Run one historian job from the command line.

    python -m plantlog <job> <database folder> [--out <folder>] [--show <rows>]

The job's result is written as Parquet to ``--out`` or its first rows are
printed.  ``python -m plantlog --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from plantlog.plans import (
    collect, compaction, discovery, historian, ingest, maintenance, reachability, registry, streams, views, withdrawal,
)

# Every job by the name the command line accepts.
JOBS = {
    "current_good_values": views.current_good_values,
    "all_readings": views.all_readings,
    "value_ranges": views.value_ranges,
    "daily_averages": views.daily_averages,
    "out_of_range_readings": views.out_of_range_readings,
    "alarm_context": views.alarm_context,
    "outage_periods": views.outage_periods,
    "latest_per_node": views.latest_per_node,
    "latest_per_server_node": views.latest_per_server_node,
    "latest_with_history": views.latest_with_history,
    "values_as_of": views.values_as_of,
    "quality_gate": views.quality_gate,
    "rejected_samples": views.rejected_samples,
    "normalize_readings": views.normalize_readings,
    "recent_readings": views.recent_readings,
    "readings_for_node": views.readings_for_node,
    "readings_for_name": views.readings_for_name,
    "load_history": views.load_history,
    "table_stats": views.table_stats,
    "daily_stats": views.daily_stats,
    "history_stats": views.history_stats,
    "top_producers": views.top_producers,
    "catalogue_counts": views.catalogue_counts,
    "monitored_without_data": views.monitored_without_data,
    "stale_tags": views.stale_tags,
    "quality_by_hour": views.quality_by_hour,
    "failing_tags": views.failing_tags,
    "maintenance_preview": views.maintenance_preview,
    "invalid_readings": views.invalid_readings,
    "active_alarms": views.active_alarms,
    "active_alarm_counts": views.active_alarm_counts,
    "orphan_alarms": views.orphan_alarms,
    "setup_tables": views.setup_tables,
    "ingest_samples": ingest.ingest_samples,
    "ingest_rejects": ingest.ingest_rejects,
    "ingest_counts": ingest.ingest_counts,
    "ingest_counts_by_server": ingest.ingest_counts_by_server,
    "reject_summary": ingest.reject_summary,
    "purge_readings": maintenance.purge_readings,
    "archive_readings": maintenance.archive_readings,
    "daily_maintenance": maintenance.daily_maintenance,
    "dedupe_history": maintenance.dedupe_history,
    "write_history": maintenance.write_history_job,
    "write_readings": maintenance.write_readings_job,
    "register_servers": registry.register_servers,
    "update_nodes": registry.update_nodes,
    "load_alarms": registry.load_alarms,
    "resolve_node_ids": discovery.resolve_node_ids,
    "browse_variables": discovery.browse_variables,
    "discover_nodes": discovery.discover_nodes,
    "enumerate_tags": discovery.enumerate_tags,
    "read_snapshot": discovery.read_snapshot,
    "collect_once": collect.collect_once,
    "sync_node_catalogue": collect.sync_node_catalogue,
    "collect_stream": streams.collect_stream,
    "stream_ingest_counts": streams.stream_ingest_counts,
    "stream_latest_values": streams.stream_latest_values,
    "catalogue_drift": collect.catalogue_drift,
    "run_historian": historian.run_historian,
    "stream_active_alarms": streams.stream_active_alarms,
    "abnormal_readings": views.abnormal_readings,
    "fleet_report": views.fleet_report,
    "samples_as_catalogued": registry.samples_as_catalogued,
    "update_reachable_nodes": reachability.update_reachable_nodes,
    "withdraw_readings": withdrawal.withdraw_readings,
    "compact_readings": compaction.compact_readings,
    "catch_up_maintenance": historian.catch_up_maintenance,
    "stream_silent_tags": streams.stream_silent_tags,
    "stream_open_conditions": streams.stream_open_conditions,
    "stream_busiest_tags": streams.stream_busiest_tags,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plantlog", description="Run one historian job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("database", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.database:
        parser.error(f"unknown job or missing database: {args.job}")
    # The master and sizes come from spark-submit or the cluster's defaults.
    spark = SparkSession.builder.appName("plantlog").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = JOBS[args.job](spark, args.database)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

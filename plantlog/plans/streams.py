"""Streaming jobs over a database folder, each run once over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlog.schemas import AS_OF, READINGS, column_names
from plantlog.session import new_run_dir
from plantlog.sources.store import read_readings
from plantlog.sources.tables import read_table
from plantlog.streaming import busiest, jobs, watch


def _collect(spark: SparkSession, db: str) -> str:
    root = new_run_dir(spark, "stream-collect")
    samples = jobs.landed_table(spark, db, "raw_samples")
    run = jobs.collect_stream(samples, read_table(spark, db, "readings"), root, f"{root}/_checkpoint")
    run.query.awaitTermination()
    return root


def collect_stream(spark: SparkSession, db: str) -> DataFrame:
    """The live rows the streaming collector appends from the landed samples."""
    return read_readings(spark, _collect(spark, db)).select(*column_names(READINGS))


def stream_ingest_counts(spark: SparkSession, db: str) -> DataFrame:
    """The streaming collector's counts once all landed samples are processed."""
    return jobs.summed_counts(spark, _collect(spark, db))


def stream_latest_values(spark: SparkSession, db: str) -> DataFrame:
    """The published latest-value table once all landed samples are processed."""
    root = new_run_dir(spark, "stream-latest")
    run = jobs.latest_values_stream(jobs.landed_table(spark, db, "raw_samples"), root, f"{root}/_checkpoint")
    run.query.awaitTermination()
    return jobs.published_latest_values(spark, root)


def stream_active_alarms(spark: SparkSession, db: str) -> DataFrame:
    """The active-alarm list once all landed alarm events are processed."""
    root = new_run_dir(spark, "stream-alarms")
    alarms = jobs.landed_table(spark, db, "alarms")
    run = jobs.active_alarms_stream(alarms, read_table(spark, db, "servers"), root, f"{root}/_checkpoint")
    run.query.awaitTermination()
    return spark.read.parquet(f"{root}/active_alarms.parquet")


def stream_silent_tags(spark: SparkSession, db: str) -> DataFrame:
    """When each tag fell silent for over three hours, and when it was heard again."""
    root = new_run_dir(spark, "stream-silent")
    watch.silent_tags_stream(jobs.landed_table(spark, db, "raw_samples"), root, f"{root}/_checkpoint").query.awaitTermination()
    return watch.silences(spark, root, AS_OF)


def stream_open_conditions(spark: SparkSession, db: str) -> DataFrame:
    """The open alarm conditions once all landed alarm events are processed."""
    root = new_run_dir(spark, "stream-conditions")
    watch.open_conditions_stream(jobs.landed_table(spark, db, "alarms"), root, f"{root}/_checkpoint").query.awaitTermination()
    return watch.open_conditions(spark, root)


def stream_busiest_tags(spark: SparkSession, db: str) -> DataFrame:
    """The tags that sent most in each sliding hour, once all landed samples are processed."""
    root = new_run_dir(spark, "stream-busiest")
    busiest.busiest_tags_stream(jobs.landed_table(spark, db, "raw_samples"), root, f"{root}/_checkpoint").query.awaitTermination()
    return busiest.busiest_tags(spark, root)

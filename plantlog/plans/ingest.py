"""Batch ingest jobs: landed samples into live readings, with a quarantine.

``ingest_samples`` is the write path: it classifies every distinct sample
once (staged as a table, so the outputs share one computation and survive
lost executors), appends the stored ones to the
live table partitioned by day, writes the rejects with their reason to a
quarantine table and the run's counts beside them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from plantlog.operators import ingest
from plantlog.schemas import READINGS, column_names
from plantlog.session import new_run_dir
from plantlog.sources.staging import stage
from plantlog.sources.store import append_readings, highest_id, read_readings, write_batch
from plantlog.sources.tables import read_table, table_exists
from plantlog.sources.versions import plain_batch


@dataclass
class IngestRun:
    """Where one ingest run wrote its outputs."""

    root: str
    readings: str
    quarantine: str
    counts: str
    log: str


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def batch_span(samples: DataFrame) -> tuple[list[date], int | None, int | None]:
    """In one pass: the calendar days a batch was collected on, and its smallest and largest ``seq``.

    The days are a few per batch (one per calendar day), never one per row.
    """
    row = samples.agg(
        F.array_sort(F.collect_set(F.to_date("collected_at"))).alias("days"), F.min("seq"), F.max("seq")
    ).first()
    return list(row[0] or []), row[1], row[2]


def batch_days(samples: DataFrame) -> list[date]:
    """The calendar days a batch of samples was collected on."""
    return batch_span(samples)[0]


def on_days(readings: DataFrame, days: list[date]) -> DataFrame:
    """Stored readings of the given days only: the only ones a batch's keys can collide with.

    On a table partitioned by ``reading_date`` this prunes to those folders;
    otherwise the time range is pushed into the scan.
    """
    if not days:
        return readings.filter(F.lit(False))
    ts = F.col("timestamp")
    kept = readings.filter((ts >= F.lit(days[0]).cast("timestamp_ntz")) & (ts < F.date_add(F.lit(days[-1]), 1).cast("timestamp_ntz")))
    if "reading_date" in readings.columns:
        kept = kept.filter(F.col("reading_date").isin(days))
    return kept.filter(F.to_date(ts).isin(days))


def run_ingest(
    samples: DataFrame, readings: DataFrame, out_root: str, batch: str | None = None, after_id: int | None = None
) -> IngestRun:
    """Classify, append the stored samples under ``out_root`` and quarantine the rest.

    ``readings`` are the stored rows keys are checked against, together with
    any live rows already under ``out_root``; only the days the batch was
    collected on are read, and only the log entries within the batch's
    ``seq`` range.  New ids lie above ``after_id``, the highest id of ``readings`` (looked up if not
    given), and above those noted for the live table.  The store keeps a log of every ``seq`` it has
    classified; samples in it are skipped, so a rerun stores nothing more,
    even samples without a time, whose keys never conflict.

    With ``batch`` (a micro-batch id) every output is written under
    ``ingest_batch=<batch>`` and replaces an earlier attempt of the same
    batch, whose rows are also left out of the key and log checks: a batch
    replayed after a failure between its writes ends as if it ran once.
    """
    spark = samples.sparkSession
    root = out_root.rstrip("/")
    log = f"{root}/ingest_log.parquet"
    days, low, high = batch_span(samples)
    seen = _existing(spark, log, "seq BIGINT, reason STRING")
    if seen is not None and batch is not None and "ingest_batch" in seen.columns:
        seen = seen.filter(F.col("ingest_batch") != batch)
    if seen is not None:
        if low is not None:
            repeated = seen.filter(F.col("seq").between(low, high)).select("seq")
            samples = samples.join(repeated, "seq", "left_anti")
    keys = on_days(readings, days).select(*column_names(READINGS))
    stored_here = read_table(spark, root, "readings", with_partitions=True) if table_exists(spark, root, "readings") else None
    if stored_here is not None and batch is not None and "ingest_batch" in stored_here.columns:
        stored_here = stored_here.filter(plain_batch() != batch)
    if stored_here is not None:
        keys = keys.unionByName(on_days(stored_here, days).select(*column_names(READINGS)))
    if after_id is None:
        after_id = readings.agg(F.max("id")).first()[0] or 0
    after_id = max(after_id, highest_id(spark, root, "readings", but=batch))
    ids = spark.createDataFrame([(after_id,)], "id BIGINT")
    counted = Observation()
    outcomes = stage(ingest.classify_samples(samples, keys, ids).observe(counted, *ingest.count_columns()), "ingest-outcomes")
    live = append_readings(ingest.stored_readings(outcomes), root, batch, after_id + 1 + (high or 0) - (low or 0))
    quarantine = f"{root}/quarantine.parquet"
    counts = f"{root}/ingest_counts.parquet"
    outputs = [
        (ingest.ingest_rejects(outcomes), quarantine),
        (spark.createDataFrame([Row(**counted.get)], ingest.COUNTS).coalesce(1), counts),
        (outcomes.select("seq", "reason"), log),
    ]
    for frame, path in outputs:
        write_batch(frame, path, batch or f"load-{uuid.uuid4().hex[:12]}")
    return IngestRun(root, live, quarantine, counts, log)


def ingest_samples(spark: SparkSession, db: str) -> DataFrame:
    """Ingest the database's landed samples against its live readings; the appended rows."""
    run = run_ingest(read_table(spark, db, "raw_samples"), read_table(spark, db, "readings"), new_run_dir(spark, "ingest"))
    return read_readings(spark, run.root).select(*column_names(READINGS))


def _outcomes(spark: SparkSession, db: str) -> DataFrame:
    return ingest.classify_samples(read_table(spark, db, "raw_samples"), read_table(spark, db, "readings"))


def ingest_rejects(spark: SparkSession, db: str) -> DataFrame:
    """Every sample an ingest would not store, with the first reason."""
    return ingest.ingest_rejects(_outcomes(spark, db))


def ingest_counts(spark: SparkSession, db: str) -> DataFrame:
    return ingest.ingest_counts(_outcomes(spark, db))


def ingest_counts_by_server(spark: SparkSession, db: str) -> DataFrame:
    return ingest.ingest_counts_by_server(_outcomes(spark, db))


def reject_summary(spark: SparkSession, db: str) -> DataFrame:
    """What an ingest of the landed samples would refuse, per server, reason and day."""
    return ingest.reject_summary(_outcomes(spark, db))

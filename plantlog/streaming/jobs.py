"""Streaming jobs over landed files.

Landed tables arrive as Parquet files in a folder; each job reads them with
the declared schema as a file stream and keeps a checkpoint, so a stopped
job restarts where it left off.  ``trigger`` is ``"once"`` for one pass
over what has landed (``availableNow``) or an interval such as
``"10 seconds"`` for continuous collection.

* The collector runs the batch ingest on every micro-batch.  It keeps no
  Spark state: the live table itself refuses duplicate keys and the ingest
  log skips re-delivered ``seq`` values, so no sample is dropped for being
  late and none is stored twice.  Each micro-batch writes under its own
  ``ingest_batch`` partitions and a replayed batch replaces them.
* Latest values are a streaming aggregate whose state holds one row per
  tag; every trigger merges the tags it changed into the published table,
  rewriting only the hash buckets that hold them.
* Active alarms are appended once per alarm id, checked against the ids
  already published within the batch's id range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlog import schemas
from plantlog.operators.alarms import active_alarms_unranked
from plantlog.operators.latest import LATEST_COLUMNS, LATEST_SCHEMA, current_good_values
from plantlog.plans.ingest import run_ingest
from plantlog.sources.published import publish
from plantlog.sources.staging import stage
from plantlog.sources.tables import is_single_file, table_path
from plantlog.streaming import ordered


def landed(spark: SparkSession, folder: str, table: str, pattern: str | None = None, files_per_trigger: int = 1000) -> DataFrame:
    """A file stream of one landed table with its declared schema.

    ``pattern`` selects the files of the table in ``folder`` (default: every
    Parquet file); files are taken oldest first, at most ``files_per_trigger`` at a time.
    """
    return (
        spark.readStream.schema(schemas.TABLES[table])
        .option("pathGlobFilter", pattern or "*.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def landed_table(spark: SparkSession, root: str, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """A file stream of a table of the database at ``root``, be it one file or a folder of part files."""
    if is_single_file(spark, root, table):
        return landed(spark, root, table, f"{table}.parquet", files_per_trigger)
    return landed(spark, table_path(root, table), table, files_per_trigger=files_per_trigger).select(*schemas.column_names(schemas.TABLES[table]))


def start_query(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "once":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


@dataclass
class StreamRun:
    query: StreamingQuery
    root: str


def collect_stream(
    samples: DataFrame, readings: DataFrame, root: str, checkpoint: str, trigger: str = "once", start: int | None = None
) -> StreamRun:
    """Ingest every micro-batch of ``samples`` into the live table under ``root``.

    ``readings`` are the rows stored before the stream started.  Rejects go
    to the quarantine and counts to ``ingest_counts.parquet`` per batch.

    Without ``start``, samples are stored as they come.  With it, the arrival number before the first one
    of the stream, they are stored in arrival order however they come; see
    :mod:`plantlog.streaming.ordered`.  :func:`give_up_gaps` stores what is left behind a number that never comes.
    """
    spark = samples.sparkSession
    after_id = readings.agg(F.max("id")).first()[0] or 0

    def each(batch: DataFrame, batch_id: int) -> None:
        if start is None:
            run_ingest(batch, readings, root, str(batch_id), after_id)
            return
        due, last = ordered.release(batch, root, batch_id, start)
        if not due.isEmpty():
            run_ingest(due, readings, root, str(batch_id), after_id)
        ordered.note_released(spark, root, batch_id, last)

    return StreamRun(start_query(samples.writeStream.foreachBatch(each), checkpoint, trigger), root)


def give_up_gaps(spark: SparkSession, readings: DataFrame, root: str, start: int) -> None:
    """Store, in order, the samples that wait for an arrival number which will not come."""
    left = ordered.still_waiting(spark, root, start)
    last = left.agg(F.max("seq")).first()[0]
    if last is not None:
        _, turn = ordered.released_up_to(spark, root, start)
        run_ingest(left, readings, root, f"{turn}-rest-{last}")
        ordered.note_released(spark, root, turn, last)


def latest_values_stream(
    samples: DataFrame, root: str, checkpoint: str, trigger: str = "once"
) -> StreamRun:
    """Keep ``latest_values.parquet`` under ``root`` equal to the current good value of every tag.

    A sample that arrives late still wins when it is newer; the state holds
    one row per tag, not per sample.  Each trigger emits only the tags its
    samples touched, and the published table is hash-bucketed by node id, so
    a trigger rewrites only the buckets holding those tags: their current
    rows are merged with the changed ones, staged, and replace the buckets by
    a dynamic partition overwrite.  Replaying a trigger merges the same rows
    again and changes nothing.
    """
    latest = current_good_values(samples)
    target = f"{root.rstrip('/')}/latest_values.parquet"

    def each(batch: DataFrame, batch_id: int) -> None:
        publish(stage(batch.select(*LATEST_COLUMNS), "latest-changed"), target, LATEST_SCHEMA, ["node_id"])

    writer = latest.writeStream.outputMode("update").foreachBatch(each)
    return StreamRun(start_query(writer, checkpoint, trigger), root)


def published_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The latest-value table a :func:`latest_values_stream` publishes under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/latest_values.parquet").select(*LATEST_COLUMNS)


def active_alarms_stream(alarms: DataFrame, servers: DataFrame, root: str, checkpoint: str, trigger: str = "once") -> StreamRun:
    """Append open alarms of registered servers to ``active_alarms.parquet``, once per id."""
    target = f"{root.rstrip('/')}/active_alarms.parquet"
    spark = alarms.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = active_alarms_unranked(batch, servers).dropDuplicates(["id"])
        low, high = batch.agg(F.min("id"), F.max("id")).first()
        if low is None:
            return
        try:
            published = spark.read.parquet(target).select("id").filter(F.col("id").between(low, high))
            published.schema
            rows = rows.join(published, "id", "left_anti")
        except AnalysisException:
            pass
        rows.write.mode("append").parquet(target)

    return StreamRun(start_query(alarms.writeStream.foreachBatch(each), checkpoint, trigger), root)


def summed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The collector's running counts: the per-batch counts summed."""
    counts = spark.read.parquet(f"{root.rstrip('/')}/ingest_counts.parquet").drop("ingest_batch")
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts.columns])

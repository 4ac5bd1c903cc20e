"""One series per tag across the live table and the archive, and figures on it.

A tag can hold a large part of all rows, so no step gathers a tag's readings
in one task: repeated readings are merged by partial aggregation, and steps
that need the order of time work within a minute of a tag and then pass one
row per minute on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlog.functions.ordering import last_known
from plantlog.functions.timeutil import DAY_MICROS, MINUTE_MICROS, date_of_micros, micros, ntz, slice_start
from plantlog.functions.values import number_in

# Type names of readings that hold a number.
NUMERIC_TYPES = ["Double", "Single", "Decimal", "SByte", "Byte", "Int16", "UInt16", "Int32", "UInt32", "Int64", "UInt64"]
SERIES_COLUMNS = ["source", "id", "node_id", "display_name", "value", "data_type", "timestamp", "quality", "server_timestamp"]


def _both(readings: DataFrame, history: DataFrame, columns: Sequence[str]) -> DataFrame:
    return readings.select(F.lit("live").alias("source"), *columns).unionByName(
        history.select(F.lit("history").alias("source"), *columns)
    )


def all_readings(readings: DataFrame, history: DataFrame, columns: Sequence[str] = SERIES_COLUMNS) -> DataFrame:
    """Every stored reading once, in ``columns``, which must include ``node_id`` and ``timestamp``.

    Rows of one node and time are one reading: the live row wins over an
    archived one, then the smallest id.  Rows without a time are never merged.
    """
    payload = [c for c in columns if c not in ("source", "id", "node_id", "timestamp")]
    rows = _both(readings, history, ["id", "node_id", "timestamp", *payload])
    order = [(F.col("source") != "live").alias("_archived"), F.col("id")]
    best = F.min(F.struct(*order, "source", *payload)).alias("_best")
    timed = rows.filter(F.col("timestamp").isNotNull()).groupBy("node_id", "timestamp").agg(best)
    fields = [F.col(c) if c in ("node_id", "timestamp") else F.col(f"_best.{c}").alias(c) for c in columns]
    return timed.select(*fields).unionByName(rows.filter(F.col("timestamp").isNull()).select(*columns))


def numeric_value() -> Column:
    """The number a reading holds by its type and text, else null."""
    return F.when(F.col("data_type").isin(NUMERIC_TYPES), number_in(F.col("value")))


def _numbers(readings: DataFrame, history: DataFrame) -> DataFrame:
    series = all_readings(readings, history, ["node_id", "timestamp", "value", "data_type"])
    return series.select("node_id", "timestamp", numeric_value().alias("number")).filter(F.col("number").isNotNull())


def value_ranges(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Smallest and largest number and their count per tag and day; readings without a time form a null day."""
    return (
        _numbers(readings, history)
        .groupBy("node_id", F.to_date("timestamp").alias("reading_date"))
        .agg(F.min("number").alias("min_value"), F.max("number").alias("max_value"), F.count("number").alias("value_count"))
    )


def daily_averages(readings: DataFrame, history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Time-weighted average of every numeric tag per day.

    A number holds until the tag's next one, or until ``as_of`` for the last;
    days without a reading get the number that still holds.  Each minute of a
    tag is summed up by itself, and only its summary is matched with the
    minutes before and after it that have readings.  Both sums follow the order
    that the rows are in already, and days without a reading are added last,
    so a task keeps no more than the rows it puts in order.
    """
    end = micros(ntz(as_of))
    rows = _numbers(readings, history).filter(F.col("timestamp") < ntz(as_of)).withColumn("at", micros(F.col("timestamp")))
    rows = rows.withColumn("minute", slice_start(F.col("at"), MINUTE_MICROS))
    held = F.coalesce(F.lead("at").over(Window.partitionBy("node_id", "minute").orderBy("at")) - F.col("at"), F.lit(0))
    minutes = (
        rows.withColumn("held", held)
        .groupBy("node_id", "minute")
        .agg(
            F.min("at").alias("first_at"),
            F.max(F.struct("at", "number")).alias("last"),
            # Weights are parts of a day, so sums of very large numbers stay finite.
            F.sum(F.col("number") * (F.col("held") / DAY_MICROS)).alias("area"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        .select("node_id", slice_start(F.col("minute"), DAY_MICROS).alias("day"), "first_at", "last", "area", "low", "high")
    )
    in_order = Window.partitionBy("node_id").orderBy("day", "first_at")
    follows = minutes.withColumns({"before": F.lag("last").over(in_order), "next_at": F.lead("first_at").over(in_order)})
    number, next_day = F.col("last.number"), F.col("day") + DAY_MICROS
    tail = F.least(F.coalesce("next_at", end), next_day) - F.col("last.at")
    # What an earlier day left holds until the first reading of this one.
    carried = (F.col("before.at") < F.col("day")) & (F.col("first_at") > F.col("day"))
    head = F.when(carried, F.col("first_at") - F.col("day")).otherwise(0)
    carried_number = F.when(carried, F.col("before.number"))
    pieces = follows.select(
        "node_id",
        "day",
        (F.col("last.at") - F.col("first_at") + tail + head).alias("held"),
        (F.col("area") + number * (tail / DAY_MICROS) + F.coalesce(carried_number * (head / DAY_MICROS), F.lit(0.0))).alias("area"),
        F.least("low", carried_number).alias("low"),
        F.greatest("high", carried_number).alias("high"),
        F.struct("last.at", "last.number", F.coalesce(slice_start(F.col("next_at"), DAY_MICROS), end).alias("until")).alias("last"),
    )
    total = pieces.groupBy("node_id", "day").agg(
        F.sum("held").alias("held"), F.sum("area").alias("area"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("last").alias("last")
    )
    # Rounding must not move an average out of the range of its numbers.
    average = F.least(F.greatest(F.col("area") / (F.col("held") / DAY_MICROS), "low"), "high")
    last_day = F.greatest(F.col("day"), slice_start(F.col("last.until") - 1, DAY_MICROS))
    days = total.select("node_id", F.col("day").alias("read_on"), average.alias("average"), "held", "last", F.explode(F.sequence("day", last_day, F.lit(DAY_MICROS))).alias("day"))
    own_day = F.col("day") == F.col("read_on")
    return days.select(
        "node_id",
        date_of_micros(F.col("day")).alias("day"),
        F.when(own_day, F.col("average")).otherwise(F.col("last.number")).alias("average"),
        (F.when(own_day, F.col("held")).otherwise(F.least("last.until", F.col("day") + DAY_MICROS) - F.col("day")) / 1e6).alias("held_seconds"),
    )


def side_of_limits() -> Column:
    """``low`` or ``high`` for a number outside the limits stored with it, else null; a null limit does not bound."""
    number = numeric_value()
    return F.when(number < F.col("min_value").cast("double"), "low").when(number > F.col("max_value").cast("double"), "high")


def out_of_range_readings(readings: DataFrame) -> DataFrame:
    """Live readings whose number lies outside the limits stored with them."""
    columns = ["id", "node_id", "display_name", "timestamp", "value", "min_value", "max_value"]
    return readings.select(*columns, side_of_limits().alias("side")).filter(F.col("side").isNotNull())


def alarm_context(alarms: DataFrame, readings: DataFrame, history: DataFrame) -> DataFrame:
    """Every alarm with the last reading of its source tag at or before the event, if there is one."""
    kept = ["id", "server_id", "source_node", "condition_name", "severity", "event_time"]
    shown = F.struct("value", "data_type", "quality", F.col("timestamp").alias("reading_time"))
    stored = _both(readings, history, ["id", "node_id", "timestamp", "value", "data_type", "quality"]).filter("timestamp IS NOT NULL")
    # Of readings at one time the live one, then that of the smallest id, comes last and counts; alarms follow them.
    series = stored.select(
        "node_id", micros(F.col("timestamp")).alias("at"), F.when(F.col("source") == "live", 1).otherwise(0).alias("step"),
        (-F.col("id")).alias("turn"), shown.alias("reading"), F.lit(None).cast(alarms.select(F.struct(*kept)).schema[0].dataType).alias("alarm"),
    )
    placed = F.col("source_node").isNotNull() & F.col("event_time").isNotNull()
    events = alarms.filter(placed).select(
        F.col("source_node").alias("node_id"), micros(F.col("event_time")).alias("at"), F.lit(2).alias("step"),
        F.col("id").alias("turn"), F.lit(None).cast(series.schema["reading"].dataType).alias("reading"), F.struct(*kept).alias("alarm"),
    )
    found = last_known(series.unionByName(events), ["node_id"], ["at", "step", "turn"], "reading", MINUTE_MICROS)
    context = found.filter(F.col("alarm").isNotNull()).select("alarm.*", "reading.*")
    unplaced = alarms.filter(~placed).select(*kept)
    return context.unionByName(unplaced, allowMissingColumns=True)


# DuckDB statements of the same rules, used to check the Spark plans.
ALL_READINGS_SQL = """
WITH both_tables AS (
  SELECT 'live' AS source, id, node_id, display_name, value, data_type, timestamp, quality, server_timestamp FROM readings
  UNION ALL
  SELECT 'history', id, node_id, display_name, value, data_type, timestamp, quality, server_timestamp FROM history
)
SELECT * FROM both_tables WHERE timestamp IS NULL
UNION ALL
SELECT * FROM (
  SELECT * FROM both_tables WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY source = 'live' DESC, id) = 1
)
"""

NUMERIC_SQL = """
CASE WHEN data_type IN ('Double', 'Single', 'Decimal', 'SByte', 'Byte', 'Int16', 'UInt16', 'Int32', 'UInt32', 'Int64', 'UInt64')
  AND regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(trim(value, ' ') AS DOUBLE)) THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END
"""

_NUMBERS_SQL = f"SELECT * FROM (SELECT node_id, timestamp, {NUMERIC_SQL} AS number FROM ({ALL_READINGS_SQL})) WHERE number IS NOT NULL"

VALUE_RANGES_SQL = f"""
SELECT node_id, CAST(timestamp AS DATE) AS reading_date, min(number) AS min_value, max(number) AS max_value, count(*) AS value_count
FROM ({_NUMBERS_SQL}) GROUP BY ALL
"""

DAILY_AVERAGES_SQL = f"""
WITH spans AS (
  SELECT node_id, number, timestamp AS since,
    coalesce(lead(timestamp) OVER (PARTITION BY node_id ORDER BY timestamp), TIMESTAMP '2024-01-31 00:00:00') AS until
  FROM ({_NUMBERS_SQL}) WHERE timestamp < TIMESTAMP '2024-01-31 00:00:00'
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM spans
), pieces AS (
  SELECT node_id, day, number, date_diff('microsecond', greatest(since, day), least(until, day + INTERVAL 1 DAY)) / 1e6 AS held FROM days
)
SELECT node_id, CAST(day AS DATE) AS day, sum(number * (held / 86400)) / (sum(held) / 86400) AS average, sum(held) AS held_seconds
FROM pieces GROUP BY ALL
"""

OUT_OF_RANGE_READINGS_SQL = f"""
SELECT id, node_id, display_name, timestamp, value, min_value, max_value,
  CASE WHEN number < CAST(min_value AS DOUBLE) THEN 'low' ELSE 'high' END AS side
FROM (SELECT *, {NUMERIC_SQL} AS number FROM readings)
WHERE number < CAST(min_value AS DOUBLE) OR number > CAST(max_value AS DOUBLE)
"""

ALARM_CONTEXT_SQL = f"""
SELECT a.id, a.server_id, a.source_node, a.condition_name, a.severity, a.event_time,
  r.value, r.data_type, r.quality, r.timestamp AS reading_time
FROM alarms a ASOF LEFT JOIN (SELECT * FROM ({ALL_READINGS_SQL}) WHERE timestamp IS NOT NULL) r
  ON a.source_node = r.node_id AND a.event_time >= r.timestamp
"""

"""Latest values: the newest reading per tag, as the latest-value view shows it.

All of these pick one row per key with :func:`latest_by`, a partially
aggregated maximum, so a hot tag never gathers in one task.  A null time
counts as later than any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.ordering import latest_by, newest_first_key
from plantlog.functions.timeutil import ntz
from plantlog.operators.samples import NORMALIZED_SAMPLES_SQL, normalized_columns, quality_gate

LATEST_COLUMNS = ["node_id", "display_name", "value", "data_type", "timestamp", "quality", "server_timestamp"]
LATEST_SCHEMA = (
    "node_id STRING, display_name STRING, value STRING, data_type STRING, timestamp TIMESTAMP_NTZ, quality STRING, server_timestamp TIMESTAMP_NTZ"
)
# What the stored form of a sample is made from.
SAMPLE_COLUMNS = [
    "display_name", "value_type", "v_double", "v_long", "v_bool", "v_text", "status_code", "collected_at", "server_timestamp",
]


def latest_per_node(readings: DataFrame) -> DataFrame:
    """The newest stored row of every node id; ties go to the higher id."""
    return latest_by(readings, ["node_id"], newest_first_key("timestamp") + [F.col("id")], LATEST_COLUMNS)


def values_as_of(readings: DataFrame, at: datetime | str) -> DataFrame:
    """The last stored row of every node at or before ``at``; null times take no part."""
    rows = readings.filter(F.col("timestamp") <= ntz(at))
    return latest_by(rows, ["node_id"], [F.col("timestamp"), F.col("id")], LATEST_COLUMNS)


def latest_with_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """The newest row per node across live readings and the archive.

    Ties in time go to the live row, then to the higher id within its table.
    """
    cols = LATEST_COLUMNS + ["id"]
    both = readings.select(*cols, F.lit("live").alias("source")).unionByName(
        history.select(*cols, F.lit("history").alias("source"))
    )
    order = newest_first_key("timestamp") + [F.col("source") == "live", F.col("id")]
    return latest_by(both, ["node_id"], order, LATEST_COLUMNS + ["source"])


def newest_good_samples(samples: DataFrame, keys: list[str]) -> DataFrame:
    """The newest gate-passing sample per ``keys`` in stored form; only these are rendered as text.

    Repeated deliveries of one ``seq`` are identical rows, so they cannot
    change which row is newest and need no deduplication here.
    """
    passing = quality_gate(samples).filter(F.col("node_id").isNotNull())
    newest = latest_by(passing, keys, newest_first_key("collected_at") + [F.col("seq")], SAMPLE_COLUMNS)
    return newest.select(*keys, *normalized_columns())


def current_good_values(samples: DataFrame) -> DataFrame:
    """The current good value of every tag id, over all servers."""
    return newest_good_samples(samples, ["node_id"]).select(*LATEST_COLUMNS)


def latest_per_server_node(samples: DataFrame) -> DataFrame:
    """The newest good value of every (server, tag), keeping servers apart."""
    return newest_good_samples(samples, ["server_id", "node_id"]).drop("server_timestamp")


# DuckDB statements of the same rules, used to check the Spark plans.
def _latest_sql(source: str, keys: str, order: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM ({source})
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1
"""


_NEWEST = "timestamp DESC NULLS FIRST"
_LATEST_COLS = "node_id, display_name, value, data_type, timestamp, quality, server_timestamp"

LATEST_PER_NODE_SQL = _latest_sql("SELECT * FROM readings", "node_id", f"{_NEWEST}, id DESC", _LATEST_COLS)

VALUES_AS_OF_SQL = _latest_sql(
    "SELECT * FROM readings WHERE timestamp <= TIMESTAMP '2024-01-30 12:00:00'",
    "node_id",
    "timestamp DESC, id DESC",
    _LATEST_COLS,
)

LATEST_WITH_HISTORY_SQL = _latest_sql(
    f"""SELECT {_LATEST_COLS}, id, 'live' AS source FROM readings
        UNION ALL SELECT {_LATEST_COLS}, id, 'history' AS source FROM history""",
    "node_id",
    f"{_NEWEST}, (source = 'live') DESC, id DESC",
    _LATEST_COLS + ", source",
)


_GOOD_SAMPLES_SQL = f"SELECT * FROM ({NORMALIZED_SAMPLES_SQL}) WHERE good AND node_id IS NOT NULL"

CURRENT_GOOD_VALUES_SQL = _latest_sql(_GOOD_SAMPLES_SQL, "node_id", f"{_NEWEST}, seq DESC", _LATEST_COLS)

LATEST_PER_SERVER_NODE_SQL = _latest_sql(
    _GOOD_SAMPLES_SQL,
    "server_id, node_id",
    f"{_NEWEST}, seq DESC",
    "server_id, node_id, display_name, value, data_type, timestamp, quality",
)

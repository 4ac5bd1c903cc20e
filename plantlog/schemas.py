"""Declared schemas of every table the historian reads or writes.

Schemas are always declared, never inferred.  Timestamps carry no zone
(``TIMESTAMP_NTZ``), so results never depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# The standard run instant the monitoring and maintenance jobs use by default.
AS_OF = datetime(2024, 1, 31, 0, 0, 0)

# The standard Objects folder every address-space walk starts from.
OBJECTS_FOLDER = "i=85"

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_DEC = T.DecimalType(15, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


READINGS = _schema(
    ("id", _L),
    ("node_id", _S),
    ("display_name", _S),
    ("value", _S),
    ("data_type", _S),
    ("timestamp", _TS),
    ("quality", _S),
    ("server_timestamp", _TS),
    ("namespace_uri", _S),
    ("browse_name", _S),
    ("unit_of_measure", _S),
    ("min_value", _DEC),
    ("max_value", _DEC),
)

# The narrow form a collector writes when it creates the live table itself.
READINGS_NARROW = ["id", "node_id", "display_name", "value", "data_type", "timestamp", "quality"]

HISTORY = _schema(
    ("id", _L),
    ("node_id", _S),
    ("display_name", _S),
    ("value", _S),
    ("data_type", _S),
    ("timestamp", _TS),
    ("quality", _S),
    ("server_timestamp", _TS),
    ("archive_date", _DATE),
)

SERVERS = _schema(
    ("id", _L),
    ("server_name", _S),
    ("endpoint_url", _S),
    ("server_uri", _S),
    ("product_name", _S),
    ("product_version", _S),
    ("last_connected", _TS),
    ("is_active", _B),
    ("connection_status", _S),
    ("certificate_thumbprint", _S),
)

SERVER_REQUESTS = T.StructType([T.StructField("request_seq", _L, True)] + SERVERS.fields[1:])

NODES = _schema(
    ("id", _L),
    ("server_id", _L),
    ("node_id", _S),
    ("display_name", _S),
    ("browse_name", _S),
    ("node_class", _S),
    ("data_type", _S),
    ("access_level", _I),
    ("user_access_level", _I),
    ("namespace_index", _I),
    ("namespace_uri", _S),
    ("description", _S),
    ("is_monitored", _B),
    ("sampling_interval", _I),
    ("created_at", _TS),
    ("updated_at", _TS),
)

NODE_CHANGES = _schema(
    ("change_seq", _L),
    ("server_id", _L),
    ("node_id", _S),
    ("display_name", _S),
    ("description", _S),
    ("is_monitored", _B),
    ("sampling_interval", _I),
    ("updated_at", _TS),
)

ALARMS = _schema(
    ("id", _L),
    ("server_id", _L),
    ("source_node", _S),
    ("alarm_type", _S),
    ("severity", _I),
    ("message", _S),
    ("condition_name", _S),
    ("active_state", _B),
    ("acknowledged", _B),
    ("event_time", _TS),
    ("receive_time", _TS),
    ("retain", _B),
)

RAW_SAMPLES = _schema(
    ("seq", _L),
    ("server_id", _L),
    ("node_id", _S),
    ("display_name", _S),
    ("value_type", _S),
    ("v_double", _D),
    ("v_long", _L),
    ("v_bool", _B),
    ("v_text", _S),
    ("status_code", _L),
    ("collected_at", _TS),
    ("server_timestamp", _TS),
)

EDGES = _schema(
    ("server_id", _L),
    ("parent_id", _S),
    ("ordinal", _L),
    ("node_id", _S),
    ("node_class", _S),
    ("display_name", _S),
)

NAMESPACES = _schema(
    ("server_id", _L),
    ("namespace_index", _I),
    ("namespace_uri", _S),
)

# Every table by name: the five stored tables first, then the landed inputs.
TABLES: dict[str, T.StructType] = {
    "readings": READINGS,
    "history": HISTORY,
    "servers": SERVERS,
    "nodes": NODES,
    "alarms": ALARMS,
    "raw_samples": RAW_SAMPLES,
    "edges": EDGES,
    "namespaces": NAMESPACES,
    "server_requests": SERVER_REQUESTS,
    "node_changes": NODE_CHANGES,
}

STORED_TABLES = ["readings", "history", "servers", "nodes", "alarms"]

# Declared length limits, in characters, per stored table (VARCHAR(n) columns).
LIMITS: dict[str, dict[str, int]] = {
    "readings": {
        "node_id": 200,
        "display_name": 200,
        "data_type": 50,
        "quality": 50,
        "namespace_uri": 500,
        "browse_name": 200,
        "unit_of_measure": 50,
    },
    "servers": {
        "server_name": 200,
        "endpoint_url": 500,
        "server_uri": 500,
        "product_name": 200,
        "product_version": 100,
        "connection_status": 50,
        "certificate_thumbprint": 100,
    },
    "nodes": {
        "node_id": 200,
        "display_name": 200,
        "browse_name": 200,
        "node_class": 50,
        "data_type": 100,
        "namespace_uri": 500,
    },
    "alarms": {
        "source_node": 200,
        "alarm_type": 100,
        "condition_name": 200,
    },
}

# Columns that must not be null, per stored table.
REQUIRED: dict[str, list[str]] = {
    "readings": ["node_id"],
    "history": ["node_id", "timestamp"],
    "servers": ["server_name", "endpoint_url"],
    "nodes": ["node_id"],
    "alarms": [],
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Column defaults of the stored tables; "as_of" stands for the run instant.
DEFAULTS: dict[str, dict[str, object]] = {
    "readings": {"timestamp": "as_of"},
    "servers": {"last_connected": "as_of", "is_active": True, "connection_status": "Unknown"},
    "nodes": {"is_monitored": False, "sampling_interval": 1000, "created_at": "as_of", "updated_at": "as_of"},
    "alarms": {"acknowledged": False, "receive_time": "as_of", "retain": False},
    "history": {},
}

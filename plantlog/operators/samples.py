"""From landed samples to the stored reading form.

Landed samples carry a typed value (at most one of ``v_double``, ``v_long``,
``v_bool`` and ``v_text``), a status code and the collection time.  The
quality gate keeps Good and Good sub-codes; normalisation renders the value
as text, names its type and status and fills a missing display name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.status import is_good, status_name
from plantlog.functions.values import has_value, value_text


def quality_gate(samples: DataFrame) -> DataFrame:
    """Samples whose status is Good or a Good sub-code, all columns unchanged."""
    return samples.filter(is_good("status_code"))


def rejected_samples(samples: DataFrame) -> DataFrame:
    """Samples failing the gate, a null code included, with their status name."""
    return samples.filter(~is_good("status_code")).select(
        "seq", "server_id", "node_id", "display_name", "status_code", status_name("status_code").alias("quality")
    )


def normalized_columns() -> list:
    """The stored-form expressions of a landed sample, in reading column names."""
    v = [F.col(c) for c in ("v_double", "v_long", "v_bool", "v_text")]
    return [
        F.coalesce(F.col("display_name"), F.lit("Unknown")).alias("display_name"),
        value_text(*v).alias("value"),
        F.when(has_value(*v), F.col("value_type")).otherwise(F.lit("Unknown")).alias("data_type"),
        F.col("collected_at").alias("timestamp"),
        status_name("status_code").alias("quality"),
        F.col("server_timestamp"),
    ]


def normalize_readings(samples: DataFrame) -> DataFrame:
    """One stored-form row per sample, whatever its status."""
    return samples.select("seq", "node_id", *normalized_columns())


# DuckDB statement of the same rules, used to check the Spark plans.  It reads
# a view named raw_samples and yields the stored form of every sample together
# with seq, server_id, status_code and node_id.
_DUCK_VALUE = r"""
CASE
  WHEN v_double IS NOT NULL THEN
    CASE
      WHEN isnan(v_double) THEN 'NaN'
      WHEN v_double = 0 THEN '0'
      WHEN isinf(v_double) THEN CASE WHEN v_double > 0 THEN 'Infinity' ELSE '-Infinity' END
      ELSE (CASE WHEN v_double < 0 THEN '-' ELSE '' END) ||
        CASE
          WHEN strpos(_a, 'e') = 0 THEN regexp_replace(_a, '\.0$', '')
          WHEN _p >= length(_dg) THEN _dg || repeat('0', _p - length(_dg))
          WHEN _p <= 0 THEN '0.' || repeat('0', -_p) || _dg
          ELSE substr(_dg, 1, _p) || '.' || substr(_dg, _p + 1)
        END
    END
  WHEN v_long IS NOT NULL THEN CAST(v_long AS VARCHAR)
  WHEN v_bool IS NOT NULL THEN CASE WHEN v_bool THEN 'True' ELSE 'False' END
  WHEN v_text IS NOT NULL THEN v_text
  ELSE 'null'
END
"""

DUCK_STATUS_NAME = """
CASE
  WHEN {c} IS NULL THEN NULL
  WHEN {c} = 0 THEN 'Good'
  WHEN {c} = 3145728 THEN 'GoodClamped'
  WHEN {c} = 1073741824 THEN 'Uncertain'
  WHEN {c} = 2147483648 THEN 'Bad'
  ELSE '0x' || lpad(upper(hex({c})), CAST(greatest(8, length(hex({c}))) AS INTEGER), '0')
END
"""

def normalized_sql(source: str, timestamp: str = "collected_at") -> str:
    """The stored form of the rows of ``source``, which has the landed-sample columns."""
    return f"""
SELECT *,
  coalesce(display_name, 'Unknown') AS norm_display_name,
  {_DUCK_VALUE} AS value,
  CASE WHEN v_double IS NOT NULL OR v_long IS NOT NULL OR v_bool IS NOT NULL OR v_text IS NOT NULL
       THEN value_type ELSE 'Unknown' END AS data_type,
  {timestamp} AS timestamp,
  {DUCK_STATUS_NAME.format(c="status_code")} AS quality,
  coalesce(status_code >= 0 AND status_code < 1073741824, false) AS good
FROM (
  SELECT *,
    rtrim(replace(split_part(_a, 'e', 1), '.', ''), '0') AS _dg,
    TRY_CAST(split_part(_a, 'e', 2) AS INTEGER) + 1 AS _p
  FROM (SELECT *, CAST(abs(v_double) AS VARCHAR) AS _a FROM {source})
)
"""


NORMALIZED_SAMPLES_SQL = f"""
SELECT seq, server_id, node_id, status_code, norm_display_name AS display_name, value, data_type,
  timestamp, quality, server_timestamp, good
FROM ({normalized_sql("raw_samples")})
"""

QUALITY_GATE_SQL = """
SELECT * FROM raw_samples
WHERE coalesce(status_code >= 0 AND status_code < 1073741824, false)
"""

REJECTED_SAMPLES_SQL = f"""
SELECT seq, server_id, node_id, display_name, status_code,
  {DUCK_STATUS_NAME.format(c="status_code")} AS quality
FROM raw_samples
WHERE NOT coalesce(status_code >= 0 AND status_code < 1073741824, false)
"""

NORMALIZE_READINGS_SQL = f"""
SELECT seq, node_id, display_name, value, data_type, timestamp, quality, server_timestamp
FROM ({NORMALIZED_SAMPLES_SQL})
"""

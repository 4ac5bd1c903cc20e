"""Column defaults: what an insert that omits a column stores.

A default fills a column the incoming frame does not have; a column that is
present keeps its values, explicit nulls included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog import schemas
from plantlog.functions.timeutil import ntz
from plantlog.sources.tables import conform


def apply_defaults(df: DataFrame, table: str, as_of: datetime | str) -> DataFrame:
    """Add every defaulted column of ``table`` that ``df`` omits, then conform to the declared schema."""
    types = {f.name: f.dataType for f in schemas.TABLES[table].fields}
    out = df
    for col, value in schemas.DEFAULTS.get(table, {}).items():
        if col in df.columns:
            continue
        literal = ntz(as_of) if value == "as_of" else F.lit(value).cast(types[col])
        out = out.withColumn(col, literal)
    return conform(out, table)

"""Staged tables: materialise an intermediate result once and cut its lineage.

A staged frame is written as Parquet under the session's shared checkpoint
folder and read back, so later uses neither recompute it nor depend on the
executors that produced it.  Unlike ``Dataset.checkpoint``, which runs an
unpersisted plan twice (once to count, once to save), the plan runs once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from plantlog.session import checkpoint_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the checkpoint area and return it read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/plantlog-stage/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

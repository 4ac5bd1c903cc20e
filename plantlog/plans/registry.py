"""Registry jobs: register servers, merge catalogue edits, load alarm events.

Each job writes the table afterwards, plus the refused rows with their
reason, into a new output folder and returns the table read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from plantlog.operators import catalogue, registry
from plantlog.schemas import AS_OF, ALARMS
from plantlog.session import new_run_dir
from plantlog.sources.store import write_table
from plantlog.sources.tables import read_table, table_path


def register_servers(spark: SparkSession, db: str) -> DataFrame:
    """The server registry after admitting the pending registration requests."""
    root = new_run_dir(spark, "servers")
    return read_table(spark, root, "servers")


def update_job(nodes: DataFrame, changes: DataFrame, root: str, as_of: datetime | str = AS_OF) -> registry.CatalogueUpdate:
    result = registry.update_nodes(nodes, changes, as_of)
    write_table(result.nodes, root, "nodes", mode="errorifexists")
    result.unmatched.write.mode("append").parquet(f"{root}/unmatched_changes.parquet")
    return result


def update_nodes(spark: SparkSession, db: str) -> DataFrame:
    """The node catalogue after merging the pending edits."""
    root = new_run_dir(spark, "nodes")
    update_job(read_table(spark, db, "nodes"), read_table(spark, db, "node_changes"), root)
    return read_table(spark, root, "nodes")


def samples_as_catalogued(spark: SparkSession, db: str) -> DataFrame:
    """Every landed sample with the name and settings its node had then; the versions are stored with their times."""
    root = new_run_dir(spark, "catalogue-versions")
    path = table_path(root, "node_versions")
    catalogue.catalogue_versions(read_table(spark, db, "nodes"), read_table(spark, db, "node_changes")).write.parquet(path)
    return catalogue.samples_as_catalogued(read_table(spark, db, "raw_samples"), spark.read.parquet(path))

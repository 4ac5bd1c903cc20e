"""Session set-up and the shared folders a job writes to.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; jobs read
it from the session and never pick a machine-local folder there.  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting naming the folder that jobs write their output tables into.
OUTPUT_DIR_SETTING = "spark.plantlog.outputDir"


def build_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "plantlog") -> SparkSession:
    """A local session configured the way the historian's jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantlog-ckpt-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job's output tables.

    Taken from ``spark.plantlog.outputDir`` when set, else from the shared
    checkpoint folder.  Each call names a folder no earlier run used.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/plantlog-output"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for zoneless timestamps,
# ANSI arithmetic (division by zero raises, so untrusted values go through try_* functions),
# and adaptive execution for runtime join selection, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for large inputs on a cluster with ``total_cores`` executor cores.

    Shuffles start with several partitions per core (adaptive execution merges the small
    ones towards 128 MB), scans split files into 256 MB partitions, and skewed join
    partitions above 256 MB are split.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    }


def build_session(app_name: str = "martflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables use this folder, never a
    machine-local temporary directory. When nothing is configured and Spark runs
    in local mode (tests, a laptop), a private folder is created and registered
    as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared working folder (one per call)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

"""Spark session settings the jobs rely on.

Jobs run on any session.  ``configure`` only fills in settings that are
unset, so a cluster's own choices (shuffle partitions, checkpoint folder,
warehouse folder) always win.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock, ANSI arithmetic, adaptive
# execution with skew splitting and runtime partition coalescing.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Parquet sizes on disk are compressed; scale them up so a table is only
    # broadcast when its decompressed size is within the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Streaming state (deduplication keys, per-key aggregates) on local disk
    # of each executor, checkpointed with the query, instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply DEFAULTS where the session has no value of its own."""
    for key, value in DEFAULTS.items():
        if key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "cardlake", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (UI off, small shuffles)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative and multi-branch jobs cut lineage by writing tables into this
    folder (see ``materialize``).  The setting belongs to the cluster; a
    local session without one gets a folder under its warehouse directory.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the session's warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/cardlake/{purpose}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, purpose: str, source_dir: str, root: str | None = None) -> str:
    """Where a job keeps its tables and progress: the same folder each time it runs over the same feeds.

    That is ``root/purpose`` if the caller names a root, else a folder of its own
    for every feed folder, under the session's warehouse.
    """
    if root:
        return f"{root.rstrip('/')}/{purpose}"
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/cardlake/{purpose}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df, purpose: str):
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` does and survives lost executors
    (the files are on shared storage).  Unlike a checkpoint, the re-read
    DataFrame claims no partitioning: a checkpoint taken under adaptive
    execution can claim the pre-coalescing partitioning, and a later join
    that trusts it pairs the wrong partitions.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

"""Spark session settings shared by jobs and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every flowcase job relies on: UTC wall clock for epoch-aligned
# windows, adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast conversion), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpointed frames are removed from the checkpoint folder once they are
    # no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (window aggregates, join buffers, per-user state) lives in
    # RocksDB, off the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Streaming session windows: merge sessions inside each partition before
    # the shuffle, so a busy user arrives pre-merged.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(app_name: str = "flowcase", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the flowcase defaults, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    put stream checkpoints and lineage-cutting tables below it, so it must be a
    location every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, setting ``fallback`` only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")

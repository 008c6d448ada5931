"""SparkSession factory with configuration tuned for the cohortloom jobs.

The library works with any session; these settings only tune performance and memory usage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prevent long-running streams from accumulating checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when not already set by the cluster or spark-submit.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Preserve parallelism on small inputs instead of coalescing a stage into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Allow cached micro-batches to be coalesced, which reduces the number of output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # ICU case mappings take seconds to build per executor. The JVM's differ only for rare letters.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state holds one row per customer, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    settings = settings or {}
    builder = SparkSession.builder.appName("cohortloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **settings}).getOrCreate()

    # AQE coalesces shuffle partitions but never adds any, so start with a high partition count.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": max(
            200, 3 * spark.sparkContext.defaultParallelism
        )
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in {**DEFAULT_SETTINGS, **shuffle_settings}.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

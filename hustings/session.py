"""Build a Spark session with the default configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming quarantine keeps IDs in state indefinitely, so store them on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reports and streams repeatedly run many different plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("hustings")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()

    # In local mode, the default of 200 shuffle partitions gives a stream hundreds of state stores.
    sc = spark.sparkContext
    partitions_conf_key = "spark.sql.shuffle.partitions"
    if (
        sc.master.startswith("local")
        and spark.conf.get(partitions_conf_key, None) is None
    ):
        spark.conf.set(partitions_conf_key, sc.defaultParallelism)
    return spark

"""A Spark session configured for these jobs.

The settings are the ones the jobs' plans rely on at scale: adaptive execution (run-
time broadcast of small join sides, coalescing of small shuffle partitions, splitting
of skewed partitions), a UTC session time zone (all timestamps are UTC), and the
RocksDB state store for the streaming jobs, whose per-status state must not live on
the JVM heap.  Values already set by the cluster are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to a target size rather than to the core count, so a
    # large shuffle keeps ~128 MB partitions and a small one collapses to a few.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "tidewater", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    return spark

"""Session settings the jobs are designed for.

At 100 TB the jobs rely on adaptive execution: shuffle partitions are sized
at runtime from ``advisoryPartitionSizeInBytes``, joins become broadcasts only
when a side measures under the threshold, skewed join partitions are split,
and the ``rebalance`` hint used by partitioned writes can split hot dates.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Upper bound before coalescing; AQE merges small partitions at runtime.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder (overrides win)."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder

"""Spark session creation and configuration."""

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly and per-minute batches are small but span many directories, so file creation dominates the cost.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep keyed state on executor disks and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_spark_session(app_name: str = "brewline") -> SparkSession:
    """Get or create a session with AQE skew handling. Master, memory and catalog are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RUNTIME_SETTINGS)
        .getOrCreate()
    )

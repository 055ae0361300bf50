"""Default Spark session configuration for the jobs. Values set by the deployment always take precedence."""

from pyspark.sql import SparkSession

DEFAULTS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a skewed partition takes more work than its size suggests.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when every dimension partition is within this size, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike INT96, this encoding has min/max statistics, so timestamp filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that writes to only a few partitions keeps a writer open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state is never evicted, so keep it on disk in RocksDB and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These take effect only at session creation, so the code that builds the session must apply them.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` for any keys that are not already set, and return the session."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

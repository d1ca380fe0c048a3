"""Spark session configuration tuned for raster tile workloads."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every ID seen so far and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

ACTION_SETTINGS = {
    # A narrow row such as a tile key represents hundreds of cells, so even small shuffles benefit from parallelism.
    MIN_PARTITION_SIZE: "128k",
    # A Python worker uses several times the batch size in memory once the cells are converted to floats.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "verdigrid", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def defaults(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply ``ACTION_SETTINGS`` and ``settings`` without overriding values the user has set."""
    settings = {
        **ACTION_SETTINGS,
        **(_local_settings(spark) if is_local(spark) else {}),
        **(settings or {}),
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return overrides for local mode, where 200 shuffle partitions and parallel file listing only add overhead."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }

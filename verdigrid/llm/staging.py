"""Staging tables that materialize intermediate results to shared storage, so they survive executor loss."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from verdigrid.session import defaults
from verdigrid.storage.files import get_local_write_options
from verdigrid.storage.scratch import (
    MaterializedFrame,
    materialize_with_stats,
    create_scratch_folder,
)

_SPARK_CONF = {
    # Upstream shuffle files are never read once a table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# A single row can be several megabytes, so cap row groups by size and start checking the size early.
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 2}


def materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to the new folder ``path`` and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    with defaults(spark, _SPARK_CONF):
        frame.write.options(
            **get_local_write_options(spark), **_PARQUET_OPTIONS
        ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Call :func:`materialize_to_parquet` on a unique path under ``folder``, by default an application-scoped scratch folder."""
    return materialize_to_parquet(
        frame,
        f"{folder or create_scratch_folder(frame.sparkSession).qualified()}/{uuid.uuid4().hex}",
    )


def observed(
    frame: DataFrame, folder: str | None = None, /, **facts: str
) -> MaterializedFrame:
    """Materialize ``frame`` with :func:`stored`, collecting the row count and the SQL aggregates ``facts`` during the write."""
    return materialize_with_stats(frame, keep=lambda df: stored(df, folder), **facts)


def compute_partition_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return enough partitions to keep each within about ``target_size`` and to use every core."""
    return max(
        math.ceil((total_size or 0) / target_size),
        spark.sparkContext.defaultParallelism,
    )

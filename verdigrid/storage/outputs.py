"""Plain Parquet writers. Existing output is never overwritten, so each run needs its own output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from verdigrid.functions.sql import with_exprs
from verdigrid.session import MIN_PARTITION_SIZE, defaults
from verdigrid.storage.files import get_local_write_options

# Limiting the cells per row group bounds reader memory and lets key filters skip most of a file.
_ROW_GROUP_CELLS = 1 << 20


def parquet_writer(rows: DataFrame, row_cells: int | None = None) -> DataFrameWriter:
    """Return a Parquet writer. For tile data, ``row_cells`` is the number of cells per row."""
    writer = rows.write.format("parquet").options(
        **get_local_write_options(rows.sparkSession)
    )
    if row_cells:
        writer = writer.option(
            "parquet.block.row.count.limit", max(_ROW_GROUP_CELLS // row_cells, 1)
        )
        writer = writer.option("parquet.enable.dictionary", False)
    return writer


def write_parquet(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str] = (),
    row_cells: int | None = None,
    add: bool = False,
) -> None:
    """Write ``rows`` to a new folder using :func:`parquet_writer`. With ``add``, append if the folder exists."""
    # In a partitioned write, even a few rows can produce a separate file, so higher parallelism helps.
    with defaults(
        rows.sparkSession, {MIN_PARTITION_SIZE: "2k"} if partitions else None
    ):
        parquet_writer(rows, row_cells).save(
            path, mode="append" if add else None, partitionBy=list(partitions) or None
        )


def write_table(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str] = (),
    row_cells: int | None = None,
) -> DataFrame:
    """Write ``rows`` with :func:`write_parquet` and return a DataFrame that reads them back."""
    write_parquet(rows, path, partitions, row_cells)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return restore_empty_partition_values(written_df, partitions).select(*rows.columns)


def restore_empty_partition_values(
    df: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Restore empty strings in partition columns, which Spark reads back as null."""
    fill_exprs = {
        name: f"coalesce({name}, '')"
        for name, dtype in df.dtypes
        if dtype == "string" and name in partitions
    }
    return with_exprs(df, **fill_exprs) if fill_exprs else df

"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from verdigrid.functions.sql import aliased_exprs
from verdigrid.session import defaults, is_local
from verdigrid.storage.files import TemporaryFolder
from verdigrid.storage.outputs import write_table

BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, size and custom aggregates, all collected during the write.

    ``in_range`` is a predicate that checks each ``ranged`` column against this DataFrame's min and max
    values. Apply it to the other side of a join, where it can be pushed down to the scan.
    """

    frame: DataFrame
    rows: int
    size: int
    facts: dict[str, Any]
    in_range: Column

    @property
    def small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge hint otherwise."""
        return F.broadcast(self.frame) if self.small else self.frame.hint("merge")


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``.

    If that is unset, a folder on the session's default file system serves until the application ends.
    On a cluster that mustn't be each machine's own disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            hadoop_conf = sc._jsc.hadoopConfiguration()
            if hadoop_conf.get("fs.defaultFS").startswith("file:") and not is_local(
                spark
            ):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = TemporaryFolder(
                spark, hadoop_conf.get("hadoop.tmp.dir")
            ).qualified()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder that is accessible to all executors."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder that lasts until the application ends."""
    return str(output) if output else create_scratch_folder(spark).qualified()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    with defaults(frame.sparkSession):
        return frame.checkpoint()


def scratch_table(frame: DataFrame, row_cells: int | None = None) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table. Prefer this to :func:`checkpoint` for iterative state.

    A checkpoint inherits its plan's size estimate. Self-joins square that estimate on every iteration
    until query planning stalls, whereas a table's estimate comes from its file sizes.
    """
    return write_table(
        frame,
        f"{create_scratch_folder(frame.sparkSession).qualified()}/rows",
        row_cells=row_cells,
    )


def materialize_with_stats(
    frame: DataFrame,
    /,
    ranged: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    **agg_exprs: str,
) -> MaterializedFrame:
    """Materialize ``frame`` using ``keep``, collecting its size, the min/max of ``ranged`` columns and ``agg_exprs``."""
    # Collect timestamps as epoch microseconds to avoid time zone conversion.
    timestamp_cols = {name for name, dtype in frame.dtypes if dtype == "timestamp"}
    value_exprs = {
        name: f"unix_micros({name})" if name in timestamp_cols else name
        for name in ranged
    }
    range_exprs = {
        f"_range_{name}": f"array(min({expr}), max({expr}))"
        for name, expr in value_exprs.items()
    }
    observation = Observation()
    metrics = aliased_exprs(
        _rows="count(*)",
        _size=f"sum({row_size_expr(frame)})",
        **range_exprs,
        **agg_exprs,
    )
    materialized_df = keep(frame.observe(observation, *metrics))
    stats, in_range = observation.get, F.lit(True)
    for name in ranged:
        bounds = map(F.lit, stats.get(f"_range_{name}") or (None, None))
        in_range &= F.col(name).between(
            *(map(F.timestamp_micros, bounds) if name in timestamp_cols else bounds)
        )
    agg_values = {name: stats.get(name) for name in agg_exprs}
    return MaterializedFrame(
        materialized_df,
        stats.get("_rows") or 0,
        stats.get("_size") or 0,
        agg_values,
        in_range,
    )


def row_size_expr(frame: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of a row of ``frame``, in bytes."""
    return " + ".join(
        ["16L", *(_size(f"`{field.name}`", field.dataType) for field in frame.schema)]
    )


def _size(expr: str, dtype: DataType) -> str:
    """Return a SQL expression that estimates the size of ``expr`` in an in-memory Spark row, in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(_size(f"{expr}.`{field.name}`", field.dataType) for field in dtype),
            ]
        )
    if isinstance(dtype, ArrayType):
        element_size = _size("_item", dtype.elementType)
        if element_size.isdigit():
            return f"24 + {element_size}L * coalesce(array_size({expr}), 0)"
        return f"24 + coalesce(aggregate({expr}, 0L, (_sum, _item) -> _sum + {element_size}), 0)"
    return "8"

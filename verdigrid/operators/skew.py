"""Mitigates data skew in aggregations and joins by salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)

# Maximum number of narrow rows per key that a join processes in one task.
JOIN_ROWS = 100_000
# Maximum number of rows from each side that are cross-joined within one salt bucket.
LANE_ROWS = 2048


@dataclass(frozen=True)
class SkewedKeys:
    """The keys whose row count exceeds a limit, each with its number of salt buckets (``lanes``).

    An instance is falsy when no keys are skewed, so callers can omit salting from their query plans.
    """

    keys: list[str]
    table: MaterializedFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], max_rows: int) -> Self:
        """Detect skewed keys by row count. Reads only the key columns and aggregates partially before the shuffle."""
        bucket_counts = df.groupBy(*keys).agg(
            *aliased_exprs(lanes=f"int(ceil(count(*) / {max_rows}))")
        )
        return cls(
            list(keys),
            materialize_with_stats(
                bucket_counts.where("lanes > 1"), widest="max(lanes)"
            ),
        )

    def __bool__(self) -> bool:
        return self.table.rows > 0

    @property
    def widest(self) -> int:
        """The number of salt buckets for the most skewed key."""
        return self.table.facts["widest"] or 1

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is skewed."""
        return df.join(self.table.for_join(), self.keys, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not skewed."""
        return df.join(self.table.for_join(), self.keys, "left_anti") if self else df

    def split(
        self, df: DataFrame, hash_cols: Sequence[str], salt_col: str = "lane"
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Hashing ``hash_cols`` keeps the salt stable across task retries."""
        return self._with_lane(
            df,
            salt_col,
            f"int(pmod(xxhash64({', '.join(hash_cols)}), coalesce(lanes, 1)))",
        )

    def repeat(self, df: DataFrame, salt_col: str = "lane") -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._with_lane(
            df, salt_col, "explode(sequence(0, coalesce(lanes, 1) - 1))"
        )

    def _with_lane(self, df: DataFrame, salt_col: str, salt_expr: str) -> DataFrame:
        if not self:
            return with_exprs(df, **{salt_col: "0"})
        return with_exprs(
            df.join(self.table.for_join(), self.keys, "left"), **{salt_col: salt_expr}
        ).drop("lanes")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    The lookup is materialized to measure its size and broadcast if it is small. Otherwise, keys with more than
    ``JOIN_ROWS`` rows are salted by hashing ``hash_cols``, and their lookup rows are replicated to each salt bucket.
    """
    lookup = (
        lookup
        if isinstance(lookup, MaterializedFrame)
        else materialize_with_stats(lookup)
    )
    skewed_keys = None if lookup.small else SkewedKeys.of(df, keys, JOIN_ROWS)
    if not skewed_keys:
        return df.join(lookup.for_join(), list(keys), how)
    replicated_lookup = skewed_keys.repeat(lookup.frame).hint("merge")
    return (
        skewed_keys.split(df, hash_cols)
        .join(replicated_lookup, [*keys, "lane"], how)
        .drop("lane")
    )


def salted_pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two possibly skewed DataFrames, distributing each skewed key's pairs over a grid of salt buckets."""
    left_skew, right_skew = (
        SkewedKeys.of(side, keys, LANE_ROWS) for side in (left, right)
    )
    if not left_skew and not right_skew:
        return left.join(right.hint("merge"), list(keys))
    left = right_skew.repeat(
        left_skew.split(left, left.columns, "left_lane"), "right_lane"
    )
    right = left_skew.repeat(
        right_skew.split(right, right.columns, "right_lane"), "left_lane"
    )
    # Salt buckets are small in bytes relative to their join output, so Spark must not coalesce their partitions.
    salted_keys = [
        *keys,
        *(["left_lane"] if left_skew else []),
        *(["right_lane"] if right_skew else []),
    ]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, *salted_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), salted_keys).drop("left_lane", "right_lane")


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_number`` in ``order_by`` order, using a range-partitioned sort to avoid a single-task window."""
    sorted_df = checkpoint(
        with_exprs(
            df.orderBy(*order_by),
            _id="monotonically_increasing_id()",
            _part="spark_partition_id()",
        )
    )
    # The global window only processes one row per partition.
    partition_stats = sorted_df.groupBy("_part").agg(
        *aliased_exprs(rows="count(*)", first="min(_id)")
    )
    offsets = partition_stats.selectExpr(
        "_part", "sum(rows) OVER (ORDER BY _part) - rows - first + 1 AS _shift"
    )
    return sorted_df.join(F.broadcast(offsets), "_part").selectExpr(
        *df.columns, "_id + _shift AS row_number"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], hash_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``, skipping files outside that key range."""
    distinct_keys = materialize_with_stats(
        keys_df.select(*keys).distinct(), ranged=keys
    )
    return lookup_join(
        df.where(distinct_keys.in_range), distinct_keys, keys, hash_cols, "left_semi"
    )

"""DataFrame helpers shared by several operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.llm.staging import observed, stored
from verdigrid.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Number of most frequent lookup keys to broadcast. Any other key accounts for at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def text_or_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def id_sort_key(column_name: str) -> Column:
    """Return an integer sort key for an id column, with nulls last."""
    return F.coalesce(F.col(column_name).cast("long"), F.lit(MAX_ID))


def pack_columns(frame: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate ``columns``."""
    return frame.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_columns(frame: DataFrame, /, **columns: Column) -> DataFrame:
    """Reverse :func:`pack_columns` and add ``columns``, replacing any original columns with the same names."""
    # Use two selects: in a single one, a name inside a lambda could resolve to an unpacked column as a lateral alias.
    computed = frame.select(
        "row", *(value.alias(f"new_{i}") for i, value in enumerate(columns.values()))
    )
    output_columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in frame.schema["row"].dataType.names
    }
    output_columns |= {
        name.lower(): F.col(f"new_{i}").alias(name) for i, name in enumerate(columns)
    }
    return computed.select(*output_columns.values())


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    frequency_column: str,
    salt_source: Column,
) -> DataFrame:
    """Inner join ``df`` with a narrow ``lookup`` table that has unique keys, tolerating any amount of key skew.

    The lookup's ``frequency_column`` gives the frequency of each key. The ``HOT_KEYS`` most frequent keys use a
    broadcast join, and their rows are salted by ``salt_source`` in the shuffle join that handles the other keys.
    """
    join_keys = list(join_keys)
    values = F.struct(*(name for name in lookup.columns if name not in join_keys))
    hot_lookup = (
        lookup.orderBy(F.desc(frequency_column), *join_keys)
        .limit(HOT_KEYS)
        .select(*join_keys, values.alias("_hot"))
    )
    # A constant salt would be folded into a filter, leaving the shuffle on the join keys alone. A small one compresses well.
    cold_salt = F.xxhash64(*join_keys) % 2
    cold_lookup = lookup.select(
        *join_keys, cold_salt.alias("_salt"), values.alias("_cold")
    )
    salt = F.when(F.col("_hot").isNull(), cold_salt).otherwise(F.xxhash64(salt_source))
    joined = (
        df.join(F.broadcast(hot_lookup), join_keys, "left")
        .withColumn("_salt", salt)
        .join(cold_lookup, [*join_keys, "_salt"], "left")
    )
    matched = joined.withColumn("_found", F.coalesce("_hot", "_cold")).where(
        "_found IS NOT NULL"
    )
    return matched.select(*df.columns, "_found.*")


def with_file_row_number(df: DataFrame, output_column: str = "position") -> DataFrame:
    """Add a zero-based row number that follows the order of the files Spark wrote, without shuffling the rows.

    Input that is not read directly from files is first materialized in its current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_file_row_number(stored(df), output_column)
    packed = pack_columns(df, file=metadata["file_path"], index=metadata["row_index"])
    file_row_counts = packed.groupBy("file").agg((F.max("index") + 1).alias("rows"))
    file_offsets = observed(
        with_prefix_sums(
            file_row_counts, [F.length("file"), "file"], start=F.col("rows")
        )
    )
    return unpack_columns(
        lookup_join(packed, file_offsets, ["file"], ["index"]),
        **{output_column: F.col("start") + F.col("index")},
    )


def with_prefix_sums(
    frame: DataFrame, order_by: Sequence[Column | str], /, **columns: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each integer expression in ``columns``, ordered by ``order_by``.

    Rows are range-partitioned and summed within each partition, so the global window sees only one row per partition.
    """
    partitioned = stored(
        frame.withColumns(columns)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )

    def exclusive_sum(name: str, window: Window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(name)

    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = F.struct(
        *(exclusive_sum(name, Window.orderBy("_range")).alias(name) for name in columns)
    )
    with_offsets = partitioned.join(
        F.broadcast(partition_totals.select("_range", offsets.alias("_offset"))),
        "_range",
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    summed = with_offsets.withColumns(
        {
            name: exclusive_sum(name, partition_window) + F.col("_offset")[name]
            for name in columns
        }
    )
    return summed.drop("_range", "_offset")

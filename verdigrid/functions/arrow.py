"""Conversion of cell arrays between Arrow batches and NumPy on executors. NumPy arrays use NaN for no-data."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Record = dict[str, Any]

# Limit batches to about 2 MB, since several copies are in memory while one is built and serialized.
_MAX_BATCH_VALUES = 1 << 18
_MAX_BATCH_ROWS = 4096


def derive_schema(
    df: DataFrame, keep_columns: Iterable[str], extra_ddl: str
) -> StructType:
    """Return a schema with ``keep_columns`` from ``df``, followed by the columns declared in ``extra_ddl``."""
    fields = [StructField(name, df.schema[name].dataType) for name in keep_columns]
    return StructType(fields + StructType.fromDDL(extra_ddl).fields)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields one dict per row, using NumPy arrays for array columns."""
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_batches(func(batches), arrow_schema), schema
    )


def flat_map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: StructType
) -> DataFrame:
    """Map each row to zero or more rows. Intended for rows that each represent many cells."""
    return map_batches(
        df,
        lambda batches: (
            out for batch in batches for row in iter_records(batch) for out in func(row)
        ),
        schema,
    )


def iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Iterate over the rows of a batch as dicts, with array columns as flat NumPy arrays."""
    columns = [
        to_numpy_views(column) if pa.types.is_list(column.type) else column.to_pylist()
        for column in batch.columns
    ]
    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*columns))


def to_numpy_views(column: pa.ListArray) -> list[np.ndarray | None]:
    """Return one NumPy view per row of a numeric array column, or None for a null row."""
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy().tolist()
    validity = column.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [
        values[start:stop] if is_valid else None
        for start, stop, is_valid in zip(offsets, offsets[1:], validity)
    ]


def _to_batches(rows: Iterable[Record], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    array_columns = [
        field.name
        for field in schema
        if pa.types.is_list(field.type) or pa.types.is_binary(field.type)
    ]
    pending, num_values = [], 0
    for row in rows:
        pending.append(row)
        num_values += sum(
            row[name].size
            for name in array_columns
            if isinstance(row[name], np.ndarray)
        )
        if num_values >= _MAX_BATCH_VALUES or len(pending) >= _MAX_BATCH_ROWS:
            yield _to_batch(pending, schema)
            pending, num_values = [], 0
    if pending:
        yield _to_batch(pending, schema)


def _to_batch(rows: list[Record], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_column([row[field.name] for row in rows], field.type) for field in schema],
        schema,
    )


def _to_column(items: list, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_binary(data_type):
        return pa.array(
            [
                item.tobytes() if isinstance(item, np.ndarray) else item
                for item in items
            ],
            data_type,
        )
    if not pa.types.is_list(data_type):
        return pa.array(items, data_type)
    flat_values = np.concatenate(
        [item.ravel() for item in items if item is not None] or [np.empty(0)]
    )
    null_mask = np.isnan(flat_values)
    with np.errstate(invalid="ignore"):
        typed_values = flat_values.astype(
            data_type.value_type.to_pandas_dtype(), copy=False
        )
    return pa.ListArray.from_arrays(
        np.cumsum(
            [0, *(0 if item is None else item.size for item in items)], dtype=np.int32
        ),
        pa.array(typed_values, mask=null_mask if null_mask.any() else None),
        type=data_type,
        mask=pa.array([item is None for item in items]),
    )

"""Helpers for rebatching a task's Arrow input to bound its memory usage."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that the row count is bounded even when texts are empty.
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        first = consumed_bytes = 0
        while (
            last := np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
        ) < len(end_offsets):
            yield pa.concat_batches([*pending, batch.slice(first, last + 1 - first)])
            pending = []
            remaining_bytes = target_bytes
            first = last + 1
            consumed_bytes = end_offsets[last]
        if first < len(end_offsets):
            pending.append(batch.take(np.arange(first, len(end_offsets))))
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator over its batches. Rows must be sorted by the integer ``key_column``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key_column].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield int(keys[start]), batch.slice(start, stop - start)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)

"""Chains directed lines along cell edges into polylines and rings, vectorized across regions.

A corner's id is ``gy * ROW_STRIDE + gx``, the same as the cell to its south-east. Each line has its region
on the left. Where a region touches itself at a corner, turning right keeps rings from self-intersecting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

ROW_STRIDE = 1 << 31
# Corner id offsets for one step east, north, west and south; a heading is an index into this array.
DIRECTION_OFFSETS = np.array([1, -ROW_STRIDE, -1, ROW_STRIDE])


@dataclass(frozen=True)
class Polylines:
    """Polylines stored as flat arrays: line ``i`` has the vertices ``corners[offsets[i]:offsets[i + 1]]``."""

    corners: np.ndarray
    offsets: np.ndarray

    def turns(self, group_id: np.ndarray | int = 0) -> np.ndarray:
        """Return each line's right, straight and left successor with the same ``group_id``, or -1 if there is none."""
        first_idx = self.offsets[:-1]
        last_idx = self.offsets[1:] - 1
        codes, unique_corners = pd.factorize(
            self.corners[np.concatenate([first_idx, last_idx])]
        )
        start_key, end_key = 4 * (codes.reshape(2, -1) + group_id * len(unique_corners))
        start_lookup = pd.Index(start_key + self._heading(first_idx))
        end_heading = self._heading(last_idx - 1)
        return np.stack(
            [
                start_lookup.get_indexer(end_key + (end_heading + turn) % 4)
                for turn in (-1, 0, 1)
            ]
        )

    def chained(self, successors: np.ndarray) -> tuple[Self, np.ndarray]:
        """Join each line to its successor (-1 for none), and return the chains and the first line of each.

        Chains are found by pointer doubling, so the number of array operations is logarithmic in their length.
        """
        line_ids = np.arange(len(successors))
        predecessors = line_ids.copy()
        predecessors[successors[successors >= 0]] = line_ids[successors >= 0]
        # A ring has no first line, so break the cycle before its lowest line id.
        min_id, ancestor = line_ids, predecessors
        for _ in range(len(line_ids).bit_length()):
            min_id = np.minimum(min_id, min_id[ancestor])
            ancestor = ancestor[ancestor]
        head = np.where(
            (predecessors[ancestor] != ancestor) & (min_id == line_ids),
            line_ids,
            predecessors,
        )
        position = (head != line_ids).astype(np.int64)
        while (head[head] != head).any():
            position = position + position[head]
            head = head[head]

        order = np.lexsort((position, head))
        is_head = position[order] == 0
        # Skip the corner that a line shares with its predecessor.
        starts = self.offsets[order] + ~is_head
        stops = self.offsets[order + 1]
        offsets = np.append(0, np.cumsum(stops - starts))
        corners = self.corners[
            np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])
        ]
        return Polylines(corners, offsets[np.append(is_head, True)]), order[is_head]

    def _heading(self, corner_idx: np.ndarray) -> np.ndarray:
        delta = self.corners[corner_idx + 1] - self.corners[corner_idx]
        return np.select(
            [delta >= ROW_STRIDE, delta > 0, delta > -ROW_STRIDE], [3, 0, 2], 1
        )


def close_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each region's ``lines`` with its area (``cells``), perimeter (``shore``) and ``rings``, exterior first."""
    for batch in filter(len, batches):
        line_arrays = batch["lines"].flatten()
        region_idx = np.repeat(
            np.arange(len(batch)), batch["lines"].value_lengths().to_numpy()
        )
        lines = Polylines(
            line_arrays.flatten().to_numpy(),
            np.append(0, np.cumsum(line_arrays.value_lengths().to_numpy())),
        )
        turns = lines.turns(region_idx)
        rings, first_lines = lines.chained(np.select(list(turns >= 0), list(turns), -1))
        region_idx = region_idx[first_lines]
        starts = rings.offsets[:-1]

        gy, gx = np.divmod(rings.corners, ROW_STRIDE)
        dx = np.diff(gx, prepend=0)
        dy = np.diff(gy, prepend=0)
        dx[starts] = dy[starts] = 0
        # By Green's theorem, the sum of dx * gy around a ring is its signed area, which is negative for holes.
        area = np.add.reduceat(dx * gy, starts)
        perimeter = np.add.reduceat(abs(dx) + abs(dy), starts)
        order = np.lexsort((np.minimum.reduceat(rings.corners, starts), region_idx))
        region_offsets = np.searchsorted(region_idx[order], np.arange(len(batch) + 1))
        sorted_rings = pa.ListArray.from_arrays(
            pa.array(rings.offsets, pa.int32()), rings.corners
        ).take(order)
        new_columns = {
            "cells": np.add.reduceat(area[order], region_offsets[:-1]),
            "shore": np.add.reduceat(perimeter[order], region_offsets[:-1]),
            "rings": pa.ListArray.from_arrays(
                pa.array(region_offsets, pa.int32()), sorted_rings
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "lines"}
            | new_columns
        )

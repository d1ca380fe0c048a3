"""Exact per-cell polygon coverage fractions for a strip of rows, computed from signed areas.

The strip is split into horizontal slabs at every row boundary, vertex and edge intersection. Within a slab the
edges keep their order and, by the even-odd rule, alternately enter and exit the polygon. Each edge contributes
the area to its east: positive on entry, negative on exit. The running sum changes only where an edge crosses a
cell, so interior cells need no work.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Coverage fractions below this threshold are floating-point noise and are treated as zero.
MIN_COVERAGE = 1e-9
# Maximum number of edge segments sorted per batch, unless a single slab contains more.
PIECES_AT_ONCE = 1 << 20

# Skip splitting a slab at an intersection if the resulting area error is below this fraction of a cell.
_EPSILON = 1e-14
_ROW_STRIDE = 1 << 40


@dataclass(frozen=True)
class Coverage:
    """Run-length encoded coverage fractions for a strip of ``rows`` rows.

    ``shares[i]`` applies from flattened cell index ``places[i]`` up to, but not including, ``places[i + 1]``.
    """

    rows: int
    places: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, edges: np.ndarray, rows: int) -> Self:
        """Compute coverage from all edges of closed rings that intersect the strip.

        Each edge is (x0, y0, x1, y1) in cell coordinates, with y0 < y1.
        """
        indices = np.zeros(1, np.int64)
        deltas = np.zeros(1)
        for segments in _iter_signed_segments(edges, rows):
            batch_indices, batch_deltas = _compute_coverage_deltas(*segments)
            indices, inverse = np.unique(
                np.append(indices, batch_indices), return_inverse=True
            )
            deltas = np.bincount(inverse, np.append(deltas, batch_deltas))
        fractions = np.minimum(np.cumsum(deltas), 1)
        return cls(rows, indices, np.where(fractions < MIN_COVERAGE, 0, fractions))

    def row_totals(self) -> np.ndarray:
        """Return the sum of the coverage fractions in each row."""
        return np.bincount(
            self.places[:-1] // _ROW_STRIDE,
            self.shares[:-1] * np.diff(self.places),
            self.rows,
        )

    def window(self, first: int, num_cols: int) -> np.ndarray:
        """Return a (rows, num_cols) array of coverage fractions, starting at column ``first``."""
        cell_indices = np.arange(self.rows)[:, None] * _ROW_STRIDE + np.arange(
            first, first + num_cols
        )
        return self.shares[np.searchsorted(self.places, cell_indices, "right") - 1]


def _iter_signed_segments(
    edges: np.ndarray, rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (row, west, east, height), one segment per edge and slab. Exit edges have negative height."""
    x0, y0, x1, y1 = edges.T
    pending = [np.union1d(np.arange(rows + 1.0), np.clip([y0, y1], 0, rows))]
    while pending:
        slab_bounds = pending.pop()
        first, stop = np.searchsorted(
            slab_bounds, np.clip([y0, y1], slab_bounds[0], slab_bounds[-1])
        )
        if (stop - first).sum() > PIECES_AT_ONCE and len(slab_bounds) > 2:
            pending += [
                slab_bounds[: len(slab_bounds) // 2 + 1],
                slab_bounds[len(slab_bounds) // 2 :],
            ]
            continue
        edge, slab = _expand_ranges(first, stop - first)
        edge_fraction = (slab_bounds[[slab, slab + 1]] - y0[edge]) / (y1 - y0)[edge]
        ends = np.maximum(x0[edge] + edge_fraction * (x1 - x0)[edge], 0)
        order = np.lexsort((ends.sum(axis=0), slab))
        slab, ends = slab[order], ends[:, order]
        if len(
            refined_bounds := np.union1d(
                slab_bounds, _find_crossings(slab_bounds, slab, ends)
            )
        ) > len(slab_bounds):
            pending.append(refined_bounds)
        else:
            heights = np.diff(slab_bounds)[slab] * np.resize([1, -1], len(slab))
            yield slab_bounds[slab].astype(np.int64), ends.min(axis=0), ends.max(
                axis=0
            ), heights


def _find_crossings(
    slab_bounds: np.ndarray, slab: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the y coordinates where adjacent segments intersect. Segments must be sorted by slab and midpoint."""
    gaps = np.diff(ends)
    crossing_idx = np.flatnonzero((np.diff(slab) == 0) & (gaps[0] * gaps[1] < 0))
    (top_gap, bottom_gap), height = (
        gaps[:, crossing_idx],
        np.diff(slab_bounds)[slab[crossing_idx]],
    )
    area_error = (
        np.minimum(top_gap, bottom_gap) ** 2 / abs(top_gap - bottom_gap) * height
    )
    return (
        slab_bounds[slab[crossing_idx]] + height * top_gap / (top_gap - bottom_gap)
    )[area_error > _EPSILON].clip(slab_bounds[0], slab_bounds[-1])


def _compute_coverage_deltas(
    row: np.ndarray, west: np.ndarray, east: np.ndarray, height: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened cell indices where segments change the running coverage, and the delta at each."""
    segment, column = _expand_ranges(
        west.astype(np.int64), east.astype(np.int64) - west.astype(np.int64) + 1
    )
    low = np.maximum(west[segment] - column, 0)
    high = np.minimum(east[segment] - column, 1)
    width = (east - west)[segment]
    clipped_height = height[segment] * np.divide(
        high - low, width, out=np.ones(len(segment)), where=width > 0
    )
    cell_index = row[segment] * _ROW_STRIDE + column
    midpoint = (low + high) / 2
    return np.append(cell_index, cell_index + 1), np.append(
        clipped_height * (1 - midpoint), clipped_height * midpoint
    )


def _expand_ranges(
    first: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges ``[first, first + counts)`` into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(first)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - np.cumsum(counts) + counts)[range_idx],
    )

"""Builds coarser zoom levels, where each cell is the mean of the non-null cells among its 2x2 children.

A tile with 2^k cells per side can be downsampled k times independently of its neighbours. Each tile
therefore emits one patch for each of its k nearest ancestors, and a single shuffle, a third the size
of the input, builds k levels, called a *tier*. The finest level is never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import to_numpy_views, derive_schema
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.patches import overlay_patches, build_patch_ddl
from verdigrid.operators.skew import lookup_join, filter_by_keys
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)
from verdigrid.tiles import LEVEL_KEY, WINDOW_COLUMNS, TileSet

TierWriter = Callable[[TileSet, range], TileSet]

_PLACEMENT_COLUMNS = ("zoom", "x", "y", *WINDOW_COLUMNS)


def get_base_zooms(tiles: TileSet) -> MaterializedFrame:
    """Return the maximum ``zoom`` per ``layer``, with the overall maximum as the 'top' statistic."""
    return materialize_with_stats(
        tiles.frame.groupBy("layer").agg(*aliased_exprs(zoom="max(zoom)")),
        top="coalesce(max(zoom), 0)",
    )


def filter_to_levels(tiles: TileSet, levels: MaterializedFrame) -> TileSet:
    """Return the tiles whose layer and zoom appear in ``levels``."""
    return tiles.with_frame(
        lookup_join(tiles.frame, levels, LEVEL_KEY, tiles.keys, "left_semi")
    )


def checkpoint_tier(tier: TileSet, zooms: range) -> TileSet:
    """Checkpoint a tier to truncate its lineage, unless it is the last tier."""
    return tier.with_frame(checkpoint(tier.frame)) if zooms.start > 0 else tier


def build_pyramid(
    base: TileSet,
    top: int,
    keep: TierWriter = checkpoint_tier,
    stored: TileSet | None = None,
) -> TileSet:
    """Build every level coarser than the merged ``base`` tiles, down to zoom 0, as cropped, non-empty tiles.

    Each layer has one base zoom, at most ``top``. ``keep`` is called with each tier and its zooms, and
    must persist the tier and return the persisted copy. For an incremental update, pass the existing
    pyramid as ``stored``: ``base`` then only needs the tiles that have gained values since it was built,
    and only their ancestors are returned.
    """
    levels_per_tier = _count_halvings(base.layout.tile_size)
    base, columns = base.windowed(), [*base.keys, *WINDOW_COLUMNS, *base.bands]
    ancestors_df = (
        None
        if stored is None
        else checkpoint(_find_stored_ancestors(base, stored).select(*columns))
    )
    tiers = []
    for source_zoom in range(max(top, 1), 0, -levels_per_tier):
        zooms = range(max(source_zoom - levels_per_tier, 0), source_zoom)
        child_dfs = [
            base.frame.where(f"zoom > {zooms.start} AND zoom <= {source_zoom}")
        ]
        child_dfs += [tier.frame.where(f"zoom = {source_zoom}") for tier in tiers[-1:]]
        patches = _build_coarser_patches(
            base.with_frame(union_all(df.select(*columns) for df in child_dfs)),
            zooms.start,
        )
        patches = with_exprs(patches, outdated="false")
        if ancestors_df is not None:
            existing_df = ancestors_df.where(
                f"zoom >= {zooms.start} AND zoom < {source_zoom}"
            )
            patches = patches.unionByName(with_exprs(existing_df, outdated="true"))
        tiers.append(
            keep(
                overlay_patches(
                    patches, base.keys, base.layout, base.bands, order=["outdated"]
                ),
                zooms,
            )
        )
    return tiers[0].with_frame(union_all(tier.frame.select(*columns) for tier in tiers))


def _count_halvings(side: int) -> int:
    if side % 2:
        raise ValueError(f"A pyramid needs tiles of an even size, not {side}")
    return (side & -side).bit_length() - 1


def _find_stored_ancestors(tiles: TileSet, stored: TileSet) -> DataFrame:
    exploded_df = with_exprs(
        tiles.frame.where("zoom > 0").select(*tiles.keys),
        up="explode(sequence(1, zoom))",
    )
    ancestor_keys_df = with_exprs(
        exploded_df, zoom="zoom - up", x="shiftright(x, up)", y="shiftright(y, up)"
    )
    return filter_by_keys(stored.frame, ancestor_keys_df, tiles.keys, tiles.keys)


def _build_coarser_patches(tiles: TileSet, min_zoom: int) -> DataFrame:
    keys = tiles.keys
    bands = tiles.bands
    side = tiles.layout.tile_size

    def downsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (levels := list(_downsample_levels(batch, bands, side, min_zoom))):
                continue
            source_idx, *placements = np.hstack(
                [placement for placement, _ in levels]
            ).astype(np.int32)
            columns = {name: batch[name].take(source_idx) for name in keys} | dict(
                zip(_PLACEMENT_COLUMNS, placements)
            )
            offsets = np.append(0, np.cumsum(columns["cols"] * columns["rows"])).astype(
                np.int32
            )
            for band, values in zip(bands, np.hstack([cells for _, cells in levels])):
                columns[band] = pa.ListArray.from_arrays(
                    offsets, pa.array(values, from_pandas=True)
                )
            yield pa.record_batch(columns)

    return tiles.frame.mapInArrow(
        downsample_batches, derive_schema(tiles.frame, keys, build_patch_ddl(bands))
    )


def _downsample_levels(
    tiles: pa.RecordBatch, bands: Sequence[str], side: int, min_zoom: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Downsample similarly sized tiles together, one level at a time.

    Yields the patches' source row indices and ``_PLACEMENT_COLUMNS``, paired with their band values.
    """
    values = [to_numpy_views(tiles[band]) for band in bands]
    all_placements = np.stack(
        [
            np.arange(len(tiles)),
            *(tiles[name].to_numpy() for name in _PLACEMENT_COLUMNS),
        ]
    )
    # Cropped tiles rarely share a window, so bucket them by width and height rounded up to a power of two.
    size_buckets = defaultdict(list)
    for idx, (cols, rows) in enumerate(all_placements[-2:].T.tolist()):
        size_buckets[(cols - 1).bit_length(), (rows - 1).bit_length()].append(idx)
    for bucket in size_buckets.values():
        placements, cells = _stack_patches(values, all_placements[:, bucket])
        active = (placements[1] > min_zoom) & ~np.isnan(cells).all(axis=(0, 2, 3))
        while active.any():
            if not active.all():
                placements = placements[:, active]
                cells = cells.compress(active, axis=1)
            source_idx, zoom, x, y, col0, row0, cols, rows = placements
            (col0, odd_col), (row0, odd_row) = np.divmod(
                x % 2 * side + col0, 2
            ), np.divmod(y % 2 * side + row0, 2)
            cols = (odd_col + cols + 1) // 2
            rows = (odd_row + rows + 1) // 2
            cells = _halve(cells, odd_col, odd_row)[..., : rows.max(), : cols.max()]
            placements = np.stack(
                [source_idx, zoom - 1, x // 2, y // 2, col0, row0, cols, rows]
            )
            active = zoom - 1 > min_zoom
            row_mask = np.arange(rows.max()) < rows[:, None]
            col_mask = np.arange(cols.max()) < cols[:, None]
            in_window = row_mask[:, :, None] & col_mask[:, None]
            yield placements, cells.reshape(len(bands), -1).compress(
                in_window.ravel(), axis=1
            )


def _stack_patches(
    values: Sequence[Sequence[np.ndarray | None]], places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the placements widened to start at even offsets, and a NaN-padded (band, tile, row, column) array."""
    source_idx, zoom, x, y, col0, row0, cols, rows = places
    pad_left, pad_top = col0 % 2, row0 % 2
    cols, rows = pad_left + cols, pad_top + rows
    cells = np.full(
        (
            len(values),
            len(source_idx),
            (rows.max() + 1) // 2 * 2,
            (cols.max() + 1) // 2 * 2,
        ),
        np.nan,
    )
    windows = np.stack([source_idx, pad_left, pad_top, cols, rows], axis=1).tolist()
    for band_stack, band in zip(cells, values):
        for tile, (idx, left, top, right, bottom) in zip(band_stack, windows):
            if band[idx] is not None:
                tile[top:bottom, left:right] = band[idx].reshape(
                    bottom - top, right - left
                )
    return (
        np.stack([source_idx, zoom, x, y, col0 - pad_left, row0 - pad_top, cols, rows]),
        cells,
    )


def _halve(cells: np.ndarray, odd_col: np.ndarray, odd_row: np.ndarray) -> np.ndarray:
    """Compute 2x2 means over the last two axes, first aligning tiles that start at an odd column or row."""
    rows, cols = cells.shape[2:]
    padded_shape = (
        (odd_row.max() + rows + 1) // 2 * 2,
        (odd_col.max() + cols + 1) // 2 * 2,
    )
    if padded_shape != (rows, cols):
        aligned = np.full((*cells.shape[:2], *padded_shape), np.nan)
        for top, left in set(zip(odd_row.tolist(), odd_col.tolist())):
            tile_mask = (odd_row == top) & (odd_col == left)
            aligned[:, tile_mask, top : top + rows, left : left + cols] = cells[
                :, tile_mask
            ]
        cells = aligned

    def sum_children(values: np.ndarray) -> np.ndarray:
        pair_sums = values[..., ::2, :] + values[..., 1::2, :]
        return pair_sums[..., ::2] + pair_sums[..., 1::2]

    has_data = ~np.isnan(cells)
    with np.errstate(invalid="ignore"):
        return sum_children(np.where(has_data, cells, 0)) / sum_children(
            has_data.view(np.uint8)
        )

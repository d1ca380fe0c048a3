"""Distributed breadth-first search (BFS) from seed cells through passable cells, over any distance.

Each block of tiles runs a local BFS to completion, then sends its changed boundary cells to its
neighbours. Blocks that receive updates are solved again, until no updates remain. Each iteration
(``sweep``) therefore advances a whole block rather than one cell, and writes only the blocks it solved.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
    build_patch_ddl,
)
from verdigrid.storage.outputs import write_table
from verdigrid.storage.scratch import materialize_with_stats, create_scratch_folder
from verdigrid.tiles import LEVEL_KEY, TileSet

BLOCK_CELLS = 512

# Sentinel for a passable cell that has not been reached; seeds have finite values and barriers are no-data.
UNVISITED = "double('inf')"

# Schema of a cell update sent to the neighbouring block (to_x, to_y), in that block's local coordinates.
_UPDATE_COLUMN_TYPES = {
    "to_x": "INT",
    "to_y": "INT",
    "col": "INT",
    "row": "INT",
    "new_steps": "DOUBLE",
    "new_value": "DOUBLE",
}
_STATE_BANDS = ("steps", "value")


def propagate_wavefront(tiles: TileSet) -> TileSet:
    """Run a multi-source BFS over merged tiles whose single band holds seeds, ``UNVISITED`` cells and barriers.

    Returns the same tiles with two bands. ``steps`` is the 4-connected distance to the nearest seed.
    ``value`` is a seed's own value or, for other cells, the mean over the neighbours one step closer.
    Both are no-data for barriers and unreachable cells.
    """
    tile_size, (band,) = tiles.layout.tile_size, tiles.bands
    block_size = max(BLOCK_CELLS // tile_size, 1) * tile_size

    def initialise_blocks(canvases: Iterator[Canvas]) -> Iterator[Record]:
        for block in filter(None, (canvas.core(block_size, 1) for canvas in canvases)):
            value = block.cells[0]
            block.cells = np.stack([np.where(np.isfinite(value), 0, value), value])
            yield _solve_block(block, block_size)

    def apply_updates(row: Record) -> Iterator[Record]:
        block = _row_to_canvas(row)
        block.cells[:, row["row"] - block.row0, row["col"] - block.col0] = (
            row["new_steps"],
            row["new_value"],
        )
        yield _solve_block(block, block_size)

    # Encode barriers in stored tiles as -inf to distinguish them from areas with no tile.
    encoded_tiles = tiles.derive(
        **{band: f"transform({band}, v -> coalesce(v, double('-inf')))"}
    )
    updates_ddl = ", ".join(
        f"{name} ARRAY<{data_type}>" for name, data_type in _UPDATE_COLUMN_TYPES.items()
    )
    patches_df = split_into_block_patches(encoded_tiles, block_size, 1)
    keys = [*LEVEL_KEY, *BLOCK_KEY]
    schema = derive_schema(
        patches_df, keys, f"{build_patch_ddl(_STATE_BANDS)}, {updates_ddl}"
    )
    spark = patches_df.sparkSession
    scratch_path = create_scratch_folder(spark).qualified()

    solved_df = map_canvases(patches_df, keys, [band], initialise_blocks, schema)
    for iteration in count():
        write_fn = partial(
            write_table,
            path=f"{scratch_path}/sweep={iteration}",
            row_cells=block_size**2,
        )
        materialized = materialize_with_stats(
            solved_df, keep=write_fn, news="sum(size(to_x))"
        )
        versions_df = (
            spark.read.schema(derive_schema(solved_df, schema.names, "sweep INT"))
            .parquet(scratch_path)
            .drop(*_UPDATE_COLUMN_TYPES)
        )
        latest_df = versions_df.groupBy(*keys).agg(*aliased_exprs(sweep="max(sweep)"))
        if not materialized.facts["news"]:
            break
        updates_df = materialized.frame.selectExpr(
            *LEVEL_KEY,
            f"explode(arrays_zip({', '.join(_UPDATE_COLUMN_TYPES)})) AS item",
        )
        updates_by_block = with_exprs(
            updates_df, block_x="item.to_x", block_y="item.to_y"
        ).groupBy(*keys)
        updates_by_block = updates_by_block.agg(
            *aliased_exprs(items="collect_list(item)")
        ).select(*keys, *(f"items.{name}" for name in _UPDATE_COLUMN_TYPES))
        solved_df = flat_map_records(
            _load_block_versions(versions_df, updates_by_block.join(latest_df, keys)),
            apply_updates,
            schema,
        )

    blocks_df = _load_block_versions(versions_df, latest_df)
    tile_schema = derive_schema(
        blocks_df, LEVEL_KEY, "x INT, y INT, steps ARRAY<INT>, value ARRAY<DOUBLE>"
    )
    tiles_df = flat_map_records(
        blocks_df,
        lambda row: _extract_stored_tiles(row, block_size, tile_size),
        tile_schema,
    )
    return TileSet(tiles_df, tiles.layout, _STATE_BANDS)


def _load_block_versions(
    versions_df: DataFrame, requested_blocks: DataFrame
) -> DataFrame:
    """Join each requested block to the cells written in its ``sweep``, pruning all other sweep partitions."""
    requested_blocks = materialize_with_stats(
        requested_blocks, ranged=[*LEVEL_KEY, *BLOCK_KEY], sweeps="collect_set(sweep)"
    )
    candidates_df = versions_df.where(
        requested_blocks.in_range
        & F.col("sweep").isin(list(requested_blocks.facts["sweeps"] or []))
    )
    return candidates_df.join(
        requested_blocks.for_join(), [*LEVEL_KEY, *BLOCK_KEY, "sweep"]
    )


def _row_to_canvas(row: Record) -> Canvas:
    cells = np.stack([row[name] for name in _STATE_BANDS]).reshape(
        len(_STATE_BANDS), row["rows"], row["cols"]
    )
    return Canvas(
        {name: row[name] for name in (*LEVEL_KEY, *BLOCK_KEY)},
        row["col0"],
        row["row0"],
        cells,
    )


def _solve_block(block: Canvas, block_size: int) -> Record:
    """Recompute a block's interior from its seeds and halo, and return it with the updates for its neighbours."""
    previous_cells = block.cells.copy()
    interior = block.cells[:, 1:-1, 1:-1]
    interior[:, interior[0] > 0] = np.inf
    _flood_fill(*block.cells)

    steps, value = block.cells
    changed = np.isfinite(steps) & (block.cells != previous_cells).any(axis=0)
    rows, cols = np.indices(steps.shape)
    updates = []
    for dx, dy, boundary, halo in (
        (-1, 0, np.s_[1:-1, 1], np.s_[1:-1, 0]),
        (1, 0, np.s_[1:-1, -2], np.s_[1:-1, -1]),
        (0, -1, np.s_[1, 1:-1], np.s_[0, 1:-1]),
        (0, 1, np.s_[-2, 1:-1], np.s_[-1, 1:-1]),
    ):
        should_send = changed[boundary] & (steps[halo] > steps[boundary])
        row = rows[boundary][should_send]
        col = cols[boundary][should_send]
        target_block = np.broadcast_arrays(
            block.header["block_x"] + dx, block.header["block_y"] + dy, col
        )[:2]
        updates.append(
            [
                *target_block,
                col + block.col0 - dx * block_size,
                row + block.row0 - dy * block_size,
                steps[row, col],
                value[row, col],
            ]
        )
    return block.patch(_STATE_BANDS) | dict(
        zip(_UPDATE_COLUMN_TYPES, np.hstack(updates))
    )


def _flood_fill(steps: np.ndarray, value: np.ndarray) -> None:
    """Fill unvisited cells in place, excluding the halo, by BFS from sources that may start at different steps."""
    unvisited = np.zeros(steps.shape, bool)
    unvisited[1:-1, 1:-1] = steps[1:-1, 1:-1] == np.inf
    offsets = np.array([[-1], [1], [-steps.shape[1]], [steps.shape[1]]])
    unvisited, steps, value = unvisited.ravel(), steps.ravel(), value.ravel()

    has_unvisited_neighbour = np.any(
        [np.roll(unvisited, offset) for offset in offsets], axis=0
    )
    sources = np.flatnonzero(np.isfinite(steps) & has_unvisited_neighbour)
    sources = sources[np.argsort(steps[sources], kind="stable")]
    frontier, current_step = sources[:0], 0
    while frontier.size or sources.size:
        current_step = current_step if frontier.size else steps[sources[0]]
        num_ready = np.searchsorted(steps[sources], current_step, side="right")
        frontier = np.concatenate([frontier, sources[:num_ready]])
        sources = sources[num_ready:]
        neighbours = np.clip(frontier + offsets, 0, len(steps) - 1)
        newly_reached = unvisited[neighbours]
        parent_values = np.broadcast_to(value[frontier], neighbours.shape)[
            newly_reached
        ]
        frontier, inverse, parent_counts = np.unique(
            neighbours[newly_reached], return_inverse=True, return_counts=True
        )
        current_step += 1
        unvisited[frontier], steps[frontier], value[frontier] = (
            False,
            current_step,
            np.bincount(inverse, parent_values) / parent_counts,
        )


def _extract_stored_tiles(
    row: Record, block_size: int, tile_size: int
) -> Iterator[Record]:
    block = _row_to_canvas(row)
    interior = block.cells[:, 1:-1, 1:-1]
    x0 = (row["block_x"] * block_size + block.col0 + 1) // tile_size
    y0 = (row["block_y"] * block_size + block.row0 + 1) // tile_size
    reached = np.where(np.isfinite(interior[0]), interior, np.nan)
    for tile_row, tile_col in np.argwhere(
        ~np.isnan(interior[0, ::tile_size, ::tile_size])
    ).tolist():
        cells = reached[
            :,
            tile_row * tile_size : (tile_row + 1) * tile_size,
            tile_col * tile_size : (tile_col + 1) * tile_size,
        ]
        yield block.header | {"x": x0 + tile_col, "y": y0 + tile_row} | dict(
            zip(_STATE_BANDS, cells)
        )

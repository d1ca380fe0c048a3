"""Focal (neighbourhood) operations across tile boundaries: buffered tiles and moving windows."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.sql import with_exprs
from verdigrid.layout import FloatingLayout
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
    overlay_patches,
    build_patch_ddl,
)
from verdigrid.tiles import LEVEL_KEY, TileSet

BLOCK_CELLS = 256
_STATISTICS = ("cells", "focal_mean", "focal_min", "focal_max")


def build_bordered_blocks(tiles: TileSet, block_size: int, border: int) -> TileSet:
    """Retile merged tiles into blocks of ``block_size`` cells per side, with a ``border`` (halo) from their neighbours.

    Each block whose core overlaps a tile becomes a cropped tile of ``block_size + 2 * border`` cells per side,
    keyed by ``block_x`` and ``block_y``.
    """
    if block_size < 1 or border < 0:
        raise ValueError(
            "A block needs a positive side and a border that isn't negative"
        )
    in_core = f"col0 < {block_size} AND col0 + cols > 0 AND row0 < {block_size} AND row0 + rows > 0"
    patches = with_exprs(
        split_into_block_patches(tiles, block_size, border),
        occupied=in_core,
        lent=f"NOT ({in_core})",
    )
    block_layout = FloatingLayout(block_size + 2 * border)
    blocks = overlay_patches(
        patches,
        [*LEVEL_KEY, *BLOCK_KEY],
        block_layout,
        tiles.bands,
        ["lent"],
        tiles.cell_type(tiles.bands[0]),
    )
    occupied = blocks.frame.where("occupied").drop("occupied")
    return blocks.with_frame(
        with_exprs(occupied, col0=f"col0 + {border}", row0=f"row0 + {border}")
    )


def compute_focal_statistics(tiles: TileSet, window_size: int) -> TileSet:
    """Compute the count, mean, minimum and maximum over a square window centred on each valid cell.

    ``tiles`` must be merged and have a single band. The result uses larger tiles on the same cell grid.
    """
    if window_size < 1 or window_size % 2 == 0:
        raise ValueError(f"A window needs an odd, positive size, not {window_size}")
    radius, block_size = window_size // 2, BLOCK_CELLS

    def reduce_window(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        rows = values.shape[0] - 2 * radius
        cols = values.shape[1] - 2 * radius
        values = reduce(
            ufunc, (values[shift : shift + rows] for shift in range(window_size))
        )
        return reduce(
            ufunc, (values[:, shift : shift + cols] for shift in range(window_size))
        )

    def compute_block_stats(canvases: Iterator[Canvas]) -> Iterator[Record]:
        for block in filter(
            None, (canvas.core(block_size, radius) for canvas in canvases)
        ):
            (values,) = block.cells
            valid = ~np.isnan(values)
            count = reduce_window(np.add, valid.astype(np.int32))
            total = reduce_window(np.add, np.where(valid, values, 0))
            stats = np.stack(
                [
                    count,
                    total / np.maximum(count, 1),
                    reduce_window(np.fmin, values),
                    reduce_window(np.fmax, values),
                ]
            )
            stats[
                :, ~valid[radius : block.rows - radius, radius : block.cols - radius]
            ] = np.nan
            header = block.header | {
                "x": block.header["block_x"],
                "y": block.header["block_y"],
            }
            yield Canvas(header, block.col0 + radius, block.row0 + radius, stats).patch(
                _STATISTICS
            )

    schema = derive_schema(
        tiles.frame, LEVEL_KEY, f"x INT, y INT, {build_patch_ddl(_STATISTICS)}"
    )
    df = map_canvases(
        split_into_block_patches(tiles, block_size, radius),
        [*LEVEL_KEY, *BLOCK_KEY],
        tiles.bands,
        compute_block_stats,
        schema,
    )
    return TileSet(df, FloatingLayout(block_size), _STATISTICS)

"""Shuffles rectangular patches of cells by key and mosaics each group into one raster.

A *patch* is a row with ``col0``, ``row0``, ``cols``, ``rows`` and one array per band, which is null
for a band that the patch doesn't include. Band stacking, scene mosaicking, pyramid building
and border (halo) exchange are all implemented by grouping patches by a key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from verdigrid.functions.arrow import (
    Record,
    to_numpy_views,
    map_batches,
    iter_records,
    derive_schema,
)
from verdigrid.functions.cells import slice_band
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.layout import Layout
from verdigrid.tiles import WINDOW_COLUMNS, TileSet

BLOCK_KEY = ("block_x", "block_y")

# Cell type for intermediate patches that are only passed between tasks: the band's raw floats, which
# Spark shuffles as one binary value instead of converting cell by cell.
PACKED_CELL_TYPE = "BINARY"


@dataclass
class Canvas:
    """An in-memory raster indexed by (band, row, column), with origin (``col0``, ``row0``) and NaN for no-data."""

    header: Record
    col0: int
    row0: int
    cells: np.ndarray

    @property
    def rows(self) -> int:
        return self.cells.shape[1]

    @property
    def cols(self) -> int:
        return self.cells.shape[2]

    def reframed(self, left: int, top: int, right: int, bottom: int) -> Self:
        """Return the canvas cropped or padded to the given bounds."""
        if (left, top, right, bottom) == (
            self.col0,
            self.row0,
            self.col0 + self.cols,
            self.row0 + self.rows,
        ):
            return self
        cells = np.full((len(self.cells), bottom - top, right - left), np.nan)
        col0 = max(left, self.col0)
        col1 = min(right, self.col0 + self.cols)
        row0 = max(top, self.row0)
        row1 = min(bottom, self.row0 + self.rows)
        if col0 < col1 and row0 < row1:
            overlap = self.cells[
                :,
                row0 - self.row0 : row1 - self.row0,
                col0 - self.col0 : col1 - self.col0,
            ]
            cells[:, row0 - top : row1 - top, col0 - left : col1 - left] = overlap
        return Canvas(self.header, left, top, cells)

    def core(self, block_size: int, border: int) -> Self | None:
        """Return the part inside the block plus exactly ``border`` cells around it, or None if no part is inside."""
        left, top = max(self.col0, 0), max(self.row0, 0)
        right = min(self.col0 + self.cols, block_size)
        bottom = min(self.row0 + self.rows, block_size)
        if left >= right or top >= bottom:
            return None
        return self.reframed(
            left - border, top - border, right + border, bottom + border
        )

    def patch(self, bands: Sequence[str]) -> Record:
        """Convert the canvas to a patch record."""
        window = {
            "col0": self.col0,
            "row0": self.row0,
            "cols": self.cols,
            "rows": self.rows,
        }
        return {**self.header, **window, **dict(zip(bands, self.cells))}


def build_patch_ddl(bands: Sequence[str], cell_type: str = "DOUBLE") -> str:
    """Return the DDL for the window and band columns of a patch."""
    band_type = (
        PACKED_CELL_TYPE if cell_type == PACKED_CELL_TYPE else f"ARRAY<{cell_type}>"
    )
    return ", ".join(
        [
            *(f"{name} INT" for name in WINDOW_COLUMNS),
            *(f"{band} {band_type}" for band in bands),
        ]
    )


def map_canvases(
    patches: DataFrame,
    keys: Sequence[str],
    bands: Sequence[str],
    func: Callable[[Iterator[Canvas]], Iterable[Record]],
    schema: StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    """Mosaic the patches of each key into one canvas and apply ``func`` to convert the canvases to rows.

    Canvases arrive in key order, with the remaining columns of their first patch as the header. Where
    patches overlap, the first value by ``order`` takes precedence. Patches are streamed from a sorted
    partition, so only one canvas is held in memory at a time.
    """
    keys, bands = list(keys), list(bands)
    sorted_df = patches.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(
        sorted_df, lambda batches: func(_paint_canvases(batches, keys, bands)), schema
    )


def overlay_patches(
    patches: DataFrame,
    keys: Sequence[str],
    layout: Layout,
    bands: Sequence[str],
    order: Sequence[str] = (),
    cell_type: str = "DOUBLE",
) -> TileSet:
    """Mosaic the patches of each key into one cropped tile."""
    label_columns = [
        name
        for name in patches.columns
        if name not in (*WINDOW_COLUMNS, *bands, *order)
    ]
    schema = derive_schema(patches, label_columns, build_patch_ddl(bands, cell_type))
    df = map_canvases(
        patches,
        keys,
        bands,
        lambda canvases: (canvas.patch(bands) for canvas in canvases),
        schema,
        order,
    )
    return TileSet(df, layout, tuple(bands))


def overlapping_blocks_expr(
    start: str, length: str, block_size: int, border: int
) -> str:
    """Return a SQL generator of the block indices on one axis whose window, border included, overlaps a cell range."""
    first = f"({start} - {border}) / {block_size}"
    last = f"({start} + {length} - 1 + {border}) / {block_size}"
    return f"explode(sequence(int(floor({first})), int(floor({last}))))"


def split_into_block_patches(tiles: TileSet, block_size: int, border: int) -> DataFrame:
    """Split tiles into patches for square blocks of ``block_size`` cells per side, surrounded by a ``border``.

    ``block_x`` and ``block_y`` replace the tile's x and y. Windows are relative to the origin of the
    block's core, so they start at ``-border``. Only border cells are duplicated in the shuffle.
    """
    tiles, tile_size = tiles.windowed(), tiles.layout.tile_size
    df = with_exprs(
        tiles.frame,
        _left=f"x * {tile_size}L + col0",
        _top=f"y * {tile_size}L + row0",
        _width="cols",
    )
    df = with_exprs(
        df, block_x=overlapping_blocks_expr("_left", "cols", block_size, border)
    )
    df = with_exprs(
        df, block_y=overlapping_blocks_expr("_top", "rows", block_size, border)
    )
    df = with_exprs(
        df,
        _left=f"int(_left - block_x * {block_size}L)",
        _top=f"int(_top - block_y * {block_size}L)",
    )
    df = with_exprs(
        df, col0=f"greatest(_left, {-border})", row0=f"greatest(_top, {-border})"
    )
    df = with_exprs(
        df,
        cols=f"least(_left + cols, {block_size + border}) - col0",
        rows=f"least(_top + rows, {block_size + border}) - row0",
        _first="(row0 - _top) * _width + col0 - _left",
    )
    crop_exprs = {
        band: f"""CASE
            WHEN cols * rows = size({band}) THEN {band}
            WHEN cols = _width THEN slice({band}, _first + 1, cols * rows)
            ELSE flatten(transform(sequence(0, rows - 1), r -> {slice_band(band, "_first + r * _width", "cols")})) END"""
        for band in tiles.bands
    }
    return df.select(
        *(name for name in tiles.labels if name not in ("x", "y")),
        *BLOCK_KEY,
        *aliased_exprs(**crop_exprs),
    )


def _paint_canvases(
    batches: Iterator[pa.RecordBatch], keys: list[str], bands: list[str]
) -> Iterator[Canvas]:
    canvas = None
    for batch in filter(len, batches):
        starts = _find_run_starts(batch, keys)
        headers = iter_records(
            batch.drop_columns([*WINDOW_COLUMNS, *bands]).take(starts)
        )
        left, top, cols, rows = (batch[name].to_numpy() for name in WINDOW_COLUMNS)
        patch_boxes = np.stack([left, top, left + cols, top + rows], axis=1)
        group_boxes = np.hstack(
            [
                np.minimum.reduceat(patch_boxes[:, :2], starts),
                np.maximum.reduceat(patch_boxes[:, 2:], starts),
            ]
        )
        patches = list(
            zip(
                patch_boxes.tolist(),
                zip(*(_unpack_band(batch[band], cols * rows) for band in bands)),
            )
        )
        for header, box, start, stop in zip(
            headers, group_boxes.tolist(), starts, [*starts[1:], len(batch)]
        ):
            if canvas and any(canvas.header[key] != header[key] for key in keys):
                yield canvas
                canvas = None
            canvas = _expand_canvas(
                canvas or Canvas(header, *box[:2], np.empty((len(bands), 0, 0))), *box
            )
            for (col0, row0, col1, row1), values in patches[start:stop]:
                window = canvas.cells[
                    :,
                    row0 - canvas.row0 : row1 - canvas.row0,
                    col0 - canvas.col0 : col1 - canvas.col0,
                ]
                for target, source in zip(window, values):
                    if source is not None:
                        np.copyto(
                            target, source.reshape(target.shape), where=np.isnan(target)
                        )
    if canvas:
        yield canvas


def _unpack_band(band: pa.Array, cell_counts: np.ndarray) -> list[np.ndarray | None]:
    if pa.types.is_list(band.type):
        return to_numpy_views(band)
    return [
        data and np.frombuffer(data, f"f{len(data) // count}")
        for data, count in zip(band.to_pylist(), cell_counts)
    ]


def _find_run_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))


def _expand_canvas(
    canvas: Canvas, left: int, top: int, right: int, bottom: int
) -> Canvas:
    return canvas.reframed(
        min(left, canvas.col0),
        min(top, canvas.row0),
        max(right, canvas.col0 + canvas.cols),
        max(bottom, canvas.row0 + canvas.rows),
    )

"""Resamples rasters onto another grid, in the same or another CRS.

A raster is shuffled as square chunks of ``CHUNK_SIZE`` cells per side with a one-cell halo. Each chunk
computes exactly the target cells whose centres fall in its interior, so no task loads a whole scene,
no cell is computed twice and no seams appear.
"""

import zlib
from collections import OrderedDict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.geodesy import transform
from verdigrid.functions.sql import aliased_exprs, with_exprs, with_exprs_once
from verdigrid.layout import Layout, WorldLayout
from verdigrid.operators.patches import (
    BLOCK_KEY,
    PACKED_CELL_TYPE,
    Canvas,
    map_canvases,
    overlay_patches,
    build_patch_ddl,
)
from verdigrid.tiles import TileSet

CHUNK_SIZE = 512
CHUNK_BORDER = 1

_MAX_CACHED_TILES = 2048


def resample(
    chunks: DataFrame,
    raster_keys: Sequence[str],
    bands: Sequence[str],
    layout: Layout,
    bands_by_method: Mapping[str, Sequence[str]],
    tolerance: float = 0.0,
) -> TileSet:
    """Resample each raster independently, returning one cropped patch per target tile and overlapping chunk.

    ``chunks`` are patches with ``block_x``, ``block_y``, ``RASTER_COLUMNS`` and the ``raster_keys``
    columns, which identify the raster and are preserved. ``bands_by_method`` maps each method to its output
    band names: 'bilinear' and 'nearest' produce one per input band, 'position' the source column and row.
    Positions are exact unless ``tolerance`` allows an error, measured in source cells.
    """
    output_bands = [name for group in bands_by_method.values() for name in group]
    samplers = [_RESAMPLING_METHODS[method] for method in bands_by_method]
    tile_size = layout.tile_size

    def resample_partition(canvases: Iterator[Canvas]) -> Iterator[Record]:
        return (
            piece.patch(output_bands)
            for chunk in canvases
            for piece in _resample_chunk(chunk, tile_size, samplers, tolerance)
        )

    schema = derive_schema(
        chunks, raster_keys, f"x INT, y INT, {build_patch_ddl(output_bands)}"
    )
    return TileSet(
        _map_chunks(chunks, raster_keys, bands, layout, resample_partition, schema),
        layout,
        tuple(output_bands),
    )


def warp_and_merge(
    chunks: DataFrame,
    raster_keys: Sequence[str],
    merge_keys: Sequence[str],
    bands: Sequence[str],
    layout: Layout,
    method: str,
) -> TileSet:
    """Resample rasters and merge those with the same ``merge_keys``.

    ``raster_keys`` identify each raster. Where rasters overlap, the first value in that key order is kept.
    """
    samplers = [_RESAMPLING_METHODS[method]]
    tile_size = layout.tile_size

    def resample_partition(canvases: Iterator[Canvas]) -> Iterator[Record]:
        pieces = (
            piece
            for chunk in canvases
            for piece in _resample_chunk(chunk, tile_size, samplers, 0)
        )
        return (
            piece.patch(bands)
            for piece in _drop_occluded_pieces(pieces, merge_keys, tile_size)
        )

    order_by = [name for name in raster_keys if name not in merge_keys]
    schema = derive_schema(
        chunks,
        [*merge_keys, *order_by],
        f"x INT, y INT, {build_patch_ddl(bands, PACKED_CELL_TYPE)}",
    )
    patches_df = _map_chunks(
        chunks, raster_keys, bands, layout, resample_partition, schema
    )
    return overlay_patches(patches_df, [*merge_keys, "x", "y"], layout, bands, order_by)


def reproject_nearest(tiles: TileSet, epsg: int) -> TileSet:
    """Reproject merged tiles to the other world grid at the same zoom, using nearest-neighbour resampling.

    Both grids divide longitude identically, so each target row is a copy of a whole source row.
    """
    source = tiles.layout
    target = WorldLayout(epsg, tiles.layout.tile_size)
    tile_size = tiles.layout.tile_size
    first_row, last_row = (
        target.gy(source.lat(f"{edge} * {tile_size}L")) for edge in ("y", "(y + 1)")
    )
    bounded_df = with_exprs(
        tiles.frame,
        first=f"greatest({first_row}, 0)",
        last=f"least({last_row}, {target.world_cells()} - 1)",
    )
    rows_df = with_exprs(
        bounded_df.where("first <= last"), gy="explode(sequence(first, last))"
    )
    rows_df = with_exprs(
        rows_df, line=f"{source.gy(target.lat('gy + 0.5D'))} - y * {tile_size}L"
    )
    rows_df = with_exprs(
        rows_df.where(f"line BETWEEN 0 AND {tile_size - 1}"),
        y=target.tile_of("gy"),
        line=f"int(gy % {tile_size})",
        **{
            band: f"slice({band}, int(line) * {tile_size} + 1, {tile_size})"
            for band in tiles.bands
        },
    )
    grouped_df = rows_df.groupBy(*tiles.keys).agg(
        *aliased_exprs(
            **{
                band: f"map_from_entries(collect_list(struct(line, {band})))"
                for band in tiles.bands
            }
        )
    )
    band_exprs = {
        band: _concat_rows_expr(
            band, str(tile_size), str(tile_size), tiles.cell_type(band)
        )
        for band in tiles.bands
    }
    has_value = " OR ".join(f"array_max({band}) IS NOT NULL" for band in tiles.bands)
    return TileSet(
        with_exprs_once(grouped_df, **band_exprs).where(has_value), target, tiles.bands
    )


def _concat_rows_expr(row_map: str, cols: str, rows: str, cell_type: str) -> str:
    """Return SQL that builds a tile's band from a map of row number to cells, filling missing rows with no-data."""
    null_row = f"array_repeat(cast(NULL AS {cell_type}), {cols})"
    return f"flatten(transform(sequence(0, {rows} - 1), _r -> coalesce({row_map}[_r], {null_row})))"


def _map_chunks(
    chunks: DataFrame,
    raster_keys: Sequence[str],
    bands: Sequence[str],
    layout: Layout,
    partition_fn: Callable,
    schema: StructType,
) -> DataFrame:
    world_cells = (
        layout.world_cells() if isinstance(layout, WorldLayout) else "bigint(NULL)"
    )
    return map_canvases(
        with_exprs(chunks, world=world_cells, **layout.grid()),
        [*raster_keys, *BLOCK_KEY],
        bands,
        partition_fn,
        schema,
    )


def _resample_chunk(
    chunk: Canvas, tile_size: int, samplers: list, tolerance: float
) -> Iterator[Canvas]:
    header = chunk.header
    left = header["block_x"] * CHUNK_SIZE
    top = header["block_y"] * CHUNK_SIZE
    right = min(left + CHUNK_SIZE, header["n_cols"])
    bottom = min(top + CHUNK_SIZE, header["n_rows"])
    chunk = Canvas(header, left + chunk.col0, top + chunk.row0, chunk.cells)
    chunk = chunk.reframed(
        left - CHUNK_BORDER,
        top - CHUNK_BORDER,
        right + CHUNK_BORDER,
        bottom + CHUNK_BORDER,
    )
    u, v = (
        np.linspace(low - tolerance, high + tolerance, 17)
        for low, high in ((left, right), (top, bottom))
    )
    target_cols, target_rows = _to_target_cells(header, u, v[:, None])
    # A world grid is bounded at its top and bottom rows but wraps around at the antimeridian.
    world_cells = header["world"]
    for gy, gx in product(
        _split_cells_by_tile(target_rows, tile_size, world_cells),
        _split_cells_by_tile(target_cols, tile_size),
    ):
        u, v = (
            _interpolate_source_positions(header, gx, gy, tile_size, tolerance)
            if tolerance
            else _compute_source_positions(header, gx, gy)
        )
        in_chunk = (u >= left) & (u < right) & (v >= top) & (v < bottom)
        rows = np.flatnonzero(in_chunk.any(axis=1))
        cols = np.flatnonzero(in_chunk.any(axis=0))
        if not rows.size:
            continue
        values = np.concatenate(
            [sampler(chunk, u[in_chunk], v[in_chunk]) for sampler in samplers]
        )
        if np.isnan(values).all():
            continue
        in_chunk = in_chunk[rows[0] : rows[-1] + 1, cols[0] : cols[-1] + 1]
        cells = np.full((len(values), *in_chunk.shape), np.nan)
        for band, band_values in zip(cells, values):
            band[in_chunk] = band_values
        (x, col0), (y, row0) = divmod(int(gx[cols[0]]), tile_size), divmod(
            int(gy[rows[0]]), tile_size
        )
        yield Canvas(
            {
                **header,
                "x": x % (world_cells // tile_size) if world_cells else x,
                "y": y,
            },
            col0,
            row0,
            cells,
        )


def _split_cells_by_tile(
    positions: np.ndarray, tile_size: int, grid_size: int | None = None
) -> list[np.ndarray]:
    """Return the cell indices spanned by ``positions``, padded for curvature and split at tile boundaries.

    Indices are clipped to ``grid_size`` if it is given.
    """
    positions = positions.clip(0, grid_size) if grid_size else positions
    margin = 1 + np.ptp(positions) / 256
    cells = np.arange(
        np.floor(positions.min() - margin),
        np.ceil(positions.max() + margin),
        dtype=np.int64,
    )
    cells = cells[(cells >= 0) & (cells < grid_size)] if grid_size else cells
    return np.split(cells, np.flatnonzero(cells[1:] % tile_size == 0) + 1)


def _to_target_cells(
    header: Record, u: np.ndarray, v: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    x = header["xmin"] + u * header["cell_size"]
    y = header["ymax"] - v * header["cell_size"]
    x, y = transform(x, y, header["epsg"], header["grid_epsg"])
    return (x - header["grid_xmin"]) / header["cell_width"], (
        header["grid_ymax"] - y
    ) / header["cell_height"]


def _compute_source_positions(
    header: Record, gx: np.ndarray, gy: np.ndarray
) -> np.ndarray:
    """Return the fractional source column and row of each target cell centre, relative to the raster's origin."""
    x = header["grid_xmin"] + (gx + 0.5) * header["cell_width"]
    y = header["grid_ymax"] - (gy[:, None] + 0.5) * header["cell_height"]
    x, y = transform(x, y, header["grid_epsg"], header["epsg"])
    return (
        np.stack(np.broadcast_arrays(x - header["xmin"], header["ymax"] - y))
        / header["cell_size"]
    )


def _interpolate_source_positions(
    header: Record, gx: np.ndarray, gy: np.ndarray, tile_size: int, tolerance: float
) -> np.ndarray:
    """Interpolate source positions from a lattice of exact ones, refined until its midpoints are within ``tolerance``.

    The lattice spans the whole target tile, so all chunks that overlap the tile assign each cell to the same chunk.
    """
    if not gx.size or not gy.size:
        return _compute_source_positions(header, gx, gy)
    tile_x, tile_y = (
        axis[0] // tile_size * tile_size + np.arange(tile_size) for axis in (gx, gy)
    )
    subdivisions = 1
    while subdivisions < tile_size:
        fine_x, fine_y = (
            np.linspace(axis[0], axis[0] + tile_size, 2 * subdivisions + 1)
            for axis in (tile_x, tile_y)
        )
        exact = _compute_source_positions(header, fine_x, fine_y)
        estimate = _interpolate_lattice(
            exact[:, ::2, ::2], fine_x[::2], fine_y[::2], fine_x, fine_y
        )
        if np.abs(estimate - exact).max() <= tolerance:
            return _interpolate_lattice(exact, fine_x, fine_y, tile_x, tile_y)[
                :, gy[:, None] % tile_size, gx % tile_size
            ]
        subdivisions *= 2
    return _compute_source_positions(header, gx, gy)


def _interpolate_lattice(
    values: np.ndarray,
    lattice_x: np.ndarray,
    lattice_y: np.ndarray,
    gx: np.ndarray,
    gy: np.ndarray,
) -> np.ndarray:
    def compute_weights(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - np.abs(points[:, None] - nodes) / (nodes[1] - nodes[0]), 0
        )

    return compute_weights(lattice_y, gy) @ values @ compute_weights(lattice_x, gx).T


def _sample_nearest(chunk: Canvas, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return chunk.cells[
        :, v.astype(np.intp) - chunk.row0, u.astype(np.intp) - chunk.col0
    ]


def _sample_bilinear(chunk: Canvas, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the weighted mean of the four surrounding cell centres, ignoring no-data cells."""
    col, row = np.floor(u - 0.5), np.floor(v - 0.5)
    du, dv = u - 0.5 - col, v - 0.5 - row
    weights = np.stack([(1 - du) * (1 - dv), du * (1 - dv), (1 - du) * dv, du * dv])
    corners = np.array([[0], [1], [chunk.cols], [chunk.cols + 1]])
    corners = corners + ((row - chunk.row0) * chunk.cols + col - chunk.col0).astype(
        np.intp
    )
    means = np.full((len(chunk.cells), u.size), np.nan)
    for mean, band in zip(means, chunk.cells):
        # Bands that exist only in other files are entirely no-data in this one.
        if np.isnan(band).all():
            continue
        values = band.take(corners)
        np.einsum("ij,ij->j", values, weights, out=mean)
        nan_indices = np.flatnonzero(np.isnan(mean))
        values = values.take(nan_indices, axis=1)
        valid_weights = np.where(np.isnan(values), 0, weights.take(nan_indices, axis=1))
        with np.errstate(invalid="ignore"):
            mean[nan_indices] = np.nansum(
                values * valid_weights, axis=0
            ) / valid_weights.sum(axis=0)
    return means


def _sample_position(_: Canvas, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.stack([u, v])


_RESAMPLING_METHODS = {
    "nearest": _sample_nearest,
    "bilinear": _sample_bilinear,
    "position": _sample_position,
}


def _drop_occluded_pieces(
    pieces: Iterable[Canvas], merge_keys: Sequence[str], tile_size: int
) -> Iterator[Canvas]:
    """Drop pieces fully covered by earlier ones, as a map-side combine for tiles that many scenes overlap."""
    # Coverage masks consist of long runs, so compressing them saves most of the LRU cache's memory.
    mask_cache: OrderedDict[tuple, bytes] = OrderedDict()
    for piece in pieces:
        key = tuple(piece.header[name] for name in (*merge_keys, "x", "y"))
        data_mask = np.zeros((len(piece.cells), tile_size, tile_size), bool)
        data_mask[
            :,
            piece.row0 : piece.row0 + piece.rows,
            piece.col0 : piece.col0 + piece.cols,
        ] = ~np.isnan(piece.cells)
        data_mask = np.packbits(data_mask)
        covered_mask = (
            np.frombuffer(zlib.decompress(mask_cache.pop(key)), np.uint8)
            if key in mask_cache
            else np.uint8(0)
        )
        mask_cache[key] = zlib.compress(covered_mask | data_mask, 1)
        if len(mask_cache) > _MAX_CACHED_TILES:
            mask_cache.popitem(last=False)
        if (data_mask & ~covered_mask).any():
            yield piece

"""Brute-force reference implementations of the raster operations, sharing no code and few algorithms with the library."""

import math
import re
import struct
import zlib
from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import UTC, datetime

import numpy as np

from tests.support import BANDS

EARTH_RADIUS = 6378137.0
_ECCENTRICITY_SQUARED = (2 - 1 / 298.257223563) / 298.257223563
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(12)
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))


def to_utm(lng, lat, epsg):
    """Project to UTM using the definition of Transverse Mercator: the meridian arc continued to a complex latitude."""

    def eccentricity_correction(phi):
        return math.sqrt(_ECCENTRICITY_SQUARED) * np.arctanh(
            math.sqrt(_ECCENTRICITY_SQUARED) * np.sin(phi)
        )

    phi = np.radians(lat)
    isometric = (
        np.arcsinh(np.tan(phi))
        - eccentricity_correction(phi)
        + 1j * np.radians(lng - (epsg % 100 * 6 - 183))
    )
    for _ in range(9):
        phi = 2 * np.arctan(np.tanh((isometric + eccentricity_correction(phi)) / 2))
    arc = sum(
        weight * (1 - _ECCENTRICITY_SQUARED * np.sin(phi * (node + 1) / 2) ** 2) ** -1.5
        for node, weight in zip(_NODES, _WEIGHTS)
    )
    arc = 0.9996 * EARTH_RADIUS * (1 - _ECCENTRICITY_SQUARED) * arc * phi / 2
    return 500_000 + arc.imag, arc.real + (10_000_000 if epsg > 32700 else 0)


def project(lng, lat, epsg):
    if epsg == 3857:
        return EARTH_RADIUS * np.radians(lng), EARTH_RADIUS * np.log(
            np.tan(np.radians(45 + lat / 2))
        )
    return (lng, lat) if epsg == 4326 else to_utm(lng, lat, epsg)


def unproject(x, y, epsg):
    """Return the longitude and latitude of one point by inverting :func:`project` with Newton's method."""
    estimate = np.array([epsg % 100 * 6 - 183.0 if epsg > 32000 else 0.0, 0.0])
    for _ in range(12):
        projected = np.array(project(*estimate, epsg))
        deltas = (
            np.array([project(*(estimate + step), epsg) for step in np.eye(2) * 1e-6]).T
            - projected[:, None]
        )
        estimate = estimate + np.clip(
            np.linalg.solve(deltas / 1e-6, (x, y) - projected), (-180, -20), (180, 20)
        )
    return tuple(estimate.tolist())


def to_grid(lng, lat, grid_size, epsg=3857):
    y_fraction = (
        (90 - lat) / 180
        if epsg == 4326
        else (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
    )
    return (lng + 180) / 360 * grid_size, y_fraction * grid_size


def from_grid(gx, gy, grid_size, epsg=3857):
    lat = (
        90 - gy / grid_size * 180
        if epsg == 4326
        else np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * gy / grid_size))))
    )
    return gx / grid_size * 360 - 180, lat


def interleave_bits(*values):
    return sum(
        (value >> bit & 1) << (len(values) * bit + k)
        for k, value in enumerate(values)
        for bit in range(20)
    )


@dataclass
class Raster:
    """A georeferenced raster with cells indexed by band, row and column, and NaN for no-data."""

    cells: np.ndarray
    epsg: int
    xmin: float
    ymax: float
    cell_size: float
    stored: np.ndarray | None = None

    @property
    def zoom(self):
        return round(
            math.log2(
                (360 if self.epsg == 4326 else 40075016.686) / (256 * self.cell_size)
            )
        )

    @property
    def extent(self):
        _, rows, cols = self.cells.shape
        return (
            self.xmin,
            self.ymax - rows * self.cell_size,
            self.xmin + cols * self.cell_size,
            self.ymax,
        )

    def corners(self):
        return [
            unproject(x, y, self.epsg)
            for x in self.extent[::2]
            for y in self.extent[1::2]
        ]

    def positions(self, x, y):
        return (x - self.xmin) / self.cell_size, (self.ymax - y) / self.cell_size

    def holds(self, u, v, margin=0.0):
        return (
            (u >= margin)
            & (u < self.cells.shape[2] - margin)
            & (v >= margin)
            & (v < self.cells.shape[1] - margin)
        )

    def nearest(self, u, v):
        return self.cells[:, v.astype(int), u.astype(int)]

    def bilinear(self, u, v):
        padded = np.pad(self.cells, [(0, 0), (1, 1), (1, 1)], constant_values=np.nan)
        weighted_sum = weight_sum = 0
        for col in (np.floor(u - 0.5), np.floor(u - 0.5) + 1):
            for row in (np.floor(v - 0.5), np.floor(v - 0.5) + 1):
                values = padded[:, row.astype(int) + 1, col.astype(int) + 1]
                weight = (
                    (1 - abs(u - 0.5 - col))
                    * (1 - abs(v - 0.5 - row))
                    * ~np.isnan(values)
                )
                weighted_sum = weighted_sum + weight * np.nan_to_num(values)
                weight_sum = weight_sum + weight
        return np.divide(
            weighted_sum,
            weight_sum,
            out=np.full(weighted_sum.shape, np.nan),
            where=weight_sum > 0,
        )

    def world_cells(self, zoom, epsg=3857):
        """Return flattened gx, gy and source pixel coordinates for all global grid cells in the padded raster extent."""
        corners = np.array(
            [to_grid(*corner, 256 << zoom, epsg) for corner in self.corners()]
        )
        gx, gy = (
            axis.ravel()
            for axis in np.meshgrid(
                *(np.arange(int(a.min()) - 4, int(a.max()) + 5) for a in corners.T)
            )
        )
        return (
            gx,
            gy,
            *self.positions(
                *project(*from_grid(gx + 0.5, gy + 0.5, 256 << zoom, epsg), self.epsg)
            ),
        )

    def warp(self, zoom, epsg=3857, method="bilinear"):
        """Resample onto the global grid and return the band values of each cell that has data."""
        gx, gy, u, v = self.world_cells(zoom, epsg)
        in_bounds = self.holds(u, v)
        values = getattr(self, method)(u[in_bounds], v[in_bounds]).T
        return {
            (x, y): bands
            for x, y, bands in zip(
                gx[in_bounds].tolist(), gy[in_bounds].tolist(), values
            )
            if not np.isnan(bands).all()
        }


def read_tiff(data: bytes) -> Raster | None:
    """Decode a GeoTIFF, or return None if it is malformed."""
    try:
        byte_order = {b"II*\0": "<", b"MM\0*": ">"}[data[:4]]
        (ifd_offset,) = struct.unpack_from(byte_order + "I", data, 4)
        tags = {}
        for entry_index in range(
            struct.unpack_from(byte_order + "H", data, ifd_offset)[0]
        ):
            tag, dtype, count, value = struct.unpack_from(
                byte_order + "HHI4s", data, ifd_offset + 2 + 12 * entry_index
            )
            fmt = f"{byte_order}{count}{ {1: 'B', 2: 's', 3: 'H', 4: 'I', 5: 'Q', 12: 'd'}[dtype] }"
            is_inline = struct.calcsize(fmt) <= 4
            tags[tag] = struct.unpack_from(
                fmt,
                (
                    value
                    if is_inline
                    else data[struct.unpack(byte_order + "I", value)[0] :]
                ),
            )
        (cols,), (rows,), (bands,) = tags[256], tags[257], tags.get(277, (1,))
        dtype = np.dtype(
            f"{byte_order}{' uif'[tags.get(339, (1,))[0]]}{tags[258][0] // 8}"
        )
        (block_width,) = tags.get(322, (cols,))
        raw_blocks = [
            struct.unpack_from(f"{n}s", data, start)[0]
            for start, n in zip(tags.get(324) or tags[273], tags.get(325) or tags[279])
        ]
    except (KeyError, struct.error):
        return None
    blocks = [
        np.frombuffer(
            zlib.decompress(block) if tags[259] == (8,) else block, dtype
        ).reshape(-1, block_width, bands)
        for block in raw_blocks
    ]
    blocks_per_row = math.ceil(cols / block_width)
    image = np.vstack(
        [
            np.hstack(blocks[k : k + blocks_per_row])
            for k in range(0, len(blocks), blocks_per_row)
        ]
    )
    image = image[:rows, :cols].transpose(2, 0, 1)
    no_data = float(tags[42113][0].rstrip(b"\0")) if 42113 in tags else np.nan
    epsg = max(
        tags[34735][k + 3]
        for k in range(4, len(tags[34735]), 4)
        if tags[34735][k] in (2048, 3072)
    )
    return Raster(
        np.where(image == no_data, np.nan, image.astype(float)),
        epsg,
        *tags[33922][3:5],
        tags[33550][0],
        image,
    )


@dataclass
class SceneFolder:
    layer: str
    scene: str
    files: list[dict]

    def matches(self, entry):
        return [
            file
            for file in self.files
            if file["file_path"].endswith(
                "_MTL.txt" if entry == "MTL" else f"_B{entry}.TIF"
            )
        ]

    def band(self, band_id):
        band_files = self.matches(band_id)
        return read_tiff(band_files[0]["content"]) if len(band_files) == 1 else None

    def stacked(self, bands="4325"):
        rasters = [self.band(band) for band in bands]
        if not all(rasters) or len({raster.cells.shape for raster in rasters}) > 1:
            return None
        return replace(
            rasters[0], cells=np.concatenate([raster.cells for raster in rasters])
        )

    def text(self):
        metadata_files = self.matches("MTL")
        return (
            metadata_files[0]["content"].decode() if len(metadata_files) == 1 else None
        )

    def time(self):
        if self.text() is None:
            return "many_files" if self.matches("MTL") else "no_file", None
        dates = [
            line.replace("FILE_DATE = ", "").strip()
            for line in self.text().split("\n")
            if "FILE_DATE =" in line
        ]
        if not dates:
            return "no_date", None
        try:
            return "ok", datetime.fromisoformat(
                re.fullmatch(r".{10}T.{8}(Z|[-+][\d:]+)", dates[0])[0]
            ).astimezone(UTC)
        except (TypeError, ValueError):
            return "bad_date", None


def group_scene_folders(files: list[dict]) -> list[SceneFolder]:
    files_by_scene = defaultdict(list)
    for file in files:
        files_by_scene[tuple(file["file_path"].split("/")[:2])].append(file)
    return [SceneFolder(*key, files_by_scene[key]) for key in sorted(files_by_scene)]


def merge_first_values(layers) -> dict:
    """Merge mappings of grid cell to band values, keeping the first non-NaN value for each band."""
    merged = {}
    for cells in layers:
        for cell, bands in cells.items():
            merged[cell] = (
                np.where(np.isnan(merged[cell]), bands, merged[cell])
                if cell in merged
                else bands
            )
    return merged


def build_pyramid(cells: dict, zoom: int):
    """Yield ``(zoom, cells)`` for the given level and every coarser level."""
    yield zoom, cells
    if zoom:
        children = defaultdict(list)
        for (gx, gy), bands in cells.items():
            children[gx // 2, gy // 2].append(bands)
        with np.errstate(invalid="ignore"):
            parents = {
                cell: np.nansum(values, axis=0) / np.isfinite(values).sum(axis=0)
                for cell, values in children.items()
            }
        yield from build_pyramid(parents, zoom - 1)


def group_by_tile(cells: dict, tile_size: int) -> dict:
    """Group the cells that have data by tile, returning one band-by-cell array per non-empty tile."""
    tiles = defaultdict(list)
    for (gx, gy), bands in cells.items():
        if not np.isnan(bands).all():
            tiles[gx // tile_size, gy // tile_size].append(bands)
    return {tile: np.array(values).T for tile, values in tiles.items()}


def totals(values: np.ndarray, band_names=BANDS) -> dict:
    sums = {
        f"{name}_sum": None if np.isnan(band).all() else float(np.nansum(band))
        for name, band in zip(band_names, values)
    }
    return {"cells": values.shape[1]} | sums


def tile_cells(x: int, y: int) -> list[tuple[int, int]]:
    return [(16 * x + pos % 16, 16 * y + pos // 16) for pos in range(256)]


def get_tile_band_lists(cells: dict, x: int, y: int) -> dict:
    values = np.array(
        [cells.get(cell, np.full(4, np.nan)) for cell in tile_cells(x, y)]
    ).T.tolist()
    return {
        name: [None if math.isnan(value) else value for value in band]
        for name, band in zip(BANDS, values)
    }


def merge_tiles_by_level(tiles: list[dict]) -> dict:
    """Merge stored tiles into per-cell band values, keyed by layer, zoom and instant (None for spatial layers)."""
    tiles_by_level = defaultdict(list)
    for tile in sorted(tiles, key=lambda tile: tile["tile_id"]):
        values = np.array([tile[band] for band in BANDS], float).T
        tiles_by_level[tile["layer"], tile["zoom"], tile.get("instant")].append(
            dict(zip(tile_cells(tile["x"], tile["y"]), values))
        )
    return {
        level: merge_first_values(level_tiles)
        for level, level_tiles in tiles_by_level.items()
    }


def compute_ndvi_by_level(tiles: list[dict], scale: int = 1) -> dict:
    """Return each cell's NDVI, or None where undefined, keyed as in :func:`merge_tiles_by_level`."""

    def compute_ndvi(red, nir):
        return (
            None
            if math.isnan(red + nir) or red + nir == 0
            else float((nir - red) * scale / (nir + red))
        )

    return {
        level: {cell: compute_ndvi(bands[0], bands[3]) for cell, bands in cells.items()}
        for level, cells in merge_tiles_by_level(tiles).items()
    }


def find_connected_components(cells) -> list[set]:
    """Return the 4-connected components of the given cells."""
    unvisited, regions = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for gx, gy in region:
            neighbours = {
                (gx + dx, gy + dy) for dx, dy in NEIGHBOUR_OFFSETS
            } & unvisited
            unvisited -= neighbours
            region += neighbours
        regions.append(set(region))
    return regions


def read_png(data: bytes) -> list[int]:
    """Verify the checksums of an unfiltered RGBA PNG and return its pixel colours."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    offset, chunks = 8, {}
    while offset < len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type] = data[offset + 8 : offset + 8 + length]
        assert struct.unpack_from(">I", data, offset + 8 + length)[0] == zlib.crc32(
            chunk_type + chunks[chunk_type]
        )
        offset += 12 + length
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert width == height and format_fields == [8, 6, 0, 0, 0] and b"IEND" in chunks
    scanlines = list(
        struct.iter_unpack(f">B{width}I", zlib.decompress(chunks[b"IDAT"]))
    )
    assert not any(scanline[0] for scanline in scanlines)
    return [color for scanline in scanlines for color in scanline[1:]]

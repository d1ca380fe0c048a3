"""Tile layouts that map cells and tiles to coordinates. Methods with string arguments return SQL expressions."""

import math
from dataclasses import dataclass

from verdigrid.functions.geodesy import (
    EARTH_RADIUS,
    EQUATOR_METRES,
    EPSG_WGS84,
    EPSG_WEB_MERCATOR,
)
from verdigrid.functions.sql import double_literal

# Tile columns and rows are 32-bit integers, which would overflow at higher zoom levels.
MAX_ZOOM = 30

# Floating layout columns and their source columns for a raster kept on its native grid.
NATIVE_GRID_COLUMNS = {
    "grid_epsg": "epsg",
    "grid_xmin": "xmin",
    "grid_ymax": "ymax",
    "cell_width": "cell_size",
    "cell_height": "cell_size",
}


@dataclass(frozen=True)
class WorldLayout:
    """A global tile pyramid with 2^z by 2^z tiles at zoom z and its origin in the northwest corner.

    Global cell (gx, gy) belongs to tile (gx div tile_size, gy div tile_size).
    """

    epsg: int = EPSG_WEB_MERCATOR
    tile_size: int = 256

    def __post_init__(self) -> None:
        if self.epsg not in (EPSG_WEB_MERCATOR, EPSG_WGS84):
            raise ValueError(
                f"World grids exist for EPSG:{EPSG_WEB_MERCATOR} and EPSG:{EPSG_WGS84}, not EPSG:{self.epsg}"
            )
        if self.tile_size < 2:
            raise ValueError("Tiles must be at least two cells wide")

    def world_cells(self, zoom: str = "zoom") -> str:
        """Return the number of cells along each axis of the global grid."""
        return f"shiftleft({self.tile_size}L, {zoom})"

    def across(self, lng: str) -> str:
        """Convert a longitude to a normalized x coordinate, from 0 (west) to 1 (east)."""
        return f"(({lng} + 180) / 360)"

    def down(self, lat: str) -> str:
        """Convert a latitude to a normalized y coordinate, from 0 (north) to 1 (south)."""
        if self.epsg == EPSG_WGS84:
            return f"((90 - {lat}) / 180)"
        return f"((1 - asinh(tan(radians({lat}))) / pi()) / 2)"

    def gx(self, lng: str = "lng", zoom: str = "zoom") -> str:
        """Return the global cell column containing a longitude."""
        return f"floor({self.across(lng)} * {self.world_cells(zoom)})"

    def gy(self, lat: str = "lat", zoom: str = "zoom") -> str:
        """Return the global cell row containing a latitude."""
        return f"floor({self.down(lat)} * {self.world_cells(zoom)})"

    def lng(self, gx: str, zoom: str = "zoom") -> str:
        """Convert a global cell column to a longitude. Add 0.5 to ``gx`` for the cell center."""
        return f"(({gx}) / {self.world_cells(zoom)} * 360 - 180)"

    def lat(self, gy: str, zoom: str = "zoom") -> str:
        """Convert a global cell row to a latitude. Add 0.5 to ``gy`` for the cell center."""
        normalized_y = f"({gy}) / {self.world_cells(zoom)}"
        return (
            f"(90 - {normalized_y} * 180)"
            if self.epsg == EPSG_WGS84
            else f"degrees(atan(sinh(pi() * (1 - 2 * {normalized_y}))))"
        )

    def cell_km2(self, gy: str) -> str:
        """Return the ground area in square kilometers of a cell in global row ``gy``, using the scale at its center."""
        cos_lat = f"cos(radians({self.lat(f'{gy} + 0.5D')}))"
        width_km = f"{double_literal(EQUATOR_METRES / 1000)} / {self.world_cells()}"
        return (
            f"(pow({width_km}, 2) * {cos_lat} / 2)"
            if self.epsg == EPSG_WGS84
            else f"pow({width_km} * {cos_lat}, 2)"
        )

    def tile_of(self, cell_index: str) -> str:
        """Convert a global cell column or row to a tile column or row."""
        return f"int(floor({cell_index} / {self.tile_size}))"

    def locate(self, gx: str = "gx", gy: str = "gy") -> dict[str, str]:
        """Return a global cell's tile key (``x``, ``y``) and its index in that tile's arrays (``pos``)."""
        tile_size = self.tile_size
        return {
            "x": self.tile_of(gx),
            "y": self.tile_of(gy),
            "pos": f"int({gy} % {tile_size} * {tile_size} + {gx} % {tile_size})",
        }

    def zoom_for(self, cell_size: str = "cell_size", epsg: str = "epsg") -> str:
        """Return the zoom level whose resolution at the equator best matches that of a raster in any CRS."""
        equator_length = (
            f"IF({epsg} = {EPSG_WGS84}, 360, {double_literal(EQUATOR_METRES)})"
        )
        return f"greatest(int(round(log2({equator_length} / ({self.tile_size} * {cell_size})))), 0)"

    def grid(self) -> dict[str, str]:
        """Return expressions for the CRS, northwest corner and cell size at the level in the ``zoom`` column."""
        east, north = (
            (180, 90) if self.epsg == EPSG_WGS84 else (math.pi * EARTH_RADIUS,) * 2
        )
        return {
            "grid_epsg": str(self.epsg),
            "grid_xmin": double_literal(-east),
            "grid_ymax": double_literal(north),
            "cell_width": f"({double_literal(2 * east)} / {self.world_cells()})",
            "cell_height": f"({double_literal(2 * north)} / {self.world_cells()})",
        }


@dataclass(frozen=True)
class FloatingLayout:
    """A single-level layout on a raster-specific grid, whose definition is stored in each tile's columns."""

    tile_size: int = 512

    def grid(self) -> dict[str, str]:
        """Return the columns that hold the grid's CRS, northwest corner and cell size."""
        return {name: name for name in NATIVE_GRID_COLUMNS}


Layout = WorldLayout | FloatingLayout


def world_cell_exprs(layout: Layout) -> dict[str, str]:
    """Return expressions for the global coordinates ``gx`` and ``gy`` of array index ``pos`` in tile (x, y)."""
    tile_size = layout.tile_size
    return {
        "gx": f"x * {tile_size}L + pos % {tile_size}",
        "gy": f"y * {tile_size}L + pos div {tile_size}",
    }


def tile_extent_exprs(layout: Layout) -> dict[str, str]:
    """Return expressions for the bounding box of tile (x, y) in the layout's CRS."""
    grid, tile_size = layout.grid(), layout.tile_size
    return {
        "xmin": f"{grid['grid_xmin']} + x * {tile_size}L * {grid['cell_width']}",
        "ymin": f"{grid['grid_ymax']} - (y + 1) * {tile_size}L * {grid['cell_height']}",
        "xmax": f"{grid['grid_xmin']} + (x + 1) * {tile_size}L * {grid['cell_width']}",
        "ymax": f"{grid['grid_ymax']} - y * {tile_size}L * {grid['cell_height']}",
    }

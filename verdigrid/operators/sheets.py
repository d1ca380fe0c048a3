"""Mosaics tiles into GeoTIFF sheets that can be read by other tools or re-ingested."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.sql import with_exprs
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
)
from verdigrid.sources.geotiff import encode_geotiff
from verdigrid.tiles import LEVEL_KEY, TileSet

_SHEET_SCHEMA = """sheet_x INT, sheet_y INT, n_cols INT, n_rows INT, xmin DOUBLE, ymax DOUBLE, cell_size DOUBLE,
    cells BIGINT, value_sum BIGINT, content BINARY"""


def build_geotiff_sheets(tiles: TileSet, target_sheet_size: int) -> DataFrame:
    """Encode merged tiles as one GeoTIFF per square sheet of about ``target_sheet_size`` cells per side.

    Each sheet is cropped to its tiles, and the file's bytes are returned in ``content``.
    """
    sheet_size = (
        max(target_sheet_size // tiles.layout.tile_size, 1) * tiles.layout.tile_size
    )

    def encode_sheets(sheets: Iterator[Canvas]) -> Iterator[Record]:
        for sheet in sheets:
            header = sheet.header
            cell_width = header["cell_width"]
            cell_height = header["cell_height"]
            xmin = (
                header["grid_xmin"]
                + (header["block_x"] * sheet_size + sheet.col0) * cell_width
            )
            ymax = (
                header["grid_ymax"]
                - (header["block_y"] * sheet_size + sheet.row0) * cell_height
            )
            content = encode_geotiff(
                sheet.cells, header["grid_epsg"], xmin, ymax, cell_width, cell_height
            )
            yield header | {
                "sheet_x": header["block_x"],
                "sheet_y": header["block_y"],
                "n_cols": sheet.cols,
                "n_rows": sheet.rows,
                "xmin": xmin,
                "ymax": ymax,
                "cell_size": cell_width,
                "cells": (~np.isnan(sheet.cells)).any(axis=0).sum(),
                "value_sum": round(np.nansum(sheet.cells)),
                "content": np.frombuffer(content, np.uint8),
            }

    patches = with_exprs(
        split_into_block_patches(tiles, sheet_size, 0), **tiles.layout.grid()
    )
    return map_canvases(
        patches,
        [*LEVEL_KEY, *BLOCK_KEY],
        tiles.bands,
        encode_sheets,
        derive_schema(patches, LEVEL_KEY, _SHEET_SCHEMA),
    )

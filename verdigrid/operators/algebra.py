"""Per-cell map algebra on merged tiles, and layer-level statistics."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions import cells
from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.sql import (
    double_literal,
    aliased_exprs,
    with_exprs,
    with_exprs_once,
)
from verdigrid.layout import world_cell_exprs
from verdigrid.tiles import LEVEL_KEY, TileSet


def compute_ndvi_tiles(tiles: TileSet, red: str = "red", nir: str = "nir") -> TileSet:
    """Return tiles with a single ``ndvi`` band."""
    return tiles.derive(ndvi=cells.map_bands(cells.ndvi, red, nir))


def with_tile_statistics(tiles_df: DataFrame, band: str) -> DataFrame:
    """Add a band's count of valid ``cells``, sum, ``valid_mean`` and ``tile_mean`` (null if any cell is no-data)."""
    sum_col = f"{band}_sum"
    stats_df = with_exprs_once(
        tiles_df,
        cells=cells.count_valid_cells(band),
        **{sum_col: cells.sum_valid_cells(band)},
    )
    return with_exprs(
        stats_df,
        valid_mean=f"{sum_col} / cells",
        tile_mean=f"IF(cells = size({band}), {sum_col} / cells, NULL)",
    )


def apply_formulas(tiles: TileSet, formulas: Mapping[str, str]) -> TileSet:
    """Return one row per tile and ``formula``, with a single ``results`` band; see :func:`cells.compile_band_math`."""
    result_structs = (
        F.struct(
            F.lit(name).alias("formula"),
            *aliased_exprs(results=cells.compile_band_math(formula, tiles.bands)),
        )
        for name, formula in formulas.items()
    )
    return tiles.with_frame(
        tiles.frame.select(*tiles.labels, F.inline(F.array(*result_structs))),
        bands=("results",),
    )


def map_tiles(
    tiles: TileSet, func: Callable[[np.ndarray], np.ndarray], bands: Sequence[str]
) -> TileSet:
    """Apply a NumPy function to every tile, for logic that cannot be expressed in SQL.

    ``func`` takes a (band, row, column) array with NaN for no-data and returns the new ``bands`` in the same format.
    """
    tiles, bands = tiles.padded(), tuple(bands)
    input_bands = tiles.bands
    tile_size = tiles.layout.tile_size

    def transform_tile(tile: Record) -> list[Record]:
        band_stack = np.array([tile[band] for band in input_bands], float).reshape(
            -1, tile_size, tile_size
        )
        return [
            tile
            | dict(
                zip(
                    bands,
                    np.reshape(func(band_stack), (len(bands), tile_size, tile_size)),
                )
            )
        ]

    schema = derive_schema(
        tiles.frame, tiles.labels, ", ".join(f"{band} ARRAY<DOUBLE>" for band in bands)
    )
    return tiles.with_frame(
        flat_map_records(tiles.frame, transform_tile, schema), bands=bands
    )


def compute_vegetation_areas(tiles: TileSet, bin_edges: Sequence[float]) -> DataFrame:
    """Compute the cell count, ground area and share of each vegetation class per layer and zoom.

    No-data cells are reported as the class 'nodata', whose share is null.
    """
    area_expr = tiles.layout.cell_km2(world_cell_exprs(tiles.layout)["gy"])
    ndvi_df = with_exprs(tiles.cells(), value=cells.ndvi_percent("red", "nir"))
    classified_df = with_exprs(
        ndvi_df,
        vegetation=f"coalesce({cells.classify_vegetation('value', bin_edges)}, 'nodata')",
    )
    totals_df = classified_df.groupBy(*LEVEL_KEY, "vegetation").agg(
        *aliased_exprs(cells="count(*)", area_km2=f"sum({area_expr})")
    )
    valid_count_expr = "IF(vegetation = 'nodata', NULL, cells)"
    return with_exprs(
        totals_df,
        share=f"{valid_count_expr} / sum({valid_count_expr}) OVER (PARTITION BY layer, zoom)",
    )


def compute_quantile_breaks(
    tiles: TileSet, num_classes: int, accuracy: int
) -> DataFrame:
    """Compute the breaks that split a single band into ``num_classes`` equal-frequency bins, per layer and zoom.

    The quantiles are approximated with a mergeable sketch whose rank error is at most 1 / ``accuracy``.
    """
    (band,) = tiles.bands
    probabilities = ", ".join(
        double_literal(step / num_classes) for step in range(1, num_classes)
    )
    quantiles_df = (
        tiles.cells()
        .groupBy(*LEVEL_KEY)
        .agg(
            *aliased_exprs(
                cells=f"count({band})",
                bounds=f"percentile_approx({band}, array({probabilities}), {int(accuracy)})",
            )
        )
    )
    exploded_df = quantiles_df.selectExpr(
        *LEVEL_KEY, "cells", "posexplode(bounds) AS (step, upper_bound)"
    )
    return exploded_df.selectExpr(
        *LEVEL_KEY, "step + 1 AS step", "cells", "upper_bound"
    )

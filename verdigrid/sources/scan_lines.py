"""Read pre-decoded scenes, stored as one header per scene and one row of cells per band and scan line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.layout import NATIVE_GRID_COLUMNS, FloatingLayout
from verdigrid.operators.patches import (
    BLOCK_KEY,
    overlapping_blocks_expr,
    overlay_patches,
)
from verdigrid.operators.skew import lookup_join
from verdigrid.sources.rasters import pivot_bands
from verdigrid.sources.scene_folders import get_band_names
from verdigrid.tiles import RASTER_COLUMNS, WINDOW_COLUMNS, TileSet


def build_line_patches(
    scenes_df: DataFrame, lines_df: DataFrame, block_size: int, border: int = 0
) -> DataFrame:
    """Split scan lines into single-row patches per block, with ``band``, ``cells`` and the scene's columns."""
    # Duplicates of a line would all go to one block, so drop them with distinct(), which combines map-side.
    lines_df = lines_df.select("scene_id", "band", "line_no", "cells").distinct()
    patches_df = lookup_join(lines_df, scenes_df, ["scene_id"], ["band", "line_no"])
    patches_df = with_exprs(
        patches_df, block_y=overlapping_blocks_expr("line_no", "1", block_size, border)
    )
    patches_df = patches_df.where(
        f"block_y BETWEEN 0 AND (n_rows - 1) div {block_size}"
    )
    patches_df = with_exprs(
        patches_df, block_x=_explode_blocks_expr("n_cols", block_size)
    )
    patches_df = with_exprs(
        patches_df,
        col0=f"greatest({-border}, -block_x * {block_size})",
        row0=f"line_no - block_y * {block_size}",
        rows="1",
    )
    patches_df = with_exprs(
        patches_df,
        cols=f"least({block_size + border}, n_cols - block_x * {block_size}) - col0",
    )
    cells = aliased_exprs(
        cells=f"slice(cells, block_x * {block_size} + col0 + 1, cols)"
    )
    return patches_df.select(
        *scenes_df.columns, *BLOCK_KEY, *WINDOW_COLUMNS, "band", *cells
    )


def build_band_patches(
    scenes_df: DataFrame,
    lines_df: DataFrame,
    bands: Sequence[str],
    block_size: int,
    border: int = 0,
) -> DataFrame:
    """Pivot :func:`build_line_patches` to one column per requested band. Every block gets a patch, even without lines."""
    patches_df = build_line_patches(
        scenes_df, lines_df.where(F.col("band").isin(*bands)), block_size, border
    )
    indexed_df = patches_df.withColumn(
        "band", F.array_position(F.lit(list(bands)), F.col("band")) - 1
    )
    blocks_df = with_exprs(
        with_exprs(scenes_df, block_x=_explode_blocks_expr("n_cols", block_size)),
        block_y=_explode_blocks_expr("n_rows", block_size),
    )
    empty_patches_df = with_exprs(
        blocks_df,
        col0="0",
        row0="0",
        cols=f"least({block_size}, n_cols - block_x * {block_size})",
        rows=f"least({block_size}, n_rows - block_y * {block_size})",
    )
    return union_all([pivot_bands(indexed_df, get_band_names(bands)), empty_patches_df])


def with_missing_bands(
    scenes_df: DataFrame, lines_df: DataFrame, bands: Sequence[str]
) -> DataFrame:
    """Add a ``missing`` column listing the ``bands`` for which the scene has no scan lines."""
    present_bands_df = (
        lines_df.where(F.col("band").isin(*bands))
        .groupBy("scene_id")
        .agg(*aliased_exprs(present="collect_set(band)"))
    )
    missing_bands = F.array_except(
        F.lit(list(bands)), F.expr("coalesce(present, array())")
    )
    return (
        scenes_df.join(present_bands_df, "scene_id", "left")
        .withColumn("missing", missing_bands)
        .drop("present")
    )


def stack_scenes(
    scenes_df: DataFrame,
    lines_df: DataFrame,
    bands: Sequence[str],
    layout: FloatingLayout,
) -> TileSet:
    """Stack each scene's bands into cropped tiles on its native grid. Missing scan lines become no-data."""
    patches_df = build_band_patches(
        scenes_df.select("scene_id", *RASTER_COLUMNS), lines_df, bands, layout.tile_size
    )
    patches_df = patches_df.withColumnsRenamed({"block_x": "x", "block_y": "y"})
    tiles = overlay_patches(
        patches_df,
        ["scene_id", "x", "y"],
        layout,
        get_band_names(bands),
        cell_type="INT",
    )
    return tiles.with_frame(
        with_exprs(tiles.frame, **NATIVE_GRID_COLUMNS).drop(*RASTER_COLUMNS)
    )


def _explode_blocks_expr(length_expr: str, block_size: int) -> str:
    return f"explode(sequence(0, int(({length_expr} - 1) div {block_size})))"

"""Renders merged tiles as RGBA colours and PNG images."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.cells import map_bands, tile_mean
from verdigrid.functions.colors import TRANSPARENT, ColorRamp
from verdigrid.functions.png import encode_png, encode_png_column
from verdigrid.functions.sql import (
    double_literal,
    aliased_exprs,
    with_exprs,
    with_exprs_once,
)
from verdigrid.operators.algebra import compute_ndvi_tiles
from verdigrid.operators.skew import lookup_join, with_row_number
from verdigrid.storage.scratch import checkpoint, materialize_with_stats
from verdigrid.tiles import LEVEL_KEY, POSITION_KEY, TileSet

_VISIBLE_BANDS = ("red", "green", "blue")
_CHANNEL_MULTIPLIERS = np.array([1 << 24, 1 << 16, 1 << 8], float)


def render_ndvi(tiles: TileSet, ramp: ColorRamp) -> DataFrame:
    """Render each tile's NDVI as ``rgba`` colours and a ``png``, along with its ``file_path`` and ``tile_mean``."""
    directory_exprs = "layer, unix_millis(instant)" if tiles.timed else "layer"
    colored_df = with_exprs_once(
        compute_ndvi_tiles(tiles).padded().frame,
        file_path=f"concat_ws('/', {directory_exprs}, zoom, x, y) || '.png'",
        rgba=map_bands(ramp.color_of, "ndvi"),
        tile_mean=tile_mean("ndvi"),
    )
    return colored_df.drop("ndvi").withColumn("png", encode_png_column("rgba"))


def render_true_color(
    tiles: TileSet, low_percentile: float, high_percentile: float
) -> DataFrame:
    """Render true-colour ``rgba`` and ``png``, stretching each band between two percentiles of its layer and zoom."""

    def render_tile(tile: Record) -> Iterator[Record]:
        values = np.array([tile[band] for band in _VISIBLE_BANDS], float)
        lows = tile["lows"][:, None]
        spans = tile["highs"][:, None] - lows
        scaled = np.divide(
            255 * (values - lows), spans, out=0 * values, where=spans > 0
        )
        rgba = np.nan_to_num(
            _CHANNEL_MULTIPLIERS @ np.floor(scaled).clip(0, 255) + 255, nan=TRANSPARENT
        )
        yield tile | {"rgba": rgba, "png": encode_png(rgba)}

    joined_df = lookup_join(
        tiles.frame,
        _compute_percentile_ranges(tiles, low_percentile, high_percentile),
        LEVEL_KEY,
        ["x", "y"],
    )
    return flat_map_records(
        joined_df,
        render_tile,
        derive_schema(joined_df, POSITION_KEY, "rgba ARRAY<BIGINT>, png BINARY"),
    )


def color_by_ramps(tiles: TileSet, breaks: DataFrame) -> TileSet:
    """Apply every ramp in ``breaks`` (``ramp``, ``upper_bound``, ``rgba``) to every single-band tile.

    Returns one row per tile and ramp. The ``rgba`` band holds the colours, and ``step`` holds the class
    index: the number of the ramp's bounds below each value.
    """
    ramps = materialize_with_stats(
        with_row_number(_build_sorted_ramps(breaks), ["ramp"])
    )
    replicated_df = with_exprs(
        tiles.frame, row_number=f"explode(sequence(1L, {max(ramps.rows, 1)}))"
    )
    joined_df = with_exprs_once(
        lookup_join(replicated_df, ramps, ["row_number"], tiles.keys),
        strides="transform(sequence(length(bin(size(bounds))) - 1, 0), bit -> shiftleft(1, bit))",
    )

    def bisect_expr(value: str) -> str:
        count_below = f"aggregate(strides, 0, (n, stride) -> IF(get(bounds, n + stride - 1) < {value}, n + stride, n))"
        return f"IF({value} IS NULL, NULL, {count_below})"

    classified_df = with_exprs_once(
        joined_df, step=map_bands(bisect_expr, *tiles.bands)
    )
    color_exprs = aliased_exprs(
        rgba=f"transform(step, n -> coalesce(get(colors, n), {TRANSPARENT}L))"
    )
    return tiles.with_frame(
        classified_df.select(*tiles.labels, "ramp", *color_exprs, "step"),
        bands=("rgba", "step"),
    )


def build_legends(colored_tiles: TileSet, breaks: DataFrame) -> DataFrame:
    """Return the cell count and share of each ramp class, per layer and zoom, from :func:`color_by_ramps` output."""
    counts_df = (
        colored_tiles.select_bands("step")
        .cells()
        .groupBy(*LEVEL_KEY, "ramp", "step")
        .agg(*aliased_exprs(cells="count(step)"))
    )
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy(*LEVEL_KEY, "ramp").agg(
        *aliased_exprs(valid="sum(cells)")
    )
    classes_df = lookup_join(
        totals_df, _build_sorted_ramps(breaks), ["ramp"], LEVEL_KEY
    )
    classes_df = classes_df.selectExpr("*", "posexplode(bounds) AS (step, upper_bound)")
    classes_df = classes_df.selectExpr(
        *totals_df.columns, "step", "upper_bound", "colors[step] AS rgba"
    )
    legend_df = classes_df.join(counts_df, [*LEVEL_KEY, "ramp", "step"], "left").fillna(
        {"cells": 0}
    )
    return legend_df.selectExpr(
        *LEVEL_KEY,
        "ramp",
        "upper_bound",
        "rgba",
        "cells",
        "try_divide(cells, valid) AS share",
    )


def _build_sorted_ramps(breaks: DataFrame) -> DataFrame:
    ramps_df = breaks.groupBy("ramp").agg(
        *aliased_exprs(classes="sort_array(collect_set(struct(upper_bound, rgba)))")
    )
    return ramps_df.selectExpr(
        "ramp", "classes.upper_bound AS bounds", "classes.rgba AS colors"
    )


def _compute_percentile_ranges(
    tiles: TileSet, low_percentile: float, high_percentile: float
) -> DataFrame:
    """Compute exact percentiles from a histogram of integer values, whose size is bounded by the sensor's bit depth."""
    values_df = tiles.frame.selectExpr(
        *LEVEL_KEY, f"posexplode(array({', '.join(_VISIBLE_BANDS)})) AS (band, cells)"
    )
    values_df = with_exprs(
        values_df.selectExpr(*LEVEL_KEY, "band", "explode_outer(cells) AS value"),
        value="floor(value)",
    )
    cumulative_df = with_exprs(
        values_df.groupBy(*LEVEL_KEY, "band", "value").agg(
            *aliased_exprs(n="count(value)")
        ),
        rank="sum(n) OVER (PARTITION BY layer, zoom, band ORDER BY value)",
        total="sum(n) OVER (PARTITION BY layer, zoom, band)",
    )

    def percentiles_expr(percentile: float) -> str:
        meets_threshold = f"100 * rank >= {double_literal(percentile)} * total"
        return f"array({', '.join(f'min(IF(band = {band} AND {meets_threshold}, value, NULL))' for band in range(3))})"

    return cumulative_df.groupBy(*LEVEL_KEY).agg(
        *aliased_exprs(
            lows=percentiles_expr(low_percentile),
            highs=percentiles_expr(high_percentile),
        )
    )

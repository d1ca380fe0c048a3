"""Maximum-value and median composites of multiple satellite passes."""

from collections.abc import Sequence

from verdigrid.functions.cells import map_bands, ndvi
from verdigrid.functions.dates import period_start
from verdigrid.functions.sql import aliased_exprs, with_exprs, with_exprs_once
from verdigrid.operators.merge import (
    merge_histories,
    merge_tiles,
    merge_in_single_shuffle,
)
from verdigrid.operators.skew import SkewedKeys
from verdigrid.tiles import POSITION_KEY, TileSet, cells_to_tiles


def composite_by_max_band(
    tiles: TileSet,
    keys: Sequence[str],
    max_band: str,
    tiebreak_band: str,
    num_salts: int,
    sum_cols: Sequence[str] = (),
) -> TileSet:
    """For each key and cell, select all bands from the tile with the highest ``max_band``, ignoring no-data.

    Ties go to the lowest ``tiebreak_band``. Tiles must have a salt column ``lane``, less than ``num_salts``,
    that splits skewed keys into groups of bounded size. The partial results are then reduced in the same
    way. The ``sum_cols`` columns are summed per key.
    """
    max_expr = f"aggregate({max_band}, {max_band}[0], (best, tile) -> zip_with(best, tile, (a, b) -> greatest(a, b)))"
    ties_expr = f"transform({max_expr}, (best, i) -> transform({max_band}, (t, k) -> IF(t[i] = best, {tiebreak_band}[k][i], NULL)))"
    argmax_expr = f"transform({ties_expr}, tied -> int(array_position(tied, array_min(tied))) - 1)"
    stack_expr = f"collect_list(struct({', '.join(tiles.bands)}))"
    sum_exprs = {name: f"sum({name})" for name in sum_cols}
    df, is_reduced_expr = tiles.frame, "false"
    while True:
        stacks_df = df.groupBy(*keys, "lane").agg(
            *aliased_exprs(stack=stack_expr, **sum_exprs)
        )
        stacks_df = with_exprs_once(
            stacks_df, **{band: f"stack.{band}" for band in tiles.bands}
        ).drop("stack")
        band_exprs = {
            band: f"IF({is_reduced_expr}, {band}[0], transform(winners, (k, i) -> {band}[k][i]))"
            for band in tiles.bands
        }
        df = with_exprs_once(
            stacks_df, winners=f"IF({is_reduced_expr}, NULL, {argmax_expr})"
        )
        df = df.select(
            *keys,
            *sum_cols,
            *aliased_exprs(lane=f"int(lane div {tiles.stack_limit})", **band_exprs),
        )
        if num_salts <= 1:
            return tiles.with_frame(df.drop("lane"), precedence=None)
        num_salts, is_reduced_expr = (
            -(-num_salts // tiles.stack_limit),
            f"size({max_band}) = 1",
        )


def build_max_ndvi_composite(tiles: TileSet, period: str) -> TileSet:
    """Select each cell's bands from the pass with the highest NDVI, per position and calendar ``period``.

    Ties go to the earliest pass. ``instant`` is the start of the period, ``passes`` is its number of
    distinct timestamps, and the added band ``source_ms`` holds the timestamp selected for each cell.
    """
    merged, skewed_keys = merge_histories(tiles)
    passes_df = with_exprs(
        merged.frame,
        instant=period_start(period),
        passes="1L",
        source_ms=f"array_repeat(unix_millis(instant), {tiles.tile_cells})",
        greenness=map_bands(ndvi, "red", "nir"),
    )
    candidates = merged.with_frame(
        passes_df, bands=(*tiles.bands, "source_ms", "greenness")
    )
    composite = composite_by_max_band(
        candidates,
        merged.keys,
        "greenness",
        "source_ms",
        skewed_keys.widest,
        ["passes"],
    )
    return composite.select_bands(*tiles.bands, "source_ms")


def build_median_composite(tiles: TileSet, period: str) -> TileSet:
    """Compute the exact median of each cell and band, and the number of ``passes``, per position and calendar ``period``.

    Skewed positions are aggregated cell by cell, so Spark only keeps a count per distinct value.
    """
    keys = tiles.keys
    bands = tiles.bands
    skewed_keys = SkewedKeys.of(tiles.frame, POSITION_KEY, tiles.stack_limit)

    def truncate_to_period(merged: TileSet) -> TileSet:
        return merged.with_frame(with_exprs(merged.frame, instant=period_start(period)))

    def median_expr(band: str) -> str:
        sorted_expr = f"sort_array(array_compact(transform({band}, pass -> pass[i])))"
        return f"""transform(
            transform(sequence(0, {tiles.tile_cells - 1}), i -> {sorted_expr}),
            v -> (double(get(v, shiftright(size(v) - 1, 1))) + get(v, shiftright(size(v), 1))) / 2)"""

    unskewed_tiles = truncate_to_period(
        merge_in_single_shuffle(
            tiles.with_frame(skewed_keys.others(tiles.frame)), POSITION_KEY
        )
    )
    agg_exprs = aliased_exprs(
        passes="count(*)", **{band: f"collect_list({band})" for band in bands}
    )
    medians_df = with_exprs_once(
        unskewed_tiles.frame.groupBy(*keys).agg(*agg_exprs),
        **{band: median_expr(band) for band in bands},
    )
    if skewed_keys:
        cells_df = truncate_to_period(
            merge_tiles(tiles.with_frame(skewed_keys.members(tiles.frame)))
        ).cells()
        cells_df = cells_df.groupBy(*keys, "pos").agg(
            *aliased_exprs(
                passes="count(*)", **{band: f"median({band})" for band in bands}
            )
        )
        medians_df = medians_df.unionByName(
            cells_to_tiles(cells_df, [*keys, "passes"], tiles.layout, bands).frame
        )
    return unskewed_tiles.with_frame(medians_df)

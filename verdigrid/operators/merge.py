"""Mosaicking: merge tiles to one per key, taking the first non-null value for each band and cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.cells import count_valid_cells
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.skew import SkewedKeys
from verdigrid.tiles import POSITION_KEY, TileSet, cells_to_tiles


def union_tiles(first: TileSet, *others: TileSet) -> TileSet:
    """Union merged tile sets into one unmerged set, with earlier sets taking precedence."""
    tile_sets = [first, *others]
    if len({(tiles.layout, tiles.bands, tiles.timed) for tiles in tile_sets}) > 1:
        raise ValueError(
            "Only tiles of the same layout, bands and kind of key can be united"
        )
    if any(tiles.precedence for tiles in tile_sets):
        raise ValueError("Merge each set of tiles before uniting them")
    ranked = (
        with_exprs(tiles.padded().frame, origin=str(rank))
        for rank, tiles in enumerate(tile_sets)
    )
    return first.with_frame(union_all(ranked), precedence="origin")


def merge_tiles(
    tiles: TileSet, /, max_rows_per_key: int | None = None, **extra_aggs: str
) -> TileSet:
    """Merge tiles that share a key in precedence order; duplicate rows do not affect the merged values.

    ``extra_aggs`` are additional aggregates over the rows of each key. Tiles are shuffled whole and their
    arrays coalesced element-wise. A skewed key, with too many tiles to collect into one row, is instead
    aggregated per cell, which allows map-side combining. Passing a known upper bound as
    ``max_rows_per_key`` can skip skew detection.
    """
    if tiles.precedence is None:
        return tiles.padded()
    within_limit = (
        max_rows_per_key is not None and max_rows_per_key <= tiles.stack_limit
    )
    if within_limit or not (
        skewed_keys := SkewedKeys.of(tiles.frame, tiles.keys, tiles.stack_limit)
    ):
        return merge_in_single_shuffle(tiles, tiles.keys, **extra_aggs)

    merged_unskewed = merge_in_single_shuffle(
        tiles.with_frame(skewed_keys.others(tiles.frame)), tiles.keys, **extra_aggs
    )
    skewed_tiles = tiles.with_frame(skewed_keys.members(tiles.frame))
    merged_skewed = _merge_by_cell(skewed_tiles)
    if extra_aggs:
        merged_skewed = merged_skewed.join(
            skewed_tiles.frame.groupBy(*tiles.keys).agg(*aliased_exprs(**extra_aggs)),
            tiles.keys,
        )
    return merged_unskewed.with_frame(merged_unskewed.frame.unionByName(merged_skewed))


def merge_in_single_shuffle(
    tiles: TileSet,
    partition_by: Sequence[str],
    partitions: int | None = None,
    /,
    **extra_aggs: str,
) -> TileSet:
    """Merge tiles in a single shuffle on the ``partition_by`` columns, which must not be skewed."""
    tiles, keys = tiles.padded(), list(dict.fromkeys([*tiles.keys, *partition_by]))
    frame = (
        tiles.frame.repartition(partitions, *partition_by)
        if partitions
        else tiles.frame.repartition(*partition_by)
    )
    if tiles.precedence is None:
        return tiles.with_frame(frame)
    stack_expr = f"sort_array(collect_list(struct({tiles.precedence} AS rank, {', '.join(tiles.bands)})))"
    coalesce_exprs = {
        band: f"aggregate(slice(stack, 2, size(stack)), stack[0].{band},"
        f" (kept, tile) -> zip_with(kept, tile.{band}, (a, b) -> coalesce(a, b)))"
        for band in tiles.bands
    }
    merged = (
        frame.groupBy(*keys)
        .agg(*aliased_exprs(stack=stack_expr, **extra_aggs))
        .select(*keys, *extra_aggs, *aliased_exprs(**coalesce_exprs))
    )
    return tiles.with_frame(merged, precedence=None)


def build_mosaic(tiles: TileSet) -> TileSet:
    """Merge tiles, adding counts of their ``sources`` and of the values ``filled`` in by all but the first source."""
    tiles = tiles if tiles.precedence else union_tiles(tiles)
    valid_count_expr = " + ".join(count_valid_cells(band) for band in tiles.bands)
    merged = merge_tiles(
        tiles,
        sources=f"count(DISTINCT {tiles.precedence})",
        filled=f"min_by({valid_count_expr}, {tiles.precedence})",
    )
    return merged.with_frame(
        with_exprs(
            merged.frame, filled=f"IF(sources = 1, 0, {valid_count_expr} - filled)"
        )
    )


def merge_histories(tiles: TileSet) -> tuple[TileSet, SkewedKeys]:
    """Merge temporal tiles so that all instants of a position are in the same partition.

    Time-series operations then need no second shuffle of the tiles. Positions with too many instants are
    salted using the added ``lane`` column; the returned ``SkewedKeys`` identifies them.
    """
    tiles = tiles.padded()
    skewed_positions = SkewedKeys.of(tiles.frame, POSITION_KEY, tiles.stack_limit)
    frame = tiles.frame
    if (
        skewed_positions
        and tiles.precedence
        and (skewed_keys := SkewedKeys.of(frame, tiles.keys, tiles.stack_limit))
    ):
        frame = union_all(
            [
                skewed_keys.others(frame),
                _merge_by_cell(tiles.with_frame(skewed_keys.members(frame))),
            ]
        )
    if skewed_positions:
        return (
            merge_in_single_shuffle(
                tiles.with_frame(skewed_positions.split(frame, ["instant"])),
                [*POSITION_KEY, "lane"],
            ),
            skewed_positions,
        )
    merged = merge_in_single_shuffle(tiles, POSITION_KEY)
    return merged.with_frame(with_exprs(merged.frame, lane="0")), skewed_positions


def _merge_by_cell(tiles: TileSet) -> DataFrame:
    first_non_null_exprs = {
        band: f"min_by({band}, {tiles.precedence}) FILTER (WHERE {band} IS NOT NULL)"
        for band in tiles.bands
    }
    cells = (
        tiles.cells()
        .groupBy(*tiles.keys, "pos")
        .agg(*aliased_exprs(**first_non_null_exprs))
    )
    return cells_to_tiles(cells, tiles.keys, tiles.layout, tiles.bands).frame

"""Samples raster values at point locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from verdigrid.functions.cells import ndvi
from verdigrid.functions.crs import is_in_mercator_bounds
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.operators.cover import KeyIndex, join_tiles
from verdigrid.operators.skew import lookup_join
from verdigrid.operators.time_order import as_of_join
from verdigrid.storage.scratch import checkpoint
from verdigrid.tiles import POSITION_KEY, TileSet

_CELL_KEY = ("zoom", "x", "y", "pos")


def sample_cells(points: DataFrame, tiles: TileSet) -> DataFrame:
    """Join each point (``point_id``, ``lat``, ``lng``) to its cell's band values in every layer and zoom that has it."""
    index = KeyIndex.of(tiles)
    located_df = _locate_points(points, index)
    return lookup_join(
        located_df,
        _lookup_cell_values(
            _build_lookup_keys(located_df, index, _CELL_KEY), tiles, index
        ),
        _CELL_KEY,
        ["point_id"],
    )


def sample_nearest_pass(points: DataFrame, tiles: TileSet, time_col: str) -> DataFrame:
    """Sample like :func:`sample_cells`, at the ``instant`` closest to ``time_col`` that has a non-null ``ndvi``.

    Ties are resolved in favour of the earlier pass.
    """
    index = KeyIndex.of(tiles)
    located_df = _locate_points(points.where(f"{time_col} IS NOT NULL"), index)
    keys_df = checkpoint(_build_lookup_keys(located_df, index, [*_CELL_KEY, time_col]))
    samples_df = with_exprs(
        _lookup_cell_values(keys_df, tiles, index), ndvi=ndvi("red", "nir")
    ).where("ndvi IS NOT NULL")
    candidates_df = as_of_join(
        keys_df.withColumnRenamed(time_col, "instant"),
        samples_df,
        ["layer", *_CELL_KEY],
        both_ways=True,
    )
    later_is_closer = "unix_micros(after.instant) + unix_micros(before.instant) < 2 * unix_micros(instant)"
    nearest_df = candidates_df.select(
        "layer",
        *_CELL_KEY,
        *aliased_exprs(
            **{time_col: "instant"},
            found=f"IF(before IS NULL OR {later_is_closer}, after, before)",
        ),
    )
    nearest_df = nearest_df.where("found IS NOT NULL").select(
        "layer", *_CELL_KEY, time_col, "found.*"
    )
    return lookup_join(located_df, nearest_df, [*_CELL_KEY, time_col], ["point_id"])


def _locate_points(points: DataFrame, index: KeyIndex) -> DataFrame:
    layout = index.layout
    cells_df = with_exprs(
        index.at_zooms(points.where(is_in_mercator_bounds())),
        gx=layout.gx(),
        gy=layout.gy(),
    )
    return with_exprs(cells_df, **layout.locate())


def _build_lookup_keys(
    located_df: DataFrame, index: KeyIndex, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate the points on ``columns`` and return one row per layer that contains their tile."""
    return lookup_join(
        located_df.select(*columns).distinct(), index.keys, ["zoom", "x", "y"], columns
    )


def _lookup_cell_values(
    keys_df: DataFrame, tiles: TileSet, index: KeyIndex
) -> DataFrame:
    positions_df = keys_df.groupBy(*POSITION_KEY).agg(
        *aliased_exprs(places="collect_set(pos)")
    )
    matched_tiles = join_tiles(positions_df, tiles, POSITION_KEY, index.depth)
    cells_df = with_exprs(matched_tiles.frame, pos="explode(places)")
    return cells_df.select(
        *tiles.keys,
        "pos",
        *aliased_exprs(**{band: matched_tiles.cell(band) for band in tiles.bands}),
    )

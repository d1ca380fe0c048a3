"""Fetches requested tiles from a catalog through its Z-order index."""

from pyspark.sql import DataFrame

from verdigrid.functions.cells import sum_valid_cells
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.operators.skew import filter_by_keys, with_row_number
from verdigrid.storage.catalog import z_index_expr, prune_to_keys
from verdigrid.storage.outputs import write_table
from verdigrid.storage.scratch import checkpoint
from verdigrid.tiles import LEVEL_KEY, TileSet

# The space-time index has 20 bits each for column, row and day.
INDEXABLE_FILTER = f"""zoom BETWEEN 0 AND 20 AND least(x, y) >= 0 AND greatest(x, y) < shiftleft(1, zoom)
    AND coalesce(time_ms, 0) BETWEEN 0 AND {2**20 * 86_400_000 - 1}"""

_COUNT_COLUMNS = ("requests", "found", "indexed", "fetched", "value_sum")


def fetch_tiles(
    requests: DataFrame, tiles: TileSet, path: str
) -> tuple[DataFrame, DataFrame]:
    """Look up already deduplicated ``requests`` by key and write the matching ``tiles`` to ``path``.

    Returns the fetched tiles and, per level and requested ``z_index``, the counts for :func:`aggregate_index_ranges`.
    """
    requested_keys = requests.groupBy(*tiles.keys).agg(
        *aliased_exprs(requests="count(*)")
    )
    requested_keys = checkpoint(with_exprs(requested_keys, z_index=z_index_expr(tiles)))
    index_key = [*LEVEL_KEY, "z_index"]
    candidates = prune_to_keys(tiles, requested_keys).frame
    fetched = write_table(
        filter_by_keys(candidates, requested_keys, tiles.keys, tiles.labels),
        path,
        row_cells=tiles.tile_cells,
    )

    tile_sum = " + ".join(
        f"coalesce({sum_valid_cells(band)}, 0)" for band in tiles.bands
    )
    fetched_stats = fetched.groupBy(*tiles.keys).agg(
        *aliased_exprs(fetched="count(*)", value_sum=f"sum(bigint({tile_sum}))")
    )
    request_stats = with_exprs(
        requested_keys.join(fetched_stats, tiles.keys, "left"),
        found="IF(fetched > 0, requests, 0)",
    )
    agg_exprs = aliased_exprs(
        **{
            name: f"sum({name})"
            for name in _COUNT_COLUMNS
            if name in request_stats.columns
        }
    )
    indexed_counts = candidates.groupBy(*index_key).agg(
        *aliased_exprs(indexed="count(*)")
    )
    return fetched, request_stats.groupBy(*index_key).agg(*agg_exprs).join(
        indexed_counts, index_key, "left"
    ).fillna(0)


def aggregate_index_ranges(counts: DataFrame, group_by: list[str]) -> DataFrame:
    """Sum the counts from :func:`fetch_tiles` over each range of consecutive indexes, ``z_from`` to ``z_to``.

    ``found`` counts the ``requests`` whose exact key is stored. ``indexed`` counts the stored tiles in the
    range, ``fetched`` counts those that were requested, and ``value_sum`` is the sum of the fetched cell values.
    """
    numbered = with_row_number(counts, [*group_by, "z_index"])
    ranges = numbered.groupBy(*group_by, *aliased_exprs(run="z_index - row_number"))
    agg_exprs = aliased_exprs(
        z_from="min(z_index)",
        z_to="max(z_index)",
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
    )
    return ranges.agg(*agg_exprs).drop("run")

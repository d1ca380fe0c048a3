"""Tile catalogs: tiles partitioned by layer, zoom and Z-order prefix, with attributes such as layer metadata."""

from collections.abc import Collection
from dataclasses import asdict
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.functions.zorder import z_index, z_index_by_day
from verdigrid.layout import FloatingLayout, WorldLayout, tile_extent_exprs
from verdigrid.storage.scratch import checkpoint, materialize_with_stats
from verdigrid.storage.store import Draft, Partition, Store, Tables
from verdigrid.tiles import LEVEL_KEY, TileSet

TILES_TABLE = "tiles"
ATTRIBUTES_TABLE = "attributes"
TOTALS_TABLE = "totals"
BAND_TOTALS_TABLE = "band_totals"
PARTITION_COLUMNS = (*LEVEL_KEY, "z_prefix")
# Totals are partitioned like their tiles. Those that span multiple partitions use this ``z_prefix``.
ROOT_Z_PREFIX = "-1"

# In a new catalog, each partition covers a square of about this many cells (16,384 per side).
PARTITION_CELLS = 1 << 28
# A Z-order range of about this many cells is kept together in one file.
_Z_RANGE_CELLS = 1 << 24
# These limit the size of the Z-index filter, so they only affect data skipping within a partition.
_MAX_COLLECTED_RANGES = 4096
_MAX_FILTER_RANGES = 64
# Bounding boxes are exploded into the partitions they intersect, or into coarser squares if that would add more rows than this.
BOX_SQUARES = 1 << 18


class Catalog(Store):
    """A store with a tiles table in a single layout, an attributes table and optional totals tables."""

    def exists(self) -> bool:
        return TILES_TABLE in self.properties

    def tiles(self, layer: str | None = None, zoom: int | None = None) -> TileSet:
        """Read the stored tiles with their ``z_index``. Passing a layer or zoom prunes the scan to its files."""
        tiles = _to_tile_set(
            self,
            (
                self.read(TILES_TABLE)
                if layer is None
                else self.read(TILES_TABLE, {(layer,)})
            ),
        )
        return tiles if zoom is None else tiles.where(F.col("zoom") == zoom)

    def tile(
        self, layer: str, zoom: int, x: int, y: int, instant: datetime | None = None
    ) -> TileSet:
        """Look up the tiles at one position, optionally filtered to one instant."""
        key_values = {"x": x, "y": y} | (
            {} if instant is None else {"instant": instant}
        )
        tiles = self.tiles(layer, zoom)
        tiles = tiles.where(
            f"z_prefix = {z_prefix_expr(tiles.prefix_shift, str(max(x, 0)), str(max(y, 0)))}"
        )
        return tiles.where(
            reduce(and_, (F.col(name) == value for name, value in key_values.items()))
        )

    def attributes(self, layer: str | None = None) -> DataFrame:
        """Read attributes as ``layer``, ``zoom``, ``name`` and a JSON ``value``. Passing a layer reads only its file."""
        return self.read(ATTRIBUTES_TABLE, {() if layer is None else (layer,)}).select(
            *LEVEL_KEY, "name", "value"
        )

    def save(self, tiles: TileSet, described: bool = False) -> TileSet:
        """Overwrite the layers present in ``tiles`` in a single commit and return the written tiles."""
        with self.commit() as draft:
            written_tiles = write_tiles(draft, tiles)
            if described:
                write_attributes(draft, build_layer_attributes(written_tiles))
        return written_tiles


def read_tile_partitions(
    tables: Tables, partitions: Collection[Partition], *bands: str
) -> TileSet:
    """Read ``bands`` from the given tile partitions. Bands that exist only in other layers are null."""
    df = tables.read(TILES_TABLE, partitions)
    catalog_bands = tables.properties[TILES_TABLE]["bands"]
    missing_band_exprs = {
        band: "cast(NULL AS ARRAY<INT>)"
        for band in catalog_bands
        if band not in df.columns
    }
    return _to_tile_set(tables, with_exprs(df, **missing_band_exprs)).select_bands(
        *bands
    )


def write_tiles(
    draft: Draft,
    tiles: TileSet,
    replaces: Literal["layers", "keys", "nothing"] = "layers",
) -> TileSet:
    """Add tiles to a commit and return them as stored.

    By default this overwrites entire layers of the same name, including their attributes. ``replaces="keys"`` upserts
    by tile key and rewrites the affected partitions. Only the totals that cover the written data are invalidated.
    """
    tile_format = draft.properties[TILES_TABLE] = _build_tile_format(
        tiles, draft.properties.get(TILES_TABLE)
    )

    def cluster(df: DataFrame) -> DataFrame:
        return cluster_by_z_order(
            tiles.with_frame(df), tile_format["prefix_shift"]
        ).frame

    if replaces == "layers":
        written_df = draft.replace(
            TILES_TABLE,
            cluster(tiles.frame),
            PARTITION_COLUMNS,
            tiles.tile_cells,
            depth=1,
        )
        for table in filter(
            draft.writes, (ATTRIBUTES_TABLE, TOTALS_TABLE, BAND_TOTALS_TABLE)
        ):
            draft.drop(
                table,
                {
                    partition[:1]
                    for partition in draft.writes(TILES_TABLE)[-1].partitions
                },
            )
    elif replaces == "keys" and draft.partitions(TILES_TABLE):
        written_df = checkpoint(
            with_exprs(
                tiles.frame,
                z_index=z_index_expr(tiles),
                z_prefix=z_prefix_expr(tile_format["prefix_shift"]),
            )
        )
        draft.replace(
            TILES_TABLE,
            cluster(draft.with_others(TILES_TABLE, written_df, tiles.keys)),
            PARTITION_COLUMNS,
            tiles.tile_cells,
        )
    else:
        written_df = draft.append(
            TILES_TABLE, cluster(tiles.frame), PARTITION_COLUMNS, tiles.tile_cells
        )
    _invalidate_totals(draft, draft.writes(TILES_TABLE)[-1].partitions)
    return tiles.with_frame(written_df.drop("z_prefix"))


def delete_tiles(draft: Draft, keys_df: DataFrame) -> None:
    """Delete the tiles that match a row of ``keys_df`` on all of its columns."""
    _invalidate_totals(draft, draft.delete(TILES_TABLE, keys_df))


def drop_layers(draft: Draft, layers: Collection[str]) -> None:
    """Drop entire layers, including their totals and attributes, without reading any rows."""
    for table in (TILES_TABLE, ATTRIBUTES_TABLE, TOTALS_TABLE, BAND_TOTALS_TABLE):
        draft.drop(table, {(layer,) for layer in layers})


def cluster_by_z_order(tiles: TileSet, prefix_shift: int = 62) -> TileSet:
    """Add ``z_index`` and ``z_prefix``, repartition by Z-order range and sort within partitions in Z-order.

    The rebalance hint needs no sampling pass, keeps a small level in one file and splits skewed ranges.
    """
    z_range_expr = z_prefix_expr(min(_index_bits(tiles, _Z_RANGE_CELLS), prefix_shift))
    indexed_df = with_exprs(
        tiles.frame,
        z_index=z_index_expr(tiles),
        z_prefix=z_prefix_expr(prefix_shift),
        stretch=z_range_expr,
    )
    rebalanced_df = indexed_df.hint("rebalance", *LEVEL_KEY, "stretch").drop("stretch")
    return tiles.with_frame(
        rebalanced_df.sortWithinPartitions(*PARTITION_COLUMNS, "z_index")
    )


def prune_to_keys(tiles: TileSet, keys_df: DataFrame) -> TileSet:
    """Return a superset of the tiles that match ``keys_df`` by key, or by position if it has no instants.

    For catalog tiles, dynamic partition pruning reads only the matching partitions, however many and scattered
    they are. Z-index range filters then skip row groups. Non-catalog tiles are returned unchanged.
    """
    if tiles.prefix_shift is None:
        return tiles
    valid_keys_df = with_exprs(
        keys_df.where("least(x, y) >= 0"), z_prefix=z_prefix_expr(tiles.prefix_shift)
    )
    tiles = tiles.where(build_partition_filter(valid_keys_df))
    if set(tiles.keys) <= set(keys_df.columns):
        tiles = tiles.where(
            build_z_index_filter(with_exprs(valid_keys_df, z_index=z_index_expr(tiles)))
        )
    return tiles


def prune_to_boxes(tiles: TileSet, boxes_df: DataFrame) -> TileSet:
    """Return a superset of the tiles within ``boxes_df``, which has a layer, a zoom and the bounds ``min_x`` to ``max_y``.

    For catalog tiles, only partitions that intersect the boxes are read. Non-catalog tiles are returned unchanged.
    """
    if tiles.prefix_shift is None:
        return tiles
    clamped_bounds = {
        f"{bound}_{axis}": f"greatest({bound}_{axis}, 0)"
        for bound in ("min", "max")
        for axis in "xy"
    }
    extra_rows_template = "sum((shiftright(max_x - min_x, {0}) + 1D) * (shiftright(max_y - min_y, {0}) + 1D) - 1)"
    shifts = range((tiles.prefix_shift + 1) // 2, 32)
    distinct_boxes = materialize_with_stats(
        boxes_df.select(*LEVEL_KEY, *aliased_exprs(**clamped_bounds)).distinct(),
        **{f"at{n}": extra_rows_template.format(n) for n in shifts},
    )
    shift = next(
        n for n in shifts if (distinct_boxes.facts[f"at{n}"] or 0) <= BOX_SQUARES
    )
    squares_df = distinct_boxes.frame
    for axis in "xy":
        squares_df = with_exprs(
            squares_df,
            **{
                axis: f"explode(sequence(min_{axis} >> {shift}, max_{axis} >> {shift}))"
            },
        )
    corner_prefix_expr = z_prefix_expr(
        tiles.prefix_shift, f"shiftleft(x, {shift})", f"shiftleft(y, {shift})"
    )
    return tiles.where(
        build_partition_filter(
            with_exprs(squares_df, z_prefix=corner_prefix_expr),
            2 * shift - tiles.prefix_shift,
        )
    )


def build_partition_filter(keys_df: DataFrame, ignored_bits: int = 0) -> Column:
    """Build a predicate that prunes the scan to the partitions in ``keys_df``, or keeps all if there are too many.

    The lowest ``ignored_bits`` bits of ``z_prefix`` are ignored when matching partitions.
    """
    partition_hash = F.xxhash64(*LEVEL_KEY, F.shiftright("z_prefix", ignored_bits))
    partitions = materialize_with_stats(
        keys_df.groupBy(partition_hash.alias("name")).count()
    )
    # Spark prunes on each join key independently, and only if the other side has a filter. Filtering on a column
    # of ``keys_df`` wouldn't work, since the optimiser removes that filter when the caller's own filters imply it.
    hashes_df = partitions.frame.where("count > 0").select("name")
    return (
        partition_hash.isin(F.broadcast(hashes_df)) if partitions.small else F.lit(True)
    )


def z_prefix_expr(shift: int, x: str = "x", y: str = "y") -> str:
    """Return a SQL expression for a tile's partition within its level, given the catalog's prefix ``shift``."""
    return f"shiftright({z_index(x, y)}, {shift})"


def z_index_expr(tiles: TileSet) -> str:
    """Return a SQL expression for the catalog ``z_index`` of these tiles' keys."""
    return z_index_by_day() if tiles.timed else z_index()


def build_z_index_filter(keys_df: DataFrame) -> str:
    """Build a pushdown predicate on ``z_index`` that matches at least every index in ``keys_df``.

    Indexes are grouped into Z-order ranges at the finest granularity that is still small enough to collect.
    Ranges are then merged across the smallest gaps until at most ``_MAX_FILTER_RANGES`` remain.
    """
    shifted_df = with_exprs(
        keys_df.select("z_index").distinct(), shift="explode(sequence(60, 0, -4))"
    )
    z_ranges = shifted_df.groupBy("shift", F.expr("shiftright(z_index, shift)"))
    z_ranges = z_ranges.agg(
        *aliased_exprs(low="min(z_index)", high="max(z_index)")
    ).orderBy(F.desc("shift"))
    collected_rows = z_ranges.take(_MAX_COLLECTED_RANGES + 1)
    finest_shift = (
        collected_rows[-1].shift + 4
        if len(collected_rows) > _MAX_COLLECTED_RANGES
        else 0
    )
    ranges = sorted(
        (row.low, row.high) for row in collected_rows if row.shift == finest_shift
    )
    if not ranges:
        return "false"
    widest_gaps = sorted(pairwise(ranges), key=lambda pair: pair[0][1] - pair[1][0])[
        : _MAX_FILTER_RANGES - 1
    ]
    lower_bounds = sorted(
        [ranges[0][0], *(next_range[0] for _, next_range in widest_gaps)]
    )
    upper_bounds = sorted(
        [ranges[-1][1], *(prev_range[1] for prev_range, _ in widest_gaps)]
    )
    return " OR ".join(
        f"(z_index >= {low}L AND z_index <= {high}L)"
        for low, high in zip(lower_bounds, upper_bounds)
    )


def write_attributes(draft: Draft, attributes_df: DataFrame) -> None:
    """Upsert attributes by layer, zoom and name as part of a commit. Other layers aren't read."""
    draft.upsert(
        ATTRIBUTES_TABLE,
        attributes_df.select(*LEVEL_KEY, "name", "value"),
        [*LEVEL_KEY, "name"],
        ["layer"],
    )


def compute_level_metadata(tiles: TileSet, /, **extra_aggs: str) -> DataFrame:
    """Return one row per layer and zoom with its CRS, cell type and size, tile size, extent, key bounds and instants."""
    grid = tiles.layout.grid()
    extent = tile_extent_exprs(tiles.layout)
    return tiles.frame.groupBy(*LEVEL_KEY).agg(
        *aliased_exprs(
            crs=f"concat('EPSG:', min({grid['grid_epsg']}))",
            cell_type=f"'{tiles.cell_type(tiles.bands[0])}'",
            tile_size=str(tiles.layout.tile_size),
            cell_width=f"min({grid['cell_width']})",
            cell_height=f"min({grid['cell_height']})",
            **{edge: f"{edge[1:]}({value})" for edge, value in extent.items()},
            **{
                f"{bound}_{axis}": f"{bound}({axis})"
                for bound in ("min", "max")
                for axis in "xy"
            },
            times=(
                "sort_array(collect_set(unix_millis(instant)))"
                if tiles.timed
                else "cast(array() AS ARRAY<BIGINT>)"
            ),
            **extra_aggs,
        )
    )


def build_metadata_attributes(levels_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`compute_level_metadata` into a 'metadata' attribute for each level."""
    value_expr = """to_json(struct(
        crs, cell_type, tile_size, cell_width, cell_height,
        struct(xmin, ymin, xmax, ymax) AS extent,
        struct(min_x, min_y, max_x, max_y, array_min(times) AS min_ms, array_max(times) AS max_ms) AS key_bounds))"""
    return levels_df.select(
        *LEVEL_KEY, *aliased_exprs(name="'metadata'", value=value_expr)
    )


def build_times_attributes(levels_df: DataFrame) -> DataFrame:
    """Build a 'times' attribute at zoom 0 for each timed layer, listing its instants in epoch milliseconds."""
    instants_df = levels_df.selectExpr("layer", "explode(times) AS ms")
    return instants_df.groupBy("layer").agg(
        *aliased_exprs(
            zoom="0", name="'times'", value="to_json(sort_array(collect_set(ms)))"
        )
    )


def build_layer_attributes(tiles: TileSet) -> DataFrame:
    """Build the attributes of entire layers: 'metadata' for each level and, for timed layers, 'times'."""
    if not tiles.timed:
        return build_metadata_attributes(compute_level_metadata(tiles))
    levels_df = checkpoint(compute_level_metadata(tiles))
    return build_metadata_attributes(levels_df).unionByName(
        build_times_attributes(levels_df)
    )


def _invalidate_totals(draft: Draft, partitions: Collection[Partition]) -> None:
    for table in filter(draft.writes, (TOTALS_TABLE, BAND_TOTALS_TABLE)):
        draft.drop(
            table,
            {
                *partitions,
                *((layer, zoom, ROOT_Z_PREFIX) for layer, zoom, _ in partitions),
            },
        )


def _build_tile_format(tiles: TileSet, stored_format: dict | None) -> dict:
    """Build the format metadata needed to read the tiles. Layers in a catalog may differ only in their bands."""
    tile_format = {
        "layout": asdict(tiles.layout),
        "precedence": tiles.precedence,
        "timed": tiles.timed,
        "cropped": tiles.cropped,
    }
    if stored_format and any(
        stored_format[name] != value for name, value in tile_format.items()
    ):
        raise ValueError(
            f"The catalog holds tiles of the form {stored_format}, which can't be mixed with {tile_format}"
        )
    stored_format = stored_format or {
        "bands": [],
        "prefix_shift": _index_bits(tiles, PARTITION_CELLS),
    }
    return (
        stored_format
        | tile_format
        | {"bands": list(dict.fromkeys([*stored_format["bands"], *tiles.bands]))}
    )


def _to_tile_set(tables: Tables, df: DataFrame) -> TileSet:
    tile_format = tables.properties[TILES_TABLE]
    layout = (WorldLayout if "epsg" in tile_format["layout"] else FloatingLayout)(
        **tile_format["layout"]
    )
    bands = tuple(band for band in tile_format["bands"] if band in df.columns)
    return TileSet(
        df.drop("z_prefix"),
        layout,
        bands,
        tile_format["precedence"],
        tile_format["prefix_shift"],
    )


def _index_bits(tiles: TileSet, cell_count: int) -> int:
    """Return the number of low Z-index bits that address the tiles in a square of about ``cell_count`` cells."""
    return max((cell_count // tiles.tile_cells).bit_length() - 1, 0)

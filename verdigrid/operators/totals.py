"""Pre-aggregated totals for every quadtree node, so a polygon summary reads only the tiles on its boundary.

Every statistic of a :class:`CellAggregator` is derived from tile totals, so a node's totals replace all the tiles
below it. A catalog can store them alongside its tiles with the same partitioning; nodes larger than a partition go in
their level's *root partition*. Writing tiles invalidates the totals of the affected partitions and the root partition.
Recomputing them reads only the affected partitions' tiles and the totals of the other partitions' largest nodes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.cover import explode_covered_cells, join_tiles
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.quadtree import LEVELS_PER_STEP, Outlines, with_ancestors
from verdigrid.operators.tallies import CellAggregator, VegetationAggregator
from verdigrid.storage.catalog import (
    ROOT_Z_PREFIX,
    PARTITION_COLUMNS,
    TILES_TABLE,
    Catalog,
    build_partition_filter,
    read_tile_partitions,
    z_prefix_expr,
)
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)
from verdigrid.storage.store import Partition, Tables
from verdigrid.tiles import POSITION_KEY, TileSet

# Stored totals are used as long as at most this fraction of partitions must be recomputed at query time.
STALE_FRACTION = 0.25

# Sizes row groups of stored totals to hold as many rows as row groups of 16x16-cell tiles.
_ROW_CELLS = 256


@dataclass(frozen=True)
class TotalsTree:
    """Quadtree ``nodes`` over ``tiles``, with totals from the aggregator ``tally``. Timestamped tiles have one tree per ``time_ms``."""

    tiles: TileSet
    tally: CellAggregator
    nodes: MaterializedFrame
    prefix_shift: int | None = None

    @classmethod
    def of(
        cls, tiles: TileSet, aggregator: CellAggregator = VegetationAggregator()
    ) -> Self:
        """Build a tree by aggregating all tiles in one pass."""
        tiles = tiles.select_bands(*aggregator.bands)
        return cls(
            tiles,
            aggregator,
            materialize_with_stats(compute_node_totals(merge_tiles(tiles), aggregator)),
        )

    @classmethod
    def around(
        cls,
        polygons: Outlines,
        tiles: TileSet,
        aggregator: CellAggregator,
        depth: int | None = None,
    ) -> Self:
        """Build a tree valid only for ``polygons``. Each nearby tile is aggregated once, however many polygons cover it."""
        nearby_tiles = merge_tiles(
            polygons.near(tiles.select_bands(*aggregator.bands)), depth
        )
        return cls.of(
            nearby_tiles.with_frame(checkpoint(nearby_tiles.frame)), aggregator
        )

    @classmethod
    def stored(
        cls,
        catalog: Catalog,
        tiles: TileSet,
        aggregator: CellAggregator = VegetationAggregator(),
    ) -> Self | None:
        """Load the catalog's stored tree for ``tiles``, recomputing stale totals without writing them back.

        Return None if the catalog has no totals for ``aggregator``, or more than ``STALE_FRACTION`` of partitions lack them.
        """
        metadata = catalog.properties.get(aggregator.table)
        if not metadata or metadata["terms"] != aggregator.terms:
            return None
        missing = _MissingTotals.of(catalog, aggregator)
        if len(missing.partitions) > STALE_FRACTION * len(
            catalog.partitions(TILES_TABLE)
        ):
            return None
        totals_df = catalog.read(aggregator.table)
        row_count = metadata["rows"]
        size = metadata["size"]
        if missing:
            recomputed = materialize_with_stats(missing.nodes())
            totals_df = totals_df.unionByName(recomputed.frame)
            row_count = row_count + recomputed.rows
            size = size + recomputed.size
        nodes = MaterializedFrame(totals_df, row_count, size, {}, F.lit(True))
        return cls(
            tiles.select_bands(*aggregator.bands),
            aggregator,
            nodes,
            missing.prefix_shift,
        )

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the nodes whose keys are in ``keys_df``. For a stored tree, other partitions are pruned."""
        if self.prefix_shift is None:
            return self.nodes.frame
        return self.nodes.frame.where(
            build_partition_filter(
                _with_z_prefix(keys_df.where("least(x, y) >= 0"), self.prefix_shift)
            )
        )

    def summarise(self, polygons: Outlines) -> DataFrame:
        """Compute the aggregator's statistics for each polygon that covers a cell of a stored tile."""
        id_cols = polygons.identity
        cover = checkpoint(polygons.cover(self.nodes, self.holding))
        boundary_tiles = join_tiles(
            cover.where("cuts IS NOT NULL").select(*id_cols, "x", "y", "cuts"),
            self.tiles,
            id_cols,
        )
        partial_totals = union_all(
            [
                cover.where("cuts IS NULL"),
                self.tally.per_tile(explode_covered_cells(boundary_tiles), id_cols),
            ]
        )
        return partial_totals.groupBy(*id_cols).agg(*self.tally.figures())


def refresh_totals(
    catalog: Catalog, aggregator: CellAggregator = VegetationAggregator()
) -> None:
    """Incrementally refresh a catalog's totals for ``aggregator``. Tiles whose totals are up to date aren't read."""
    metadata = catalog.properties.get(aggregator.table)
    is_compatible = metadata and metadata["terms"] == aggregator.terms
    if is_compatible and not _MissingTotals.of(catalog, aggregator):
        return
    with catalog.commit(aggregator.table) as transaction:
        if not is_compatible or not transaction.partitions(aggregator.table):
            transaction.drop(aggregator.table, {()})
            metadata = {"terms": aggregator.terms, "rows": 0, "size": 0}
        nodes = _MissingTotals.of(transaction, aggregator).nodes()
        sorted_nodes = nodes.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
            *PARTITION_COLUMNS, "shift", "x", "y"
        )
        appended = materialize_with_stats(
            sorted_nodes,
            keep=lambda df: transaction.append(
                aggregator.table, df, PARTITION_COLUMNS, _ROW_CELLS
            ),
        )
        # Invalidated totals are still counted, so the row count and size are upper bounds.
        transaction.properties[aggregator.table] = metadata | {
            "rows": metadata["rows"] + appended.rows,
            "size": metadata["size"] + appended.size,
        }


def compute_node_totals(
    merged_tiles: TileSet, aggregator: CellAggregator, *partial_totals: DataFrame
) -> DataFrame:
    """Compute totals for every node that contains a tile, merging in the per-node ``partial_totals`` of other tiles."""
    cells = merged_tiles.cells()
    keys = [*POSITION_KEY, "time_ms"] if merged_tiles.timed else list(POSITION_KEY)
    per_tile = aggregator.per_tile(
        (
            with_exprs(cells, time_ms="unix_millis(instant)")
            if merged_tiles.timed
            else cells
        ),
        keys,
    )
    return (
        union_all([with_ancestors(per_tile), *partial_totals])
        .groupBy(*keys, "shift")
        .agg(*aliased_exprs(**aggregator.combined()))
    )


@dataclass(frozen=True)
class _MissingTotals:
    """A catalog's tile ``partitions`` that have no totals, and the ``levels`` that are missing their root partition."""

    tables: Tables
    tally: CellAggregator
    prefix_shift: int
    partitions: set[Partition]
    levels: set[Partition]

    @classmethod
    def of(cls, tables: Tables, aggregator: CellAggregator) -> Self:
        tile_partitions = tables.partitions(TILES_TABLE)
        totals_partitions = tables.partitions(aggregator.table)
        prefix_shift = tables.properties[TILES_TABLE]["prefix_shift"]
        levels_needing_root = {
            (layer, zoom)
            for layer, zoom, _ in tile_partitions
            if int(zoom) > _max_partition_shift(prefix_shift)
        }
        levels_missing_root = {
            level
            for level in levels_needing_root
            if (*level, ROOT_Z_PREFIX) not in totals_partitions
        }
        return cls(
            tables,
            aggregator,
            prefix_shift,
            tile_partitions - totals_partitions,
            levels_missing_root,
        )

    def __bool__(self) -> bool:
        return bool(self.partitions or self.levels)

    def nodes(self) -> DataFrame:
        """Compute the rows missing from the totals table."""
        partial_totals = []
        max_shift = _max_partition_shift(self.prefix_shift)
        if self.levels and self.tables.partitions(self.tally.table):
            largest_nodes = self.tables.read(self.tally.table, self.levels).where(
                f"shift = {max_shift}"
            )
            partial_totals.append(
                with_ancestors(largest_nodes, max_shift).where(f"shift > {max_shift}")
            )
        merged_tiles = merge_tiles(
            read_tile_partitions(self.tables, self.partitions, *self.tally.bands)
        )
        return _with_z_prefix(
            compute_node_totals(merged_tiles, self.tally, *partial_totals),
            self.prefix_shift,
        )


def _max_partition_shift(prefix_shift: int) -> int:
    """Return the shift of the largest nodes that fit within one partition."""
    return prefix_shift // 2 // LEVELS_PER_STEP * LEVELS_PER_STEP


def _with_z_prefix(nodes: DataFrame, prefix_shift: int) -> DataFrame:
    corner_prefix = z_prefix_expr(
        prefix_shift, "shiftleft(x, shift)", "shiftleft(y, shift)"
    )
    return with_exprs(
        nodes,
        z_prefix=f"IF(shift > {_max_partition_shift(prefix_shift)}, {ROOT_Z_PREFIX}, {corner_prefix})",
    )

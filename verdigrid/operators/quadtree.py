"""Covers polygons with quadtree nodes: a few large nodes in the interior and single tiles along the boundary.

A node is a square of 2 ** ``shift`` tiles per side, at ``x``, ``y`` in the grid of such squares. Traversal starts
from the few nodes that span a polygon's bounding box. Only nodes that contain stored tiles are visited, and only
those that intersect an edge are subdivided, so cost scales with the boundary length over imagery, not with area.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import clamp, aliased_exprs, with_exprs
from verdigrid.layout import WorldLayout
from verdigrid.operators.boxes import BOX_COLUMNS
from verdigrid.operators.cover import (
    with_scanline_crossings,
    with_edges,
    with_inside_count,
    with_tile_box,
)
from verdigrid.operators.skew import lookup_join, filter_by_keys
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)
from verdigrid.tiles import LEVEL_KEY, TileSet

# Only every third level of the tree is stored, so a node has up to 8x8 children.
LEVELS_PER_STEP = 3
NODE_KEY = (*LEVEL_KEY, "time_ms", "shift", "x", "y")

_ROOT_SHIFT_EXPR = (
    f"int((zoom + {LEVELS_PER_STEP - 1}) div {LEVELS_PER_STEP} * {LEVELS_PER_STEP})"
)
# Number of hash buckets. Node sets are broadcast as bucket IDs, so this caps the broadcast size.
_MARKS = 1 << 22


def with_ancestors(nodes: DataFrame, shift: int = 0) -> DataFrame:
    """Explode each tile, or node at the given ``shift``, into one row for itself and one per ancestor up to the root."""
    exploded_df = with_exprs(
        nodes,
        shift=f"explode(sequence({shift}, {_ROOT_SHIFT_EXPR}, {LEVELS_PER_STEP}))",
    )
    return with_exprs(
        exploded_df, **{axis: f"shiftright({axis}, shift - {shift})" for axis in "xy"}
    )


@dataclass(frozen=True)
class Outlines:
    """Polygons keyed by the ``identity`` columns, with their ``edges`` and the ``BOX_COLUMNS`` of their start nodes."""

    layout: WorldLayout
    identity: list[str]
    table: MaterializedFrame

    @classmethod
    def of(cls, polygons: DataFrame, layout: WorldLayout) -> Self:
        """Build outlines from polygons, which join to tiles on ``layer``, ``zoom`` and, for timed tiles, ``time_ms``.

        Rows that are equal in every column except ``ring`` are rings of the same polygon.
        """
        id_columns = polygons.drop("ring").columns
        rings_df = with_edges(with_tile_box(polygons, layout, layout.tile_size))
        bounds = {name: f"{name[:3]}({name})" for name in BOX_COLUMNS}
        extent = "greatest({max_x} - {min_x}, {max_y} - {min_y})".format(**bounds)
        shift = f"int((length(bin({extent})) - 1) div {LEVELS_PER_STEP} * {LEVELS_PER_STEP})"
        box_exprs = {
            name: f"shiftright({bound}, {shift})" for name, bound in bounds.items()
        }
        outlines_df = rings_df.groupBy(*id_columns).agg(
            *aliased_exprs(
                edges="flatten(collect_list(edges))", shift=shift, **box_exprs
            )
        )
        return cls(
            layout,
            id_columns,
            materialize_with_stats(
                outlines_df, ranged=LEVEL_KEY, shifts="collect_set(shift)"
            ),
        )

    @property
    def shifts(self) -> list[int]:
        return self.table.facts["shifts"] or [0]

    def near(self, tiles: TileSet) -> TileSet:
        """Filter to the tiles under the polygons' start nodes without shuffling them. May include false positives."""

        def hash_bucket(time_ms: str, shift: str | int, x: str, y: str) -> Column:
            return F.expr(
                f"pmod(hash(layer, zoom, {time_ms if tiles.timed else 0}, {shift}, {x}, {y}), {_MARKS})"
            )

        nodes_df = with_exprs(self.table.frame, x="explode(sequence(min_x, max_x))")
        nodes_df = with_exprs(nodes_df, y="explode(sequence(min_y, max_y))")
        buckets_df = F.broadcast(
            nodes_df.select(hash_bucket("time_ms", "shift", "x", "y")).distinct()
        )
        ancestor_buckets = (
            hash_bucket("unix_millis(instant)", shift, f"x >> {shift}", f"y >> {shift}")
            for shift in self.shifts
        )
        return tiles.where(
            self.table.in_range
            & reduce(or_, (bucket.isin(buckets_df) for bucket in ancestor_buckets))
        )

    def cover(
        self,
        nodes: MaterializedFrame,
        prune_nodes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Join the polygons to the stored ``nodes`` that contain their interior cells, covering each cell exactly once.

        A fully contained node has null ``cuts``; all others are single tiles with ``cuts`` as defined in
        :mod:`verdigrid.operators.cover`. The optional ``prune_nodes`` takes a DataFrame of keys and returns
        a subset of ``nodes`` that includes them.
        """
        tile_size = self.layout.tile_size
        boxes_df = self.table.frame
        join_keys = [name for name in NODE_KEY if name in nodes.frame.columns]

        def join_nodes(visited_df: DataFrame, how: str) -> DataFrame:
            # Broadcast a small tree. For a large one, fetch only the visited nodes and salt the hot keys.
            if nodes.small:
                return lookup_join(visited_df, nodes, join_keys, self.identity, how)
            visited_df = checkpoint(visited_df.repartition(*self.identity, "x", "y"))
            fetched_df = filter_by_keys(
                prune_nodes(visited_df) if prune_nodes else nodes.frame,
                visited_df,
                join_keys,
                join_keys,
            )
            return lookup_join(visited_df, fetched_df, join_keys, self.identity, how)

        for _ in range(max(self.shifts) // LEVELS_PER_STEP):
            boxes_df = _subdivide_nodes(
                join_nodes(
                    _classify_nodes(boxes_df, self.identity, tile_size), "left_semi"
                )
            )
        cover_df = with_scanline_crossings(
            join_nodes(_classify_nodes(boxes_df, self.identity, tile_size), "inner"),
            tile_size,
        )
        return with_inside_count(with_exprs(cover_df, cuts="sort_array(cuts)")).where(
            "cuts IS NULL OR inside_cells > 0"
        )


def _classify_nodes(
    boxes_df: DataFrame, id_columns: list[str], tile_size: int
) -> DataFrame:
    """Explode each box into nodes and drop those outside its polygon. Fully contained nodes have null ``edges``.

    A boundary node keeps every edge that overlaps its cell rows, even edges outside the node, because those
    to the west are needed for the even-odd containment test.
    """
    node_size = f"shiftleft({tile_size}L, shift)"
    north = f"y * {node_size}"
    south = f"(y + 1) * {node_size}"
    west = f"x * {node_size}"
    east = f"(x + 1) * {node_size}"

    def interpolate_x(y: str, x_if_horizontal: str) -> str:
        fraction = f"({clamp(y, 'e.y0', 'e.y1')} - e.y0) / (e.y1 - e.y0)"
        return f"IF(e.y0 = e.y1, {x_if_horizontal}, e.x0 + {fraction} * (e.x1 - e.x0))"

    row_expr = f"struct(y AS y, filter(edges, e -> e.y1 > {north} AND e.y0 < {south}) AS edges)"
    rows_df = boxes_df.selectExpr(
        *id_columns,
        "shift",
        *BOX_COLUMNS,
        f"inline(transform(sequence(min_y, max_y), y -> {row_expr}))",
    )
    span_expr = f"struct({interpolate_x(north, 'e.x0')} AS a, {interpolate_x(south, 'e.x1')} AS b, e.y0 <= {north} AS enters)"
    intersects_edge = (
        f"exists(spans, s -> greatest(s.a, s.b) > {west} AND least(s.a, s.b) < {east})"
    )
    is_inside = (
        f"spans IS NULL OR size(filter(spans, s -> s.enters AND s.a <= {west})) % 2 = 1"
    )
    node_expr = f"struct(x AS x, {intersects_edge} AS touched, {is_inside} AS inside)"
    nodes_df = rows_df.selectExpr("*", f"transform(edges, e -> {span_expr}) AS spans")
    nodes_df = nodes_df.selectExpr(
        "*", f"inline(transform(sequence(min_x, max_x), x -> {node_expr}))"
    ).where("touched OR inside")
    return nodes_df.selectExpr(
        *id_columns, "shift", "x", "y", "IF(touched, edges, NULL) AS edges"
    )


def _subdivide_nodes(nodes_df: DataFrame) -> DataFrame:
    """Replace each boundary node with its children's bounding box. Tiles and fully contained nodes are their own box."""
    step = f"IF(edges IS NULL, 0, least(shift, {LEVELS_PER_STEP}))"
    min_exprs = {f"min_{axis}": f"shiftleft({axis}, {step})" for axis in "xy"}
    max_exprs = {f"max_{axis}": f"shiftleft({axis} + 1, {step}) - 1" for axis in "xy"}
    return with_exprs(nodes_df, shift=f"shift - {step}", **min_exprs, **max_exprs).drop(
        "x", "y"
    )

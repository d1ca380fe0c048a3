"""Rasterizes polygons against stored tiles to find the cells inside each polygon.

A cell is inside if its centre is, by the even-odd rule. Edges are straight lines in the layer's CRS.
Rows that match on every column except ``ring`` are rings of the same polygon.

Rasterization uses only the tile keys. For each polygon and tile it produces ``cuts``: sorted
offsets into the tile's arrays, where each consecutive pair is a half-open ``[start, stop)`` run
of inside cells. Band data is read afterwards, and only for the tiles that are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import clamp, aliased_exprs, with_exprs, with_exprs_once
from verdigrid.layout import WorldLayout
from verdigrid.operators.boxes import join_boxes
from verdigrid.operators.merge import merge_histories, merge_tiles
from verdigrid.operators.skew import SkewedKeys
from verdigrid.storage.catalog import prune_to_keys
from verdigrid.storage.scratch import materialize_with_stats
from verdigrid.tiles import POSITION_KEY, TileSet

# Outlines with more vertices than this are split before the join with tiles.
LONG_OUTLINE = 64

# Requested times are arbitrary numbers. Values beyond this limit overflow a timestamp, so they match no tile.
_MAX_MILLIS = 2**63 // 1000


@dataclass(frozen=True)
class KeyIndex:
    """Distinct tile ``keys``, with their ``zooms``, maximum rows per key (``depth``) and count (``positions``)."""

    layout: WorldLayout
    keys: DataFrame
    zooms: list[int]
    depth: int
    positions: int

    @classmethod
    def of(cls, tiles: TileSet, dated: bool = False) -> Self:
        """Build the index in one pass over the key columns. If ``dated``, add the instant to the key as ``time_ms``."""
        counts = tiles.frame.groupBy(
            *POSITION_KEY,
            *(aliased_exprs(time_ms="unix_millis(instant)") if dated else ()),
        ).count()
        index = materialize_with_stats(
            counts, zooms="collect_set(zoom)", depth="max(count)"
        )
        zooms = sorted(index.facts["zooms"] or [])
        depth = index.facts["depth"] or 0
        return cls(tiles.layout, index.frame.drop("count"), zooms, depth, index.rows)

    def at_zooms(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per indexed ``zoom``."""
        return with_exprs(
            df,
            zoom=f"explode(cast(array({', '.join(map(str, self.zooms))}) AS ARRAY<INT>))",
        )


def with_tile_box(
    polygons: DataFrame, layout: WorldLayout, tile_size: int
) -> DataFrame:
    """Project ``ring`` to world cell coordinates ``xs``, ``ys`` at ``zoom`` and add its bounding box in tile units."""
    projected = with_exprs_once(
        polygons,
        xs=f"transform(ring, p -> {layout.across('p.lng')} * {layout.world_cells()})",
        ys=f"transform(ring, p -> {layout.down('p.lat')} * {layout.world_cells()})",
    )
    return with_exprs(projected.drop("ring"), **_bounding_box_exprs(tile_size))


def split_outlines(outlines: DataFrame, tile_size: int) -> DataFrame:
    """Split each long outline from :func:`with_tile_box` into rings of about sqrt(n) vertices.

    Each segment of the outline is closed by its chord, and the chords form one more ring that keeps
    the original bounding box. Every chord appears twice, so together the rings enclose the same cells
    under the even-odd rule. Each tile then joins only with the chord ring and nearby segments.
    """
    last_index = "size(xs) - 1"
    outlines = with_exprs_once(
        outlines, _step=f"IF(size(xs) > {LONG_OUTLINE}, int(sqrt(size(xs))), NULL)"
    )
    split_indexes = f"array_append(sequence(0, {last_index}, _step), {last_index})"
    chords = {
        f"_{name}": f"coalesce(transform({split_indexes}, i -> {name}[i]), {name})"
        for name in ("xs", "ys")
    }
    starts = f"explode(array_append(coalesce(sequence(0, {last_index} - 1, _step), array()), NULL))"
    rings = with_exprs(
        with_exprs(with_exprs_once(outlines, **chords), _start=starts),
        **{
            name: f"IF(_start IS NULL, _{name}, array_append(slice({name}, _start + 1, _step + 1), {name}[_start]))"
            for name in ("xs", "ys")
        },
    )
    box_exprs = {
        name: f"IF(_start IS NULL, {name}, {bound})"
        for name, bound in _bounding_box_exprs(tile_size).items()
    }
    return with_exprs(rings, **box_exprs).drop("_step", "_start", "_xs", "_ys")


def with_edges(outlines: DataFrame) -> DataFrame:
    """Replace the vertices ``xs``, ``ys`` with ``edges`` from (x0, y0) to (x1, y1), oriented so that y0 <= y1."""

    def edge_expr(top: str, bottom: str) -> str:
        return f"struct(xs[{top}] AS x0, ys[{top}] AS y0, xs[{bottom}] AS x1, ys[{bottom}] AS y1)"

    oriented_edge = (
        f"IF(ys[i - 1] < ys[i], {edge_expr('i - 1', 'i')}, {edge_expr('i', 'i - 1')})"
    )
    return with_exprs_once(
        outlines, edges=f"transform(sequence(1, size(ys) - 1), i -> {oriented_edge})"
    ).drop("xs", "ys")


def with_scanline_crossings(pairs: DataFrame, tile_size: int) -> DataFrame:
    """Replace ``edges`` with their unsorted scanline crossings (``cuts``) in tile (``x``, ``y``).

    An edge yields one cut for each row of cell centres that it crosses, so the cost scales with
    the outline length rather than the number of cells.
    """
    start, stop = (
        f"int({clamp(f'ceil(e.{end} - 0.5D) - y * {tile_size}L', 0, tile_size)})"
        for end in ("y0", "y1")
    )
    crossing_edges = f"""transform(filter(edges, e -> {start} < {stop}), e -> struct(
        sequence({start}, {stop} - 1) AS rows, e.x0 - x * {tile_size}L - 0.5D AS col, e.y0 - y * {tile_size}L - 0.5D AS row,
        (e.x1 - e.x0) / (e.y1 - e.y0) AS slope))"""
    cut = f"r * {tile_size} + int({clamp('ceil(e.col + (r - e.row) * e.slope)', 0, tile_size)})"
    return with_exprs_once(
        pairs,
        cuts=f"flatten(transform({crossing_edges}, e -> transform(e.rows, r -> {cut})))",
    ).drop("edges")


def with_inside_count(cover: DataFrame) -> DataFrame:
    """Add ``inside_cells``, the total length of the runs in ``cuts``, which must be sorted."""
    return with_exprs_once(
        cover, inside_cells="aggregate(cuts, 0, (rest, cut) -> cut - rest)"
    )


def find_tiles_in_boxes(polygons: DataFrame, index: KeyIndex) -> DataFrame:
    """Join polygons to the stored tile positions within their bounding boxes.

    Any ``layer``, ``zoom`` or ``time_ms`` column on the polygons is used as an additional join key.
    """
    return _join_index_keys(
        _project_to_index_zooms(polygons, index).drop("xs", "ys"), index
    )


def estimate_max_pairs(polygons: DataFrame, index: KeyIndex) -> float:
    """Return an upper bound on the row count of :func:`find_tiles_in_boxes`, given one layer, zoom and time per polygon."""
    area = "(max_x - min_x + 1D) * (max_y - min_y + 1D)"
    return (
        _project_to_index_zooms(polygons, index)
        .selectExpr(f"coalesce(sum(least({area}, {index.positions})), 0)")
        .collect()[0][0]
    )


def compute_tile_cover(polygons: DataFrame, index: KeyIndex) -> DataFrame:
    """Compute ``cuts`` and ``inside_cells`` for the polygon-tile pairs of :func:`find_tiles_in_boxes`."""
    tile_size = index.layout.tile_size
    pairs = _join_index_keys(
        split_outlines(_project_to_index_zooms(polygons, index), tile_size), index
    )
    # Rasterizing costs far more than the join, so repartition by pair to avoid skew from large polygons or hot tiles.
    pair_key = pairs.drop("xs", "ys").columns
    crossings = with_scanline_crossings(
        with_edges(pairs.repartition(*pair_key)), tile_size
    )
    return with_inside_count(
        crossings.groupBy(*pair_key).agg(
            *aliased_exprs(cuts="sort_array(flatten(collect_list(cuts)))")
        )
    )


def covered_tiles(
    polygons: DataFrame, tiles: TileSet, index: KeyIndex | None = None
) -> TileSet:
    """Return each merged tile once per polygon that covers any of its cells, with the polygon's columns and ``cuts``."""
    index = index or KeyIndex.of(tiles, dated="time_ms" in polygons.columns)
    cover = compute_tile_cover(polygons, index).where("inside_cells > 0")
    return join_tiles(cover, tiles, polygons.drop("ring").columns, index.depth)


def join_tiles(
    requests: DataFrame,
    tiles: TileSet,
    salt_by: Sequence[str],
    depth: int | None = None,
) -> TileSet:
    """Join ``requests`` to the merged tiles on position, and on ``time_ms`` if that column is present.

    The scan is filtered to the requested layers, zooms and key ranges, with partition pruning for
    catalog tiles. If ``requests`` is small it is broadcast, so only matching tiles are shuffled for
    the merge. Otherwise skewed positions are salted: by the ``salt_by`` columns if they have many
    requests, by instant if they have many instants, or both.
    """
    join_keys = list(POSITION_KEY)
    if "time_ms" in requests.columns:
        valid_requests = requests.where(
            f"time_ms BETWEEN -{_MAX_MILLIS} AND {_MAX_MILLIS}"
        )
        requests = with_exprs(valid_requests, instant="timestamp_millis(time_ms)")
        join_keys = tiles.keys
    materialized = materialize_with_stats(requests, ranged=join_keys)
    tiles = prune_to_keys(tiles.where(materialized.in_range), materialized.frame)
    if materialized.small:
        merged = _merge_if_needed(
            tiles.with_frame(
                tiles.frame.join(
                    materialized.for_join().select(*join_keys), join_keys, "left_semi"
                )
            ),
            depth,
        )
        return merged.with_frame(merged.frame.join(materialized.for_join(), join_keys))

    # The merge already produces the partitioning that the join requires.
    requests, salt_columns = materialized.frame, []
    merged, history_skew = (
        (_merge_if_needed(tiles, depth), None)
        if join_keys == tiles.keys
        else _merge_histories_if_needed(tiles)
    )
    tiles_df = merged.frame
    if history_skew:
        requests = history_skew.repeat(requests)
        salt_columns = ["lane"]
    if request_skew := SkewedKeys.of(materialized.frame, join_keys, tiles.stack_limit):
        tiles_df = request_skew.repeat(tiles_df, "row_lane")
        requests = request_skew.split(requests, salt_by, "row_lane")
        salt_columns.append("row_lane")
    return merged.with_frame(
        tiles_df.join(requests.hint("merge"), [*join_keys, *salt_columns]).drop(
            "lane", "row_lane"
        )
    )


def inside_cells(polygons: DataFrame, tiles: TileSet) -> DataFrame:
    """Return one row per polygon and stored cell inside it, with the merged value of every band."""
    return explode_covered_cells(covered_tiles(polygons, tiles))


def explode_covered_cells(covered: TileSet) -> DataFrame:
    """Explode each tile into one row per cell in the runs defined by its ``cuts``."""
    runs = with_exprs(covered.frame, run="explode(sequence(1, size(cuts), 2))").where(
        "cuts[run - 1] < cuts[run]"
    )
    cells = with_exprs(runs, pos="explode(sequence(cuts[run - 1], cuts[run] - 1))")
    band_exprs = {band: covered.cell(band) for band in covered.bands}
    return with_exprs(cells, **band_exprs).drop("cuts", "run", "inside_cells")


def mask_tiles(polygons: DataFrame, tiles: TileSet) -> TileSet:
    """Clip the tiles to each polygon, setting cells outside it to no-data."""
    covered = covered_tiles(polygons, tiles).padded()
    run_lengths = f"zip_with(concat(array(0), cuts), concat(cuts, array({tiles.tile_cells})), (a, b) -> b - a)"
    flagged = with_exprs_once(
        covered.frame,
        inside=f"flatten(transform({run_lengths}, (n, i) -> array_repeat(i % 2 = 1, n)))",
    )
    masked_bands = {
        band: f"zip_with({band}, inside, (value, keep) -> IF(keep, value, NULL))"
        for band in tiles.bands
    }
    return covered.with_frame(
        flagged.select(*covered.labels, *aliased_exprs(**masked_bands)).drop("cuts")
    )


def _bounding_box_exprs(tile_size: int) -> dict[str, str]:
    return {
        f"{bound}_{axis}": f"int(floor(array_{bound}({axis}s) / {tile_size}))"
        for bound in ("min", "max")
        for axis in "xy"
    }


def _project_to_index_zooms(polygons: DataFrame, index: KeyIndex) -> DataFrame:
    zoomed = (
        polygons.where(F.col("zoom").isin(index.zooms))
        if "zoom" in polygons.columns
        else index.at_zooms(polygons)
    )
    return with_tile_box(zoomed, index.layout, index.layout.tile_size)


def _join_index_keys(outlines: DataFrame, index: KeyIndex) -> DataFrame:
    return join_boxes(
        index.keys,
        outlines,
        [name for name in index.keys.columns if name in outlines.columns],
    )


def _merge_if_needed(tiles: TileSet, depth: int | None) -> TileSet:
    # Skip the merge when keys are already unique, which avoids padding cropped tiles.
    return merge_tiles(tiles, depth) if tiles.precedence else tiles


def _merge_histories_if_needed(tiles: TileSet) -> tuple[TileSet, SkewedKeys]:
    """Like :func:`merge_histories`, but leave tiles with unique keys cropped, as the join would also sort the padding."""
    if tiles.precedence:
        return merge_histories(tiles)
    history_skew = SkewedKeys.of(tiles.frame, POSITION_KEY, tiles.stack_limit)
    return tiles.with_frame(history_skew.split(tiles.frame, ["instant"])), history_skew

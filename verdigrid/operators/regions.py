"""Finds connected regions of cells across tile borders and computes their statistics and outlines.

Each block of tiles is labelled independently into local components, called *pieces*. Only pieces that
connect across block borders enter the distributed connected components step. A region is identified
by its first cell: the one with the lowest gy, then the lowest gx.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, derive_schema
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.layout import WorldLayout
from verdigrid.operators.components import connected_components, compute_component_roots
from verdigrid.operators.outlines import (
    ROW_STRIDE,
    DIRECTION_OFFSETS,
    Polylines,
    close_rings,
)
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
)
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)
from verdigrid.tiles import LEVEL_KEY, TileSet

BLOCK_CELLS = 512

# Maps a (band, row, column) array to two masks: whether each cell connects to its east and its south neighbour.
LinkRule = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_TILE_TOTAL_COLUMNS = ("piece", "tile", "cells", "min_gx", "max_gx", "max_gy")
_LINE_COLUMNS = ("line_piece", "line_offsets", "corners")
_BORDER_LINK_COLUMNS = ("gate_piece", "gate")


def touching(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link all cells that have data and share an edge (4-connectivity)."""
    has_data = ~np.isnan(cells).all(axis=0)
    return has_data[:, :-1] & has_data[:, 1:], has_data[:-1] & has_data[1:]


@dataclass(frozen=True)
class Regions:
    """Labelled blocks, plus a mapping from each piece that crosses a block border to its region."""

    layout: WorldLayout
    blocks: DataFrame
    roots: MaterializedFrame

    def measures(self) -> DataFrame:
        """Return the ``cells`` and ``tiles`` counts, bounds and ``mean`` value of each region (``gx``, ``gy``)."""
        grouped = self._by_region(
            _unnest(self.blocks, [*_TILE_TOTAL_COLUMNS, "value_sum"])
        ).groupBy(*LEVEL_KEY, "gx", "gy")
        return grouped.agg(
            *aliased_exprs(
                cells="sum(cells)",
                tiles="count(DISTINCT tile)",
                min_gx="min(min_gx)",
                max_gx="max(max_gx)",
                max_gy="max(max_gy)",
                mean="sum(value_sum) / sum(cells)",
            )
        )

    def outlines(self) -> DataFrame:
        """Return each region's ``cells`` count, perimeter in cell edges (``shore``) and GeoJSON Polygon (``outline``).

        Boundary segments are already chained within each block, so only assembled polylines are collected per region.
        """
        line_expr = "slice(corners, int(line_offsets[i]) + 1, int(line_offsets[i + 1] - line_offsets[i]))"
        explode_expr = f"inline(transform(line_piece, (node, i) -> struct(node, {line_expr} AS line)))"
        lines_df = self.blocks.selectExpr(*LEVEL_KEY, explode_expr)
        regions_df = (
            self._by_region(lines_df)
            .groupBy(*LEVEL_KEY, "gx", "gy")
            .agg(*aliased_exprs(lines="sort_array(collect_list(line))"))
        )
        key_columns = regions_df.drop("lines").columns
        schema = derive_schema(
            regions_df,
            key_columns,
            "cells BIGINT, shore BIGINT, rings ARRAY<ARRAY<BIGINT>>",
        )
        point_expr = f"array({self.layout.lng(f'corner % {ROW_STRIDE}')}, {self.layout.lat(f'corner div {ROW_STRIDE}')})"
        rings_expr = (
            f"transform(rings, ring -> transform(ring, corner -> {point_expr}))"
        )
        outline_exprs = aliased_exprs(
            outline=f"to_json(struct('Polygon' AS type, {rings_expr} AS coordinates))"
        )
        return regions_df.mapInArrow(close_rings, schema).select(
            *key_columns, "cells", "shore", *outline_exprs
        )

    def _by_region(self, pieces_df: DataFrame) -> DataFrame:
        joined_df = pieces_df.join(self.roots.for_join(), [*LEVEL_KEY, "node"], "left")
        return with_exprs(
            joined_df,
            gx=f"coalesce(root, node) % {ROW_STRIDE}",
            gy=f"coalesce(root, node) div {ROW_STRIDE}",
        )


def get_block_side(tiles: TileSet) -> int:
    """Return the side length of a block in cells, which is always a multiple of the tile size."""
    return max(BLOCK_CELLS // tiles.layout.tile_size, 1) * tiles.layout.tile_size


def find_regions(
    tiles: TileSet, link_rule: LinkRule = touching, outlined: bool = False
) -> Regions:
    """Group the non-null cells of merged tiles into connected regions according to ``link_rule``.

    Cell values are read from the last band.
    """
    tile_size = tiles.layout.tile_size
    block_size = get_block_side(tiles)

    def label_blocks(blocks: Iterator[Canvas]) -> Iterator[Record]:
        for block in blocks:
            if core := block.core(block_size, 1):
                yield _label_block(core, block_size, tile_size, link_rule, outlined)

    columns_ddl = ", ".join(
        f"{name} ARRAY<BIGINT>"
        for name in (
            *_TILE_TOTAL_COLUMNS,
            *_BORDER_LINK_COLUMNS,
            *(_LINE_COLUMNS if outlined else ()),
        )
    )
    schema = derive_schema(
        tiles.frame, LEVEL_KEY, f"{columns_ddl}, value_sum ARRAY<DOUBLE>"
    )
    blocks_df = checkpoint(
        map_canvases(
            split_into_block_patches(tiles, block_size, 1),
            [*LEVEL_KEY, *BLOCK_KEY],
            tiles.bands,
            label_blocks,
            schema,
        )
    )
    links_df = (
        _unnest(blocks_df, _BORDER_LINK_COLUMNS)
        .groupBy(*LEVEL_KEY, "gate")
        .agg(*aliased_exprs(a="min(node)", b="max(node)"))
    )
    return Regions(
        tiles.layout,
        blocks_df,
        materialize_with_stats(
            connected_components(links_df.drop("gate").distinct(), LEVEL_KEY)
        ),
    )


def compute_cell_ids(block: Canvas, block_size: int) -> np.ndarray:
    """Return the global IDs of a block's cells, excluding its one-cell border."""
    gx = (
        block.header["block_x"] * block_size + block.col0 + np.arange(1, block.cols - 1)
    )
    gy = (
        block.header["block_y"] * block_size + block.row0 + np.arange(1, block.rows - 1)
    )
    if max(gx[-1], gy[-1]) + 1 >= ROW_STRIDE:
        raise ValueError(
            f"Regions need a grid of fewer than {ROW_STRIDE} cells a side; use a coarser level"
        )
    return gy[:, None] * ROW_STRIDE + gx


def find_border_links(
    x_links: np.ndarray,
    y_links: np.ndarray,
    piece_ids: np.ndarray,
    cell_ids: np.ndarray,
) -> np.ndarray:
    """Return the piece ID and link ID of each link that crosses a block's border, given link masks for all cell edges."""
    # A link's ID is derived from the cell east or south of it, so both blocks compute the same ID.
    borders = [
        (x_links[:, 0], piece_ids[:, 0], 2 * cell_ids[:, 0]),
        (x_links[:, -1], piece_ids[:, -1], 2 * (cell_ids[:, -1] + 1)),
        (y_links[0], piece_ids[0], 2 * cell_ids[0] + 1),
        (y_links[-1], piece_ids[-1], 2 * (cell_ids[-1] + ROW_STRIDE) + 1),
    ]
    return np.hstack(
        [
            [pieces[is_linked], link_ids[is_linked]]
            for is_linked, pieces, link_ids in borders
        ]
    )


def _unnest(blocks_df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    exploded_df = blocks_df.selectExpr(
        *LEVEL_KEY, f"inline(arrays_zip({', '.join(columns)}))"
    )
    return exploded_df.withColumnRenamed(columns[0], "node")


def _label_block(
    block: Canvas, block_size: int, tile_size: int, link_rule: LinkRule, outlined: bool
) -> Record:
    cell_ids = compute_cell_ids(block, block_size)
    values = block.cells[-1, 1:-1, 1:-1]
    # Link masks for every edge of the core's cells, including the edges on the block border.
    east, south = link_rule(block.cells)
    x_links, y_links = east[1:-1], south[:, 1:-1]

    run_starts = ~x_links[:, :-1]
    run_starts[:, 0] = True
    run_ids = run_starts.cumsum().reshape(run_starts.shape) - 1
    run_roots = compute_component_roots(
        run_ids[-1, -1] + 1, run_ids[:-1][y_links[1:-1]], run_ids[1:][y_links[1:-1]]
    )
    piece_ids = cell_ids[run_starts][run_roots][run_ids]

    has_data = ~np.isnan(values)
    tile_ids = (
        cell_ids // ROW_STRIDE // tile_size * ROW_STRIDE
        + cell_ids % ROW_STRIDE // tile_size
    )
    record = block.header | dict(
        zip(
            _BORDER_LINK_COLUMNS,
            find_border_links(x_links, y_links, piece_ids, cell_ids),
        )
    )
    record |= _compute_piece_tile_totals(
        piece_ids[has_data], tile_ids[has_data], cell_ids[has_data], values[has_data]
    )
    if outlined:
        labels = np.where(has_data, piece_ids, -1)
        record |= dict(
            zip(
                _LINE_COLUMNS,
                _trace_boundary_lines(
                    labels, cell_ids, record["gate_piece"], x_links, y_links
                ),
            )
        )
    return record


def _compute_piece_tile_totals(
    piece_ids: np.ndarray,
    tile_ids: np.ndarray,
    cell_ids: np.ndarray,
    values: np.ndarray,
) -> Record:
    """Aggregate the cell count, bounds and value sum per piece and tile."""
    order = np.lexsort((tile_ids, piece_ids))
    piece_ids, tile_ids, (gy, gx) = (
        piece_ids[order],
        tile_ids[order],
        np.divmod(cell_ids[order], ROW_STRIDE),
    )
    starts = np.flatnonzero(
        np.diff(piece_ids, prepend=-1) | np.diff(tile_ids, prepend=-1)
    )
    return {
        "piece": piece_ids[starts],
        "tile": tile_ids[starts],
        "cells": np.diff(starts, append=len(piece_ids)),
        "min_gx": np.minimum.reduceat(gx, starts),
        "max_gx": np.maximum.reduceat(gx, starts),
        "max_gy": np.maximum.reduceat(gy, starts),
        "value_sum": np.add.reduceat(values[order], starts),
    }


def _trace_boundary_lines(
    labels: np.ndarray,
    cell_ids: np.ndarray,
    border_piece_ids: np.ndarray,
    x_links: np.ndarray,
    y_links: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Chain boundary segments as far as possible within the block. Return the lines' piece IDs, offsets and vertices."""
    piece_ids, start, end = _find_boundary_segments(labels, cell_ids, x_links, y_links)
    segments = Polylines(
        np.stack([start, end], axis=1).ravel(), 2 * np.arange(len(piece_ids) + 1)
    )
    turns = segments.turns()
    successors = np.select(
        list((turns >= 0) & (piece_ids[turns] == piece_ids)), list(turns), -1
    )
    (top, left), (bottom, right) = divmod(cell_ids[0, 0], ROW_STRIDE), divmod(
        cell_ids[-1, -1] + ROW_STRIDE + 1, ROW_STRIDE
    )
    ends_on_border = np.isin(end // ROW_STRIDE, (top, bottom)) | np.isin(
        end % ROW_STRIDE, (left, right)
    )
    # Two pieces that touch at a corner and both cross the block's border may belong to the same region.
    crosses_border = np.isin(piece_ids, border_piece_ids)
    is_ambiguous = (
        (turns[0] >= 0)
        & (successors != turns[0])
        & crosses_border
        & crosses_border[turns[0]]
    )
    lines, first_segments = segments.chained(
        np.where(ends_on_border | is_ambiguous, -1, successors)
    )
    return piece_ids[first_segments], lines.offsets, lines.corners


def _find_boundary_segments(
    labels: np.ndarray, cell_ids: np.ndarray, x_links: np.ndarray, y_links: np.ndarray
) -> np.ndarray:
    """Return the piece ID, start vertex and end vertex of each straight boundary segment."""
    # Per direction: a mask of where that cell side is interior to a region, and the offset of the side's start vertex.
    sides = [
        (y_links[1:], ROW_STRIDE),
        (x_links[:, 1:], ROW_STRIDE + 1),
        (y_links[:-1], 1),
        (x_links[:, :-1], 0),
    ]
    segments = []
    for direction, (is_interior, vertex_offset) in enumerate(sides):
        # Rotate so that this direction runs along the rows.
        edge_labels = np.rot90(np.where(is_interior, -1, labels), -direction)
        changes = np.diff(edge_labels, axis=1, prepend=-1, append=-1) != 0
        is_start = changes[:, :-1] & (edge_labels >= 0)
        is_end = changes[:, 1:] & (edge_labels >= 0)
        vertices = np.rot90(cell_ids, -direction) + vertex_offset
        segments.append(
            [
                edge_labels[is_start],
                vertices[is_start],
                vertices[is_end] + DIRECTION_OFFSETS[direction],
            ]
        )
    return np.hstack(segments)

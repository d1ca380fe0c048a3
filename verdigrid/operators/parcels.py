"""Segments cells into parcels by region merging: adjacent regions merge while their *means* are similar.

Comparing means rather than adjacent cells prevents a gradual transition from fusing two
different crops. Each block of tiles is merged independently. Parcels that meet at block borders (seams) are
then merged by the same rule in progressively larger squares of blocks, each handling only its interior seams.
A small parcel on a seam is absorbed only after it has been compared with its neighbours across the seam.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.operators.components import compute_component_roots
from verdigrid.operators.outlines import ROW_STRIDE
from verdigrid.operators.patches import (
    BLOCK_KEY,
    Canvas,
    split_into_block_patches,
    map_canvases,
    build_patch_ddl,
)
from verdigrid.operators.regions import (
    Regions,
    get_block_side,
    compute_cell_ids,
    find_regions,
    find_border_links,
    touching,
)
from verdigrid.operators.skew import lookup_join
from verdigrid.storage.scratch import checkpoint, materialize_with_stats, scratch_table
from verdigrid.tiles import LEVEL_KEY, TileSet

# Each pass over the seams combines 2 ** _SQUARE_BITS squares of the previous pass along each axis.
_SQUARE_BITS = 3
_BANDS = ("parcel_gy", "parcel_gx", "value")
_SEAM_COLUMNS = ("gate_parcel", "gate", "a", "b", "rim")


@dataclass(frozen=True)
class MergeRule:
    """Neighbours may merge if their band means differ by at most ``threshold``, or if one is under ``min_cells``.

    The difference is the root mean square over the bands present in both. A parcel is summarized by its
    *totals*: cell count, number of unresolved border links, the sum of each band, then the count of each band.
    A parcel with unresolved links may be a fragment of a larger one, so it is not treated as small.
    """

    threshold: float
    min_cells: int

    def merge(
        self, totals: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge along the edges ``src``-``dst``; return each node's root (lowest id in its parcel) and totals by root.

        Mutual nearest neighbours merge, along with any smaller parcel whose nearest neighbour is one of the pair.
        """
        parcel_ids = node_ids = np.arange(len(totals))
        while True:
            src, dst = np.divmod(
                pd.unique(
                    (np.minimum(src, dst) * len(node_ids) + np.maximum(src, dst))[
                        src != dst
                    ]
                ),
                len(node_ids),
            )
            cell_counts = totals[:, 0]
            distance = _rms_band_distance(totals[src], totals[dst])
            is_similar = distance <= self.threshold
            is_small = (cell_counts < self.min_cells) & (totals[:, 1] == 0)
            candidate_edges = np.flatnonzero(is_similar | is_small[src] | is_small[dst])
            if not len(candidate_edges):
                return parcel_ids, totals
            # Break ties by hash so that a uniform area merges in parallel instead of growing from one corner.
            tie_breaker = pd.util.hash_array(
                src[candidate_edges] * len(node_ids) + dst[candidate_edges]
            )
            candidate_edges = candidate_edges[
                np.lexsort((tie_breaker, distance[candidate_edges]))
            ]
            endpoints = np.stack([src, dst], axis=1)[candidate_edges].ravel()
            candidate_nodes, first_idx = np.unique(endpoints, return_index=True)
            nearest = node_ids.copy()
            can_merge = is_small.copy()
            nearest[candidate_nodes] = endpoints[first_idx ^ 1]
            can_merge[candidate_nodes] |= is_similar[candidate_edges[first_idx // 2]]
            is_mutual = nearest[nearest] == node_ids
            should_merge = is_mutual | (
                is_mutual[nearest] & can_merge & (cell_counts <= cell_counts[nearest])
            )
            roots = compute_component_roots(
                len(node_ids), node_ids[should_merge], nearest[should_merge]
            )
            totals = np.stack(
                [np.bincount(roots, column, len(node_ids)) for column in totals.T],
                axis=1,
            )
            parcel_ids = roots[parcel_ids]
            src = roots[src]
            dst = roots[dst]


def find_parcels(tiles: TileSet, rule: MergeRule) -> Regions:
    """Segment merged tiles into parcels, returned as outlined regions; a cell's value is the mean of its bands."""
    block_side = get_block_side(tiles)
    tile_size = tiles.layout.tile_size

    def merge_blocks(blocks: Iterator[Canvas]) -> Iterator[Record]:
        return (
            _merge_block(core, block_side, rule)
            for block in blocks
            if (core := block.core(block_side, 1))
        )

    patches = split_into_block_patches(tiles, block_side, 1)
    id_columns_ddl = ", ".join(
        f"{name} ARRAY<BIGINT>" for name in ("parcel", *_SEAM_COLUMNS)
    )
    schema = derive_schema(
        patches,
        [*LEVEL_KEY, *BLOCK_KEY],
        f"{build_patch_ddl(['value'])}, {id_columns_ddl}, totals ARRAY<DOUBLE>",
    )
    blocks = checkpoint(
        map_canvases(
            patches, [*LEVEL_KEY, *BLOCK_KEY], tiles.bands, merge_blocks, schema
        )
    )

    root_mapping = _merge_seams(
        blocks, block_side, 2 + 2 * len(tiles.bands), rule
    ).where("node != root")
    root_mapping = root_mapping.groupBy(
        *LEVEL_KEY, *aliased_exprs(**_block_key_exprs("node", block_side))
    )
    root_mapping = root_mapping.agg(
        *aliased_exprs(pairs="collect_list(struct(node, root))")
    )
    root_mapping = root_mapping.select(
        *LEVEL_KEY, *BLOCK_KEY, "pairs.node", "pairs.root"
    )
    relabelled = blocks.drop(*_SEAM_COLUMNS, "totals")
    relabelled = relabelled.join(
        materialize_with_stats(root_mapping).for_join(),
        [*LEVEL_KEY, *BLOCK_KEY],
        "left",
    )
    schema = derive_schema(
        blocks,
        LEVEL_KEY,
        f"x INT, y INT, {', '.join(f'{band} ARRAY<DOUBLE>' for band in _BANDS)}",
    )
    labelled = flat_map_records(
        relabelled,
        lambda block: _build_labelled_tiles(block, block_side, tile_size),
        schema,
    )
    return find_regions(
        TileSet(labelled, tiles.layout, _BANDS), _link_same_parcel_cells, outlined=True
    )


def _rms_band_distance(left_totals: np.ndarray, right_totals: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        means = [
            np.divide(*np.hsplit(totals[:, 2:], 2))
            for totals in (left_totals, right_totals)
        ]
    squared_diffs = (means[0] - means[1]) ** 2
    num_shared_bands = (~np.isnan(squared_diffs)).sum(axis=1)
    return np.where(
        num_shared_bands > 0,
        np.sqrt(np.nansum(squared_diffs, axis=1) / np.maximum(num_shared_bands, 1)),
        np.inf,
    )


def _merge_block(block: Canvas, block_side: int, rule: MergeRule) -> Record:
    """Segment a block, returning each cell's ``parcel`` and ``value`` and the border parcels (``rim``) with their totals.

    Small parcels deferred to the seam merge also include their neighbours within the block, as edges ``a``-``b``.
    """
    core = Canvas(
        block.header, block.col0 + 1, block.row0 + 1, block.cells[:, 1:-1, 1:-1]
    )
    values = core.cells.reshape(len(core.cells), -1).T
    cell_ids = compute_cell_ids(block, block_side)
    cell_idx, (east, south) = np.arange(len(values)).reshape(cell_ids.shape), touching(
        block.cells
    )
    link_cells, link_ids = find_border_links(
        east[1:-1], south[:, 1:-1], cell_idx, cell_ids
    )
    is_valid = ~np.isnan(values)
    link_counts = np.bincount(link_cells, minlength=len(values))
    totals = np.column_stack(
        [is_valid.any(axis=1), link_counts, np.nan_to_num(values), is_valid]
    )
    east, south = touching(core.cells)
    src = np.append(cell_idx[:, :-1][east], cell_idx[:-1][south])
    dst = np.append(cell_idx[:, 1:][east], cell_idx[1:][south])
    roots, totals = rule.merge(totals, src, dst)

    parcel_ids = cell_ids.ravel()[roots]
    is_small = totals[roots, 0] < rule.min_cells
    edges = np.sort([parcel_ids[src], parcel_ids[dst]], axis=0)[
        :, (is_small[src] | is_small[dst]) & (roots[src] != roots[dst])
    ]
    src, dst = np.unique(edges, axis=1)
    border_parcels = np.union1d(parcel_ids[link_cells], edges)
    with np.errstate(invalid="ignore"):
        core.cells = (np.nansum(values, axis=1) / is_valid.sum(axis=1)).reshape(
            1, *cell_ids.shape
        )
    id_columns = {
        "parcel": parcel_ids,
        "gate_parcel": parcel_ids[link_cells],
        "gate": link_ids,
        "a": src,
        "b": dst,
        "rim": border_parcels,
    }
    return (
        core.patch(["value"])
        | id_columns
        | {"totals": totals[np.searchsorted(cell_ids.ravel(), border_parcels)]}
    )


def _block_key_exprs(cell_id_col: str, block_side: int) -> dict[str, str]:
    return {
        "block_x": f"int({cell_id_col} % {ROW_STRIDE} div {block_side})",
        "block_y": f"int({cell_id_col} div {ROW_STRIDE} div {block_side})",
    }


def _merge_seams(
    blocks: DataFrame, block_side: int, num_totals: int, rule: MergeRule
) -> DataFrame:
    """Merge parcels across block borders, mapping each border parcel (``node``) to the ``root`` of its final parcel."""
    border_nodes_expr = f"transform(rim, (node, i) -> struct(node, node AS root, slice(totals, i * {num_totals} + 1, {num_totals}) AS totals))"
    nodes = materialize_with_stats(
        blocks.selectExpr(*LEVEL_KEY, f"inline({border_nodes_expr})")
    )
    seams = blocks.selectExpr(
        *LEVEL_KEY, "inline(arrays_zip(gate_parcel, gate))"
    ).groupBy(*LEVEL_KEY, "gate")
    seams = seams.agg(
        *aliased_exprs(a="min(gate_parcel)", b="max(gate_parcel)")
    ).groupBy(*LEVEL_KEY, "a", "b")
    seams = seams.agg(*aliased_exprs(gates="count(*)")).union(
        blocks.selectExpr(*LEVEL_KEY, "inline(arrays_zip(a, b))", "0L")
    )
    src_block = _block_key_exprs("a", block_side)
    dst_block = _block_key_exprs("b", block_side)
    differing_bits_expr = " | ".join(
        f"({src_block[axis]} ^ {dst_block[axis]})" for axis in BLOCK_KEY
    )
    seams = with_exprs(
        seams,
        shift=f"int(ceil(length(bin({differing_bits_expr})) / {_SQUARE_BITS})) * {_SQUARE_BITS}",
    )
    seams = materialize_with_stats(seams, shifts="collect_set(shift)")

    def merge_square(endpoints: pa.Table) -> pa.Table:
        endpoints = endpoints.sort_by([("a", "ascending"), ("b", "ascending")])
        roots, first_idx, node_idx = np.unique(
            endpoints["root"].to_numpy(), return_index=True, return_inverse=True
        )
        totals = (
            endpoints["totals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_totals)[first_idx]
        )
        totals[:, 1] -= np.bincount(node_idx, endpoints["gates"].to_numpy())
        parcel_idx, totals = rule.merge(totals, node_idx[::2], node_idx[1::2])
        merged = {
            "new_root": roots[parcel_idx],
            "new_totals": pa.array(list(totals[parcel_idx])),
        }
        return pa.table(
            {name: endpoints[name].take(first_idx) for name in (*LEVEL_KEY, "root")}
            | merged
        )

    schema = derive_schema(
        blocks, LEVEL_KEY, "root BIGINT, new_root BIGINT, new_totals ARRAY<DOUBLE>"
    )
    for shift in sorted(seams.facts["shifts"] or []):
        square_key_exprs = {
            axis: f"shiftright({src_block[axis]}, {shift})" for axis in BLOCK_KEY
        }
        interior_seams = with_exprs(
            seams.frame.where(f"shift <= {shift}"),
            gates=f"IF(shift = {shift}, gates, 0)",
            **square_key_exprs,
        )
        endpoints = lookup_join(
            with_exprs(interior_seams, node="explode(array(a, b))"),
            nodes,
            [*LEVEL_KEY, "node"],
            ["a", "b"],
        )
        # Reprocess edges from earlier passes only if one of their parcels is still under min_cells.
        endpoints = with_exprs(
            endpoints,
            fewest=f"min(totals[0]) OVER (PARTITION BY {', '.join(LEVEL_KEY)}, a, b)",
        )
        squares = endpoints.where(f"gates > 0 OR fewest < {rule.min_cells}").groupBy(
            *LEVEL_KEY, *BLOCK_KEY
        )
        root_updates = squares.applyInArrow(merge_square, schema)
        merged = lookup_join(
            nodes.frame, root_updates, [*LEVEL_KEY, "root"], ["node"], "left"
        )
        updated_columns = aliased_exprs(
            root="coalesce(new_root, root)", totals="coalesce(new_totals, totals)"
        )
        nodes = materialize_with_stats(
            merged.select(*LEVEL_KEY, "node", *updated_columns), keep=scratch_table
        )
    return nodes.frame


def _build_labelled_tiles(
    block: Record, block_side: int, tile_size: int
) -> Iterator[Record]:
    parcel_ids = block["parcel"]
    if block["node"] is not None:
        mapping_idx = pd.Index(block["node"]).get_indexer(parcel_ids)
        parcel_ids = np.where(mapping_idx >= 0, block["root"][mapping_idx], parcel_ids)
    cells = np.where(
        np.isnan(block["value"]),
        np.nan,
        [*np.divmod(parcel_ids, ROW_STRIDE), block["value"]],
    )
    canvas = Canvas(
        block,
        block["col0"],
        block["row0"],
        cells.reshape(len(_BANDS), block["rows"], block["cols"]),
    )
    row_offsets = range(
        canvas.row0 // tile_size * tile_size, canvas.row0 + canvas.rows, tile_size
    )
    col_offsets = range(
        canvas.col0 // tile_size * tile_size, canvas.col0 + canvas.cols, tile_size
    )
    for top, left in product(row_offsets, col_offsets):
        tile = canvas.reframed(left, top, left + tile_size, top + tile_size).cells
        if not np.isnan(tile).all():
            gx = block["block_x"] * block_side + left
            gy = block["block_y"] * block_side + top
            yield block | {"x": gx // tile_size, "y": gy // tile_size} | dict(
                zip(_BANDS, tile)
            )


def _link_same_parcel_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    labels = cells[:2]
    return (labels[..., :-1] == labels[..., 1:]).all(axis=0), (
        labels[:, :-1] == labels[:, 1:]
    ).all(axis=0)

"""Tests for operations that cross any number of tile boundaries, checked against reference flood fills."""

import json
from itertools import product

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import NEIGHBOUR_OFFSETS
from tests.support import Tables, assert_rows_equal, collect_rows
from verdigrid.operators.components import connected_components
from verdigrid.operators.fields import compute_runs_by_square
from verdigrid.plans import layers
from verdigrid.plans.time_series import segment_parcels
from verdigrid.sources.tables import TABLE_LAYOUT
from verdigrid.storage.outputs import write_table


def get_first_cell(region: set) -> dict:
    gy, gx = min((gy, gx) for gx, gy in region)
    return {"gx": gx, "gy": gy}


def compute_perimeter(region: set) -> int:
    return sum(
        (gx + dx, gy + dy) not in region
        for gx, gy in region
        for dx, dy in NEIGHBOUR_OFFSETS
    )


def get_enclosed_cells(row: dict) -> set:
    """Return the cells inside a row's outline, asserting that its rings are closed, simple and correctly oriented."""
    polygon, cells = json.loads(row["outline"]), set()
    assert polygon["type"] == "Polygon"
    for ring_index, ring in enumerate(polygon["coordinates"]):
        grid_coords = np.array(
            [brute_force.to_grid(*point, 16 << row["zoom"]) for point in ring]
        )
        vertices = [
            tuple(vertex) for vertex in grid_coords.round().astype(int).tolist()
        ]
        assert np.abs(grid_coords - vertices).max() < 1e-6
        assert vertices[0] == vertices[-1] and len(set(vertices)) == len(vertices) - 1
        min_x, signed_area = min(vertices)[0], 0
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:]):
            assert x1 == x2 or y1 == y2
            signed_area += (x2 - x1) * y1
            cells ^= set(product(range(min_x, x1), range(min(y1, y2), max(y1, y2))))
        assert (signed_area > 0) == (ring_index == 0)
    return cells


def expand_from_seeds(seeds: dict, passable) -> dict:
    """Run a breadth-first search from the seeds and return the (step, value) of every reachable cell."""
    visited, frontier, step = (
        {cell: (0, value) for cell, value in seeds.items()},
        set(seeds),
        0,
    )
    while frontier:
        step += 1
        frontier = {
            cell
            for gx, gy in frontier
            for dx, dy in NEIGHBOUR_OFFSETS
            if (cell := (gx + dx, gy + dy)) in passable and cell not in visited
        }
        neighbours_by_cell = {
            (gx, gy): [visited.get((gx + dx, gy + dy)) for dx, dy in NEIGHBOUR_OFFSETS]
            for gx, gy in frontier
        }
        visited |= {
            cell: (step, float(np.mean([entry[1] for entry in neighbours if entry])))
            for cell, neighbours in neighbours_by_cell.items()
        }
    return visited


def expected_distances(tables: Tables):
    for (layer, zoom, _), cells in brute_force.compute_ndvi_by_level(
        tables.rows("layer_tiles")
    ).items():
        valid_cells = {cell for cell, value in cells.items() if value is not None}
        visited = expand_from_seeds(
            {cell: 0.0 for cell in valid_cells if cells[cell] < 0}, valid_cells
        )
        for x, y in {(gx // 16, gy // 16) for gx, gy in cells}:
            distances = [
                visited.get(cell, [None])[0] for cell in brute_force.tile_cells(x, y)
            ]
            max_distance = max(
                (distance for distance in distances if distance is not None),
                default=None,
            )
            yield {
                "layer": layer,
                "zoom": zoom,
                "x": x,
                "y": y,
                "distances": distances,
                "farthest": max_distance,
            }


def expected_fills(tables: Tables):
    for (layer, zoom, _), cells in brute_force.compute_ndvi_by_level(
        tables.rows("layer_tiles")
    ).items():
        visited = expand_from_seeds(
            {cell: value for cell, value in cells.items() if value is not None}, cells
        )
        for (gx, gy), (step, value) in visited.items():
            if step:
                yield {
                    "layer": layer,
                    "zoom": zoom,
                    "gx": gx,
                    "gy": gy,
                    "fill_round": step,
                    "ndvi": value,
                }


def test_vegetation_patches(spark, tables):
    expected = [
        {
            "layer": layer,
            "zoom": zoom,
            **get_first_cell(patch),
            "cells": len(patch),
            "tiles": len({(gx // 16, gy // 16) for gx, gy in patch}),
        }
        | {
            "min_gx": min(patch)[0],
            "max_gx": max(patch)[0],
            "max_gy": max(gy for _, gy in patch),
        }
        | {"mean": sum(cells[cell] for cell in patch) / len(patch)}
        for (layer, zoom, _), cells in brute_force.compute_ndvi_by_level(
            tables.rows("layer_tiles"), 100
        ).items()
        for patch in brute_force.find_connected_components(
            cell for cell, value in cells.items() if value is not None and value >= 40
        )
    ]
    assert_rows_equal(
        layers.vegetation_patches(spark, tables.path), expected, "layer zoom gx gy"
    )


def test_water_outlines(spark, tables, tmp_path):
    expected = [
        {
            "layer": layer,
            "zoom": zoom,
            **get_first_cell(body),
            "cells": len(body),
            "shore": compute_perimeter(body),
            "outline": body,
        }
        for (layer, zoom, _), cells in brute_force.compute_ndvi_by_level(
            tables.rows("layer_tiles")
        ).items()
        for body in brute_force.find_connected_components(
            cell for cell, value in cells.items() if value is not None and value < 0
        )
    ]
    actual = [
        row | {"outline": get_enclosed_cells(row)}
        for row in collect_rows(layers.water_outlines(spark, tables.path, tmp_path))
    ]
    assert_rows_equal(actual, expected, "layer zoom gx gy")
    assert sum(
        len(file.read_text().splitlines())
        for file in (tmp_path / "outlines").glob("*.json")
    ) == len(expected)


def test_distance_to_water(spark, tables):
    assert_rows_equal(
        layers.distance_to_water(spark, tables.path),
        expected_distances(tables),
        "layer zoom x y",
    )


def test_fill_spatial_gaps(spark, tables):
    assert_rows_equal(
        layers.fill_spatial_gaps(spark, tables.path),
        expected_fills(tables),
        "layer zoom gx gy",
    )


def make_tiles_from_nir(nir: np.ndarray, first_id: int = 0, **columns) -> list[dict]:
    """Build tile rows from a NIR array, with red fixed at 100, that straddle a corner of the largest blocks."""
    tiles = []
    for tile_row, tile_col in product(*(range(length // 16) for length in nir.shape)):
        values = nir[
            16 * tile_row : 16 * tile_row + 16, 16 * tile_col : 16 * tile_col + 16
        ].ravel()
        bands = {
            "red": [100] * 256,
            "nir": [None if np.isnan(value) else int(value) for value in values],
        }
        position = {
            "x": made_up.CENTER_TILE - 1 + tile_col,
            "y": made_up.CENTER_TILE - 1 + tile_row,
        }
        tiles.append(
            made_up.make_tile_row(first_id + len(tiles), **position, **bands, **columns)
        )
    return tiles


def test_distance_along_path_that_recrosses_block_boundaries(spark, tmp_path):
    nir = np.full((32, 32), 300.0)
    nir[8, :-1] = nir[17, 1:] = nir[26, :] = np.nan
    nir[0, 0] = 10
    source = Tables.write(tmp_path, layer_tiles=make_tiles_from_nir(nir))
    assert_rows_equal(
        layers.distance_to_water(spark, source.path),
        expected_distances(source),
        "layer zoom x y",
    )


@pytest.mark.thorough
def test_distance_along_path_that_needs_many_iterations(spark, tmp_path):
    nir = np.full((80, 32), 300.0)
    nir[1::4, :-1] = nir[3::4, 1:] = np.nan
    nir[0, 0] = 10
    source = Tables.write(tmp_path, layer_tiles=make_tiles_from_nir(nir))
    assert_rows_equal(
        layers.distance_to_water(spark, source.path),
        expected_distances(source),
        "layer zoom x y",
    )


def test_fill_large_gap_from_distant_seeds(spark, tmp_path):
    nir = np.full((32, 48), np.nan)
    nir[0, 0], nir[30, 3], nir[13, 47] = 10, 200, 900
    source = Tables.write(tmp_path, layer_tiles=make_tiles_from_nir(nir))
    assert_rows_equal(
        layers.fill_spatial_gaps(spark, source.path),
        expected_fills(source),
        "layer zoom gx gy",
    )


@pytest.mark.parametrize("task_edges", [1000, 25])
def test_connected_components_of_long_chains(spark, monkeypatch, task_edges):
    monkeypatch.setattr("verdigrid.operators.components.TASK_EDGES", task_edges)
    chains = np.split(np.random.default_rng(0).permutation(90), [60, 88])
    edges = [
        ("g", a, b)
        for chain in chains
        for a, b in zip(chain.tolist(), chain[1:].tolist())
    ] + [("h", 3, 70)]
    expected = [
        {"graph": "g", "node": node, "root": chain.min()}
        for chain in chains
        for node in chain
    ]
    expected += [{"graph": "h", "node": node, "root": 3} for node in (3, 70)]
    components_df = connected_components(
        spark.createDataFrame(edges, "graph STRING, a BIGINT, b BIGINT"), ["graph"]
    )
    assert_rows_equal(
        components_df.select("graph", "node", "root"), expected, "graph node"
    )


def test_each_observed_cell_belongs_to_exactly_one_parcel(spark, tables):
    observed_cells = {
        (layer, zoom, cell)
        for (layer, zoom, _), cells in brute_force.compute_ndvi_by_level(
            tables.rows("timed_tiles")
        ).items()
        for cell, value in cells.items()
        if value is not None
    }
    assigned_cells = []
    for row in collect_rows(segment_parcels(spark, tables.path)):
        parcel = get_enclosed_cells(row)
        assert (
            brute_force.find_connected_components(parcel) == [parcel]
            and get_first_cell(parcel).items() <= row.items()
        )
        assert (row["cells"], row["perimeter"]) == (
            len(parcel),
            compute_perimeter(parcel),
        )
        assigned_cells += [(row["layer"], row["zoom"], cell) for cell in parcel]
    assert (
        len(assigned_cells) == len(observed_cells)
        and set(assigned_cells) == observed_cells
    )


def test_segmentation_is_robust_to_noise_and_cloud(spark, tmp_path):
    rng = np.random.default_rng(1)
    early_crop_mask = np.zeros((32, 32), bool)
    tiles = []
    early_crop_mask[5:27, 9:21] = True
    for i, instant in enumerate(made_up.INSTANTS):
        nir = np.where(
            early_crop_mask == (instant.month <= 6), 600, 200
        ) + rng.integers(-8, 9, early_crop_mask.shape)
        if i == 4:
            nir[:20, :14] = 100
        tiles += make_tiles_from_nir(nir.astype(float), 4 * i, instant=instant)
    parcels = collect_rows(
        segment_parcels(spark, Tables.write(tmp_path, timed_tiles=tiles).path)
    )
    assert sorted((row["cells"], row["tiles"]) for row in parcels) == [
        (early_crop_mask.sum(), 4),
        ((~early_crop_mask).sum(), 4),
    ]


def test_segmentation_separates_crops_linked_by_gradient_and_merges_slivers(
    spark, tmp_path
):
    # NDVI rises from 0.2 to 0.7 along one row, in steps well below the threshold.
    ndvi = np.repeat([[0.2] * 24 + [0.7] * 24], 32, axis=0)
    ndvi[10, 12:36], ndvi[25:27, 5:7] = np.linspace(0.2, 0.7, 24), -0.5
    tiles = make_tiles_from_nir(
        100 * (1 + ndvi) / (1 - ndvi), instant=made_up.INSTANTS[0]
    )
    parcels = collect_rows(
        segment_parcels(spark, Tables.write(tmp_path, timed_tiles=tiles).path)
    )
    assert sorted(
        round(row["mean_peak_ndvi"], 1) for row in parcels if row["cells"] > 700
    ) == [0.2, 0.7]
    assert min(row["cells"] for row in parcels) >= 8


def test_parcel_size_is_independent_of_block_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("verdigrid.operators.regions.BLOCK_CELLS", 16)
    tiles = []
    for offset in range(3, 19):
        nir = np.full((16, 32), 150.0)
        nir[5:10, offset : offset + 11] = 600
        # This sliver also crosses the block boundary, and is too small to remain a separate parcel.
        nir[13, 15:17] = 20
        tiles += [
            tile | {"layer": str(offset)}
            for tile in make_tiles_from_nir(
                nir, 2 * offset, instant=made_up.INSTANTS[0]
            )
        ]
    parcels = (
        segment_parcels(spark, Tables.write(tmp_path, timed_tiles=tiles).path)
        .select("layer", "cells")
        .collect()
    )
    assert sorted(parcels) == sorted(
        (str(offset), cells) for offset in range(3, 19) for cells in (55, 457)
    )


def test_outlines_of_self_touching_regions_across_many_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("verdigrid.operators.regions.BLOCK_CELLS", 16)
    nir = np.where(np.random.default_rng(3).random((48, 64)) < 0.62, 10.0, 300.0)
    test_water_outlines(
        spark,
        Tables.write(tmp_path / "in", layer_tiles=make_tiles_from_nir(nir)),
        tmp_path,
    )


def test_each_iteration_writes_only_recomputed_blocks(spark, tmp_path, monkeypatch):
    written_dfs = []

    def write_table_spy(df, **options):
        written_dfs.append(write_table(df, **options))
        return written_dfs[-1]

    monkeypatch.setattr("verdigrid.operators.wavefront.BLOCK_CELLS", 16)
    monkeypatch.setattr("verdigrid.operators.wavefront.write_table", write_table_spy)
    nir = np.full((16, 64), 300.0)
    nir[0, 0] = 10
    source = Tables.write(tmp_path, layer_tiles=make_tiles_from_nir(nir))
    assert_rows_equal(
        layers.distance_to_water(spark, source.path),
        expected_distances(source),
        "layer zoom x y",
    )
    assert [blocks_df.count() for blocks_df in written_dfs] == [4, 1, 1, 1]


def test_thin_diagonal_scales_with_length_and_interior_square_is_single_run(spark):
    def collect_squares(*points):
        ring = [
            {"lat": float(lat), "lng": float(lng)} for lat, lng in (*points, points[0])
        ]
        schema = "field_id INT, zoom INT, ring ARRAY<STRUCT<lat DOUBLE, lng DOUBLE>>"
        return compute_runs_by_square(
            spark.createDataFrame([(1, 13, ring)], schema), TABLE_LAYOUT
        ).collect()

    # Ten degrees span 57 squares, so the diagonal's bounding box contains over 3,000.
    assert len(collect_squares((0, 0), (10, 10), (10, 10.01), (0, 0.01))) < 3 * 57
    assert (
        sum(
            square.cuts == [0, 64 * 64]
            for square in collect_squares(*made_up.make_bbox_ring(-1, -1, 1, 1))
        )
        == 100
    )

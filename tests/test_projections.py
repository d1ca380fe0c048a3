"""Tests for projections and resampling, checked against an independent transverse Mercator implementation."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    BANDS,
    Tables,
    assert_rows_equal,
    to_epoch_millis,
    collect_rows,
    thorough_case,
)
from verdigrid.functions import geodesy
from verdigrid.operators.blend import solve_gains
from verdigrid.plans import projections
from verdigrid.plans.fields import best_scene_per_field
from verdigrid.storage.catalog import Catalog


def rasters(tables: Tables, bands="4325") -> dict[int, brute_force.Raster]:
    rasters_by_scene = {
        scene["scene_id"]: brute_force.Raster(
            np.full((len(bands), scene["n_rows"], scene["n_cols"]), np.nan),
            *(scene[name] for name in ("epsg", "xmin", "ymax", "cell_size")),
        )
        for scene in tables.rows("scenes")
    }
    for line in tables.rows("scan_lines"):
        if line["band"] in list(bands):
            rasters_by_scene[line["scene_id"]].cells[
                bands.index(line["band"]), line["line_no"]
            ] = np.array(line["cells"], float)
    return rasters_by_scene


def listed(values: np.ndarray) -> list:
    return [None if math.isnan(value) else value for value in values.ravel().tolist()]


@pytest.mark.parametrize("epsg", [32633, 32719, 3857])
def test_numpy_projection_matches_reference_and_round_trips(epsg):
    lng, lat = np.meshgrid(
        epsg % 100 * 6 - 183 + np.linspace(-9, 9, 19), np.linspace(-84, 84, 29)
    )
    x, y = geodesy.transform(lng, lat, 4326, epsg)
    assert np.abs(np.subtract((x, y), brute_force.project(lng, lat, epsg))).max() < 1e-7
    assert (
        np.abs(np.subtract(geodesy.transform(x, y, epsg, 4326), (lng, lat))).max()
        < 1e-11
    )


def test_utm_matches_published_values():
    # The western edge of a zone on the equator, and 0.9996 times the WGS84 meridian arc to 45 degrees.
    assert geodesy.transform(0.0, 0.0, 4326, 32631) == pytest.approx(
        (166021.4431, 0), abs=1e-4
    )
    assert geodesy.transform(3.0, 45.0, 4326, 32631) == pytest.approx(
        (500000, 0.9996 * 4984944.378), abs=1e-3
    )


def test_transform_points(spark, plain_tables):
    def build_expected_row(point):
        lat, lng = point["lat"], point["lng"]
        is_valid = (
            lat is not None
            and lng is not None
            and abs(lat) < 85.0511
            and -180 <= lng < 180
        )
        values = [None] * 7
        if is_valid:
            epsg = (32601 if lat >= 0 else 32701) + int((lng + 180) // 6)
            tile = map(math.floor, brute_force.to_grid(lng, lat, 512))
            values = [
                *brute_force.project(lng, lat, 3857),
                *tile,
                epsg,
                *brute_force.to_utm(lng, lat, epsg),
            ]
        columns = ("merc_x", "merc_y", "x", "y", "utm_epsg", "easting", "northing")
        return {"point_id": point["point_id"], "usable": is_valid} | dict(
            zip(columns, values)
        )

    expected = map(build_expected_row, plain_tables.rows("ground_points"))
    assert_rows_equal(
        projections.transform_points(spark, plain_tables.path),
        expected,
        "point_id",
        1e-6,
    )


def test_scene_footprints(spark, tables):
    rasters_by_scene = rasters(tables)
    layer_zooms = {}
    expected = []
    for scene in sorted(tables.rows("scenes"), key=lambda scene: scene["scene_id"]):
        raster = rasters_by_scene[scene["scene_id"]]
        corners, layer_zoom = np.array(raster.corners()), layer_zooms.setdefault(
            scene["layer"], raster.zoom
        )
        tiles = np.array(
            [brute_force.to_grid(*corner, 1 << raster.zoom) for corner in corners]
        ).astype(int)
        values = (
            scene["scene_id"],
            *corners.min(0),
            *corners.max(0),
            raster.zoom,
            *tiles.min(0),
            *tiles.max(0),
        )
        columns = (
            "scene_id",
            "west",
            "south",
            "east",
            "north",
            "zoom",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
        )
        expected.append(
            dict(
                zip(columns, values),
                layer_zoom=layer_zoom,
                zoom_differs=raster.zoom != layer_zoom,
            )
        )
    assert_rows_equal(
        projections.scene_footprints(spark, tables.path), expected, "scene_id"
    )


def test_best_scene_per_field(spark, tables):
    def sort_key(scene):
        cloud_cover = scene["cloud_cover"]
        acquired_at = scene["acquired_at"]
        return (
            math.inf if cloud_cover is None else cloud_cover,
            -to_epoch_millis(acquired_at) if acquired_at else math.inf,
            scene["scene_id"],
        )

    def covers(raster, lng, lat):
        is_near_zone = np.abs(lng - (raster.epsg % 100 * 6 - 183)).max() < 30
        return (
            is_near_zone
            and raster.holds(
                *raster.positions(*brute_force.to_utm(lng, lat, raster.epsg))
            ).all()
        )

    fields = defaultdict(list)
    footprints = rasters(tables)
    scenes = tables.rows("scenes")
    expected = []
    for vertex in tables.rows("field_vertices"):
        fields[vertex["field_id"]].append((vertex["lng"], vertex["lat"]))
    for field_id, points in fields.items():
        candidates = [
            scene
            for scene in scenes
            if covers(footprints[scene["scene_id"]], *np.array(points).T)
        ]
        best = {
            name: min(candidates, key=sort_key, default={}).get(name)
            for name in ("scene_id", "cloud_cover", "acquired_at")
        }
        expected.append({"field_id": field_id, "candidates": len(candidates)} | best)
    assert any(row["candidates"] for row in expected)
    assert_rows_equal(best_scene_per_field(spark, tables.path), expected, "field_id")


def test_stack_and_tile_scenes(spark, tables, tmp_path):
    scene_bands = {
        (line["scene_id"], line["band"]) for line in tables.rows("scan_lines")
    }
    expected = []
    rejected = {}
    for scene_id, raster in rasters(tables).items():
        if missing_bands := [
            band for band in "4325" if (scene_id, band) not in scene_bands
        ]:
            rejected[scene_id] = missing_bands
            continue
        for top, left in product(
            *(range(0, length, 512) for length in raster.cells.shape[1:])
        ):
            cells = raster.cells[:, top : top + 512, left : left + 512]
            expected.append(
                {
                    "scene_id": scene_id,
                    "x": left // 512,
                    "y": top // 512,
                    "tile_cols": cells.shape[2],
                    "tile_rows": cells.shape[1],
                }
                | {
                    "epsg": raster.epsg,
                    "xmin": raster.xmin + left * raster.cell_size,
                    "ymax": raster.ymax - top * raster.cell_size,
                }
                | dict(zip(BANDS, map(listed, cells)))
            )
    assert_rows_equal(
        projections.stack_and_tile_scenes(spark, tables.path, tmp_path),
        expected,
        "scene_id x y",
    )
    assert dict(spark.read.parquet(f"{tmp_path}/refused").collect()) == rejected


def test_exact_reprojection(spark, plain_tables):
    expected = [
        {"scene_id": scene_id, "gx": gx, "gy": gy, "zoom": raster.zoom}
        | dict(zip(BANDS, listed(bands)))
        for scene_id, raster in rasters(plain_tables).items()
        for (gx, gy), bands in raster.warp(raster.zoom).items()
    ]
    assert_rows_equal(
        projections.reproject_scenes(spark, plain_tables.path),
        expected,
        "scene_id gx gy",
        1e-3,
    )


@pytest.mark.parametrize("tolerance", [0.125, 0.001])
def test_approximate_reprojection_is_within_tolerance(spark, plain_tables, tolerance):
    actual = collect_rows(
        projections.approx_reproject(spark, plain_tables.path, tolerance=tolerance)
    )
    rows_by_cell = {(row["scene_id"], row["gx"], row["gy"]): row for row in actual}
    assert len(rows_by_cell) == len(actual)
    for scene_id, raster in rasters(plain_tables).items():
        for gx, gy, u, v in zip(*(axis.tolist() for axis in raster.world_cells(9))):
            if row := rows_by_cell.pop((scene_id, gx, gy), None):
                source_col = row["source_col"]
                source_row = row["source_row"]
                assert (
                    abs(source_col - u) <= tolerance
                    and abs(source_row - v) <= tolerance
                    and raster.holds(source_col, source_row)
                )
                assert [row[band] for band in BANDS] == listed(
                    raster.cells[:, int(source_row), int(source_col)]
                )
            else:
                assert not raster.holds(u, v, margin=tolerance)
    assert not rows_by_cell


def test_approximate_reprojection_has_no_seams_between_chunks(spark, tmp_path):
    base_scene = {
        "layer": "l",
        "xmin": 380_000.0,
        "cell_size": 240.0,
        "n_cols": 1100,
        "n_rows": 1100,
    }
    ymax_by_epsg = {32633: 5_600_000.0, 32733: 4_664_000.0}
    source = Tables.write(
        tmp_path,
        scenes=[
            base_scene | {"scene_id": epsg, "epsg": epsg, "ymax": ymax}
            for epsg, ymax in ymax_by_epsg.items()
        ],
        scan_lines=[
            {"scene_id": epsg, "band": "4", "line_no": line, "cells": [1] * 1100}
            for epsg, line in product(ymax_by_epsg, range(1100))
        ],
    )
    actual = projections.approx_reproject(spark, source.path, ["4"]).selectExpr(
        "scene_id", "(gx << 32) + gy AS cell"
    )
    actual = actual.toArrow()
    for scene_id, raster in rasters(source, ["4"]).items():
        cells = actual["cell"].to_numpy()[actual["scene_id"].to_numpy() == scene_id]
        gx, gy, u, v = raster.world_cells(9)
        assert len(np.unique(cells)) == len(cells)
        assert np.isin(((gx << 32) + gy)[raster.holds(u, v, margin=0.125)], cells).all()


def test_resample_scenes_to_common_grid(spark, plain_tables):
    expected = []
    for band in {line["band"] for line in plain_tables.rows("scan_lines")}:
        for scene_id, raster in rasters(plain_tables, [band]).items():
            west, south, east, north = (int(edge // 300) for edge in raster.extent)
            i, j = np.mgrid[west : east + 1, south : north + 1]
            u, v = raster.positions(300 * i + 150, 300 * j + 150)
            i, j, u, v = (axis[raster.holds(u, v)] for axis in (i, j, u, v))
            for cell in zip(
                i.tolist(),
                j.tolist(),
                listed(raster.nearest(u, v)),
                listed(raster.bilinear(u, v)),
            ):
                if cell[3] is not None:
                    expected.append(
                        {"scene_id": scene_id, "band": band}
                        | dict(zip(("i", "j", "nearest", "bilinear"), cell))
                    )
    assert_rows_equal(
        projections.resample_scenes(spark, plain_tables.path),
        expected,
        "scene_id band i j",
    )


def test_reproject_layers_to_wgs84_preserves_values(spark, plain_tables, tmp_path):
    expected = []
    for (layer, zoom, _), cells in brute_force.merge_tiles_by_level(
        plain_tables.rows("layer_tiles")
    ).items():
        grid_size, target_rows = 16 << zoom, defaultdict(list)
        for gy in range(grid_size):
            target_rows[
                math.floor(
                    brute_force.to_grid(
                        0, 90 - (gy + 0.5) / grid_size * 180, grid_size
                    )[1]
                )
            ].append(gy)
        reprojected = {
            (gx, target_gy): bands
            for (gx, gy), bands in cells.items()
            for target_gy in target_rows[gy]
        }
        for x, y in brute_force.group_by_tile(reprojected, 16):
            expected.append(
                {"layer": layer, "zoom": zoom, "x": x, "y": y}
                | brute_force.get_tile_band_lists(reprojected, x, y)
            )
    assert_rows_equal(
        projections.reproject_layers_nearest(spark, plain_tables.path, tmp_path),
        expected,
        "layer zoom x y",
    )
    assert all(
        '"EPSG:4326"' in row["value"]
        for row in collect_rows(Catalog(spark, tmp_path).attributes())
    )


def test_gains_match_direct_solve_when_scenes_span_multiple_groups(spark, monkeypatch):
    monkeypatch.setattr("verdigrid.operators.blend.LINKS_PER_TASK", 1)
    # A grid of 2,000 scenes is split into four groups. A strong prior keeps the iteration count low.
    grid = np.arange(2000).reshape(40, 50)
    prior = 1.0
    rng = np.random.default_rng(0)
    a, b = (
        np.append(rows, cols)
        for rows, cols in ((grid[:-1], grid[:, :-1]), (grid[1:], grid[:, 1:]))
    )
    weights = np.tile(rng.integers(1, 50, len(a)), 2)
    log_ratios = rng.normal(0, 0.3, len(a))
    edges = {
        "scene_id": np.append(a, b),
        "partner": np.append(b, a),
        "shortfall": np.append(log_ratios, -log_ratios),
    }
    matrix = np.diag(np.bincount(edges["scene_id"], weights) * (1 + prior))
    matrix[edges["scene_id"], edges["partner"]] = -weights
    expected = np.linalg.solve(
        matrix, np.bincount(edges["scene_id"], weights * edges["shortfall"])
    )

    edges_df = spark.createDataFrame(pa.table(edges | {"plots": weights})).selectExpr(
        "*", "'l' AS layer", "'red' AS band"
    )
    gains = solve_gains(edges_df, prior).toArrow().sort_by("scene_id")["gain"]
    assert np.abs(np.log(gains) - (expected - expected.mean())).max() < 1e-6


@pytest.mark.parametrize("scenes_per_task", [500, thorough_case(2)])
def test_mosaic_equalizes_brightness(spark, tmp_path, monkeypatch, scenes_per_task):
    monkeypatch.setattr("verdigrid.operators.blend.SCENES_PER_TASK", scenes_per_task)
    monkeypatch.setattr("verdigrid.operators.blend.LINKS_PER_TASK", 1)
    brightness_by_scene = {1: 1000, 2: 1500, 3: 700}
    base_scene = {
        "layer": "l",
        "epsg": 32633,
        "ymax": 5e6,
        "cell_size": 240.0,
        "n_cols": 30,
        "n_rows": 20,
    }
    source = Tables.write(
        tmp_path / "in",
        scenes=[
            base_scene | {"scene_id": k, "xmin": 500_000.0 + 240 * 18 * k}
            for k in brightness_by_scene
        ],
        scan_lines=[
            {"scene_id": k, "band": band, "line_no": line, "cells": [brightness] * 30}
            for (k, brightness), band, line in product(
                brightness_by_scene.items(), "4325", range(20)
            )
        ],
    )
    cells = collect_rows(
        projections.seamless_mosaic(spark, source.path, tmp_path / "out")
    )
    values = [cell["nir"] for cell in cells]
    assert 950 < min(values) and max(values) < 1.02 * min(values) < 1200
    median_gy = sorted(cell["gy"] for cell in cells)[len(cells) // 2]
    main_scenes = [
        cell["main_scene"]
        for cell in sorted(cells, key=lambda cell: cell["gx"])
        if cell["gy"] == median_gy
    ]
    assert main_scenes == sorted(main_scenes) and set(main_scenes) == set(
        brightness_by_scene
    )


def test_mosaic_covers_all_scenes_and_stays_within_gain_adjusted_range(
    spark, plain_tables, tmp_path
):
    cells = collect_rows(
        projections.seamless_mosaic(spark, plain_tables.path, tmp_path)
    )
    gains = {
        (row["scene_id"], row["band"]): row["gain"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/gains"))
    }
    scenes = rasters(plain_tables)
    zooms = {}
    sources_by_cell = defaultdict(list)
    for scene_id, layer in sorted(
        (scene["scene_id"], scene["layer"]) for scene in plain_tables.rows("scenes")
    ):
        band_gains = [gains.get((scene_id, band), 1) for band in BANDS]
        for cell, bands in (
            scenes[scene_id]
            .warp(zooms.setdefault(layer, scenes[scene_id].zoom))
            .items()
        ):
            sources_by_cell[layer, *cell].append(bands * band_gains)
    assert len(cells) == len(sources_by_cell)
    for cell in cells:
        sources = np.array(sources_by_cell[cell["layer"], cell["gx"], cell["gy"]])
        assert cell["sources"] == len(sources)
        for band, values in zip(BANDS, sources.T):
            values = values[~np.isnan(values)]
            assert (
                values.min() - 0.01 <= cell[band] <= values.max() + 0.01
                if values.size
                else cell[band] is None
            )


def test_large_layer_gains_converge_in_one_iteration(spark, monkeypatch):
    monkeypatch.setattr("verdigrid.operators.blend._chebyshev_weights", lambda _: [1.0])
    # A chain of 700 scenes, and 200 chains of three.
    a = np.array([k for k in range(1299) if k < 699 or k % 3])
    rng = np.random.default_rng(0)
    weights = np.tile(rng.integers(1, 5000, len(a)), 2)
    log_ratios = rng.normal(0, 0.3, len(a))
    edges = {
        "scene_id": np.append(a, a + 1),
        "partner": np.append(a + 1, a),
        "shortfall": np.append(log_ratios, -log_ratios),
    }
    matrix = np.diag(np.bincount(edges["scene_id"], weights) * 1.01)
    matrix[edges["scene_id"], edges["partner"]] = -weights
    expected = np.linalg.solve(
        matrix, np.bincount(edges["scene_id"], weights * edges["shortfall"])
    )

    edges_df = spark.createDataFrame(pa.table(edges | {"plots": weights})).selectExpr(
        "*", "'l' AS layer", "'red' AS band"
    )
    gains = solve_gains(edges_df, 0.01).toArrow().sort_by("scene_id")["gain"]
    assert np.abs(np.log(gains) - (expected - expected.mean())).max() < 1e-10

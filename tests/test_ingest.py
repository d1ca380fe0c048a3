"""Tests for file-to-catalog ingestion, checked against a cell-by-cell resampling reference."""

import json
import math
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force, made_up
from tests.support import (
    Tables,
    assert_rows_equal,
    to_epoch_millis,
    collect_rows,
    parse_utc,
)
from verdigrid.layout import FloatingLayout, WorldLayout
from verdigrid.plans import ingest
from verdigrid.plans.rendering import serve_tiles
from verdigrid.plans.summaries import zonal_summary
from verdigrid.storage.catalog import Catalog


@cache
def scene_levels(tables: Tables, timed: bool) -> list[tuple]:
    """Layer, instant, zoom and cells of every level that ingesting the scene folders should give."""
    base_zooms, scenes = {}, defaultdict(list)
    for folder in brute_force.group_scene_folders(tables.rows("scene_files")):
        raster, (status, instant) = folder.stacked(), (
            folder.time() if timed else ("ok", None)
        )
        if raster and status == "ok":
            zoom = base_zooms.setdefault(folder.layer, raster.zoom)
            scenes[folder.layer, instant].append(
                raster.warp(zoom, 3857 if timed else 4326)
            )
    return [
        (layer, instant, zoom, cells)
        for (layer, instant), warped in scenes.items()
        for zoom, cells in brute_force.build_pyramid(
            brute_force.merge_first_values(warped), base_zooms[layer]
        )
    ]


def expected_raster_rows(tables: Tables, folder: str, method: str):
    rasters_by_layer = defaultdict(list)
    for file in sorted(tables.rows("raster_files"), key=lambda file: file["file_path"]):
        top_folder, name, *_ = file["file_path"].split("/")
        if top_folder == folder and (raster := brute_force.read_tiff(file["content"])):
            rasters_by_layer[name.rsplit(".", 1)[0]].append(raster)
    for layer, rasters in rasters_by_layer.items():
        base_zoom = rasters[0].zoom
        warped = [
            raster.warp(base_zoom, method=method)
            for raster in (rasters if folder == "single" else rasters[:1])
        ]
        for zoom, cells in brute_force.build_pyramid(
            brute_force.merge_first_values(warped), base_zoom
        ):
            for (x, y), bands in brute_force.group_by_tile(cells, 256).items():
                for band, values in enumerate(
                    band[~np.isnan(band)].tolist() for band in bands
                ):
                    if values:
                        key_columns = {
                            "layer": layer,
                            "zoom": zoom,
                            "x": x,
                            "y": y,
                            "band": band,
                            "z_index": brute_force.interleave_bits(x, y),
                        }
                        yield key_columns | {
                            "cells": len(values),
                            "value_sum": sum(values),
                            "value_min": min(values),
                            "value_max": max(values),
                        }


def compute_ndvi_in_ring(
    cells: dict, lats: list, lngs: list, world_size: int, epsg: int = 3857
) -> dict:
    """Return NDVI scaled by 100 for the valid cells inside a closed ring, grouped by tile."""
    centres = np.array(list(cells)) + 0.5
    inside = np.zeros(len(cells), bool)
    ring = [
        brute_force.to_grid(lng, lat, world_size, epsg) for lat, lng in zip(lats, lngs)
    ]
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if y1 != y2:
            crossing_x = x1 + (centres[:, 1] - y1) * (x2 - x1) / (y2 - y1)
            inside ^= ((y1 > centres[:, 1]) != (y2 > centres[:, 1])) & (
                centres[:, 0] < crossing_x
            )
    ndvi_by_tile = defaultdict(list)
    for gx, gy in centres[inside].astype(int).tolist():
        red, _, _, nir = cells[gx, gy].tolist()
        if not math.isnan(red + nir) and red + nir:
            ndvi_by_tile[gx // 256, gy // 256].append((nir - red) * 100 / (nir + red))
    return ndvi_by_tile


def test_spatial_ingest(spark, plain_tables):
    expected = [
        {
            "layer": layer,
            "zoom": zoom,
            "x": x,
            "y": y,
            "z_index": brute_force.interleave_bits(x, y),
        }
        | brute_force.totals(values)
        for layer, _, zoom, cells in scene_levels(plain_tables, False)
        for (x, y), values in brute_force.group_by_tile(cells, 256).items()
    ]
    assert_rows_equal(
        ingest.ingest_scenes(spark, plain_tables.path), expected, "layer zoom x y"
    )


def test_timed_ingest(spark, tables):
    expected = [
        {"layer": layer, "zoom": zoom, "x": x, "y": y, "instant": instant}
        | {
            "z_index": brute_force.interleave_bits(
                x, y, to_epoch_millis(instant) // 86_400_000
            )
        }
        | brute_force.totals(values)
        for layer, instant, zoom, cells in scene_levels(tables, True)
        for (x, y), values in brute_force.group_by_tile(cells, 256).items()
    ]
    assert_rows_equal(
        ingest.ingest_scenes_timed(spark, tables.path),
        expected,
        "layer zoom x y instant",
    )


def test_multiband_ingest(spark, plain_tables):
    expected = expected_raster_rows(plain_tables, "multiband", "bilinear")
    assert_rows_equal(
        ingest.ingest_multiband_files(spark, plain_tables.path),
        expected,
        "layer zoom x y band",
        1e-6,
    )


def test_folder_ingest(spark, tables):
    expected = [
        row
        for row in expected_raster_rows(tables, "single", "nearest")
        if row.pop("band") == 0
    ]
    assert_rows_equal(
        ingest.ingest_layer_folder(spark, tables.path), expected, "layer zoom x y"
    )


def test_scenes_to_summaries_is_correct_and_idempotent(spark, plain_tables, tmp_path):
    layer_by_request = {
        request["request_id"]: request["layer"]
        for request in plain_tables.rows("summary_requests")
    }
    polygons = plain_tables.defined("polygons_from_geojson").to_pylist()
    expected = []
    for layer, instant, zoom, cells in scene_levels(plain_tables, True):
        for polygon in polygons:
            if (
                zoom == 9
                and polygon["lats"]
                and layer_by_request[polygon["request_id"]] == layer
            ):
                if ndvi_by_tile := compute_ndvi_in_ring(
                    cells, polygon["lats"], polygon["lngs"], 256 << 9
                ):
                    values = np.concatenate(list(ndvi_by_tile.values()))
                    hist = np.histogram(values + 1e-9, [-np.inf, 20, 40, np.inf])[
                        0
                    ] / len(values)
                    expected.append(
                        {
                            "request_id": polygon["request_id"],
                            "instant": instant,
                            "tiles": len(ndvi_by_tile),
                            "cells": len(values),
                        }
                        | {
                            "score": sum(map(np.mean, ndvi_by_tile.values())),
                            "mean": values.mean(),
                            "hist": hist.tolist(),
                        }
                    )
    assert_rows_equal(
        ingest.scenes_to_summaries(spark, plain_tables.path, tmp_path),
        expected,
        "request_id instant",
        1e-6,
    )
    rejected_ids = {
        polygon["request_id"] for polygon in polygons if polygon["status"] != "ok"
    }
    assert {
        row["request_id"]
        for row in collect_rows(Catalog(spark, tmp_path).read("refused_polygons"))
    } == rejected_ids

    files_before_rerun = set((tmp_path / "tiles").rglob("*"))
    assert ingest.scenes_to_summaries(
        spark, plain_tables.path, tmp_path
    ).count() == len(expected)
    assert set((tmp_path / "tiles").rglob("*")) == files_before_rerun


@pytest.fixture(scope="module")
def tree(odd, tmp_path_factory):
    """The odd scene folders as real files."""
    root = tmp_path_factory.mktemp("scene folders")
    for file in odd.rows("scene_files"):
        (root / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["file_path"]).write_bytes(file["content"])
    return root


def test_ingest_from_directory_tree_writes_reports_and_metadata(spark, tree, tmp_path):
    result = collect_rows(
        ingest.ingest_scenes_timed(spark, tree, tmp_path, bands=["5", "4"])
    )
    assert list(result[0])[-2:] == ["nir_sum", "red_sum"]
    catalog = Catalog(spark, tmp_path)
    assert {
        row["scene"]: row["reason"] for row in collect_rows(catalog.read("quarantine"))
    } == {
        "doubled": "ambiguous_band",
        "empty": "unreadable_band",
        "lower": "missing_band",
        "bare": "metadata_no_file",
        "twice": "metadata_many_files",
        "february": "metadata_bad_date",
        "blank": "metadata_no_date",
    }
    assert collect_rows(catalog.read("mixed_zooms")) == [
        {"layer": made_up.LAYER, "zoom": 9, "zooms": [9, 10]}
    ]

    attributes = {
        (row["layer"], row["zoom"], row["name"]): json.loads(row["value"])
        for row in collect_rows(catalog.attributes())
    }
    assert {key[:2] for key in attributes} == {
        (row["layer"], row["zoom"]) for row in result
    }
    times = [
        to_epoch_millis(parse_utc("2022-05-03T10:11:12")),
        to_epoch_millis(parse_utc("2022-05-04T02:00:00")),
    ]
    assert attributes[made_up.LAYER, 0, "times"] == times
    base_metadata = attributes[made_up.LAYER, 9, "metadata"]
    assert (
        base_metadata["crs"],
        base_metadata["cell_type"],
        base_metadata["tile_size"],
    ) == ("EPSG:3857", "double", 256)
    assert list(base_metadata["key_bounds"].values()) == [255, 255, 256, 256, *times]
    assert list(base_metadata["extent"].values()) == pytest.approx(
        np.array([-1, -1, 1, 1]) * 40075016.686 / 512
    )
    for file in (tmp_path / "tiles").rglob("*.parquet"):
        z_indexes = pq.ParquetFile(file).read(["z_index"])["z_index"].to_pylist()
        assert z_indexes == sorted(z_indexes)


def test_ingest_is_atomic_and_overwrites_only_target_layer(
    spark, odd, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    catalog = Catalog(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("verdigrid.operators.maintenance.build_pyramid", interrupt)
        ingest.ingest_layer_folder(spark, odd.path, tmp_path)
    assert list((tmp_path / "tiles").rglob("*.parquet")) and not catalog.exists()

    initial_rows = collect_rows(
        ingest.ingest_layer_folder(spark, odd.path, tmp_path).select(
            "layer", "zoom", "x", "y"
        )
    )
    assert [
        (row["file_path"], row["reason"])
        for row in collect_rows(catalog.read("quarantine"))
    ] == [("single/set.v1/0 bad.tif", "unreadable")]
    ingest.ingest_layer_folder(spark, odd.path, tmp_path, layer="set", pyramid=False)
    expected = [
        row for row in initial_rows if row["layer"] != "set" or row["zoom"] == 9
    ]
    assert_rows_equal(
        catalog.tiles().frame.select("layer", "zoom", "x", "y"),
        expected,
        "layer zoom x y",
    )
    assert {
        (row["layer"], row["zoom"]) for row in collect_rows(catalog.attributes())
    } == {(row["layer"], row["zoom"]) for row in expected}
    assert catalog.tiles().layout == WorldLayout(3857, 256)


def test_floating_layout_preserves_source_cells(spark, tmp_path):
    cells = np.arange(1, 601, dtype="u2").reshape(20, 30)
    # The third file is deliberately corrupted by overwriting its only block.
    valid_tiff = made_up.make_geotiff(
        cells[:5], 32633, 500_000.0, 6_000_000.0, 30.0, deflate=True
    )
    files = {
        "single/a/east.tif": made_up.make_geotiff(
            cells[:, 10:],
            32633,
            500_300.0,
            6_000_000.0,
            30.0,
            deflate=True,
            predictor=True,
        ),
        "single/a/west.tif": made_up.make_geotiff(
            cells[:, :12], 32633, 500_000.0, 6_000_000.0, 30.0
        ),
        "single/a/x.tif": valid_tiff[:8] + bytes(20) + valid_tiff[28:],
        "single/a/y.tif": made_up.make_geotiff(
            cells, 32634, 500_000.0, 6_000_000.0, 30.0
        ),
    }
    source = Tables.write(tmp_path / "in", raster_files=made_up.make_file_rows(files))
    ingest.ingest_layer_folder(
        spark, source.path, tmp_path / "out", scheme="floating", tile_size=16
    )
    catalog = Catalog(spark, tmp_path / "out")
    assert catalog.tiles().layout == FloatingLayout(16)
    assert {
        (row["gy"], row["gx"]): row["b0"]
        for row in collect_rows(catalog.tiles().world_cells())
    } == dict(np.ndenumerate(cells))
    assert sorted(
        row["reason"] for row in collect_rows(catalog.read("quarantine"))
    ) == ["corrupt_blocks", "other_crs"]
    metadata = json.loads(catalog.attributes().first().value)
    assert (
        metadata["crs"],
        metadata["extent"]["xmin"],
        metadata["extent"]["xmax"],
    ) == ("EPSG:32633", 500_000, 500_960)


def test_ingest_handles_poles_and_antimeridian(spark, tmp_path):
    files = {
        "single/globe.tif": made_up.make_geotiff(
            np.full((90, 180), 3, "u1"), 4326, -180.0, 90.0, 2.0
        ),
        "single/straddling.tif": made_up.make_geotiff(
            np.full((20, 40), 3, "u1"), 32660, 829_000.0, 30_000.0, 240.0
        ),
    }
    source = Tables.write(tmp_path, raster_files=made_up.make_file_rows(files))
    global_tile, *antimeridian_tiles = sorted(
        ingest.ingest_layer_folder(spark, source.path, pyramid=False).collect()
    )
    assert (global_tile.zoom, global_tile.cells) == (0, 256 * 256)
    assert [(tile.zoom, tile.x, tile.y) for tile in antimeridian_tiles] == [
        (9, 0, 255),
        (9, 511, 255),
    ]


def test_high_resolution_rasters_keep_native_zoom_or_are_quarantined(spark, tmp_path):
    cell_sizes = {"drone": 0.005, "absurd": 1e-6}
    cells = np.ones((9, 9), "u1")
    files = {
        f"single/{name}.tif": made_up.make_geotiff(cells, 3857, 5.0, 5.0, size)
        for name, size in cell_sizes.items()
    }
    source = Tables.write(tmp_path / "in", raster_files=made_up.make_file_rows(files))
    tiles = ingest.ingest_layer_folder(
        spark, source.path, tmp_path / "out", pyramid=False
    ).collect()
    assert {(tile.layer, tile.zoom) for tile in tiles} == {("drone", 25)}
    quarantine_df = (
        Catalog(spark, tmp_path / "out").read("quarantine").select("layer", "reason")
    )
    assert quarantine_df.collect() == [("absurd", "cells_too_fine")]


def test_describe_ingested_catalogs_returns_level_metadata(spark, odd, tmp_path):
    keys_by_level = defaultdict(list)
    for kind in ("spatial", "timed"):
        for layer, instant, zoom, cells in scene_levels(odd, kind == "timed"):
            keys_by_level[kind, layer, zoom] += [
                (x, y, instant) for x, y in brute_force.group_by_tile(cells, 256)
            ]
    expected = []
    for (kind, layer, zoom), tile_keys in keys_by_level.items():
        xs, ys, instants = zip(*tile_keys)
        epsg, east, north = (
            (4326, 180, 90)
            if kind == "spatial"
            else (3857, *[math.pi * brute_force.EARTH_RADIUS] * 2)
        )
        width = 2 * east / 2**zoom
        height = 2 * north / 2**zoom
        expected.append(
            {"kind": kind, "layer": layer, "zoom": zoom, "epsg": epsg, "tile_size": 256}
            | {
                "base_zoom": max(
                    key[2] for key in keys_by_level if key[:2] == (kind, layer)
                ),
                "tile_keys": len(tile_keys),
            }
            | {"min_x": min(xs), "min_y": min(ys), "max_x": max(xs), "max_y": max(ys)}
            | {"xmin": min(xs) * width - east, "ymin": north - (max(ys) + 1) * height}
            | {"xmax": (max(xs) + 1) * width - east, "ymax": north - min(ys) * height}
            | {"cell_width": width / 256, "cell_height": height / 256}
            | {
                "times": sorted(
                    {to_epoch_millis(instant) for instant in instants if instant}
                )
            }
        )
    assert_rows_equal(
        ingest.describe_ingested_catalogs(spark, odd.path, tmp_path),
        expected,
        "kind layer zoom",
    )
    expected_timed = [row for row in expected if row["kind"] == "timed"]
    assert_rows_equal(
        ingest.describe_ingested_catalogs(spark, tmp_path / "timed"),
        expected_timed,
        "layer zoom",
    )


def write_many_rasters(folder, kind: str, num_bands: int) -> Tables:
    rasters = np.random.default_rng(0).integers(0, 9, (60, 6, 6, num_bands), "u1")
    files = {
        f"{kind}/{i}.tif": made_up.make_geotiff(cells, 3857, 100.0, -100.0, 9000.0, 0)
        for i, cells in enumerate(rasters)
    }
    return Tables.write(folder, raster_files=made_up.make_file_rows(files))


def test_small_layers_are_packed_into_few_z_ordered_files(spark, tmp_path):
    source = write_many_rasters(tmp_path / "in", "single", 1)
    expected = [
        row
        for row in expected_raster_rows(source, "single", "nearest")
        if row.pop("band") == 0
    ]
    assert_rows_equal(
        ingest.ingest_layer_folder(spark, source.path, tmp_path / "out"),
        expected,
        "layer zoom x y",
    )
    pack_files = list((tmp_path / "out" / "tiles" / "packs").rglob("*.parquet"))
    assert pack_files and len(list((tmp_path / "out").rglob("*.parquet"))) < 20
    for file in pack_files:
        keys = pq.ParquetFile(file).read(["layer", "zoom", "z_index"]).to_pylist()
        assert keys == sorted(
            keys, key=lambda key: (key["layer"], key["zoom"], key["z_index"])
        )


def test_reads_single_multiband_layer_from_shared_files(spark, tmp_path):
    source = write_many_rasters(tmp_path / "in", "multiband", 3)
    catalog = Catalog(spark, tmp_path / "out")
    expected = expected_raster_rows(source, "multiband", "bilinear")
    assert_rows_equal(
        ingest.ingest_multiband_files(spark, source.path, catalog.root),
        expected,
        "layer zoom x y band",
        1e-6,
    )
    assert len(list((tmp_path / "out").rglob("*.parquet"))) < 20
    assert sorted(row[:2] for row in catalog.attributes("7").collect()) == [
        ("7", zoom) for zoom in range(5)
    ]
    assert catalog.tile("7", 4, 8, 8).frame.select("layer", "zoom").collect() == [
        ("7", 4)
    ]

"""Tests for color ramps, image output and the approximate statistics used for rendering."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import (
    Tables,
    assert_rows_equal,
    to_epoch_millis,
    rank_error,
    collect_rows,
)
from verdigrid.functions.colors import GREENS, HIGH_CONTRAST, ColorRamp
from verdigrid.plans import rendering
from verdigrid.sources.geotiff import GeoTiff
from verdigrid.storage.images import sanitize_path


def lookup_color(value: float | None, ramp: str) -> int:
    entries = (entry.split(":") for entry in ramp.split(";"))
    return next(
        (
            int(code, 16)
            for bound, code in entries
            if value is not None and value <= float(bound)
        ),
        0,
    )


def compute_ndvi_by_tile(tiles: list[dict]) -> dict:
    return {
        (layer, zoom, x, y, instant and to_epoch_millis(instant)): [
            cells[cell] for cell in brute_force.tile_cells(x, y)
        ]
        for (layer, zoom, instant), cells in brute_force.compute_ndvi_by_level(
            tiles
        ).items()
        for x, y in {(gx // 16, gy // 16) for gx, gy in cells}
    }


def collect_decoded_pngs(df) -> list[dict]:
    return [
        row | {"png": row["png"] and brute_force.read_png(row["png"])}
        for row in collect_rows(df)
    ]


@pytest.mark.parametrize("timed", [False, True])
def test_serve_tiles_matches_reference(spark, tables, tmp_path, timed):
    responses_by_tile = {}
    for key, values in compute_ndvi_by_tile(
        tables.rows("timed_tiles" if timed else "layer_tiles")
    ).items():
        rgba = [lookup_color(value, GREENS) for value in values]
        responses_by_tile[key] = {
            "found": True,
            "rgba": rgba,
            "tile_mean": None if None in values else sum(values) / 256,
            "png": rgba,
        }
    not_found = {"found": False, "rgba": None, "tile_mean": None, "png": None}
    expected = {
        request["request_id"]: responses_by_tile.get(
            tuple(request[name] for name in ("layer", "zoom", "x", "y", "time_ms")),
            not_found,
        )
        for request in tables.rows("tile_requests")
        if (request["time_ms"] is not None) == timed
    }
    served_df = (rendering.serve_timed_tiles if timed else rendering.serve_tiles)(
        spark, tables.path, tmp_path
    )
    assert_rows_equal(
        collect_decoded_pngs(served_df),
        ({"request_id": key} | row for key, row in expected.items()),
        "request_id",
    )

    written = {
        row["request_id"]: None
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/missing"))
    }
    for response in collect_rows(spark.read.parquet(f"{tmp_path}/responses")):
        assert (tmp_path / "images" / response["file_path"]).read_bytes() == response[
            "png"
        ]
        written[response["request_id"]] = brute_force.read_png(response["png"])
    assert written == {key: row["rgba"] for key, row in expected.items()}


def test_png_export_is_idempotent(spark, plain_tables, tmp_path):
    expected, output = [], tmp_path / "map tiles 100%"
    for (layer, zoom, x, y, _), values in compute_ndvi_by_tile(
        plain_tables.rows("layer_tiles")
    ).items():
        rgba = [lookup_color(value, HIGH_CONTRAST) for value in values]
        expected.append(
            {
                "layer": layer,
                "zoom": zoom,
                "x": x,
                "y": y,
                "file_path": f"{layer}/{zoom}/{x}/{y}.png",
                "rgba": rgba,
                "png": rgba,
            }
        )
    for _ in range(2):
        assert_rows_equal(
            collect_decoded_pngs(
                rendering.export_png_tiles(spark, plain_tables.path, output)
            ),
            expected,
            "layer zoom x y",
        )
        files = {
            str(file.relative_to(output)): brute_force.read_png(file.read_bytes())
            for file in output.rglob("*")
            if file.is_file()
        }
        assert files == {row["file_path"]: row["rgba"] for row in expected}


def test_unsafe_layer_names_cause_no_path_traversal_or_job_failure(spark, tmp_path):
    layer_names = ["fine", "..", "../../escaped", ".", "", "a\0b", "é" * 200]
    tiles = [
        made_up.make_tile_row(tile_id, name) for tile_id, name in enumerate(layer_names)
    ]
    requests = [tile | {"request_id": tile["tile_id"]} for tile in tiles]
    source = Tables.write(tmp_path / "in", layer_tiles=tiles, tile_requests=requests)
    output = tmp_path / "a" / "b"
    assert rendering.serve_tiles(spark, source.path, output).where(
        "found"
    ).count() == len(layer_names)
    exported = collect_rows(
        rendering.export_png_tiles(spark, source.path, output / "images")
    )
    assert {row["file_path"] for row in exported} == {
        f"{name}/13/4096/4096.png" for name in layer_names
    }
    files = {file: file.read_bytes() for file in tmp_path.rglob("*.png")}
    assert files == {
        output / "images" / sanitize_path(row["file_path"]): row["png"]
        for row in exported
    }


def test_classify_colors_supports_ramps_of_any_length(spark, tmp_path):
    ramps = {
        "fine": [((step - 2500) / 2500, step + 1) for step in range(5000)],
        "short": [(0.2, 7)],
    }
    breaks = [
        {"ramp": name, "upper_bound": bound, "rgba": rgba}
        for name in ramps
        for bound, rgba in ramps[name][::-1]
    ]
    source = Tables.write(
        tmp_path / "in",
        layer_tiles=[made_up.make_tile_row(1, gaps=0)],
        color_breaks=breaks,
    )
    legend = collect_rows(
        rendering.classify_colors(spark, source.path, tmp_path / "out")
    )
    (values,) = compute_ndvi_by_tile(source.rows("layer_tiles")).values()
    assert 0.2 in values and len(legend) == 5001
    for name, rgba in (
        spark.read.parquet(f"{tmp_path}/out/colored").select("ramp", "rgba").collect()
    ):
        assert rgba == [
            next((c for bound, c in ramps[name] if v is not None and v <= bound), 0)
            for v in values
        ]
        assert all(
            row["cells"] == rgba.count(row["rgba"])
            for row in legend
            if row["ramp"] == name
        )


def test_true_color_tiles_match_reference(spark, tables):
    expected = []
    for (layer, zoom, _), cells in brute_force.merge_tiles_by_level(
        tables.rows("layer_tiles")
    ).items():
        colors = np.full(len(cells), 255.0)
        for shift, band in zip((24, 16, 8), np.array(list(cells.values())).T):
            sorted_values = np.sort(band[~np.isnan(band)])
            low, high = (
                (
                    sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
                    if len(sorted_values)
                    else 0
                )
                for percent in (2, 98)
            )
            colors += 2**shift * (
                np.clip(255 * (band - low) // (high - low), 0, 255)
                if high > low
                else 0 * band
            )
        colors = dict(zip(cells, np.nan_to_num(colors).astype(int).tolist()))
        for x, y in {(gx // 16, gy // 16) for gx, gy in cells}:
            rgba = [colors[cell] for cell in brute_force.tile_cells(x, y)]
            expected.append(
                {
                    "layer": layer,
                    "zoom": zoom,
                    "x": x,
                    "y": y,
                    "rgba": rgba,
                    "png": rgba,
                }
            )
    assert_rows_equal(
        collect_decoded_pngs(rendering.true_color_tiles(spark, tables.path)),
        expected,
        "layer zoom x y",
    )


def test_approx_deciles_are_within_rank_error(spark, plain_tables):
    ndvi_by_level = {
        level[:2]: np.array(values)
        for level, cells in brute_force.compute_ndvi_by_level(
            plain_tables.rows("layer_tiles")
        ).items()
        if (values := [value for value in cells.values() if value is not None])
    }
    rows = collect_rows(rendering.approx_color_breaks(spark, plain_tables.path))
    assert sorted((row["layer"], row["zoom"], row["decile"]) for row in rows) == [
        (*level, k) for level in sorted(ndvi_by_level) for k in range(1, 10)
    ]
    for row in rows:
        values = ndvi_by_level[row["layer"], row["zoom"]]
        assert row["cells"] == len(values)
        assert rank_error(values, row["upper_bound"], row["decile"] / 10) <= 0.01


def test_working_set_estimates_are_within_tolerance(spark, plain_tables):
    requests_by_month = defaultdict(dict)
    for request in plain_tables.rows("tile_requests"):
        request_id, received_at, *tile_key = request.values()
        requests_by_month[received_at.date().replace(day=1)][request_id] = tuple(
            tile_key
        )
    rows_by_month = {
        row["month_start"]: row
        for row in collect_rows(
            rendering.approx_tile_working_set(spark, plain_tables.path)
        )
    }
    seen_tiles = set()
    assert rows_by_month.keys() == requests_by_month.keys()
    for month, requests in sorted(requests_by_month.items()):
        seen_tiles |= set(requests.values())
        assert rows_by_month[month]["requests"] == len(requests)
        assert rows_by_month[month]["tiles"] == pytest.approx(
            len(set(requests.values())), rel=0.05, abs=2
        )
        assert rows_by_month[month]["tiles_so_far"] == pytest.approx(
            len(seen_tiles), rel=0.05, abs=2
        )


def test_color_ramp_parsing():
    assert ColorRamp.parse(" 1 : FFFFFFFF ;-0.5:00000001;").breaks == (
        (-0.5, 1),
        (1.0, 0xFFFFFFFF),
    )
    for invalid_ramp in (
        "",
        "0:fff",
        "0:ffffffff;0:00000000",
        "nan:ffffffff",
        "low:ffffffff",
    ):
        with pytest.raises(ValueError):
            ColorRamp.parse(invalid_ramp)


def test_exported_geotiffs_decode_to_merged_cells(spark, plain_tables, tmp_path):
    levels = brute_force.merge_tiles_by_level(plain_tables.rows("layer_tiles"))
    cell_count = 0
    for row in collect_rows(
        rendering.export_geotiffs(spark, plain_tables.path, tmp_path)
    ):
        file = (
            tmp_path
            / row["layer"]
            / str(row["zoom"])
            / f"{row['sheet_x']}_{row['sheet_y']}.tif"
        )
        raster = brute_force.read_tiff(file.read_bytes())
        half_extent = math.pi * brute_force.EARTH_RADIUS
        cell_size, level = (
            2 * half_extent / (16 << row["zoom"]),
            levels[row["layer"], row["zoom"], None],
        )
        sheet_cells = np.array(
            [
                cell
                for cell in level
                if (cell[0] // 512, cell[1] // 512) == (row["sheet_x"], row["sheet_y"])
            ]
        )
        (left, top), (cols, rows) = (
            sheet_cells.min(axis=0),
            np.ptp(sheet_cells, axis=0) + 1,
        )
        expected = np.full((4, rows, cols), np.nan)
        for gx, gy in sheet_cells.tolist():
            expected[:, gy - top, gx - left] = level[gx, gy]
        assert file.read_bytes() == row["content"] and np.array_equal(
            raster.cells, expected, equal_nan=True
        )
        assert (row["cells"], row["value_sum"]) == (
            (~np.isnan(expected)).any(axis=0).sum(),
            np.nansum(expected),
        )
        expected_georef = pytest.approx(
            (left * cell_size - half_extent, half_extent - top * cell_size, cell_size),
            abs=1e-6,
        )
        assert (
            (row["xmin"], row["ymax"], row["cell_size"])
            == (raster.xmin, raster.ymax, raster.cell_size)
            == expected_georef
        )
        assert GeoTiff(row["content"]).n_bands == 4
        cell_count += len(sheet_cells)
    assert cell_count == sum(map(len, levels.values()))

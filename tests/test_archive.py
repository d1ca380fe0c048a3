"""Tests for auditing, inventorying and calibrating raw files."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force, made_up
from tests.support import Tables, assert_rows_equal, collect_rows, parse_utc
from verdigrid.plans import archive
from verdigrid.sources.geotiff import GeoTiff, UnreadableGeoTiffError

ENTRIES = [*"4325", "MTL"]


def compute_value_stats(values: np.ndarray) -> dict:
    return {
        f"value_{name}": float(getattr(values, name)()) if values.size else None
        for name in ("min", "max", "mean")
    }


def test_audit_scene_folders(spark, plain_tables):
    def build_expected_row(folder):
        rasters = [folder.band(band) for band in "4325"]
        return {
            "layer": folder.layer,
            "scene": folder.scene,
            "n_files": len(folder.files),
            "missing": [entry for entry in ENTRIES if not folder.matches(entry)],
            "ambiguous": [entry for entry in ENTRIES if len(folder.matches(entry)) > 1],
            "unreadable": [
                band
                for band in "4325"
                if len(folder.matches(band)) == 1 and not folder.band(band)
            ],
            "same_size": (
                len({raster.cells.shape for raster in rasters}) == 1
                if all(rasters)
                else None
            ),
            "bands_ok": bool(folder.stacked()),
            "complete": bool(folder.stacked()) and len(folder.matches("MTL")) == 1,
        }

    expected = map(
        build_expected_row,
        brute_force.group_scene_folders(plain_tables.rows("scene_files")),
    )
    assert_rows_equal(
        archive.audit_scene_folders(spark, plain_tables.path), expected, "layer scene"
    )


def test_resolve_scene_band_files(spark, plain_tables):
    expected = [
        {
            "layer": folder.layer,
            "scene": folder.scene,
            "entry": entry,
            "files": len(matches),
        }
        | {"file_path": matches[0]["file_path"] if len(matches) == 1 else None}
        for folder in brute_force.group_scene_folders(plain_tables.rows("scene_files"))
        for entry, matches in ((entry, folder.matches(entry)) for entry in ENTRIES)
    ]
    assert_rows_equal(
        archive.resolve_scene_band_files(spark, plain_tables.path).drop("problem"),
        expected,
        "layer scene entry",
    )


def test_raster_inventory(spark, plain_tables):
    result_df = archive.raster_inventory(spark, plain_tables.path)
    expected = []
    for source_table in ("scene_files", "raster_files"):
        for file in plain_tables.rows(source_table):
            if not file["file_path"].lower().endswith((".tif", ".tiff")):
                continue
            row = dict.fromkeys(result_df.columns) | {
                "origin": source_table,
                "file_path": file["file_path"],
                "band": -1,
            }
            if not (raster := brute_force.read_tiff(file["content"])):
                expected.append(row)
                continue
            row |= dict(
                zip(("xmin", "ymin", "xmax", "ymax"), raster.extent),
                cell_type=raster.stored.dtype.name,
                epsg=raster.epsg,
            )
            for band, cells in enumerate(raster.cells):
                values = cells[~np.isnan(cells)]
                expected.append(
                    row
                    | compute_value_stats(values)
                    | dict(
                        zip(("n_rows", "n_cols"), cells.shape),
                        band=band,
                        cells=values.size,
                    )
                )
    assert_rows_equal(result_df, expected, "origin file_path band")


def test_read_scene_times(spark, plain_tables):
    expected = [
        {
            "layer": folder.layer,
            "scene": folder.scene,
            **dict(zip(("status", "instant"), folder.time())),
        }
        | {"flat_text": folder.text() and re.sub("[\r\n]", "", folder.text())}
        for folder in brute_force.group_scene_folders(plain_tables.rows("scene_files"))
    ]
    assert_rows_equal(
        archive.read_scene_times(spark, plain_tables.path), expected, "layer scene"
    )


def test_parses_timestamp_formats_with_custom_metadata_key(spark, tmp_path):
    valid_timestamps = {
        "2024-02-29T23:59:59Z\t": "2024-02-29T23:59:59",
        "2022-01-01T00:00:00+05": "2021-12-31T19:00:00",
        "2022-01-01T00:00:00-0330": "2022-01-01T03:30:00",
        " 2022-01-01T00:00:00+23:00": "2021-12-31T01:00:00",
    }
    invalid_timestamps = [
        "2023-02-29T00:00:00Z",
        "2022-13-01T00:00:00Z",
        "2022-01-01T24:00:00Z",
        "2022-01-01T00:00:60Z",
        "2022-1-1T00:00:00Z",
    ]
    invalid_timestamps += [
        "2022-01-01T00:00:00",
        '"2022-01-01T00:00:00Z"',
        "2022-01-01T00:00:00.5Z",
        "2022-01-01T00:00:00+5",
        "2022-01-01",
        "",
    ]
    texts = [*valid_timestamps, *invalid_timestamps]
    files = {
        f"l/{k}/a_MTL.txt": f"  IT'S = {text}\nIT'S = 2020-01-01T00:00:00Z".encode()
        for k, text in enumerate(texts)
    }
    source = Tables.write(tmp_path, scene_files=made_up.make_file_rows(files))
    actual = {
        texts[int(row["scene"])]: (row["status"], row["instant"])
        for row in collect_rows(archive.read_scene_times(spark, source.path, "IT'S"))
    }
    assert actual == {
        text: ("ok", parse_utc(utc_text)) for text, utc_text in valid_timestamps.items()
    } | dict.fromkeys(invalid_timestamps, ("bad_date", None))


def test_scene_metadata_entries(spark, plain_tables):
    def parse_entries(file):
        groups = []
        for line_no, line in enumerate(file["content"].decode().split("\n"), 1):
            key, separator, value = (part.strip() for part in line.partition("="))
            if separator and key in ("GROUP", "END_GROUP"):
                groups = [*groups, value] if key == "GROUP" else groups[:-1]
            elif separator:
                yield {
                    "file_path": file["file_path"],
                    "line_no": line_no,
                    "group_path": "/".join(groups),
                    "entry_key": key,
                    "entry_value": (
                        value[1:-1]
                        if len(value) > 1 and value[0] == value[-1] == '"'
                        else value
                    ),
                    "entry_number": (
                        float(value)
                        if re.fullmatch(r"[-+]?\d*\.?\d+([eE][-+]?\d+)?", value)
                        else None
                    ),
                }

    files = [
        file
        for file in plain_tables.rows("scene_files")
        if file["file_path"].endswith("_MTL.txt")
    ]
    expected = [entry for file in files for entry in parse_entries(file)]
    assert_rows_equal(
        archive.scene_metadata_entries(spark, plain_tables.path),
        expected,
        "file_path line_no",
    )


def test_cloud_free_reflectance(spark, plain_tables, tmp_path):
    def get_metadata_number(folder, key):
        match = re.search(rf"^\s*{key} = (\S+)", folder.text() or "", re.MULTILINE)
        return match and float(match[1])

    folders = brute_force.group_scene_folders(plain_tables.rows("scene_files"))
    expected = []
    for folder in folders:
        raster = folder.stacked([*"4325", "QA"])
        sun_elevation = get_metadata_number(folder, "SUN_ELEVATION")
        scales = [
            [
                get_metadata_number(folder, f"REFLECTANCE_{kind}_BAND_{band}")
                for kind in ("MULT", "ADD")
            ]
            for band in "4325"
        ]
        if (
            raster
            and sun_elevation
            and sun_elevation > 0
            and not any(None in scale for scale in scales)
        ):
            qa_mask = folder.band("QA").stored[0] & 17 > 0
            for band, cells, (gain, offset) in zip("4325", raster.cells, scales):
                values = (
                    gain * cells[~qa_mask & ~np.isnan(cells)] + offset
                ) / math.sin(math.radians(sun_elevation))
                counts = {
                    "cells": values.size,
                    "masked": int((qa_mask & ~np.isnan(cells)).sum()),
                }
                expected.append(
                    {"layer": folder.layer, "scene": folder.scene, "band": band}
                    | counts
                    | compute_value_stats(values)
                )
    assert_rows_equal(
        archive.cloud_free_reflectance(spark, plain_tables.path, tmp_path),
        expected,
        "layer scene band",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == len(folders) - len(expected) // 4
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    shape=st.tuples(st.integers(1, 40), st.integers(1, 40), st.integers(1, 3)),
    kind=st.sampled_from(["u1", "u2", "i2", "f4"]),
    order=st.sampled_from("<>"),
    tile=st.sampled_from([None, 16]),
    deflate=st.booleans(),
    predictor=st.booleans(),
    stripe_rows=st.integers(1, 50),
)
def test_geotiff_round_trip(shape, kind, order, tile, deflate, predictor, stripe_rows):
    cells = np.random.default_rng(0).integers(-30000, 30000, shape).astype(kind)
    image = GeoTiff(
        made_up.make_geotiff(
            cells,
            3857,
            1.5,
            -2.5,
            10.0,
            None,
            order,
            tile,
            deflate,
            predictor and kind != "f4",
        )
    )
    assert (image.epsg, image.xmin, image.ymax, image.cell_size) == (
        3857,
        1.5,
        -2.5,
        10.0,
    )
    assert np.array_equal(
        np.concatenate([stripe for _, stripe in image.stripes(stripe_rows)]), cells
    )


def test_geotiff_truncated_at_any_offset_is_unreadable():
    content = made_up.make_geotiff(np.ones((3, 3), "u2"), 32631, 0.0, 0.0, 30.0, 0)
    for length in range(len(content)):
        with pytest.raises(UnreadableGeoTiffError):
            GeoTiff(content[:length])

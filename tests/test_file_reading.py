"""Tests that raw files are read with minimal I/O, decoded once, and never shuffled."""

import os
import re
import zlib
from unittest.mock import Mock

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import collect_rows, write_tree
from verdigrid.layout import FloatingLayout
from verdigrid.operators.scenes import stack_scene_bands
from verdigrid.plans import archive, learning
from verdigrid.sources.geotiff import GeoTiff, encode_geotiff
from verdigrid.sources.rasters import (
    CorruptFileTracker,
    decode_pieces,
    build_raster_inventory,
)
from verdigrid.sources.scene_folders import SENSOR_BANDS, audit_folders, describe_files
from verdigrid.sources.tables import read_files
from verdigrid.sources.trees import Tree
from verdigrid.storage.scratch import checkpoint

CELLS = np.random.default_rng(0).integers(1, 60_000, (128, 40), "u2")
VALID_GEOTIFF = made_up.make_geotiff(
    CELLS, 32633, 500_000.0, 6_000_000.0, 30.0, tile=16, deflate=True
)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_files_are_decoded_in_scan_stage_and_cells_are_shuffled_once(
    spark, odd, capsys, monkeypatch
):
    monkeypatch.setattr("verdigrid.storage.scratch.BROADCAST_BYTES", 0)
    files_df = read_files(spark, odd.path, "scene_files")
    scenes_df = checkpoint(audit_folders(describe_files(files_df)).where("bands_ok"))
    plan = get_explain_output(
        stack_scene_bands(files_df, scenes_df, SENSOR_BANDS, FloatingLayout()).frame,
        capsys,
    )
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert not any("content#" in columns for columns in exchange_inputs)
    assert sum("col0#" in columns for columns in exchange_inputs) == 1


def test_header_read_skips_decompression_and_split_reads_decompress_each_block_once(
    monkeypatch,
):
    monkeypatch.setattr(zlib, "decompress", Mock(wraps=zlib.decompress))
    image = GeoTiff(VALID_GEOTIFF)
    assert zlib.decompress.call_count == 0
    stripes = [stripe for part in range(3) for _, stripe in image.stripes(20, part, 3)]
    assert (
        np.array_equal(np.concatenate(stripes)[..., 0], CELLS)
        and zlib.decompress.call_count == 8 * 3
    )


def test_large_file_in_directory_is_split_across_tasks_and_drops_only_corrupt_block(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("verdigrid.sources.rasters.TASK_BYTES", 1500)
    # Deliberately corrupt the first block of the second file.
    contents = {
        "a+b 100%/é.tif": VALID_GEOTIFF,
        "a+b 100%/hit.tif": VALID_GEOTIFF[:8] + bytes(20) + VALID_GEOTIFF[28:],
    }
    files_df = read_files(spark, write_tree(tmp_path, contents), "raster_files")
    corrupt_tracker = CorruptFileTracker(files_df)
    chunks = decode_pieces(files_df, ["file_path"], 16, damage=corrupt_tracker)
    chunks = collect_rows(chunks.selectExpr("*", "spark_partition_id() AS task"))
    images = {path: np.zeros(CELLS.shape) for path in contents}
    for chunk in chunks:
        window = images[chunk["file_path"]][
            16 * chunk["block_y"] :, 16 * chunk["block_x"] :
        ][:16, :16]
        window += np.frombuffer(chunk["cells"], np.float32).reshape(window.shape)
    valid_image, corrupt_image = images.values()
    assert (
        np.array_equal(valid_image, CELLS)
        and np.isnan(corrupt_image[:16, :16]).all()
        and (corrupt_image != CELLS).sum() == 256
    )
    assert (
        len({chunk["task"] for chunk in chunks if chunk["file_path"].endswith("é.tif")})
        > 1
    )
    assert corrupt_tracker.report("file_path").collect() == [
        ("a+b 100%/hit.tif", "corrupt_blocks")
    ]


def test_inventory_emits_one_unreadable_row_per_corrupt_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("verdigrid.sources.rasters.TASK_BYTES", 1500)
    tall_tiff = made_up.make_geotiff(
        np.tile(CELLS[:, :4], (9, 1)),
        32633,
        500_000.0,
        6_000_000.0,
        30.0,
        tile=16,
        deflate=True,
    )
    multiband_tiff = encode_geotiff(
        np.stack([CELLS] * 3), 32633, 500_000.0, 6_000_000.0, 30.0, 30.0
    )
    contents = {"tall.tif": tall_tiff, "banded.tif": multiband_tiff}
    # Add a synthetic copy of each file with its first block deliberately corrupted.
    contents |= {
        f"hit {name}": data[:8] + bytes(20) + data[28:]
        for name, data in contents.items()
    }
    files_df = read_files(
        spark, write_tree(tmp_path / "single", contents).parent, "raster_files"
    )
    rows = sorted(
        build_raster_inventory(files_df, ["file_path"]).collect(),
        key=lambda row: row[:2],
    )
    assert [row for row in rows if "hit" in row.file_path] == [
        (f"single/hit {name}.tif", -1, *[None] * 12) for name in ("banded", "tall")
    ]
    valid_band_counts = [
        (row.band, row.cells) for row in rows if "hit" not in row.file_path
    ]
    assert valid_band_counts == [
        (0, CELLS.size),
        (1, CELLS.size),
        (2, CELLS.size),
        (0, 9 * 128 * 4),
    ]


def test_cloud_detection_quarantines_corrupt_files_and_trains_only_on_valid_blocks(
    spark, tmp_path
):
    files = made_up.make_scene_files(
        "l/a", tile=16, deflate=True
    ) | made_up.make_scene_files("l/b", tile=16, deflate=True)
    expected = []
    for folder in brute_force.group_scene_folders(made_up.make_file_rows(files)):
        valid = ~np.isnan(folder.stacked().cells).any(axis=0)
        flagged = valid & (folder.band("QA").stored[0] & 16 > 0)
        dropped_cells = valid[:16, :16].sum() if folder.scene == "b" else 0
        expected.append(
            (
                folder.scene,
                valid.sum() - dropped_cells,
                flagged.sum() - flagged[:16, :16].sum(),
            )
        )
    # Deliberately corrupt the first block of these synthetic files.
    corrupt_paths = ["l/a/a_BQA.TIF", "l/b/b_B4.TIF"]
    files |= {
        path: files[path][:8] + bytes(20) + files[path][28:] for path in corrupt_paths
    }
    scenes = learning.detect_clouds(
        spark, write_tree(tmp_path / "in", files), tmp_path / "out"
    ).collect()
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "scene", "file_path", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        ("a", corrupt_paths[0], "corrupt_blocks"),
        ("b", corrupt_paths[1], "corrupt_blocks"),
    ]
    a, b = sorted(scenes)
    assert [(row.scene, row.cells, row.flagged) for row in (a, b)] == expected
    assert a.predicted > a.flagged and 2 * b.hits / (b.predicted + b.flagged) >= 0.8


def test_read_scene_times_does_not_open_images_in_directory(spark, tmp_path):
    files = made_up.make_scene_files("l/s") | {
        "l/bare/a_B4.TIF": VALID_GEOTIFF,
        "l/void/a_B4.TIF": b"",
    }
    times_df = archive.read_scene_times(spark, write_tree(tmp_path, files))
    # The files are already listed. Replace each image with a directory, so size lookups succeed but opening it fails.
    for image in list(tmp_path.rglob("*.TIF")):
        image.unlink()
        image.mkdir()
    assert dict(times_df.select("scene", "status").collect()) == {
        "s": "ok",
        "bare": "no_file",
        "void": "no_file",
    }


@pytest.mark.parametrize(
    "job", [archive.audit_scene_folders, archive.cloud_free_reflectance]
)
def test_directory_source_matches_table_source(spark, odd, tmp_path, job):
    root = write_tree(
        tmp_path,
        {file["file_path"]: file["content"] for file in odd.rows("scene_files")},
    )
    assert sorted(map(str, job(spark, root).collect())) == sorted(
        map(str, job(spark, odd.path).collect())
    )


def test_directory_is_listed_recursively_on_executors_and_includes_empty_files(
    spark, tmp_path, monkeypatch
):
    original_entries = Tree.entries
    driver_pid = os.getpid()

    def list_entries_on_executor(tree, folder):
        if os.getpid() == driver_pid:
            raise RuntimeError("The application listed a folder itself")
        return original_entries(tree, folder)

    monkeypatch.setattr(Tree, "entries", list_entries_on_executor)
    texts = {
        "top.txt": b"made up",
        "a/b/c/d/deep.txt": b"also made up",
        "a/void.txt": b"",
        "a/b/void.TIF": b"",
    }
    images = {f"wide [1]/{index}/é+%41.TIF": VALID_GEOTIFF for index in range(30)}
    root = write_tree(
        tmp_path / "it's *",
        texts | images | {"a/.partial": b"x", "_staging/x.txt": b"x"},
    )
    (root / "hollow").mkdir()
    files_df = read_files(spark, root, "scene_files")
    listed_files = collect_rows(
        files_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert {
        file["file_path"]: file["content"] for file in listed_files
    } == texts | dict.fromkeys(images)
    assert all(
        file["modified_at"]
        and file["length"] == len((texts | images)[file["file_path"]])
        for file in listed_files
    )
    assert (
        len({file["task"] for file in listed_files}) > 1 and files_df.inputFiles() == []
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert archive.audit_scene_folders(spark, tmp_path).collect() == []
    with pytest.raises(FileNotFoundError):
        read_files(spark, tmp_path / "mistyped", "scene_files")

"""Tests that streaming multiband ingest produces the same layers regardless of arrival order or duplicate files."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import assert_rows_equal, write_rows, write_tree
from tests.test_ingest import expected_raster_rows
from verdigrid.sources import rasters
from verdigrid.storage.catalog import Catalog
from verdigrid.streaming.imagery import stream_multiband_ingest


def make_constant_geotiff(value: int, shape: tuple[int, int, int] = (6, 6, 2)) -> bytes:
    return made_up.make_geotiff(np.full(shape, value, "u1"), 3857, 0.0, 0.0, 9000.0, 0)


def read_reasons_by_file(catalog: Catalog) -> dict[str, str | None]:
    return dict(catalog.read("files").select("file_path", "reason").collect())


def test_stream_with_late_and_duplicate_files_matches_batch_ingest(
    spark, plain_tables, tmp_path
):
    rows = sorted(plain_tables.rows("raster_files"), key=lambda row: row["file_path"])
    # The first path in sort order arrives late, when a file with the same name may already own its layer.
    for batch_id, batch_rows in enumerate(
        [rows[1::2], [rows[0], *rows[:2], *rows[2::2]]]
    ):
        write_rows(
            tmp_path / "raster_files.parquet" / f"{batch_id}.parquet",
            "raster_files",
            batch_rows,
        )
        tiles_df = stream_multiband_ingest(spark, tmp_path, tmp_path / "out")
    expected = expected_raster_rows(plain_tables, "multiband", "bilinear")
    assert_rows_equal(
        tiles_df,
        ({name: row[name] for name in tiles_df.columns} for row in expected),
        "layer zoom x y band",
        1e-6,
    )
    tracked_files = (
        Catalog(spark, tmp_path / "out").read("files").orderBy("file_path").collect()
    )
    assert [row.file_path for row in tracked_files] == [
        row["file_path"] for row in rows if "multiband/" in row["file_path"]
    ]


def test_restart_after_commit_is_idempotent_and_does_not_read_other_layers(
    spark, tmp_path, monkeypatch
):
    def ingest_layer(layer: str, value: int):
        rows = made_up.make_file_rows(
            {f"multiband/{layer}.tif": make_constant_geotiff(value)}
        )
        write_rows(
            tmp_path / "raster_files.parquet" / f"{value}.parquet", "raster_files", rows
        )
        return stream_multiband_ingest(spark, tmp_path, catalog.root)

    @contextmanager
    def commit_then_fail(self, step=None):
        with original_commit(self, step) as transaction:
            yield transaction
        raise InterruptedError

    catalog = Catalog(spark, tmp_path / "out")
    original_commit = Catalog.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Catalog, "commit", commit_then_fail)
        ingest_layer("early", 1)
    # Corrupt the first layer's attribute files so that any attempt to read them fails.
    for file in (tmp_path / "out" / "attributes").rglob("*.parquet"):
        file.write_bytes(b"made up")
    tiles = ingest_layer("late", 2).collect()

    assert catalog.steps() == ["batch 0", "batch 1"] and len(
        {row[:5] for row in tiles}
    ) == len(tiles)
    assert {(row.layer, round(row.value_max)) for row in tiles} == {
        ("early", 1),
        ("late", 2),
    }
    assert {row[:2] for row in catalog.attributes("late").collect()} == {
        ("late", row.zoom) for row in tiles
    }


def test_directory_source_reingests_modified_files_and_splits_large_files(
    spark, tmp_path, monkeypatch
):
    def decode_spy(files_df, *args):
        pieces_df = rasters.decode_pieces(files_df, *args)
        task_paths.extend(
            path
            for path, _ in pieces_df.selectExpr("file_path", "spark_partition_id()")
            .distinct()
            .collect()
        )
        return pieces_df

    def ingest_files(files: dict[str, bytes]) -> dict[str, int]:
        task_paths.clear()
        tiles_df = stream_multiband_ingest(
            spark, write_tree(tmp_path / "in", files), catalog.root
        )
        return {row.layer: round(row.value_max) for row in tiles_df.collect()}

    task_paths = []
    catalog = Catalog(spark, tmp_path / "out")
    monkeypatch.setattr(rasters, "TASK_BYTES", 2000)
    monkeypatch.setattr("verdigrid.operators.ingest.decode_pieces", decode_spy)
    # The truncated file simulates an incomplete upload.
    first_batch = {
        "large.tif": make_constant_geotiff(1, (1100, 3, 2)),
        "m/é/slow.tif": make_constant_geotiff(2)[:40],
        "m/lost.tif": make_constant_geotiff(3),
    }
    assert ingest_files(
        first_batch | {"redone.tif": make_constant_geotiff(4), "empty.tif": b""}
    ) == {"large": 1, "lost": 3, "redone": 4}
    assert (
        task_paths.count("large.tif") > 1
        and read_reasons_by_file(catalog)["m/é/slow.tif"] == "unreadable"
    )

    second_batch = {
        "m/é/slow.tif": make_constant_geotiff(2),
        "a/lost.tif": make_constant_geotiff(0),
        "z/large.tif": make_constant_geotiff(9),
    }
    assert ingest_files(second_batch | {"redone.tif": make_constant_geotiff(5)}) == {
        "large": 1,
        "slow": 2,
        "redone": 5,
    }
    assert "large.tif" not in task_paths and "lost" not in {
        row.layer for row in catalog.attributes().collect()
    }
    rejected = {
        path: reason for path, reason in read_reasons_by_file(catalog).items() if reason
    }
    assert rejected == {
        "empty.tif": "unreadable",
        "m/lost.tif": "name_taken",
        "z/large.tif": "name_taken",
    }


def test_layers_are_packed_into_few_files_and_remain_individually_replaceable(
    spark, tmp_path
):
    batches = [
        {f"multiband/b/{i}.tif": make_constant_geotiff(i) for i in range(1, 61)},
        {"multiband/a/7.tif": make_constant_geotiff(99)},
    ]
    for batch_id, files in enumerate(batches):
        write_rows(
            tmp_path / "raster_files.parquet" / f"{batch_id}.parquet",
            "raster_files",
            made_up.make_file_rows(files),
        )
        tiles_df = stream_multiband_ingest(spark, tmp_path, tmp_path / "out")
    actual = sorted(
        (int(row.layer), row.zoom, round(row.value_max))
        for row in tiles_df.where("band = 0").collect()
    )
    assert actual == [
        (i, zoom, 99 if i == 7 else i) for i in range(1, 61) for zoom in range(5)
    ]
    assert (
        read_reasons_by_file(Catalog(spark, tmp_path / "out"))["multiband/b/7.tif"]
        == "name_taken"
    )
    assert len(list((tmp_path / "out").rglob("*.parquet"))) < 30

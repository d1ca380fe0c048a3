"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from tests import brute_force, made_up
from tests.support import (
    Tables,
    assert_rows_equal,
    collect_rows,
    thorough_case,
    parse_utc,
    write_rows,
    write_tree,
)
from verdigrid.cli import JOBS
from verdigrid.operators.totals import TotalsTree
from verdigrid.sources import rasters
from verdigrid.storage.store import Store
from verdigrid.streaming.imagery import stream_scene_ingest

STREAMED_TABLES = {
    "stream_zonal_summary": "summary_requests",
    "stream_latest_ndvi": "timed_tiles",
    "stream_field_alerts": "timed_tiles",
    "stream_tile_demand": "tile_requests",
    "stream_weather_daily": "weather_responses",
    "stream_scene_ingest": "scene_files",
}


def expected_scene_tiles(files: list[dict]):
    for folder in brute_force.group_scene_folders(files):
        raster, (status, instant) = folder.stacked(), folder.time()
        if raster and status == "ok":
            ready_at = max(
                folder.matches(entry)[0]["modified_at"] for entry in [*"4325", "MTL"]
            )
            for (x, y), values in brute_force.group_by_tile(
                raster.warp(9), 256
            ).items():
                tile_metadata = {
                    "layer": folder.layer,
                    "scene": folder.scene,
                    "x": x,
                    "y": y,
                    "instant": instant,
                    "ready_at": ready_at,
                }
                yield tile_metadata | brute_force.totals(values)


def test_scene_ingest_in_one_batch(spark, sample):
    assert_rows_equal(
        stream_scene_ingest(spark, sample.path),
        expected_scene_tiles(sample.rows("scene_files")),
        "layer scene x y",
    )


@pytest.mark.parametrize("copied_bytes", [0, thorough_case(None)])
def test_scene_status_transitions_from_waiting_to_ingested_to_refused(
    spark, tmp_path, copied_bytes
):
    def ingest_files(files: dict[str, bytes]) -> tuple:
        tiles_df = stream_scene_ingest(
            spark, write_tree(tmp_path / "in", files), tmp_path / "out"
        )
        (scene,) = collect_rows(Store(spark, tmp_path / "out").read("scenes"))
        return scene["status"], scene["missing"], scene["ambiguous"], tiles_df.count()

    files = made_up.make_scene_files("l/s")
    late_band = files.pop("l/s/s_B3.TIF")
    assert ingest_files(files) == ("waiting", ["3"], [], 0)
    assert ingest_files({"l/s/s_B3.TIF": late_band}) == ("ingested", [], [], 4)
    assert ingest_files({"l/s/notes.txt": b"made up"}) == ("ingested", [], [], 4)
    assert ingest_files({"l/s/copy of s_B3.TIF": late_band[:copied_bytes]}) == (
        "refused",
        [],
        ["3"],
        0,
    )


def test_invalid_weather_responses_are_quarantined_once(spark, odd, tmp_path):
    JOBS["stream_weather_daily"](spark, odd.path, tmp_path)
    invalid_ids = sorted(
        row["response_id"]
        for row in odd.defined("weather_extract").to_pylist()
        if not row["ok"]
    )
    assert (
        sorted(
            row["response_id"]
            for row in collect_rows(Store(spark, tmp_path).added("quarantine"))
        )
        == invalid_ids
    )


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "weather_responses.parquet").mkdir()
    assert JOBS["stream_weather_daily"](spark, Tables(tmp_path).path).count() == 0
    (tmp_path / "downloads").mkdir()
    assert stream_scene_ingest(spark, tmp_path / "downloads").count() == 0


def test_totals_trees_are_reused_across_batches(spark, odd, tmp_path, monkeypatch):
    for part in range(2):
        rows = odd.rows("summary_requests")[part : part + 1]
        write_rows(
            tmp_path / "summary_requests.parquet" / f"{part}.parquet",
            "summary_requests",
            rows,
        )
    build_spy = Mock(wraps=TotalsTree.of)
    monkeypatch.setattr(TotalsTree, "of", build_spy)
    JOBS["stream_zonal_summary"](
        spark, tmp_path, tmp_path / "out", odd.path, odd.path, files_per_batch=1
    )
    assert (
        Store(spark, tmp_path / "out").steps() == ["batch 0", "batch 1"]
        and build_spy.call_count == 2
    )


def test_batch_reads_and_rewrites_only_affected_day_partitions(spark, tmp_path):
    def run_batch(part: int, *responses: tuple[int, int, str]) -> Store:
        rows = [
            {
                "response_id": response_id,
                "field_id": 1,
                "fetched_at": parse_utc(f"2022-05-{day:02}"),
                "body": body,
            }
            for response_id, day, body in responses
        ]
        write_rows(
            tmp_path / "weather_responses.parquet" / f"{part}.parquet",
            "weather_responses",
            rows,
        )
        JOBS["stream_weather_daily"](spark, tmp_path, tmp_path / "out")
        return Store(spark, tmp_path / "out")

    run_batch(
        0, *((day, day, made_up.make_weather_body("280")) for day in range(1, 21))
    )
    # Corrupt the other days' files so that any attempt to read them fails.
    for file in (tmp_path / "out" / "days").rglob("*.parquet"):
        if "weather_day=2022-05-03" not in file.parts:
            file.write_bytes(b"made up")
    store = run_batch(
        1,
        (3, 3, made_up.make_weather_body("280")),
        (99, 3, made_up.make_weather_body("290")),
    )
    assert len(store.partitions("days")) == 20 and len(store.superseded()) == 1
    (day,) = store.added("days", [store.record()]).collect()
    assert (str(day.weather_day), day.good, day.min_temp, day.mean_temp) == (
        "2022-05-03",
        2,
        280,
        285,
    )


def test_scene_ingest_validates_only_changed_folders_and_splits_large_files(
    spark, tmp_path, monkeypatch
):
    def move_scene_to_source(scene: str) -> None:
        # The folder keeps a modification time from long before the stream started.
        write_tree(
            tmp_path / "downloads",
            made_up.make_scene_files(f"l/{scene}", shape=(1100, 6), cell_size=30.0),
        )
        os.utime(tmp_path / "downloads" / "l" / scene, (10**9, 10**9))
        (tmp_path / "downloads" / "l" / scene).rename(tmp_path / "in" / "l" / scene)

    def decode_pieces_spy(files, passthrough_cols, *args):
        pieces_df = rasters.decode_pieces(
            files, [*passthrough_cols, "file_path"], *args
        )
        file_partitions.extend(
            pieces_df.selectExpr("file_path", "spark_partition_id()")
            .distinct()
            .collect()
        )
        return pieces_df.drop("file_path")

    file_partitions = []
    store = Store(spark, tmp_path / "out")
    monkeypatch.setattr(rasters, "TASK_BYTES", 2000)
    monkeypatch.setattr(
        "verdigrid.sources.scene_folders.decode_pieces", decode_pieces_spy
    )
    (tmp_path / "in" / "l").mkdir(parents=True)
    for scene in "ab":
        move_scene_to_source(scene)
        tiles_df = stream_scene_ingest(spark, tmp_path / "in", tmp_path / "out")
        # Corrupting a file in place does not change its folder's mtime, so later batches must not read it.
        (tmp_path / "in" / "l" / scene / f"{scene}_B4.TIF").write_bytes(b"made up")
    assert dict(store.read("scenes").select("scene", "status").collect()) == {
        "a": "ingested",
        "b": "ingested",
    }
    assert {row.scene for row in tiles_df.collect()} == {"a", "b"}
    assert [path for path, _ in file_partitions].count("l/b/b_B4.TIF") > 1


def test_scene_ingest_falls_back_to_whole_files_on_non_arrow_filesystems(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("verdigrid.sources.trees._ARROW_SCHEMES", ())
    assert (
        stream_scene_ingest(
            spark, write_tree(tmp_path, made_up.make_scene_files("l é/s+1"))
        ).count()
        == 4
    )


@pytest.mark.thorough
def test_running_stream_detects_new_folder_and_skips_commits_while_idle(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")
    downloads = write_tree(tmp_path / "downloads", made_up.make_scene_files("l/s"))
    os.utime(downloads / "l" / "s", (10**9, 10**9))
    (tmp_path / "in").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_scene_ingest, spark, tmp_path / "in", store.root, every="1 second"
        )
        while not future.done() and not (
            spark.streams.active and spark.streams.active[0].lastProgress
        ):
            time.sleep(0.2)
        (downloads / "l").rename(tmp_path / "in" / "l")
        (query,) = spark.streams.active
        target_batch_id = query.lastProgress["batchId"] + 4
        while query.isActive and query.lastProgress["batchId"] < target_batch_id:
            time.sleep(0.2)
        query.stop()
    assert future.result().count() == 4 and len(store.steps()) == 1

"""Tests for query plan properties that the jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest

from tests import made_up
from tests.support import Tables, collect_scan_metrics
from verdigrid.layout import WorldLayout
from verdigrid.operators.cover import covered_tiles, join_tiles
from verdigrid.operators.skew import lookup_join, salted_pair_join
from verdigrid.operators.zonal import compute_field_readings
from verdigrid.session import defaults
from verdigrid.sources.polygons import read_fields
from verdigrid.sources.tables import read_tiles
from verdigrid.storage.catalog import Catalog, build_z_index_filter
from verdigrid.storage.scratch import (
    materialize_with_stats,
    resolve_output_folder,
    get_shared_folder,
)
from verdigrid.tiles import TileSet


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_zonal_stats_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, odd, plan
):
    plan_text = plan(
        compute_field_readings(
            read_fields(spark, odd.path), read_tiles(spark, odd.path)
        )
    )
    assert re.findall(
        r"(\w+):array<int>", re.search("ReadSchema: .*", plan_text)[0]
    ) == ["red", "nir"]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(zoom.*LessThanOrEqual\(x", plan_text
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan_text)


def test_non_broadcast_mask_join_reuses_merge_shuffle(spark, odd, plan, monkeypatch):
    monkeypatch.setattr("verdigrid.storage.scratch.BROADCAST_BYTES", 0)
    for timed in (False, True):
        covered = covered_tiles(
            read_fields(spark, odd.path), read_tiles(spark, odd.path, timed=timed)
        )
        assert count_shuffles(plan(covered.frame)) == 2


def test_tile_lookup_prunes_partitions_and_row_groups(spark, odd, plan, tmp_path):
    catalog = Catalog(spark, tmp_path)
    catalog.save(read_tiles(spark, odd.path))
    plan_text = plan(catalog.tile("007", 2, 3, 3).frame)
    assert (
        re.search(r"PartitionFilters: .*zoom#\d+ = 2.*z_prefix#\d+L = 0", plan_text)
        and "EqualTo(x,3)" in plan_text
    )
    assert all(
        "/layer=007/" in file
        for file in catalog.tile("007", 2, 3, 3).frame.inputFiles()
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, plan, monkeypatch):
    df = spark.range(900).selectExpr("id", "least(id, 100) AS k")
    lookup_df = spark.range(200).selectExpr(
        "id AS k", "array_repeat(repeat('x', 100), 10) AS payload"
    )
    assert 200_000 < materialize_with_stats(lookup_df).size < 300_000
    assert "BroadcastHashJoin Inner" in plan(lookup_join(df, lookup_df, ["k"], ["id"]))

    monkeypatch.setattr("verdigrid.storage.scratch.BROADCAST_BYTES", 100_000)
    monkeypatch.setattr("verdigrid.operators.skew.JOIN_ROWS", 50)
    joined_df = lookup_join(df, lookup_df, ["k"], ["id"])
    plan_text = plan(joined_df)
    assert "SortMergeJoin Inner" in plan_text and re.search(
        r"hashpartitioning\(k#\w+, lane", plan_text
    )
    assert joined_df.count() == 900


def test_salted_pair_join_distributes_skewed_key_across_tasks(spark, spread):
    left_df, right_df = (
        spark.range(num_rows).selectExpr("id div 9000 AS k", f"id AS n{num_rows}")
        for num_rows in (5000, 4500)
    )
    task_counts_df = (
        salted_pair_join(left_df, right_df, ["k"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in task_counts_df.collect()]
    assert sum(counts) == 5000 * 4500 and max(counts) < sum(counts) / 2


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    java_context = SimpleNamespace(
        hadoopConfiguration=lambda: {"fs.defaultFS": "file:///"}
    )
    spark_context = SimpleNamespace(
        getCheckpointDir=lambda: None, master="yarn", _jsc=java_context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_defaults_preserve_user_session_config(spark):
    with defaults(
        spark,
        {"spark.sql.shuffle.partitions": "77", "spark.sql.files.minPartitionNum": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "5"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_distant_requests_push_down_separate_z_index_ranges(spark, plan, tmp_path):
    coords = [(0, 0), (1, 0), (4000, 4000), (8191, 8191)]
    tiles = [
        made_up.make_tile_row(tile_id, "l", x=x, y=y)
        for tile_id, (x, y) in enumerate(coords)
    ]
    Catalog(spark, tmp_path / "out").save(
        read_tiles(spark, Tables.write(tmp_path, layer_tiles=tiles).path)
    )
    requests_df = spark.createDataFrame(
        [("l", 13, 1, 0), ("l", 13, 8191, 8191)], "layer STRING, zoom INT, x INT, y INT"
    )
    joined_df = join_tiles(
        requests_df, read_tiles(spark, tmp_path / "out", "red", "nir"), ["x"]
    ).frame
    pushed_ranges = re.findall(
        r"GreaterThanOrEqual\(z_index,(\d+)\),LessThanOrEqual\(z_index,(\d+)\)",
        plan(joined_df),
    )
    assert (
        pushed_ranges == [("1", "1"), (str(4**13 - 1),) * 2] and joined_df.count() == 2
    )


def test_z_index_filter_limits_range_count_and_excludes_largest_gaps(spark):
    requests_df = spark.range(20_000).selectExpr(
        "id * 3 + id div 2000 * 1000000000 AS z_index"
    )
    condition = build_z_index_filter(requests_df)
    assert (
        condition.count(" OR ") < 64 and requests_df.where(condition).count() == 20_000
    )
    assert (
        requests_df.selectExpr("z_index + 500000000 AS z_index")
        .where(condition)
        .count()
        == 0
    )


def test_many_scattered_requests_use_dynamic_partition_pruning(spark, plan, tmp_path):
    # Two layers have one tile in each of their 64 partitions. Requests are scattered within every fourth partition.
    partition_origins = [
        (layer, 1024 * (i % 8), 1024 * (i // 8)) for i in range(64) for layer in "ab"
    ]
    tiles = [
        made_up.make_tile_row(tile_id, layer, x=x, y=y)
        for tile_id, (layer, x, y) in enumerate(partition_origins)
    ]
    Catalog(spark, tmp_path / "out").save(
        read_tiles(spark, Tables.write(tmp_path, layer_tiles=tiles).path)
    )
    requested_origins = partition_origins[::8] + partition_origins[5::8]
    requests = [
        (layer, 13, x + 3 * k, y + 7 * k % 1024)
        for layer, x, y in requested_origins
        for k in range(313)
    ]
    requests_df = spark.createDataFrame(
        [*requests, ("a", 13, -1, 5), ("c", 13, 0, 0)],
        "layer STRING, zoom INT, x INT, y INT",
    )
    joined_df = join_tiles(
        requests_df, read_tiles(spark, tmp_path / "out", "red", "nir"), ["x"]
    ).frame
    assert len(requests) > 10_000 and "dynamicpruning" in plan(joined_df)
    assert (
        collect_scan_metrics(joined_df, "red") == {"files": 32, "rows": 32}
        and joined_df.count() == 32
    )


def test_non_broadcast_mask_join_does_not_pad_cropped_tiles(spark, monkeypatch):
    monkeypatch.setattr("verdigrid.storage.scratch.BROADCAST_BYTES", 0)
    # The first tile position is skewed on both sides of the join, with 20 timestamps and 20 masks.
    keys_df = spark.range(21).selectExpr(
        "id", "'l' AS layer", "9 AS zoom", "int(id div 20) AS x", "0 AS y"
    )
    crop_exprs = ("3 AS col0", "4 AS row0", "2 AS cols", "1 AS rows")
    tiles_df = keys_df.selectExpr(
        "*", "timestamp_seconds(id) AS instant", *crop_exprs, "array(id, 7) AS red"
    ).drop("id")
    joined = join_tiles(keys_df, TileSet(tiles_df, WorldLayout(), ("red",)), ["id"])
    actual = joined.frame.selectExpr(
        "id", joined.cell("red", str(4 * 256 + 3)), "size(red)"
    ).collect()
    assert sorted(actual) == [
        (mask, tile, 2)
        for mask in range(21)
        for tile in range(21)
        if mask // 20 == tile // 20
    ]

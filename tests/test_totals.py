"""Tests that summaries from the totals quadtree match a full cell scan and read only polygon boundary tiles."""

import math
import random

import pytest

from tests import brute_force, made_up
from tests.support import (
    Tables,
    assert_rows_equal,
    collect_rows,
    collect_scan_metrics,
    thorough_case,
)
from verdigrid.operators.quadtree import Outlines
from verdigrid.operators.tallies import VegetationAggregator
from verdigrid.operators.totals import TotalsTree, refresh_totals
from verdigrid.operators.zonal import summarise_vegetation
from verdigrid.plans import summaries
from verdigrid.sources.tables import TABLE_LAYOUT, read_tiles
from verdigrid.storage.catalog import (
    ROOT_Z_PREFIX,
    TOTALS_TABLE,
    Catalog,
    delete_tiles,
    prune_to_boxes,
    write_tiles,
)

POLYGON_KEYS = ["question", "layer", "zoom"]
RINGS_SCHEMA = (
    "question INT, layer STRING, zoom INT, ring ARRAY<STRUCT<lat DOUBLE, lng DOUBLE>>"
)


def polygons(spark, *rings):
    """Build a DataFrame of closed rings from vertices given as tile offsets from the map center."""

    def to_lat_lng(x, y):
        lng, lat = brute_force.from_grid(
            made_up.CENTER_TILE + x, made_up.CENTER_TILE + y, 1 << 13
        )
        return float(lat), float(lng)

    rows = [
        (polygon_id, "l", 13, [to_lat_lng(*vertex) for vertex in (*ring, ring[0])])
        for polygon_id, ring in enumerate(rings)
    ]
    return spark.createDataFrame(rows, RINGS_SCHEMA)


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory) -> Catalog:
    """Build a catalog of 32x32 tiles, some missing and some duplicated, with 4x4 partitions and stored totals."""
    folder = tmp_path_factory.mktemp("country")
    templates = [made_up.make_tile_row(k, "l", gaps=k / 10) for k in range(11)]
    coords = [
        (made_up.CENTER_TILE + k % 32, made_up.CENTER_TILE + k // 32 % 32)
        for k in range(1100)
        if k % 37
    ]
    tiles = [
        templates[k % 11] | {"tile_id": k, "x": x, "y": y}
        for k, (x, y) in enumerate(coords)
    ]
    catalog = Catalog(spark, folder / "out")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("verdigrid.storage.catalog.PARTITION_CELLS", 16 * 256)
        catalog.save(read_tiles(spark, Tables.write(folder, layer_tiles=tiles).path))
    refresh_totals(catalog)
    return catalog


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_totals_tree_matches_full_cell_scan(
    spark, country, monkeypatch, broadcast_bytes
):
    rng = random.Random(4)
    tiles = read_tiles(spark, country.root)
    random_rings = [
        [(rng.uniform(-9, 41), rng.uniform(-9, 41)) for _ in range(3 + k % 5)]
        for k in range(12)
    ]
    star = [
        (
            16 + (9 + k % 2 * 6) * math.cos(k / 32),
            16 + (9 + k % 2 * 6) * math.sin(k / 32),
        )
        for k in range(201)
    ]
    node_aligned = [(0, 0), (24, 0), (24, 8), (8, 8), (8, 32), (0, 32)]
    double_wound = [(-1, -1), (70, -1), (-1, 70)] * 2
    world = [(-4096, -4000), (4096, -4000), (4096, 4000), (-4096, 4000)]
    tiny_triangle = [(3.1, 3.1), (3.4, 3.1), (3.4, 3.4)]
    polygons_df = polygons(
        spark, *random_rings, star, node_aligned, double_wound, world, tiny_triangle
    )
    expected = collect_rows(summarise_vegetation(polygons_df, tiles, POLYGON_KEYS))
    monkeypatch.setattr("verdigrid.storage.scratch.BROADCAST_BYTES", broadcast_bytes)
    assert_rows_equal(
        TotalsTree.stored(country, tiles).summarise(
            Outlines.of(polygons_df, TABLE_LAYOUT)
        ),
        expected,
        "question",
    )


def test_large_polygon_scans_only_boundary_tiles(spark, country):
    square_df = polygons(spark, [(0.5, 0.5), (31.5, 0.5), (31.5, 31.5), (0.5, 31.5)])
    tiles = read_tiles(spark, country.root)
    tree = TotalsTree.stored(country, tiles)
    outlines = Outlines.of(square_df, TABLE_LAYOUT)
    covering_nodes = outlines.cover(tree.nodes).collect()
    assert sum(node["shift"] == 3 for node in covering_nodes) == 4
    assert all(
        {node.x % 32, node.y % 32} & {0, 31} for node in covering_nodes if node.cuts
    )
    assert (
        collect_scan_metrics(
            summarise_vegetation(square_df, tiles, POLYGON_KEYS), "red"
        )["files"]
        == 64
    )
    assert collect_scan_metrics(tree.summarise(outlines), "red")["files"] == 28


def test_layer_overwrite_invalidates_and_recomputes_only_its_totals(spark, tmp_path):
    catalog = Catalog(spark, tmp_path / "out")
    request = {
        "request_id": 1,
        "layer": "a",
        "zoom": 13,
        "polygon": made_up.feature(made_up.make_bbox_ring(-1, -1, 1, 1)),
    }
    for layers, nir in (("ab", 300), ("a", 900)):
        tiles = [
            made_up.make_tile_row(k, layer, red=[100] * 256, nir=[nir] * 256)
            for k, layer in enumerate(layers)
        ]
        source = Tables.write(
            tmp_path / layers, layer_tiles=tiles, summary_requests=[request]
        )
        catalog.save(read_tiles(spark, source.path))
        assert TotalsTree.stored(catalog, catalog.tiles()) is None
        roots_df = summaries.vegetation_totals(spark, catalog.root).where("shift = 15")
    assert dict(roots_df.select("layer", "mean").collect()) == {"a": 80, "b": 50}
    assert [{*write.partitions} for write in catalog.record().added] == [
        {("a", "13", "48"), ("a", "13", ROOT_Z_PREFIX)}
    ]
    assert (
        TotalsTree.stored(catalog, catalog.tiles(), VegetationAggregator((10, 90)))
        is None
    )

    # Corrupt all tile files: the polygon boundary intersects no tile, so none should be read.
    for file in (tmp_path / "out" / "tiles").rglob("*.parquet"):
        file.write_bytes(b"made up")
    (summary,) = summaries.zonal_summary(
        spark, source.path, catalog=catalog.root
    ).collect()
    assert (summary.cells, summary.mean, summary.total) == (256, 80, "8000.00")


@pytest.mark.parametrize(("box_squares", "files"), [(1 << 18, 4), (0, 32)])
def test_bbox_pruning_selects_exact_partitions_or_falls_back_to_coarser_grid(
    spark, country, monkeypatch, box_squares, files
):
    def read_pruned(*boxes):
        rows = [
            ("l", 13, *(made_up.CENTER_TILE + bound for bound in box)) for box in boxes
        ]
        boxes_df = spark.createDataFrame(
            rows, "layer STRING, zoom INT, min_x INT, max_x INT, min_y INT, max_y INT"
        )
        return prune_to_boxes(country.tiles(), boxes_df).frame.select("x", "y")

    monkeypatch.setattr("verdigrid.storage.catalog.BOX_SQUARES", box_squares)
    pruned_df = read_pruned((1, 10, 2, 3), (31, 31, 31, 31))
    predicate = "x % 32 <= 10 AND y % 32 <= 3 OR x % 32 + y % 32 = 62"
    assert collect_scan_metrics(pruned_df, "x")["files"] == files
    assert (
        pruned_df.where(predicate).count()
        == country.tiles().frame.where(predicate).count()
        > 0
    )
    assert (
        read_pruned((-4097, 4096, -4097, 4096)).count() == country.tiles().frame.count()
        and read_pruned().count() == 0
    )


def test_large_tree_scans_only_partitions_of_visited_nodes(spark, country):
    tree = TotalsTree.stored(country, country.tiles())
    corners = [
        ("l", 13, 0, made_up.CENTER_TILE + x, made_up.CENTER_TILE + y)
        for x, y in ((1, 0), (31, 31))
    ]
    visited_df = spark.createDataFrame(
        [*corners, ("l", 13, 15, 0, 0)],
        "layer STRING, zoom INT, shift INT, x INT, y INT",
    )
    assert collect_scan_metrics(tree.nodes.frame, "score")["files"] == 65
    assert collect_scan_metrics(tree.holding(visited_df), "score")["files"] == 3


@pytest.mark.parametrize("partition_tiles", [64, thorough_case(2)])
def test_incremental_refresh_recomputes_only_changed_partitions(
    spark, tmp_path, monkeypatch, partition_tiles
):
    def make_tile_strip(name, x_offsets, first_id):
        rows = [
            made_up.make_tile_row(first_id + x, "l", gaps=x / 99)
            | {"x": made_up.CENTER_TILE + x}
            for x in x_offsets
        ]
        return read_tiles(spark, Tables.write(tmp_path / name, layer_tiles=rows).path)

    monkeypatch.setattr(
        "verdigrid.storage.catalog.PARTITION_CELLS", partition_tiles * 256
    )
    catalog = Catalog(spark, tmp_path / "out")
    catalog.save(make_tile_strip("first", range(0, 80, 4), 100))
    refresh_totals(catalog)
    old_files = list((tmp_path / "out" / "tiles").rglob("*.parquet"))
    # Overlay one tile, add one in a new partition, and delete two so that their partition becomes empty.
    with catalog.commit() as txn:
        write_tiles(txn, make_tile_strip("second", [8, 90], 0), replaces="nothing")
        delete_tiles(txn, spark.createDataFrame([(140,), (144,)], "tile_id BIGINT"))
    stale_partitions = catalog.partitions("tiles") - catalog.partitions(TOTALS_TABLE)
    tiles = read_tiles(spark, catalog.root)
    polygons_df = polygons(spark, [(4.5, -70), (200, -70), (200, 70), (4.5, 70)])
    summary_df = TotalsTree.stored(catalog, tiles).summarise(
        Outlines.of(polygons_df, TABLE_LAYOUT)
    )
    assert_rows_equal(
        summary_df,
        collect_rows(summarise_vegetation(polygons_df, tiles, POLYGON_KEYS)),
        "question",
    )

    full_rebuild_df = TotalsTree.of(tiles).nodes.frame
    # Corrupt the tile files of the other partitions so that any attempt to read them fails.
    for file in old_files:
        if (
            "l",
            "13",
            file.parent.name.removeprefix("z_prefix="),
        ) not in stale_partitions:
            file.write_bytes(b"made up")
    for _ in range(2):
        refresh_totals(catalog)
    assert len(stale_partitions) == 2 and catalog.steps().count(TOTALS_TABLE) == 2
    assert {*catalog.record().added[0].partitions} == {
        *stale_partitions,
        ("l", "13", ROOT_Z_PREFIX),
    }
    assert_rows_equal(
        catalog.read(TOTALS_TABLE).select(*full_rebuild_df.columns),
        collect_rows(full_rebuild_df),
        "shift x y",
    )


def test_timed_zonal_summary_uses_stored_totals(spark, odd, tmp_path):
    summaries.vegetation_totals(spark, odd.path, tmp_path)
    summary_df = summaries.timed_zonal_summary(
        spark, odd.path, catalog=f"{tmp_path}/timed"
    )
    assert_rows_equal(
        summary_df, odd.defined("timed_zonal_summary").to_pylist(), "request_id"
    )


def test_tile_table_builds_totals_tree_for_large_polygons(spark, sample, monkeypatch):
    monkeypatch.setattr("verdigrid.operators.zonal.DIRECT_CELLS", 1000)
    monkeypatch.setattr("verdigrid.operators.zonal.covered_tiles", None)
    summary_df = summaries.timed_zonal_summary(spark, sample.path)
    assert_rows_equal(
        summary_df, sample.defined("timed_zonal_summary").to_pylist(), "request_id"
    )

"""Tests for operators and job options that the default job runs do not cover."""

import random
from itertools import product

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import BANDS, Tables, assert_rows_equal, collect_rows
from verdigrid.functions.cells import compile_band_math
from verdigrid.functions.crs import with_lat_lng, with_utm
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.functions.zorder import z_index, z_index_by_day
from verdigrid.layout import WorldLayout, tile_extent_exprs
from verdigrid.operators.algebra import map_tiles
from verdigrid.operators.boxes import join_boxes
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.skew import SkewedKeys, with_row_number
from verdigrid.operators.time_order import as_of_join, with_previous_values
from verdigrid.plans.layers import band_algebra, focal_ndvi, ndvi_layer
from verdigrid.sources.tables import read_tiles
from verdigrid.tiles import POSITION_KEY, TileSet, cells_to_tiles


def test_tiles_to_cells_round_trip(spark, odd):
    tiles = merge_tiles(read_tiles(spark, odd.path))
    rebuilt = cells_to_tiles(
        tiles.world_cells(), POSITION_KEY, tiles.layout, tiles.bands
    )
    non_empty_tiles = [
        tile
        for tile in collect_rows(tiles.frame)
        if any(tile[band] != [None] * 256 for band in BANDS)
    ]
    assert_rows_equal(rebuilt.frame, non_empty_tiles, "layer zoom x y")


def test_padding_cropped_tiles_preserves_cell_positions(spark):
    schema = "col0 INT, row0 INT, cols INT, rows INT, v ARRAY<INT>"
    tiles = TileSet(
        spark.createDataFrame([(1, 1, 2, 2, [1, None, 3, 4])], schema),
        WorldLayout(tile_size=4),
        ("v",),
    )
    expected = [None] * 5 + [1, None, None, None, 3, 4] + [None] * 5
    assert tiles.padded().frame.first().v == expected
    assert [
        row[0]
        for row in tiles.frame.selectExpr("*", "explode(sequence(0, 15)) AS pos")
        .selectExpr(tiles.cell("v"))
        .collect()
    ] == expected
    assert tiles.cells().collect() == [(5, 1), (6, None), (9, 3), (10, 4)]


def test_map_tiles_applies_numpy_function_per_tile(spark, odd):
    tiles = read_tiles(spark, odd.path, "nir", "red").where("layer = '007'")
    mirrored = map_tiles(tiles, lambda cells: cells[0, :, ::-1], ["mirror"]).convert(
        "INT"
    )
    expected = [
        {
            "tile_id": tile["tile_id"],
            "mirror": np.reshape(tile["nir"], (16, 16))[:, ::-1].ravel().tolist(),
        }
        for tile in collect_rows(tiles.frame)
    ]
    assert_rows_equal(mirrored.frame.select("tile_id", "mirror"), expected, "tile_id")


def test_z_index_interleaves_bits(spark):
    keys = [
        (0, 0, 0),
        (1, 2, 3),
        (2**20 - 1, 0, 19_000),
        (654_321, 2**20 - 1, 2**20 - 1),
    ]
    df = with_exprs(
        spark.createDataFrame(keys, "x INT, y INT, day BIGINT"),
        instant="timestamp_seconds(day * 86400 + 86399)",
    )
    expected = [
        (brute_force.interleave_bits(x, y), brute_force.interleave_bits(x, y, day))
        for x, y, day in keys
    ]
    assert df.selectExpr(z_index(), z_index_by_day()).collect() == expected


@pytest.mark.parametrize("epsg", [3857, 4326])
def test_tile_extent_contains_point(spark, epsg):
    layout = WorldLayout(epsg)
    points_df = spark.createDataFrame(
        list(product((-84.9, -0.1, 58.83), (-179.9, 36.01), (0, 9, 20))),
        "lat DOUBLE, lng DOUBLE, zoom INT",
    )
    keyed_df = with_exprs(
        points_df, x=layout.tile_of(layout.gx()), y=layout.tile_of(layout.gy())
    )
    for row in with_exprs(keyed_df, **tile_extent_exprs(layout)).collect():
        x, y = brute_force.project(row.lng, row.lat, epsg)
        assert row.xmin <= x < row.xmax and row.ymin < y <= row.ymax


def test_utm_expressions_round_trip(spark):
    points = list(
        product((-80.0, -1.5, 0.0, 47.3, 84.0), (9.0, 15.0, 19.7), (32633, 32733))
    )
    projected_df = with_utm(
        spark.createDataFrame(points, "lat DOUBLE, lng DOUBLE, epsg INT"), "epsg"
    )
    round_trip_df = with_lat_lng(projected_df.drop("lat", "lng"), "epsg").select(
        "lat", "lng", "epsg"
    )
    assert np.allclose(round_trip_df.collect(), points, rtol=0, atol=1e-11)


def test_join_boxes_matches_contained_points_for_any_box_size(spark):
    randrange = random.Random(1).randrange
    points = {
        (randrange(-size, size), randrange(-size, size))
        for size in (5, 100, 10**6)
        for _ in range(40)
    }
    corners = [
        (randrange(-size, 1), randrange(-size, 1), size)
        for size in (1, 3, 4, 17, 64, 999, 10**6)
        for _ in range(6)
    ]
    boxes = [
        (k, x, y, x + randrange(2 * size), y + randrange(2 * size))
        for k, (x, y, size) in enumerate(corners)
    ]
    joined_df = join_boxes(
        spark.createDataFrame(list(points), "x INT, y INT"),
        spark.createDataFrame(
            boxes, "box INT, min_x INT, min_y INT, max_x INT, max_y INT"
        ),
        on=[],
    )
    expected = [
        (x, y, k)
        for x, y in points
        for k, x0, y0, x1, y1 in boxes
        if x0 <= x <= x1 and y0 <= y <= y1
    ]
    assert sorted(joined_df.select("x", "y", "box").collect()) == sorted(expected)


def test_as_of_join_and_lag_within_and_across_hours(spark):
    def make_df(rows):
        return with_exprs(
            spark.createDataFrame(rows, "k INT, minute INT"),
            instant="timestamp_seconds(60 * minute)",
        )

    all_rows = list(product((1, 2), range(-200, 400, 7)))
    events = sorted(random.Random(1).sample(all_rows, 25))
    probes = [*all_rows, (3, 0)]
    joined_df = as_of_join(make_df(probes), make_df(events), ["k"], both_ways=True)
    assert sorted(
        joined_df.select("k", "minute", "before.minute", "after.minute").collect()
    ) == [
        (
            k,
            minute,
            max((t for j, t in events if j == k and t <= minute), default=None),
            min((t for j, t in events if j == k and t > minute), default=None),
        )
        for k, minute in probes
    ]
    lagged_df = with_previous_values(make_df(probes), ["k"], previous="minute").select(
        "k", "minute", "previous"
    )
    assert sorted(lagged_df.collect()) == [
        (k, minute, minute - 7 if (k, minute - 7) in probes else None)
        for k, minute in probes
    ]


def test_skewed_key_is_salted_evenly(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS k")
    skewed_keys = SkewedKeys.of(df, ["k"], 100)
    salt_counts_df = skewed_keys.split(df, ["id"]).groupBy("k", "lane").count()
    assert skewed_keys.widest == 10
    assert salt_counts_df.agg(
        *aliased_exprs(rows="sum(count)", safe="max(count) < 150")
    ).first() == (3000, True)


def test_row_numbers_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(100_000, numPartitions=3).selectExpr("-id AS v"), ["v"]
    )
    assert numbered_df.where("row_number = v + 100000").count() == 100_000


def test_band_math_returns_null_on_arithmetic_errors(spark, tmp_path):
    source = Tables.write(
        tmp_path,
        layer_tiles=[
            made_up.make_tile_row(1, red=[4, 0, -4, None] * 64, green=[None] * 256)
        ],
    )
    formulas = ["root = sqrt(red)", "inverse = -1 / red", "huge = red ** 999"]
    results = {
        row.formula: row.results[:4]
        for row in band_algebra(spark, source.path, formulas=formulas).collect()
    }
    assert results == {
        "root": [2, 0, None, None],
        "inverse": [-0.25, None, 0.25, None],
        "huge": [None, 0, None, None],
    }


@pytest.mark.parametrize(
    "text", ["1 + 2", "red + swir", "red.x", "open(red)", "red if nir else 1"]
)
def test_band_math_rejects_unsupported_expressions(text):
    with pytest.raises(ValueError):
        compile_band_math(text, BANDS)


def test_ndvi_accepts_custom_bands(spark, tmp_path):
    source = Tables.write(
        tmp_path,
        layer_tiles=[made_up.make_tile_row(1, green=[1] * 256, blue=[3] * 256)],
    )
    assert (
        ndvi_layer(spark, source.path, red="green", nir="blue").first().tile_mean == 0.5
    )


@pytest.mark.parametrize("size", [1, 35])
def test_focal_ndvi_with_custom_window_size(spark, odd, size):
    cells = brute_force.compute_ndvi_by_level(odd.rows("layer_tiles"))[
        made_up.LAYER, 13, None
    ]
    coords, values = map(
        np.array,
        zip(*((cell, value) for cell, value in cells.items() if value is not None)),
    )
    rows = [
        row
        for row in collect_rows(focal_ndvi(spark, odd.path, size))
        if (row["layer"], row["zoom"]) == (made_up.LAYER, 13)
    ]
    assert len(rows) == len(values)
    for row in rows:
        window = values[
            np.abs(coords - (row["gx"], row["gy"])).max(axis=1) <= size // 2
        ]
        assert list(row.values())[4:] == pytest.approx(
            [len(window), window.mean(), window.min(), window.max()]
        )

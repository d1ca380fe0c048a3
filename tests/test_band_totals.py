"""Tests that quadtree band statistics match those computed directly from the cells.

Also covers large values with low variance, and incremental loads.
"""

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import BANDS, Tables, assert_rows_equal, collect_rows
from verdigrid.operators.tallies import BandAggregator
from verdigrid.operators.totals import TotalsTree
from verdigrid.plans.summaries import band_totals, vegetation_totals, zonal_band_stats
from verdigrid.sources.tables import read_tiles
from verdigrid.storage.catalog import (
    BAND_TOTALS_TABLE,
    ROOT_Z_PREFIX,
    TOTALS_TABLE,
    Catalog,
    write_tiles,
)


def place_tile(tile: dict, x: int, y: int = 0) -> dict:
    return tile | {"x": made_up.CENTER_TILE + x, "y": made_up.CENTER_TILE + y}


def make_request(request_id: int, *squares: tuple[float, float]) -> dict:
    """Build a request with one square ring per (low, high) pair, given as tile offsets from the map centre."""

    def to_lat_lng(x: float, y: float) -> list[float]:
        lng, lat = brute_force.from_grid(
            made_up.CENTER_TILE + x, made_up.CENTER_TILE + y, 1 << 13
        )
        return [float(lat), float(lng)]

    rings = [
        [
            to_lat_lng(low, low),
            to_lat_lng(high, low),
            to_lat_lng(high, high),
            to_lat_lng(low, high),
        ]
        for low, high in squares
    ]
    return {
        "request_id": request_id,
        "layer": "l",
        "zoom": 13,
        "polygon": made_up.feature(*rings),
    }


def test_pooled_stddev_is_numerically_stable_for_large_low_variance_values(
    spark, spread
):
    rng = np.random.default_rng(1)
    # Skewed x values give tiles of very different sizes. A naive sum of squares would lose all precision on 'faint'.
    tile_xs = rng.geometric(0.1, 3000)
    bands = {
        "faint": 1e9 + rng.normal(tile_xs / 100, 0.01),
        "even": np.full(3000, 65535.0),
    }
    rows = [
        ("l", int(x), 0, float(a), float(b), None)
        for x, a, b in zip(tile_xs, *bands.values())
    ]
    rows.append(("l", 0, 1, None, None, None))
    cells_df = spark.createDataFrame(
        rows, "layer STRING, x INT, y INT, faint DOUBLE, even DOUBLE, blank DOUBLE"
    )
    (stats,) = (
        BandAggregator(("faint", "even", "blank"))
        .summarise(cells_df, ["layer"])
        .collect()
    )
    faint = bands["faint"]
    assert stats.faint == pytest.approx(
        (3000, faint.min(), faint.max(), faint.mean(), faint.std()), rel=1e-4
    )
    assert stats.even == (3000, 65535, 65535, 65535, 0) and stats.blank == (
        0,
        None,
        None,
        None,
        None,
    )


def test_polygons_with_holes_read_only_boundary_tiles(spark, tmp_path, monkeypatch):
    templates = [made_up.make_tile_row(k, "l", gaps=k / 10) for k in range(11)]
    tiles = [
        place_tile(templates[k % 11] | {"tile_id": k}, k % 24, k // 24 % 24)
        for k in range(0, 650, 5)
    ]
    requests = [
        make_request(1, (0.3, 23.6)),
        make_request(2, (-50, 90), (1.3, 6.4)),
        make_request(3, (0.3, 23.6), (7.4, 16.7)),
    ]
    requests += [
        make_request(4, (200, 300)),
        make_request(5, (0.3, 23.6)) | {"zoom": 99},
    ]
    source = Tables.write(tmp_path, layer_tiles=tiles, summary_requests=requests)
    monkeypatch.setattr("verdigrid.storage.catalog.PARTITION_CELLS", 64 * 256)
    catalog = Catalog(spark, tmp_path / "out")
    catalog.save(read_tiles(spark, source.path))
    band_totals(spark, catalog.root)

    # Deliberately corrupt the centre partition of the nine. No ring intersects it, so it must be pruned.
    centre_partition = sorted((tmp_path / "out" / "tiles").rglob("z_prefix=*"))[3]
    for file in centre_partition.glob("*.parquet"):
        file.write_bytes(b"made up")
    stats_df = zonal_band_stats(spark, source.path, catalog.root)
    assert_rows_equal(
        stats_df, source.defined("zonal_band_stats").to_pylist(), "request_id band"
    )


def test_incremental_load_invalidates_both_totals_tables_and_each_refreshes_independently(
    spark, tmp_path, monkeypatch
):
    def write_tables(name: str, tiles: list[dict]) -> Tables:
        return Tables.write(
            tmp_path / name,
            layer_tiles=tiles,
            summary_requests=[make_request(1, (-70, 200))],
        )

    initial_tiles = [
        place_tile(made_up.make_tile_row(100 + x, "l", gaps=x / 50), x)
        for x in range(0, 40, 4)
    ]
    late_tiles = [place_tile(made_up.make_tile_row(1, "l", red=[-32768] * 256), 8)]
    monkeypatch.setattr("verdigrid.storage.catalog.PARTITION_CELLS", 64 * 256)
    catalog = Catalog(spark, tmp_path / "out")
    full_source = write_tables("all", initial_tiles + late_tiles)
    catalog.save(read_tiles(spark, write_tables("first", initial_tiles).path))
    vegetation_totals(spark, catalog.root)
    assert TotalsTree.stored(catalog, catalog.tiles(), BandAggregator(BANDS)) is None
    band_totals(spark, catalog.root)
    with catalog.commit() as transaction:
        write_tiles(
            transaction,
            read_tiles(spark, write_tables("late", late_tiles).path),
            replaces="nothing",
        )

    stats_df = zonal_band_stats(spark, full_source.path, catalog.root)
    assert_rows_equal(
        stats_df, full_source.defined("zonal_band_stats").to_pylist(), "request_id band"
    )
    refreshed_totals = collect_rows(band_totals(spark, catalog.root))
    assert_rows_equal(
        refreshed_totals,
        full_source.defined("band_totals").to_pylist(),
        "shift x y band",
    )
    written_partitions = set(catalog.record().added[0].partitions)
    assert (
        len(written_partitions) == 2
        and ("l", "13", ROOT_Z_PREFIX) in written_partitions
    )
    assert (
        catalog.partitions(BAND_TOTALS_TABLE) - catalog.partitions(TOTALS_TABLE)
        == written_partitions
    )

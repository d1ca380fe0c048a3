"""Tests that a ring crossing the antimeridian gives the same results as its two halves combined."""

import pytest

from tests import brute_force, made_up
from tests.support import Tables, assert_rows_equal, collect_rows
from verdigrid.plans.fields import field_acreage, mask_by_fields
from verdigrid.plans.projections import reproject_fields
from verdigrid.plans.summaries import zonal_summary

FIJI, WEST, EAST, POLAR, SLANTED, BELT = range(6)
RINGS = {
    FIJI: made_up.make_bbox_ring(-19.3, 176.8, -15.6, -178.1),
    WEST: made_up.make_bbox_ring(-19.3, 176.8, -15.6, 180.0),
    EAST: made_up.make_bbox_ring(-19.3, -180.0, -15.6, -178.1),
    POLAR: [[-80.0, lng] for lng in (10.0, -110.0, 130.0)],
    SLANTED: [[0.0, 179.0], [60.0, -179.0], [0.0, -179.0]],
    BELT: made_up.make_bbox_ring(-30.0, -180.0, 30.0, 180.0),
}


@pytest.fixture(scope="module")
def pacific(tmp_path_factory) -> Tables:
    """Input tables with two full rows of zoom 4 tiles: the row at Fiji's latitude and the southernmost row."""
    tiles = [
        made_up.make_tile_row(16 * y + x, "l", 4, x, y)
        for x in range(16)
        for y in (8, 15)
    ]
    vertices = [
        {"field_id": field_id, "seq": seq, "lat": lat, "lng": lng}
        for field_id, ring in RINGS.items()
        for seq, (lat, lng) in enumerate(ring)
    ]
    requests = [
        {"request_id": k, "layer": "l", "zoom": 4, "polygon": made_up.feature(RINGS[k])}
        for k in RINGS
    ]
    folder = tmp_path_factory.mktemp("pacific")
    return Tables.write(
        folder, layer_tiles=tiles, field_vertices=vertices, summary_requests=requests
    )


def test_mask_covers_both_halves_of_crossing_ring_and_cap_of_polar_ring(spark, pacific):
    masked_df = mask_by_fields(spark, pacific.path, antimeridian=True)
    halves = [
        row
        for row in pacific.defined("mask_by_fields").to_pylist()
        if row["field_id"] in (WEST, EAST)
    ]
    assert_rows_equal(
        masked_df.where(f"field_id = {FIJI}"),
        [row | {"field_id": FIJI} for row in halves],
        "x y",
    )
    for field_id, y in ((POLAR, 15), (BELT, 8)):
        field_tiles_df = masked_df.where(f"field_id = {field_id}").select(
            "x", "y", "inside_cells"
        )
        assert sorted(field_tiles_df.collect()) == [(x, y, 256) for x in range(16)]


@pytest.mark.parametrize("direct_cells", [0, 1 << 25])
def test_zonal_summary_equals_sum_of_both_halves(
    spark, pacific, monkeypatch, direct_cells
):
    monkeypatch.setattr("verdigrid.operators.zonal.DIRECT_CELLS", direct_cells)
    summaries = {
        row.request_id: row
        for row in zonal_summary(spark, pacific.path, antimeridian=True).collect()
    }
    assert (summaries[FIJI].tiles, summaries[POLAR].tiles) == (2, 16)
    assert summaries[FIJI].score == pytest.approx(
        summaries[WEST].score + summaries[EAST].score
    )


def test_field_area_equals_sum_of_both_halves(spark, pacific):
    hectares = dict(
        field_acreage(spark, pacific.path, antimeridian=True)
        .select("field_id", "field_ha")
        .collect()
    )
    assert hectares[FIJI] == pytest.approx(hectares[WEST] + hectares[EAST])


def test_edges_are_split_at_antimeridian_in_projected_coordinates(spark, pacific):
    parts_df = reproject_fields(spark, pacific.path, antimeridian=True).where(
        f"field_id = {SLANTED}"
    )
    west, east = parts_df.orderBy("part").collect()
    max_x, max_y = brute_force.project(180, 60, 3857)
    assert (west.xmax, west.ymax, east.xmin, east.ymax) == pytest.approx(
        (max_x, max_y / 2, -max_x, max_y)
    )


def test_non_crossing_rings_are_unchanged(spark, odd):
    split_df = reproject_fields(spark, odd.path, antimeridian=True).drop("part")
    assert_rows_equal(
        split_df,
        collect_rows(reproject_fields(spark, odd.path)),
        "field_id",
        tolerance=0,
    )

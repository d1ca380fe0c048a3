"""Tests for tie-breaking and boundary conditions in the jobs, on inputs small enough to verify by hand.

All tiles are at zoom 13 next to the map origin. Positions are given as cell offsets from that origin.
"""

import math
from datetime import date, timedelta

import pytest

from tests import brute_force, made_up
from tests.made_up import CENTER_TILE
from tests.support import BANDS, Tables, to_epoch_millis, collect_rows, parse_utc
from verdigrid.cli import JOBS

ORIGIN = 16 * CENTER_TILE
JUNE = parse_utc("2022-06-01")
DAY = timedelta(days=1)
MOMENT = timedelta(milliseconds=1)
BAND_SIGNS = dict(zip(BANDS, (-1, 0, 0, 1)))

pytestmark = pytest.mark.usefixtures("spread")


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name: str, columns: str, **tables) -> list[tuple]:
        """Run a job and return the selected columns as sorted tuples, with floats rounded."""

        def round_floats(value):
            return (
                [*map(round_floats, value)]
                if type(value) is list
                else round(value, 6) if type(value) is float else value
            )

        source = Tables.write(tmp_path_factory.mktemp(name), **tables)
        result_df = JOBS[name](spark, source.path).selectExpr(*columns.split())
        return sorted(
            (tuple(map(round_floats, row.values())) for row in collect_rows(result_df)),
            key=repr,
        )

    return run_job


def tile(
    tile_id: int,
    *ndvi_percents: int | None,
    layer: str = "l",
    east: int = 0,
    **overrides
) -> dict:
    """Build a tile row whose leading cells have the given NDVI values (scaled by 100) and whose other cells are null."""
    cells = [*ndvi_percents, *[None] * (256 - len(ndvi_percents))]
    bands = {
        band: [None if value is None else 100 + sign * value for value in cells]
        for band, sign in BAND_SIGNS.items()
    }
    return made_up.make_tile_row(
        tile_id, layer, x=CENTER_TILE + east, **bands | overrides
    )


def ring(*corners: tuple[float, float]) -> list[list[float]]:
    return [
        [*map(float, brute_force.from_grid(ORIGIN + gx, ORIGIN + gy, 16 << 13))][::-1]
        for gx, gy in corners
    ]


def make_bbox_ring(
    west: float, north: float, east: float, south: float
) -> list[list[float]]:
    """Build a rectangular ring inset slightly from the given cell edges."""
    west = west + 0.1
    north = north + 0.1
    east = east - 0.1
    south = south - 0.1
    return ring((west, north), (east, north), (east, south), (west, south))


def field(field_id: int, boundary: list[list[float]]) -> list[dict]:
    return [
        {"field_id": field_id, "seq": 3 * n, "lat": lat, "lng": lng}
        for n, (lat, lng) in enumerate(boundary)
    ]


def make_request(request_id: int, *rings, time_ms: int | None = None) -> dict:
    return {
        "request_id": request_id,
        "layer": "l",
        "zoom": 13,
        "time_ms": time_ms,
        "polygon": made_up.feature(*rings),
    }


def make_response(
    response_id: int, field_id: int, fetched_at, body: str = made_up.make_weather_body()
) -> dict:
    return {
        "response_id": response_id,
        "field_id": field_id,
        "fetched_at": fetched_at,
        "body": body,
    }


def test_timed_summary_requires_exact_timestamp_and_bins_include_lower_bound(run):
    tiles = [
        tile(2, 90, 90, 39, 40, instant=JUNE),
        tile(1, 19, 20, instant=JUNE),
        tile(3, 10, east=1, instant=JUNE),
    ]
    requests = [
        make_request(
            offset, make_bbox_ring(0, 0, 32, 1), time_ms=to_epoch_millis(JUNE) + offset
        )
        for offset in (0, 1)
    ]
    actual = run(
        "timed_zonal_summary",
        "request_id status score hist total",
        timed_tiles=tiles,
        summary_requests=requests,
    )
    assert actual == [
        (0, "ok", 39.5, [0.4, 0.4, 0.2], "3950.00"),
        (1, "empty", None, None, None),
    ]


def test_reprojection_always_appends_closing_vertex(run):
    metres_per_degree = round(math.pi * brute_force.EARTH_RADIUS / 180, 6)
    vertices = field(1, [[0, 0], [0, 1], [0, 0]]) * 2 + field(2, [[0, -1]])
    assert run(
        "reproject_fields", "field_id xs perimeter/2", field_vertices=vertices
    ) == [
        (1, [0, metres_per_degree, 0, 0], metres_per_degree),
        (2, [-metres_per_degree, -metres_per_degree], 0),
    ]


def test_tile_cover_and_mask_use_cell_centres(run):
    # The field extends 0.3 cells into the third tile, so it contains none of that tile's cell centres.
    tables = {
        "layer_tiles": [tile(east, 5, 6, 7, east=east) for east in range(4)],
        "field_vertices": field(1, make_bbox_ring(1.3, 0, 32.4, 16)),
    }
    assert run("field_tile_cover", "x-4096 inside_cells coverage", **tables) == [
        (0, 240, "some"),
        (1, 256, "all"),
        (2, 0, "none"),
    ]
    assert run("mask_by_fields", "x-4096 slice(nir,1,3)", **tables) == [
        (0, [None, 106, 107]),
        (1, [105, 106, 107]),
    ]


def test_field_overlap_requires_shared_cells(run):
    boxes = [
        make_bbox_ring(-2, -2, 2, 2),
        make_bbox_ring(-2, -2, 2, 2)[::-1],
        make_bbox_ring(1, 0, 200, 1),
        make_bbox_ring(2, -2, 4, 0),
    ]
    vertices = [
        vertex
        for field_id, boundary in enumerate(boxes)
        for vertex in field(field_id, boundary)
    ]
    assert run(
        "field_overlaps",
        "field_a field_b shared_cells cells_b overlap",
        field_vertices=vertices,
    ) == [
        (0, 1, 16, 16, 1),
        (0, 2, 1, 199, round(1 / 214, 6)),
        (1, 2, 1, 199, round(1 / 214, 6)),
    ]


def test_cells_take_first_non_null_value_by_tile_id(run):
    (lat, lng), (_, next_lng) = ring((0.5, 0.5), (1.5, 0.5))
    actual = run(
        "tiles_to_cells",
        "gx gy lat lng nir",
        layer_tiles=[tile(7, 1, 2), tile(-3, 100), tile(8, east=1)],
    )
    assert actual == [
        (ORIGIN, ORIGIN, round(lat, 6), round(lng, 6), 200),
        (ORIGIN + 1, ORIGIN, round(lat, 6), round(next_lng, 6), 102),
    ]


def test_color_class_upper_bound_is_inclusive(run):
    breaks = [
        {"ramp": "r", "upper_bound": bound, "rgba": 1} for bound in (0.5, 0.2, 0.1)
    ]
    tiles = [tile(1, 20, 21, 50, 51, None), tile(2, layer="blank")]
    assert run(
        "classify_colors",
        "layer upper_bound cells share",
        layer_tiles=tiles,
        color_breaks=breaks,
    ) == [
        *(("blank", bound, 0, None) for bound in (0.1, 0.2, 0.5)),
        ("l", 0.1, 0, 0),
        ("l", 0.2, 1, 0.25),
        ("l", 0.5, 2, 0.5),
    ]


def test_point_sampling_breaks_ties_by_earlier_acquisition(run):
    tiles = [
        tile(1, 10, instant=JUNE - DAY),
        tile(2, None, instant=JUNE),
        tile(3, 30, instant=JUNE + DAY),
    ]
    ((lat, lng),) = ring((0.5, 0.5))
    points = [
        {"point_id": n, "lat": lat, "lng": lng, "surveyed_at": JUNE + n * MOMENT}
        for n in (0, 1)
    ]
    assert run(
        "sample_at_points", "point_id ndvi", timed_tiles=tiles, ground_points=points
    ) == [(0, 0.1), (1, 0.3)]


def test_scores_sum_tile_means_within_and_across_layers(run):
    tiles = [
        tile(1, 10, 30),
        tile(2, 50, east=1),
        tile(3, east=2),
        tile(4, -5, layer="m"),
    ]
    tables = {
        "layer_tiles": tiles,
        "field_vertices": field(1, make_bbox_ring(0, 0, 48, 16)),
    }
    actual = run(
        "summary_across_layers", "layer tiles score mean overall_score", **tables
    )
    assert actual == [("l", 2, 70, 30, 65), ("m", 1, -5, -5, 65)]
    assert run(
        "layer_summaries", "layer tiles empty_tiles score mean", layer_tiles=tiles
    ) == [
        ("l", 3, 1, 70, 30),
        ("m", 1, 0, -5, -5),
        (None, 4, 1, 65, 21.25),
    ]


def test_band_stats_exclude_polygon_holes(run):
    requests = [
        make_request(
            1, make_bbox_ring(0.1, 0.1, 2.9, 0.9), make_bbox_ring(1, 0.2, 2, 0.8)
        )
    ]
    tiles = [tile(1, 10, 99, 30, green=[None] * 256)]
    actual = run(
        "zonal_band_stats",
        "band cells value_max value_stddev",
        layer_tiles=tiles,
        summary_requests=requests,
    )
    assert actual == [
        ("blue", 2, 100, 0),
        ("green", 0, None, None),
        ("nir", 2, 130, 10),
        ("red", 2, 90, 10),
    ]


def test_weakest_fields_breaks_ties_by_field_id(run):
    vertices = [
        vertex for n in range(12) for vertex in field(n, make_bbox_ring(n, 0, n + 1, 1))
    ]
    tiles = [tile(1, None, *[20] * 10, 19)]
    actual = run(
        "weakest_fields",
        "place field_id low_share",
        layer_tiles=tiles,
        field_vertices=vertices,
    )
    assert sorted(actual) == [(1, 11, 1), *((n + 1, n, 0) for n in range(1, 10))]


def test_weather_join_uses_inclusive_one_day_lookback(run):
    vertices = [
        vertex for n in range(5) for vertex in field(n, make_bbox_ring(0, 0, 1, 1))
    ]
    responses = [
        make_response(10, 0, JUNE - DAY),
        make_response(11, 1, JUNE - DAY - MOMENT),
        make_response(12, 1, JUNE + MOMENT),
    ]
    responses += [
        make_response(14, 2, JUNE),
        make_response(13, 2, JUNE),
        make_response(15, 3, JUNE - DAY / 2),
    ]
    responses += [make_response(16, 3, JUNE, "not a report")]
    tables = {
        "timed_tiles": [tile(1, 5, instant=JUNE)],
        "field_vertices": vertices,
        "weather_responses": responses,
    }
    assert run("field_weather", "field_id response_id", **tables) == [
        (0, 10),
        (1, None),
        (2, 14),
        (3, 15),
        (4, None),
    ]


def test_weather_joins_to_all_layers_with_same_timestamp(run):
    actual = run(
        "field_weather",
        "field_id=response_id",
        timed_tiles=[
            tile(n, 5, layer=layer, instant=JUNE) for n, layer in enumerate("abcde")
        ],
        field_vertices=[
            vertex for n in range(40) for vertex in field(n, make_bbox_ring(0, 0, 1, 1))
        ],
        weather_responses=[make_response(n, n, JUNE - DAY / 8) for n in range(40)],
    )
    assert actual == [(True,)] * 200


def test_vegetation_change_compares_max_ndvi_per_utc_year(run):
    year_start = parse_utc("2023-01-01")
    tiles = [
        tile(1, 19, 10, 70, instant=JUNE),
        tile(2, 5, 40, instant=year_start - MOMENT),
        tile(3, 20, 39, instant=year_start),
    ]
    assert run(
        "vegetation_change",
        "from_year from_class to_class cells mean_change",
        timed_tiles=tiles,
    ) == [
        (2022, "high", "medium", 1, -1),
        (2022, "low", "medium", 1, 1),
    ]


def test_composites_handle_ties_and_even_acquisition_counts(run):
    july = parse_utc("2022-07-01")
    tiles = [
        tile(4, 30, 10, instant=JUNE),
        tile(5, 99, 99, instant=JUNE),
        tile(1, 30, 21, instant=july - MOMENT),
    ]
    assert run("median_composite", "passes slice(nir,1,3)", timed_tiles=tiles) == [
        (2, [130, 115.5, None])
    ]
    tiles.append(tile(2, 80, instant=july))
    assert run(
        "greenest_composite",
        "quarter_start passes slice(source_ms,1,2)",
        timed_tiles=tiles,
    ) == [
        (date(2022, 4, 1), 2, [to_epoch_millis(JUNE), to_epoch_millis(july) - 1]),
        (date(2022, 7, 1), 1, [to_epoch_millis(july), None]),
    ]


def test_trend_requires_three_observations(run):
    tiles = [
        tile(n, 10 * n, 7, n or None, instant=JUNE + n * 365.25 * DAY / 2)
        for n in range(3)
    ]
    assert run("ndvi_trend", "gx mean_ndvi slope", timed_tiles=tiles) == [
        (ORIGIN, 0.1, 0.2),
        (ORIGIN + 1, 0.07, 0),
    ]


def test_anomaly_requires_eight_observations_with_nonzero_variance(run):
    # One observation of 0.8 and seven of 0 have mean 0.1 and sample standard deviation sqrt(0.08).
    tiles = [
        tile(n, 80 * (n == 3), 80 * (n == 3) if n else None, 5, instant=JUNE + n * DAY)
        for n in range(8)
    ]
    actual = run("ndvi_anomaly", "gx instant usual_ndvi z_score", timed_tiles=tiles)
    assert actual == [(ORIGIN, JUNE + 3 * DAY, 0.1, round(0.7 / math.sqrt(0.08), 6))]


def test_vegetation_area_decreases_with_latitude(spark, tmp_path):
    # At zoom 13 a cell is 305.748 m wide on the equator, and half that at 60 degrees north, where tile row 2379 starts.
    bands = {
        "red": [200] * 64 + [400] * 32 + [300] * 160,
        "nir": [299] * 64 + [600] * 32 + [700] * 32 + [None] * 128,
    }
    tiles = [
        made_up.make_tile_row(1, "equator", **bands),
        made_up.make_tile_row(2, "north", y=2379, **bands),
    ]
    result_df = JOBS["vegetation_area"](
        spark, Tables.write(tmp_path, layer_tiles=tiles).path
    )
    classes = (
        ("high", 32, 0.25),
        ("low", 64, 0.5),
        ("medium", 32, 0.25),
        ("nodata", 128, None),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (layer, 13, name, cells, pytest.approx(cells * width**2, rel=2e-3), share)
        for layer, width in (("equator", 0.305748), ("north", 0.152874))
        for name, cells, share in classes
    ]

"""Tests for fractional cell coverage against exact rational integration and hand-computed areas."""

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force, made_up
from tests.support import Tables, assert_rows_equal
from verdigrid.functions import areas
from verdigrid.plans.fields import field_acreage, mask_by_fields

CELL_HECTARES = 100 * (40075.016686 / (16 << 13)) ** 2
QUARTER_FRACTIONS = st.integers(0, 20).map(lambda numerator: Fraction(numerator, 4))


def compute_exact_coverage(ring, col, row) -> Fraction:
    """Return the exact fraction of the cell at (``col``, ``row``) covered by ``ring``.

    Between consecutive line intersections the covered height is linear in x, so the midpoint rule is exact.
    """
    non_vertical_edges = [
        sorted(edge) for edge in pairwise([*ring, ring[0]]) if edge[0][0] != edge[1][0]
    ]
    lines = [
        ((y1 - y0) / (x1 - x0), (y0 * x1 - y1 * x0) / (x1 - x0), x0, x1)
        for (x0, y0), (x1, y1) in non_vertical_edges
    ]
    all_lines = [*(line[:2] for line in lines), (0, row), (0, row + 1)]
    breakpoints = {x for x, _ in ring} | {
        (d - b) / (a - c) for (a, b), (c, d) in combinations(all_lines, 2) if a != c
    }
    area = Fraction(0)
    for west, east in pairwise(
        sorted({col, col + 1} | {x for x in breakpoints if col < x < col + 1})
    ):
        x = Fraction(west + east, 2)
        ys = sorted(
            min(max(a * x + b, row), row + 1) for a, b, x0, x1 in lines if x0 < x < x1
        )
        area += (east - west) * (sum(ys[1::2]) - sum(ys[::2]))
    return area


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.tuples(QUARTER_FRACTIONS, QUARTER_FRACTIONS.map(lambda y: y - 1)),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([4, 999]),
)
def test_coverage_fractions_are_exact_for_arbitrary_rings(ring, batch_size):
    edges = [
        (a, b) if a[1] < b[1] else (b, a)
        for a, b in pairwise([*ring, ring[0]])
        if a[1] != b[1]
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(areas, "PIECES_AT_ONCE", batch_size)
        coverage = areas.Coverage.of(np.array(edges, float).reshape(-1, 4), 3)
    expected = np.array(
        [
            [compute_exact_coverage(ring, col, row) for col in range(6)]
            for row in range(3)
        ],
        float,
    )
    assert np.allclose(coverage.window(0, 6), expected, rtol=0, atol=1e-12)
    assert np.array_equal(coverage.window(0, 6) > 0, expected > 0)
    assert np.allclose(coverage.row_totals(), expected.sum(axis=1), rtol=0, atol=1e-12)


@pytest.fixture(scope="module")
def plots(tmp_path_factory) -> Tables:
    """Input tables with one tile on the equator and fields defined in its cell coordinates.

    The tile's columns cycle through NDVI values of 0, 0.25, 0.5 and null.
    """
    rings = {
        1: [(1.1, 0.1), (1.3, 0.1), (1.3, 0.2), (1.1, 0.2)],
        2: [(0, 1), (4, 3), (4, 1), (0, 3)],
        3: [(-3, 0.25), (0.5, 0.25), (0.5, 0.75), (-3, 0.75)],
        4: [(3.25, 0.25), (3.75, 0.25), (3.75, 0.75)],
        5: [(1, 1), (2, 2)],
        6: [(-3, 1), (-1, 1), (-1, 2)],
    }
    vertices = []
    for field_id, ring in rings.items():
        for seq, (x, y) in enumerate(ring):
            lng, lat = brute_force.from_grid(
                16 * made_up.CENTER_TILE + x, 16 * made_up.CENTER_TILE + y, 16 << 13
            )
            vertices.append({"field_id": field_id, "seq": seq, "lat": lat, "lng": lng})
    tile = made_up.make_tile_row(1, red=[300] * 256, nir=[300, 500, 900, None] * 64)
    return Tables.write(
        tmp_path_factory.mktemp("plots"),
        field_vertices=vertices * 2,
        layer_tiles=[tile],
    )


def test_acreage_of_sub_cell_self_intersecting_and_partially_covered_fields(
    spark, plots
):
    rows = field_acreage(spark, plots.path).collect()
    actual = {
        row.field_id: [*(hectares / CELL_HECTARES for hectares in row[3:7]), row.mean]
        for row in rows
    }
    expected = {
        1: [0.02, 0, 0.02, 0, 25],
        2: [4, 1.5, 0.5, 0.5, 15],
        3: [1.75, 0.25, 0, 0, 0],
    }
    expected[4] = [0.125, 0, 0, 0, None]
    assert actual == {
        field_id: pytest.approx(metrics, abs=1e-6)
        for field_id, metrics in expected.items()
    }


def test_mask_by_area_keeps_field_containing_no_cell_centre(spark, plots):
    assert mask_by_fields(spark, plots.path).where("field_id = 1").collect() == []
    (tile,) = (
        mask_by_fields(spark, plots.path, by_area=True).where("field_id = 1").collect()
    )
    assert tile.nir == [None, 500, *[None] * 254] and tile.inside_cells == 1
    assert tile.shares == pytest.approx([0, 0.02, *[0] * 254])


def test_acreage_of_fields_with_many_loops_matches_reference_sql(spark, cramped):
    expected = cramped.defined("field_acreage").to_pylist()
    assert_rows_equal(
        field_acreage(spark, cramped.path),
        expected,
        "field_id layer zoom",
        tolerance=1e-6,
    )

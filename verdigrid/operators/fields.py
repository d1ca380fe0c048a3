"""Field-level analysis: pairwise overlaps, NDVI changes over time and weather enrichment."""

from pyspark.sql import DataFrame

from verdigrid.functions.sql import (
    double_literal,
    aliased_exprs,
    with_exprs,
    with_exprs_once,
)
from verdigrid.layout import WorldLayout
from verdigrid.operators.cover import with_tile_box
from verdigrid.operators.skew import SkewedKeys, lookup_join
from verdigrid.operators.time_order import as_of_join, with_previous_values
from verdigrid.operators.zonal import SERIES_KEY
from verdigrid.sources.weather import READING_PATHS
from verdigrid.storage.scratch import checkpoint, materialize_with_stats

SQUARE_CELLS = 64
FIELDS_PER_LANE = 256


def find_field_overlaps(fields: DataFrame, layout: WorldLayout, zoom: int) -> DataFrame:
    """Return every pair of fields that share cells on the world grid, with cell counts and Jaccard ``overlap``.

    Cell runs are compared only within the same grid square, and only if the fields' bounding boxes
    intersect there. Squares with many fields are salted to reduce skew.
    """
    runs = checkpoint(
        compute_runs_by_square(with_exprs(fields, zoom=str(int(zoom))), layout)
    )
    skewed_keys = SkewedKeys.of(runs, ["x", "y"], FIELDS_PER_LANE)
    join_keys = ["x", "y", "lane"]
    field_struct = "struct(field_id, cuts, cells, west, east, north, south)"
    left = skewed_keys.split(runs, ["field_id"]).selectExpr(
        *join_keys, f"{field_struct} AS a"
    )
    right = skewed_keys.repeat(runs).selectExpr(*join_keys, f"{field_struct} AS b")
    pair_filter = "a.field_id < b.field_id AND a.west < b.east AND b.west < a.east AND a.north < b.south AND b.north < a.south"
    # Merging both fields' cuts gives the runs of their symmetric difference.
    symmetric_diff_size = (
        "aggregate(sort_array(concat(a.cuts, b.cuts)), 0, (rest, cut) -> cut - rest)"
    )
    pairs = left.join(right.hint("merge"), join_keys).where(pair_filter)
    pairs = pairs.groupBy(*aliased_exprs(field_a="a.field_id", field_b="b.field_id"))
    pairs = pairs.agg(
        *aliased_exprs(
            shared_cells=f"sum(a.cells + b.cells - {symmetric_diff_size}) div 2"
        )
    )
    pairs = checkpoint(pairs.where("shared_cells > 0"))

    field_sizes = materialize_with_stats(
        runs.groupBy("field_id").agg(*aliased_exprs(cells="sum(cells)"))
    )
    for side, other in ("ab", "ba"):
        pairs = lookup_join(
            with_exprs(pairs, field_id=f"field_{side}"),
            field_sizes,
            ["field_id"],
            [f"field_{other}"],
        )
        pairs = pairs.drop("field_id").withColumnRenamed("cells", f"cells_{side}")
    return with_exprs(
        pairs, overlap="shared_cells / (cells_a + cells_b - shared_cells)"
    )


def with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add ``previous_instant`` and ``previous_mean`` from the preceding reading of the same field, layer and zoom."""
    return with_previous_values(
        readings, SERIES_KEY, previous_instant="instant", previous_mean="mean_ndvi"
    )


def find_ndvi_drops(readings: DataFrame, threshold: float) -> DataFrame:
    """Return the readings whose mean NDVI fell by more than ``threshold`` since the previous reading."""
    return with_previous_reading(readings).where(
        f"previous_mean - mean_ndvi > {double_literal(threshold)}"
    )


def with_weather(
    readings: DataFrame, weather: DataFrame, max_age_hours: float
) -> DataFrame:
    """As-of join each reading to its field's latest successful weather response within ``max_age_hours``, or nulls.

    ``weather`` must already be parsed. Ties on fetch time are broken by the highest ``response_id``.
    """
    weather_columns = ("response_id", "fetched_at", *READING_PATHS)
    valid_weather = weather.where("ok AND field_id IS NOT NULL").groupBy(
        "field_id", *aliased_exprs(instant="fetched_at")
    )
    valid_weather = valid_weather.agg(
        *aliased_exprs(
            **{name: f"max_by({name}, response_id)" for name in weather_columns}
        )
    )
    joined = as_of_join(readings, valid_weather, ["field_id"])
    is_fresh = f"unix_micros(instant) - unix_micros(before.instant) <= {double_literal(max_age_hours * 3600e6)}"
    return joined.select(
        *readings.columns,
        *aliased_exprs(
            **{name: f"IF({is_fresh}, before.{name}, NULL)" for name in weather_columns}
        ),
    )


def compute_runs_by_square(fields: DataFrame, layout: WorldLayout) -> DataFrame:
    """Rasterize fields into one row per ``field_id`` and grid square (``x``, ``y``), with ``cuts``, cell count and bounds.

    Scanline runs are derived from the edges and squares from the runs, so no area outside a field is processed.
    """
    square_size = SQUARE_CELLS

    def edge_expr(top: str, bottom: str) -> str:
        return f"struct(xs[{top}] AS x0, ys[{top}] - 0.5D AS y0, xs[{bottom}] AS x1, ys[{bottom}] - 0.5D AS y1)"

    oriented_edge = (
        f"IF(ys[i - 1] < ys[i], {edge_expr('i - 1', 'i')}, {edge_expr('i', 'i - 1')})"
    )
    edges = with_tile_box(fields, layout, square_size)
    edges = edges.selectExpr(
        "field_id",
        f"inline(transform(sequence(1, size(ys) - 1), i -> {oriented_edge}))",
    )
    crossings = with_exprs(
        edges.where("ceil(y0) < ceil(y1)"),
        gy="explode(sequence(ceil(y0), ceil(y1) - 1))",
    )
    crossings = crossings.select(
        "field_id",
        "gy",
        *aliased_exprs(
            y=f"gy div {square_size}",
            gx="ceil(x0 - 0.5D + (gy - y0) * (x1 - x0) / (y1 - y0))",
        ),
    )
    scanlines = crossings.repartition("field_id", "y").groupBy("field_id", "y", "gy")
    runs = with_exprs(
        scanlines.agg(*aliased_exprs(gxs="sort_array(collect_list(gx))")),
        i="explode(sequence(1, size(gxs), 2))",
    )
    runs = with_exprs(runs, start="gxs[i - 1]", stop="gxs[i]").where("start < stop")
    runs = with_exprs(
        runs,
        x=f"explode(sequence(start div {square_size}, (stop - 1) div {square_size}))",
    )
    runs = with_exprs(
        runs,
        row=f"int(gy % {square_size})",
        start=f"int(greatest(start - x * {square_size}, 0))",
        stop=f"int(least(stop - x * {square_size}, {square_size}))",
    )
    squares = runs.groupBy("field_id", "y", "x").agg(
        *aliased_exprs(
            cuts=f"sort_array(flatten(collect_list(array(row * {square_size} + start, row * {square_size} + stop))))"
        ),
        *aliased_exprs(
            cells="sum(stop - start)",
            west="min(start)",
            east="max(stop)",
            north="min(row)",
            south="max(row) + 1",
        ),
    )
    # Merge runs that continue onto the next row, so a fully covered square becomes a single run.
    merged_cuts = "filter(cuts, (cut, i) -> NOT (cut <=> get(cuts, i - 1) OR cut <=> get(cuts, i + 1)))"
    return with_exprs(with_exprs_once(squares, cuts="cuts"), cuts=merged_cuts)

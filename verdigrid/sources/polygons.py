"""Build polygons from GeoJSON text and from vertex rows.

A polygon is stored in a ``ring`` column: an array of (lat, lng) structs whose last point equals the first.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions import json_text
from verdigrid.functions.crs import mercator_x, mercator_y
from verdigrid.functions.geodesy import MAX_MERCATOR_LAT
from verdigrid.functions.sql import (
    double_literal,
    aliased_exprs,
    with_exprs,
    with_exprs_once,
)
from verdigrid.layout import WorldLayout
from verdigrid.sources.tables import read_table

AxisOrder = Literal["latlng", "lnglat"]

# A field's vertices are grouped into chunks of 2**STRETCH_BITS consecutive sequence numbers.
STRETCH_BITS = 14

_POINT_COLUMNS = ("lat", "lng")
_SORTED_VERTICES_EXPR = "sort_array(collect_set(struct(seq, lat, lng)))"
_AXIS_INDICES = {"latlng": (0, 1), "lnglat": (1, 0)}
# Spark returns a number that overflows a double as the string "Infinity", without the mark_strings marker.
_NUMBER_PATTERN = r'(?:[-+.0-9eE]++|"-?Infinity")'
_COORDINATES_PATTERN = (
    rf"^\[(?:\[(?:\[{_NUMBER_PATTERN},{_NUMBER_PATTERN}\],?)*+\],?)*+\]$"
)


def parse_polygons(
    df: DataFrame,
    column: str = "polygon",
    axis_order: AxisOrder = "latlng",
    holes: bool = False,
) -> DataFrame:
    """Parse and validate the GeoJSON Feature text in ``column``, adding ``status`` and ``ring``.

    ``status`` is 'ok' or the rejection reason: 'bad_json', 'bad_shape', 'too_few' or
    'out_of_range'. Rejected polygons have a null ring. The default axis order matches the map client,
    which sends latitude first. A feature's coordinate lists are concatenated into one ring unless
    ``holes`` is set, in which case each list is closed separately.
    """
    lat_index, lng_index = _AXIS_INDICES[axis_order]
    geometry_expr = json_text.get_member("_feature", "geometry")
    coordinates_expr = json_text.get_member(
        json_text.members(geometry_expr, "coordinates"), "coordinates"
    )
    parsed_df = with_exprs_once(df, _text=json_text.mark_strings(column))
    parsed_df = with_exprs_once(
        parsed_df, _feature=json_text.members("_text", "geometry")
    )
    parsed_df = with_exprs_once(
        parsed_df, _pairs=rf"regexp_replace({coordinates_expr}, r'\s+', '')"
    )
    parsed_df = with_exprs_once(
        parsed_df,
        _rings=f"""transform(
            from_json(IF(_pairs RLIKE r'{_COORDINATES_PATTERN}', _pairs, NULL), 'ARRAY<ARRAY<ARRAY<DOUBLE>>>'),
            pairs -> transform(pairs, pair -> struct(pair[{lat_index}] AS lat, pair[{lng_index}] AS lng)))""",
    )
    parsed_df = with_exprs_once(
        parsed_df,
        status=f"""CASE
            WHEN NOT {json_text.is_single_object("_text", "_feature")} THEN 'bad_json'
            WHEN _rings IS NULL
              OR NOT {json_text.has_members("_text", "type", "properties")}
              OR NOT {json_text.has_members(geometry_expr, "type")} THEN 'bad_shape'
            WHEN size(flatten(_rings)) < 3 THEN 'too_few'
            WHEN exists(flatten(_rings), p -> abs(p.lat) > {double_literal(MAX_MERCATOR_LAT)} OR abs(p.lng) > 180)
              THEN 'out_of_range'
            ELSE 'ok' END""",
    )
    if holes:
        # Close each ring, then connect it to a shared start point. Each connecting edge is traversed
        # once in each direction, so it cancels out under the even-odd rule.
        parsed_df = with_exprs_once(parsed_df, _start="get(flatten(_rings), 0)")
        ring_expr = "flatten(transform(filter(_rings, r -> size(r) > 0), r -> concat(r, array(r[0], _start))))"
    else:
        ring_expr = _close_ring_expr("flatten(_rings)")
    return parsed_df.select(
        *df.columns,
        "status",
        *aliased_exprs(ring=f"IF(status = 'ok', {ring_expr}, NULL)"),
    )


def build_field_rings(vertices_df: DataFrame) -> DataFrame:
    """Return one closed ``ring`` per ``field_id``, built from its deduplicated vertices ordered by ``seq``."""
    return (
        vertices_df.groupBy("field_id")
        .agg(*aliased_exprs(points=_SORTED_VERTICES_EXPR))
        .select("field_id", *aliased_exprs(ring=_ring_expr("points")))
    )


def build_field_loops(vertices_df: DataFrame) -> DataFrame:
    """Split each field into bounded-size rings that together cover it under the even-odd rule.

    Vertices are chunked by ``seq`` and each chunk is closed by its chord. Most fields have a single chunk.
    A field with several gets an extra ring through the chunk endpoints, which retraces and so cancels every
    chord. That ring also runs out to the corners of the field's bounding box and back, so that its own
    bounding box matches the whole field's.
    """
    chunks_df = vertices_df.groupBy(
        "field_id", *aliased_exprs(stretch=f"shiftright(seq, {STRETCH_BITS})")
    )
    chunks_df = chunks_df.agg(*aliased_exprs(points=_SORTED_VERTICES_EXPR))
    bounds_exprs = {
        f"{agg}_{axis}": f"{agg}(array_{agg}(points.{axis}))"
        for agg in ("min", "max")
        for axis in _POINT_COLUMNS
    }
    endpoints_expr = (
        "sort_array(flatten(collect_list(array(points[0], element_at(points, -1)))))"
    )
    endpoints_df = (
        chunks_df.groupBy("field_id")
        .agg(*aliased_exprs(ends=endpoints_expr, **bounds_exprs))
        .where("size(ends) > 2")
    )
    min_corner, max_corner = (
        f"struct({agg}_lat AS lat, {agg}_lng AS lng)" for agg in ("min", "max")
    )
    bbox_path_expr = f"array({min_corner}, {max_corner}, {min_corner}, struct(ends[0].lat AS lat, ends[0].lng AS lng))"
    chords_df = endpoints_df.select(
        "field_id",
        *aliased_exprs(ring=f"concat({_ring_expr('ends')}, {bbox_path_expr})"),
    )
    return chunks_df.select(
        "field_id", *aliased_exprs(ring=_ring_expr("points"))
    ).unionByName(chords_df)


def build_field_bounding_boxes(vertices_df: DataFrame) -> DataFrame:
    """Return each ``field_id`` with a ``ring`` of only the south-west and north-east corners of its bounding box."""
    corners = ", ".join(
        f"struct({agg}(lat) AS lat, {agg}(lng) AS lng)" for agg in ("min", "max", "min")
    )
    return vertices_df.groupBy("field_id").agg(*aliased_exprs(ring=f"array({corners})"))


def read_fields(
    spark: SparkSession, source: str, antimeridian_layout: WorldLayout | None = None
) -> DataFrame:
    """Read ``field_vertices`` as rings for masking and zonal statistics (see :func:`build_field_loops`).

    If ``antimeridian_layout`` is given, fields may cross the antimeridian, but each ring must fit in one row.
    """
    vertices_df = read_table(spark, source, "field_vertices")
    return (
        cut_at_antimeridian(build_field_rings(vertices_df), antimeridian_layout)
        if antimeridian_layout
        else build_field_loops(vertices_df)
    )


def cut_at_antimeridian(
    polygons_df: DataFrame, layout: WorldLayout, numbered: bool = False
) -> DataFrame:
    """Split rings at the antimeridian into one row per side, taking each edge the shorter way around the globe.

    Crossing points are interpolated linearly in the layout's CRS. A ring that circles the globe encloses the
    nearer pole. An edge from -180 to 180 spans the whole map, so rings that are already split are unchanged,
    as are rings that don't cross. If ``numbered`` is set, ``part`` holds the zero-based index of each ring's rows.
    """

    def crossing_sign(i: str) -> str:
        lng_delta = f"(ring[{i} - 1].lng - ring[{i}].lng)"
        return f"IF(abs({lng_delta}) > 180 AND abs({lng_delta}) < 360, int(sign({lng_delta})), 0)"

    crossings_expr = (
        f"filter(sequence(1, size(ring) - 1), i -> {crossing_sign('i')} != 0)"
    )
    rings_df = with_exprs_once(
        polygons_df,
        _laps=f"aggregate({crossings_expr}, 0, (laps, i) -> laps + {crossing_sign('i')})",
    )
    # Cancel any winding around a pole by tracing back along the map edge in 120-degree steps.
    pole_lat = f"IF(array_max(ring.lat) + array_min(ring.lat) < 0, -1, 1) * {layout.lat('0', '0')}"
    return_lng = (
        "IF(k % 3 = 0, ring[0].lng, pmod(ring[0].lng - 120 * k + 180, 360) - 180)"
    )
    polar_path_expr = f"transform(sequence(0, 3 * _laps), k -> struct({pole_lat} AS lat, {return_lng} AS lng))"
    rings_df = with_exprs_once(
        rings_df,
        ring=f"IF(_laps = 0, ring, concat(ring, {polar_path_expr}, array(ring[0])))",
    )

    # `_sheets` holds the index of the world copy that each point falls in when longitudes are unwrapped.
    world_index_expr = f"aggregate(_crossings, 0, (sheet, i) -> sheet + int(i <= at) * {crossing_sign('i')})"
    rings_df = with_exprs_once(
        with_exprs_once(rings_df, _crossings=crossings_expr),
        _sheets=f"transform(ring, (p, at) -> {world_index_expr})",
    )
    rings_df = rings_df.selectExpr(
        "*", "posexplode(array_distinct(_sheets)) AS (part, _sheet)"
    )
    edge_fraction = f"(180 * {crossing_sign('i')} - ring[i - 1].lng) / (ring[i].lng + 360 * {crossing_sign('i')} - ring[i - 1].lng)"
    start_y = layout.down("ring[i - 1].lat")
    end_y = layout.down("ring[i].lat")
    crossing_lat = layout.lat(
        f"({start_y} + {edge_fraction} * ({end_y} - {start_y})) * {layout.tile_size}",
        "0",
    )
    crosses_boundary = (
        "_sheets[i - 1] != _sheets[i] AND _sheet IN (_sheets[i - 1], _sheets[i])"
    )
    intersection_expr = f"IF({crosses_boundary}, struct({crossing_lat} AS lat, 180D * (_sheets[i - 1] + _sheets[i] - 2 * _sheet) AS lng), NULL)"
    points_expr = f"transform(sequence(1, size(ring) - 1), i -> array({intersection_expr}, IF(_sheets[i] = _sheet, ring[i], NULL)))"
    rings_df = with_exprs_once(rings_df, ring=f"array_compact(flatten({points_expr}))")
    closed_df = with_exprs(rings_df, ring="array_prepend(ring, element_at(ring, -1))")
    return closed_df.select(*polygons_df.columns, *(["part"] if numbered else []))


def with_features(polygons_df: DataFrame) -> DataFrame:
    """Add the ring, without its closing point, as [lat, lng] ``coordinates`` and as a GeoJSON ``feature`` struct."""
    coordinates_df = with_exprs(
        polygons_df,
        coordinates="transform(slice(ring, 1, size(ring) - 1), p -> array(p.lat, p.lng))",
    )
    return with_exprs(
        coordinates_df,
        feature="""struct(
            'Feature' AS type,
            cast(map() AS MAP<STRING, STRING>) AS properties,
            struct('Polygon' AS type, array(coordinates) AS coordinates) AS geometry)""",
    )


def to_geojson_features(df: DataFrame, geometry_column: str) -> DataFrame:
    """Convert rows with Polygon JSON in ``geometry_column`` to GeoJSON Features. Other columns become properties."""
    return df.select(
        *aliased_exprs(
            type="'Feature'",
            properties=f"struct({', '.join(df.drop(geometry_column).columns)})",
            geometry=f"from_json({geometry_column}, 'type STRING, coordinates ARRAY<ARRAY<ARRAY<DOUBLE>>>')",
        )
    )


def with_mercator_outline(polygons_df: DataFrame) -> DataFrame:
    """Project the ring to Web Mercator metres, adding ``xs``, ``ys``, its bounds and its ``perimeter``."""
    projected_df = with_exprs_once(
        polygons_df,
        xs=f"transform(ring, p -> {mercator_x('p.lng')})",
        ys=f"transform(ring, p -> {mercator_y('p.lat')})",
    )
    return with_exprs(
        projected_df,
        xmin="array_min(xs)",
        ymin="array_min(ys)",
        xmax="array_max(xs)",
        ymax="array_max(ys)",
        perimeter="""aggregate(
            sequence(1, size(xs) - 1), 0D, (sum, i) -> sum + hypot(xs[i] - xs[i - 1], ys[i] - ys[i - 1]))""",
    )


def _ring_expr(vertices_expr: str) -> str:
    return f"transform({_close_ring_expr(vertices_expr)}, p -> struct(p.lat AS lat, p.lng AS lng))"


def _close_ring_expr(points_expr: str) -> str:
    return f"concat({points_expr}, slice({points_expr}, 1, 1))"

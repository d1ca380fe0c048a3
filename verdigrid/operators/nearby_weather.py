"""Estimates a field's daily weather from the nearest fields that have a report.

Locations are converted to 3D points and indexed by a grid of cubes, so the poles and the antimeridian need
no special handling. Estimates far outnumber fields and reports, so only those two are shuffled: each bounded
salt bucket (``lane``) of a cube's fields is joined to nearby reports, one bounded period (``spell``) at a time.

When a single day has too many reports around a cube for that, the search radius expands in steps, and a field
is dropped from the search once it has enough neighbours. In densely farmed areas it is therefore never compared
with every field within the full radius. Cubes that are still skewed are salted, and each task keeps only a
field's nearest neighbours before the shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from verdigrid.functions.arrow import Record, iter_records, derive_schema
from verdigrid.functions.dates import utc_day
from verdigrid.functions.geodesy import EARTH_RADIUS
from verdigrid.functions.sql import double_literal, aliased_exprs, union_all, with_exprs
from verdigrid.operators import skew
from verdigrid.sources.weather import READING_PATHS
from verdigrid.storage.scratch import checkpoint, materialize_with_stats, scratch_table

FIELD_DAY_KEY = ["field_id", "weather_day"]

_ESTIMATES_PER_TASK = 1 << 20
# Maximum number of nearby fields that share one set of candidate reports.
_FIELDS_PER_PATCH = 64
_FIELD_COLUMNS = ("field_id", "lat", "lng")
_REPORT_EXPRS = {
    "day": "unix_date(weather_day)",
    "source": "field_id",
    "source_lat": "lat",
    "source_lng": "lng",
}
_RADIUS_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1)
_CARTESIAN_AXIS_EXPRS = {
    "cube_x": "cos(radians(lat)) * cos(radians(lng))",
    "cube_y": "cos(radians(lat)) * sin(radians(lng))",
    "cube_z": "sin(radians(lat))",
}
_HAVERSINE_METRES_EXPR = f"""2 * {double_literal(EARTH_RADIUS)} * asin(least(1, sqrt(pow(sin(radians(source_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(source_lat)) * pow(sin(radians(source_lng - lng) / 2), 2))))"""


def compute_field_centres(vertices: DataFrame) -> DataFrame:
    """Return the centre of each field's latitude/longitude bounding box."""
    return vertices.groupBy("field_id").agg(
        *aliased_exprs(lat="(min(lat) + max(lat)) / 2", lng="(min(lng) + max(lng)) / 2")
    )


def aggregate_daily_reports(weather: DataFrame) -> DataFrame:
    """Deduplicate successfully parsed responses and average their readings per field and UTC day."""
    valid = with_exprs(weather.where("ok"), weather_day=utc_day("fetched_at"))
    deduplicated = valid.select(
        "response_id", *FIELD_DAY_KEY, *READING_PATHS
    ).distinct()
    return deduplicated.groupBy(*FIELD_DAY_KEY).agg(
        *aliased_exprs(**{name: f"avg({name})" for name in READING_PATHS})
    )


def estimate_weather(
    locations: DataFrame, reports: DataFrame, radius: float, neighbours: int
) -> DataFrame:
    """Estimate readings for each field and day without a report, using inverse-square-distance weighting.

    ``source_fields`` lists the nearest fields used: up to ``neighbours`` within ``radius`` metres that have a
    report for that day. Ties are broken by the lower id.
    """
    locations = checkpoint(locations)
    reports = scratch_table(reports.join(locations, "field_id"))
    indexed_fields = _with_cube_key(locations, radius)
    nearby_reports = _explode_nearby_cubes(reports, radius)
    field_counts = indexed_fields.groupBy(*_CARTESIAN_AXIS_EXPRS).agg(
        *aliased_exprs(fields="count(*)")
    )
    cube_days = (
        nearby_reports.groupBy(*_CARTESIAN_AXIS_EXPRS, "weather_day")
        .agg(*aliased_exprs(reports="count(*)"))
        .join(field_counts, list(_CARTESIAN_AXIS_EXPRS))
    )
    running_total_expr = f"sum(reports) OVER (PARTITION BY {', '.join(_CARTESIAN_AXIS_EXPRS)} ORDER BY weather_day)"
    cube_days = with_exprs(
        cube_days,
        crowded=f"reports > {skew.LANE_ROWS}",
        spell=f"{running_total_expr} div {skew.LANE_ROWS}",
    )
    cube_days = materialize_with_stats(
        cube_days, keep=scratch_table, crowded="max(crowded)", estimates="sum(fields)"
    )

    # The shuffled input is small relative to its output, so derive the task count from the number of estimates.
    parallelism = locations.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        (cube_days.facts["estimates"] or 0) // _ESTIMATES_PER_TASK, parallelism
    )
    unskewed_reports = nearby_reports.join(
        cube_days.frame.where("NOT crowded"), [*_CARTESIAN_AXIS_EXPRS, "weather_day"]
    )
    estimates = _estimate_from_periods(
        _group_by_salt_and_period(indexed_fields, unskewed_reports, num_tasks),
        radius,
        neighbours,
    )
    if not cube_days.facts["crowded"]:
        return estimates
    skewed_cube_days = cube_days.frame.where("crowded").select(
        *_CARTESIAN_AXIS_EXPRS, "weather_day"
    )
    pending = skew.salted_pair_join(
        indexed_fields, skewed_cube_days, list(_CARTESIAN_AXIS_EXPRS)
    ).drop(*_CARTESIAN_AXIS_EXPRS)
    return estimates.unionByName(
        _search_expanding_radius(pending, reports, radius, neighbours)
    )


def _group_by_salt_and_period(
    indexed_fields: DataFrame, nearby_reports: DataFrame, num_tasks: int
) -> DataFrame:
    """Collect arrays of fields and of reports, sorted by day, per cube, salt bucket and period (``spell``)."""
    skewed_cubes = skew.SkewedKeys.of(
        indexed_fields, list(_CARTESIAN_AXIS_EXPRS), skew.LANE_ROWS
    )
    # Spark would drop a constant salt from the join keys and then reshuffle both sides into fewer tasks.
    join_keys = (
        [*_CARTESIAN_AXIS_EXPRS, "lane"]
        if skewed_cubes
        else list(_CARTESIAN_AXIS_EXPRS)
    )
    fields = (
        skewed_cubes.split(indexed_fields, ["field_id"])
        .repartition(num_tasks, *join_keys)
        .groupBy(*join_keys)
    )
    fields = fields.agg(
        *aliased_exprs(fields=f"collect_list(struct({', '.join(_FIELD_COLUMNS)}))")
    )
    report_columns = [*_REPORT_EXPRS, *READING_PATHS]
    periods = nearby_reports.select(
        *_CARTESIAN_AXIS_EXPRS, "spell", *aliased_exprs(**_REPORT_EXPRS), *READING_PATHS
    ).groupBy(*_CARTESIAN_AXIS_EXPRS, "spell")
    periods = periods.agg(
        *aliased_exprs(
            reports=f"sort_array(collect_list(struct({', '.join(report_columns)})))"
        )
    )
    pairs = (
        skewed_cubes.repeat(periods)
        .repartition(num_tasks, *join_keys)
        .join(fields.hint("merge"), join_keys)
    )
    return pairs.select(
        *(f"fields.{name}" for name in _FIELD_COLUMNS),
        *(f"reports.{name}" for name in report_columns),
    )


def _estimate_from_periods(
    pairs: DataFrame, radius: float, neighbours: int
) -> DataFrame:
    id_array_type = pairs.schema["field_id"].dataType
    readings_ddl = ", ".join(f"{name} DOUBLE" for name in READING_PATHS)
    labels_ddl = f"field_id {id_array_type.elementType.simpleString()}, weather_day DATE, source_fields {id_array_type.simpleString()}"
    schema = derive_schema(pairs, [], f"{labels_ddl}, {readings_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in iter_records(batch)):
            fields = {name: pair.pop(name) for name in _FIELD_COLUMNS}
            for patch, reports in _split_into_patches(fields, pair, radius, neighbours):
                yield _interpolate_from_nearest(
                    patch, reports, radius, neighbours
                ).cast(arrow_schema)

    return pairs.mapInArrow(estimate_partition, schema)


def _split_into_patches(
    fields: Record, reports: Record, radius: float, neighbours: int
) -> Iterator[tuple[Record, Record]]:
    """Recursively bisect the fields into small patches, each with its candidate nearest-neighbour reports."""
    centre = fields["lat"].mean(), fields["lng"].mean()
    patch_radius = _haversine_metres(*centre, fields["lat"], fields["lng"]).max() + 1
    distances = _haversine_metres(*centre, reports["source_lat"], reports["source_lng"])
    _, starts, counts = np.unique(reports["day"], return_index=True, return_counts=True)
    kth_distance = distances[np.lexsort((distances, reports["day"]))][
        starts + np.clip(neighbours, 1, counts) - 1
    ]
    # By the triangle inequality, a field's search radius is at most the centre's plus the patch radius.
    search_radius = np.where(
        counts < neighbours, radius, np.minimum(kth_distance + patch_radius, radius)
    )
    reports = _take_rows(
        reports, distances <= np.repeat(search_radius, counts) + patch_radius
    )
    if not len(reports["day"]):
        return
    if len(fields["lat"]) <= _FIELDS_PER_PATCH:
        yield fields, reports
        return
    split_coords = max(
        fields["lat"], fields["lng"] * math.cos(math.radians(centre[0])), key=np.ptp
    )
    for half in np.array_split(np.argsort(split_coords), 2):
        yield from _split_into_patches(
            _take_rows(fields, half), reports, radius, neighbours
        )


def _interpolate_from_nearest(
    fields: Record, reports: Record, radius: float, neighbours: int
) -> pa.RecordBatch:
    """Compute the estimates for a patch. Each field-to-source distance is computed once and reused across days."""
    days, starts, counts = np.unique(
        reports["day"], return_index=True, return_counts=True
    )
    sources, first_idx, source_idx = np.unique(
        reports["source"], return_index=True, return_inverse=True
    )
    lat = fields["lat"][:, None]
    lng = fields["lng"][:, None]
    distances = _haversine_metres(
        lat, lng, reports["source_lat"][first_idx], reports["source_lng"][first_idx]
    )
    ranks = np.argsort(np.argsort(distances, kind="stable"))
    by_day_and_rank = np.argsort(
        reports["day"].astype(np.int64) * len(sources) + ranks[:, source_idx]
    )

    # The arrays below are indexed by field, day and neighbour rank.
    neighbour_rank = np.arange(min(neighbours, counts.max()))
    nearest = by_day_and_rank[
        :, starts[:, None] + np.minimum(neighbour_rank, counts[:, None] - 1)
    ]
    nearest_distances = distances[
        np.arange(len(distances))[:, None, None], source_idx[nearest]
    ]
    has_report = np.logical_or.reduceat(
        fields["field_id"][:, None] == reports["source"], starts, axis=1
    )
    selected = (
        (neighbour_rank < counts[:, None])
        & (nearest_distances <= radius)
        & ~has_report[:, :, None]
    )

    field_idx, day_idx = np.nonzero(neighbour_counts := selected.sum(axis=2))
    offsets = np.append(0, np.cumsum(neighbour_counts[field_idx, day_idx])).astype(
        np.int32
    )
    nearest, weights = (
        nearest[selected],
        1 / np.maximum(nearest_distances[selected], 1) ** 2,
    )
    total_weight = np.add.reduceat(weights, offsets[:-1])
    return pa.record_batch(
        {
            "field_id": fields["field_id"][field_idx],
            "weather_day": days[day_idx],
            "source_fields": pa.ListArray.from_arrays(
                offsets, reports["source"][nearest]
            ),
            **{
                name: np.add.reduceat(weights * reports[name][nearest], offsets[:-1])
                / total_weight
                for name in READING_PATHS
            },
        }
    )


def _take_rows(columns: Record, rows: np.ndarray) -> Record:
    return {name: values[rows] for name, values in columns.items()}


def _haversine_metres(
    lat: np.ndarray, lng: np.ndarray, source_lat: np.ndarray, source_lng: np.ndarray
) -> np.ndarray:
    """Return great-circle distances in metres; the NumPy equivalent of ``_HAVERSINE_METRES_EXPR``."""
    hav_lat, hav_lng = (
        np.sin(np.radians(delta) / 2) ** 2
        for delta in (source_lat - lat, source_lng - lng)
    )
    half_chord = np.sqrt(
        hav_lat + np.cos(np.radians(lat)) * np.cos(np.radians(source_lat)) * hav_lng
    )
    return 2 * EARTH_RADIUS * np.arcsin(np.minimum(1, half_chord))


def _search_expanding_radius(
    pending: DataFrame, reports: DataFrame, radius: float, neighbours: int
) -> DataFrame:
    resolved, estimates = reports, []
    for fraction in _RADIUS_FRACTIONS:
        pending = scratch_table(pending.join(resolved, FIELD_DAY_KEY, "left_anti"))
        candidates = _from_nearest(pending, reports, radius * fraction, neighbours)
        resolved = (
            scratch_table(candidates.where(f"size(source_fields) = {neighbours}"))
            if fraction < 1
            else candidates
        )
        estimates.append(resolved)
    return union_all(estimates)


def _from_nearest(
    targets: DataFrame, reports: DataFrame, radius: float, neighbours: int
) -> DataFrame:
    column_renames = {"field_id": "source", "lat": "source_lat", "lng": "source_lng"}
    sources = _with_cube_key(reports, radius).withColumnsRenamed(column_renames)
    pairs = with_exprs(
        skew.salted_pair_join(
            _explode_nearby_cubes(targets, radius),
            sources,
            [*_CARTESIAN_AXIS_EXPRS, "weather_day"],
        ),
        metres=_HAVERSINE_METRES_EXPR,
    )
    ranked = with_exprs(
        pairs.where(f"metres <= {double_literal(radius)}"),
        place=f"row_number() OVER (PARTITION BY {', '.join(FIELD_DAY_KEY)} ORDER BY metres, source)",
        weight="pow(greatest(metres, 1), -2)",
    )
    weighted_means = aliased_exprs(
        **{name: f"sum(weight * {name}) / sum(weight)" for name in READING_PATHS}
    )
    nearest = ranked.where(f"place <= {neighbours}").groupBy(*FIELD_DAY_KEY)
    return nearest.agg(
        *aliased_exprs(
            source_fields="sort_array(collect_list(struct(place, source))).source"
        ),
        *weighted_means,
    )


def _chord_length(radius: float) -> float:
    """Return the unit-sphere chord length between points ``radius`` metres apart, plus a small tolerance."""
    return 2 * math.sin(min(radius / EARTH_RADIUS, math.pi) / 2) + 1e-9


def _with_cube_key(locations: DataFrame, radius: float) -> DataFrame:
    return with_exprs(
        locations,
        **{
            axis: f"floor({coord_expr} / {double_literal(2 * _chord_length(radius))})"
            for axis, coord_expr in _CARTESIAN_AXIS_EXPRS.items()
        },
    )


def _explode_nearby_cubes(locations: DataFrame, radius: float) -> DataFrame:
    """Replicate each location to the eight cubes that may contain points within ``radius`` of it."""
    for axis, coord_expr in _CARTESIAN_AXIS_EXPRS.items():
        lower_cube_expr = (
            f"floor({coord_expr} / {double_literal(2 * _chord_length(radius))} - 0.5D)"
        )
        locations = with_exprs(
            locations,
            **{axis: f"explode(array({lower_cube_expr}, {lower_cube_expr} + 1))"},
        )
    return locations

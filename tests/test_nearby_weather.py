"""Tests for weather interpolation, checked against brute-force pairwise distances between fields."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import Tables, assert_rows_equal, thorough_case, parse_utc
from verdigrid.operators.nearby_weather import estimate_weather
from verdigrid.plans.fields import interpolate_weather
from verdigrid.sources.weather import READING_PATHS


def distance_metres(a: tuple, b: tuple) -> float:
    vector_a, vector_b = (
        np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
        for lat, lng in np.radians([a, b])
    )
    return (
        2
        * brute_force.EARTH_RADIUS
        * float(np.arcsin(np.linalg.norm(vector_a - vector_b) / 2))
    )


@pytest.mark.parametrize("lane_rows", [thorough_case(2048), 12])
def test_interpolation_handles_dense_sparse_and_antimeridian_fields(
    spark, spread, tmp_path, monkeypatch, lane_rows
):
    monkeypatch.setattr("verdigrid.operators.skew.LANE_ROWS", lane_rows)
    rng = random.Random(1)
    locations = [
        (50 + rng.gauss(0, scale), 8 + rng.gauss(0, scale))
        for scale in (0.003, 0.03, 0.5)
        for _ in range(25)
    ]
    locations += [
        *[locations[0]] * 7,
        (-17.0, 179.9),
        (-17.0, -179.9),
        (-17.1, -179.95),
        (0.0, 0.0),
    ]
    vertices = [
        {"field_id": i, "seq": 0, "lat": lat, "lng": lng}
        for i, (lat, lng) in enumerate(locations)
    ]
    requests = [
        (rng.randrange(len(locations) + 2), rng.randrange(72)) for _ in range(150)
    ] + [(len(locations) - 4, 80)]
    responses = []
    reports_by_day = defaultdict(lambda: defaultdict(list))
    for i, (field_id, hour) in enumerate(requests):
        fetched_at = parse_utc("2022-05-01") + timedelta(hours=hour)
        body = made_up.make_weather_body(temp=i) if i % 9 else "{}"
        responses.append(
            {
                "response_id": i,
                "field_id": field_id,
                "fetched_at": fetched_at,
                "body": body,
            }
        )
        if i % 9 and field_id < len(locations):
            reports_by_day[fetched_at.date()][field_id].append(i)

    expected = []
    for day, reports in reports_by_day.items():
        for field_id in set(range(len(locations))) - reports.keys():
            neighbours = sorted(
                (distance_metres(locations[field_id], locations[source_id]), source_id)
                for source_id in reports
            )
            if weights := {
                source_id: max(distance, 1) ** -2
                for distance, source_id in neighbours[:5]
                if distance <= 50_000
            }:
                mean = np.average(
                    [np.mean(reports[source_id]) for source_id in weights],
                    weights=list(weights.values()),
                )
                readings = {
                    "temperature": float(mean),
                    "humidity": 60.0,
                    "pressure": 1010.0,
                    "clouds": 12.0,
                }
                expected.append(
                    {
                        "field_id": field_id,
                        "weather_day": day,
                        "source_fields": list(weights),
                    }
                    | readings
                )
    source = Tables.write(
        tmp_path, field_vertices=vertices, weather_responses=responses + responses[:40]
    )
    assert_rows_equal(
        interpolate_weather(spark, source.path), expected, "field_id weather_day", 1e-6
    )


@pytest.mark.parametrize("lane_rows", [2048, 100])
def test_days_with_few_reports_avoid_pairwise_shuffle_and_use_all_cores(
    spark, monkeypatch, lane_rows
):
    monkeypatch.setattr("verdigrid.operators.skew.LANE_ROWS", lane_rows)
    monkeypatch.setattr("verdigrid.operators.nearby_weather._from_nearest", None)
    rng = random.Random(2)
    start_date = parse_utc("2022-05-01").date()
    locations = [
        (50 + rng.gauss(0, scale), 8 + rng.gauss(0, scale))
        for scale in (0.01, 0.6)
        for _ in range(150)
    ]
    locations += [*[locations[0]] * 7, (-17.0, 179.9), (-17.0, -179.9)]
    reports, expected = [], []
    for day_offset, sample_size in enumerate([1, 2, 3, 10, 40, 90, 90]):
        day, source_ids = start_date + timedelta(day_offset), {
            *rng.sample(range(len(locations) - 2), sample_size),
            len(locations) - 1,
        }
        reports += [
            (source_id, day, *[float(source_id + day_offset)] * 4)
            for source_id in source_ids
        ]
        for field_id in set(range(len(locations))) - source_ids:
            neighbours = sorted(
                (distance_metres(locations[field_id], locations[source_id]), source_id)
                for source_id in source_ids
            )
            if weights := {
                source_id: max(distance, 1) ** -2
                for distance, source_id in neighbours[:3]
                if distance <= 30_000
            }:
                mean = (
                    float(np.average(list(weights), weights=list(weights.values())))
                    + day_offset
                )
                base_row = {
                    "field_id": field_id,
                    "weather_day": day,
                    "source_fields": list(weights),
                }
                expected.append(base_row | dict.fromkeys(READING_PATHS, mean))
    fields_df = spark.createDataFrame(
        [(i, *location) for i, location in enumerate(locations)],
        ["field_id", "lat", "lng"],
    )
    actual_df = estimate_weather(
        fields_df,
        spark.createDataFrame(reports, ["field_id", "weather_day", *READING_PATHS]),
        30_000,
        3,
    )
    assert_rows_equal(actual_df, expected, "field_id weather_day", 1e-6)
    assert actual_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism

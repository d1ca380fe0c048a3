"""Tests for parsing and serializing polygon and weather JSON. The malformed inputs are synthetic."""

import json
from collections import defaultdict

import pytest

from tests.made_up import feature, make_weather_body
from tests.support import collect_rows
from verdigrid.plans.fields import polygons_to_geojson, weather_extract
from verdigrid.plans.summaries import polygons_from_geojson, zonal_summary
from verdigrid.sources.polygons import parse_polygons
from verdigrid.sources.weather import parse_weather

TRIANGLE = [[1, 2], [3.5, 4], [5e-1, -6]]
VALID_FEATURE = feature(TRIANGLE)
GEOMETRY = json.dumps(json.loads(VALID_FEATURE)["geometry"])

POLYGONS_BY_STATUS = {
    "ok": [
        VALID_FEATURE,
        f"\n {json.dumps(json.loads(VALID_FEATURE), indent=2)}\t\r\n",
        VALID_FEATURE.replace('"Feature"', "null")
        .replace("{}", "null")
        .replace('"Polygon"', "7"),
        VALID_FEATURE.replace("{}", r'{"a": "\"}] \\", "a": [{}]}'),
        VALID_FEATURE.replace('"geometry"', r'"geometry": 5, "geometry"'),
        VALID_FEATURE.replace('"coordinates"', '"coordinates": "none", "coordinates"'),
        feature(TRIANGLE[:1], [], TRIANGLE[1:]),
    ],
    "bad_json": [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{VALID_FEATURE}]",
        json.dumps(VALID_FEATURE),
        VALID_FEATURE[:-1],
        VALID_FEATURE + "}",
        VALID_FEATURE + VALID_FEATURE,
        f"{VALID_FEATURE},{VALID_FEATURE}",
        VALID_FEATURE + "]",
        VALID_FEATURE + ',"end"]',
        VALID_FEATURE + " x",
        VALID_FEATURE.replace('"', "'"),
        VALID_FEATURE.replace("3.5", "NaN"),
        VALID_FEATURE.replace("3.5", "03"),
        VALID_FEATURE.replace("{}", '{"a": 1,}'),
        VALID_FEATURE.replace("Feature", "a\nb"),
        VALID_FEATURE.replace("{}", "{} /* note */"),
    ],
    "bad_shape": [
        "{}",
        VALID_FEATURE.replace("properties", "Properties"),
        VALID_FEATURE.replace('"type": "Polygon", ', ""),
        VALID_FEATURE.replace("3.5", '"3.5"'),
        VALID_FEATURE.replace("3.5", "null"),
        VALID_FEATURE.replace("3.5", "true"),
        VALID_FEATURE.replace(GEOMETRY, "null"),
        VALID_FEATURE.replace(GEOMETRY, json.dumps(GEOMETRY)),
        VALID_FEATURE.replace(GEOMETRY, f"[{GEOMETRY}]"),
        VALID_FEATURE[:-1] + ', "geometry": 5}',
        feature([TRIANGLE]),
        feature(*TRIANGLE),
        feature(TRIANGLE, None),
        feature([*TRIANGLE, [1]]),
        feature([*TRIANGLE, []]),
    ],
    "too_few": [feature(), feature([]), feature([[1, 2], [99, 4]])],
    "out_of_range": [
        VALID_FEATURE.replace("3.5", "85.05111"),
        VALID_FEATURE.replace("-6", "-180.1"),
        VALID_FEATURE.replace("3.5", "1e999"),
    ],
}

WEATHER_BODIES_BY_REASON = {
    None: [
        make_weather_body(),
        make_weather_body("2805E-1"),
        make_weather_body('"first", "temp": 280.5'),
        '{"main": 1, "x": {"temp": 0},' + make_weather_body()[1:],
    ],
    "bad_json": [
        None,
        "",
        make_weather_body()[:-1],
        make_weather_body() + ",",
        f"[{make_weather_body()}]",
        make_weather_body("NaN"),
        make_weather_body("+1"),
    ],
    "no_temperature": [
        "{}",
        make_weather_body('"280.5"'),
        make_weather_body('"NaN"'),
        make_weather_body("null"),
        make_weather_body("true"),
        make_weather_body("[1]"),
        make_weather_body('1, "temp": null'),
        make_weather_body().replace("temp", "Temp"),
        make_weather_body()[:-1] + ', "main": 5}',
        make_weather_body()
        .replace('{"temp"', '[{"temp"')
        .replace('},"clouds"', '}],"clouds"'),
    ],
    "no_clouds": [
        make_weather_body().replace('{"all":12}', "12"),
        make_weather_body().replace('{"all":12}', json.dumps('{"all":12}')),
    ],
}


def make_cases_df(spark, payloads_by_outcome: dict, column: str):
    rows = [
        (outcome, payload)
        for outcome, payloads in payloads_by_outcome.items()
        for payload in payloads
    ]
    return spark.createDataFrame(rows, f"expected STRING, {column} STRING")


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_polygon_validation(spark):
    rows = parse_polygons(make_cases_df(spark, POLYGONS_BY_STATUS, "polygon")).collect()
    assert [
        (row.polygon, row.status) for row in rows if row.status != row.expected
    ] == []
    assert all(
        row.ring
        == ([(1, 2), (3.5, 4), (0.5, -6), (1, 2)] if row.status == "ok" else None)
        for row in rows
    )


def test_supports_longitude_first_axis_order(spark):
    polygon_df = make_cases_df(
        spark, {"ok": [feature([[100, 2], [101, 4], [102, -6]])]}, "polygon"
    )
    assert parse_polygons(polygon_df).first().status == "out_of_range"
    assert parse_polygons(polygon_df, axis_order="lnglat").first().ring == [
        (2, 100),
        (4, 101),
        (-6, 102),
        (2, 100),
    ]


def test_weather_validation(spark):
    rows = parse_weather(
        make_cases_df(spark, WEATHER_BODIES_BY_REASON, "body")
    ).collect()
    assert [(row.body, row.reason) for row in rows if row.reason != row.expected] == []
    assert {row[2:7] for row in rows} == {
        (True, 280.5, 60, 1010, 12),
        (False, None, None, None, None),
    }


def test_fail_fast_raises_on_invalid_polygon(spark, odd):
    with pytest.raises(ValueError, match="is refused"):
        polygons_from_geojson(spark, odd.path, fail_fast=True)


def test_features_round_trip(spark, plain_tables, tmp_path):
    vertices_by_field = defaultdict(dict)
    for vertex in sorted(
        plain_tables.rows("field_vertices"), key=lambda vertex: vertex["seq"]
    ):
        vertices_by_field[vertex["field_id"]][vertex["seq"]] = [
            vertex["lat"],
            vertex["lng"],
        ]
    rings = {
        field_id: list(points.values())
        for field_id, points in vertices_by_field.items()
    }
    rows = collect_rows(polygons_to_geojson(spark, plain_tables.path, tmp_path))
    assert {row["field_id"]: (row["vertices"], row["coordinates"]) for row in rows} == {
        field_id: (len(ring), ring) for field_id, ring in rings.items()
    }
    assert all(
        " " not in row["feature"]
        and json.dumps(json.loads(row["feature"])) == feature(row["coordinates"])
        for row in rows
    )
    written_features = {
        record.pop("id"): json.dumps(record)
        for record in read_json_lines(tmp_path / "features")
    }
    assert written_features == {
        field_id: feature(ring) for field_id, ring in rings.items()
    }


def test_weather_round_trip(spark, plain_tables, tmp_path):
    rows = collect_rows(weather_extract(spark, plain_tables.path, tmp_path))
    expected = {
        row["response_id"]: {
            "weather": {
                "temp": row["temperature"],
                "humidity": row["humidity"],
                "pressure": row["pressure"],
            },
            "clouds": {"all": row["clouds"]},
        }
        for row in rows
        if row["ok"]
    }
    assert {
        row["response_id"]: json.loads(row["weather_json"])
        for row in rows
        if row["weather_json"]
    } == expected
    assert {
        record.pop("response_id"): record
        for record in read_json_lines(tmp_path / "weather")
    } == expected
    assert spark.read.parquet(f"{tmp_path}/quarantine").where(
        "reason IS NOT NULL"
    ).count() == len(rows) - len(expected)


def test_summary_responses(spark, odd, tmp_path):
    rows = collect_rows(zonal_summary(spark, odd.path, tmp_path))
    expected = {
        row["request_id"]: {"total": row["total"], "histogram": row["hist"]}
        for row in rows
        if row["status"] != "bad_polygon"
    }
    assert {
        record.pop("request_id"): record
        for record in read_json_lines(tmp_path / "responses")
    } == expected
    reasons = {
        row["request_id"]: row["status"]
        for row in odd.defined("polygons_from_geojson").to_pylist()
    }
    rejected = {
        row["request_id"]: reasons[row["request_id"]]
        for row in rows
        if row["status"] == "bad_polygon"
    }
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/quarantine")
            .select("request_id", "reason")
            .collect()
        )
        == rejected
    )

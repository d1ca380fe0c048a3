"""Tests for the models, checked against NumPy where an exact result exists and on held-out data otherwise."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tests import brute_force, made_up
from tests.support import (
    BANDS,
    Tables,
    assert_rows_equal,
    rank_error,
    collect_rows,
    thorough_case,
    parse_utc,
)
from verdigrid.models.forest import SpectralForest
from verdigrid.plans import learning
from verdigrid.plans.fields import approx_field_percentiles
from verdigrid.storage.catalog import Catalog


def get_complete_cells(tables: Tables) -> dict:
    return {
        (layer, zoom, *cell): bands
        for (layer, zoom, _), cells in brute_force.merge_tiles_by_level(
            tables.rows("layer_tiles")
        ).items()
        for cell, bands in cells.items()
        if not np.isnan(bands).any()
    }


def build_time_series(tables: Tables) -> dict:
    series = defaultdict(list)
    for row in tables.defined("field_ndvi_series").to_pylist():
        series[row["field_id"], row["layer"], row["zoom"]].append(row)
    return series


def test_clusters_are_compact_and_ordered(spark, plain_tables, tmp_path):
    cells = get_complete_cells(plain_tables)
    rows = collect_rows(learning.cluster_cells(spark, plain_tables.path, tmp_path))
    classes = np.array([row.pop("spectral_class") for row in rows])
    assert sorted(tuple(row.values()) for row in rows) == sorted(cells)
    spectra = np.array([cells[tuple(row.values())] for row in rows])
    centroids = np.array(
        [spectra[classes == class_id].mean(axis=0) for class_id in range(6)]
    )
    squared_distances = ((spectra[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 3]) >= 0).all()
    assert (squared_distances.argmin(axis=1) == classes).mean() >= 0.95
    assert (
        np.choose(classes, squared_distances.T).sum()
        <= 0.6 * ((spectra - spectra.mean(axis=0)) ** 2).sum()
    )
    saved_centroids = (
        Catalog(spark, tmp_path)
        .read("centres")
        .orderBy("spectral_class")
        .select(*BANDS)
        .collect()
    )
    assert np.allclose(saved_centroids, centroids)


@pytest.mark.parametrize("spectra", [thorough_case(1), thorough_case(3), 6])
def test_rare_spectra_get_own_cluster_when_k_is_large_enough(spark, tmp_path, spectra):
    nir = [*range(1, spectra), *[0] * (257 - spectra)]
    tile = made_up.make_tile_row(1, **dict.fromkeys(BANDS[:3], [5] * 256), nir=nir)
    rows = (
        learning.cluster_cells(spark, Tables.write(tmp_path, layer_tiles=[tile]).path)
        .orderBy("gy", "gx")
        .collect()
    )
    assert [row.spectral_class for row in rows] == nir


def test_land_cover_accuracy_on_held_out_points(spark, sample, tmp_path):
    cells = get_complete_cells(sample)
    rows = collect_rows(learning.classify_land_cover(spark, sample.path, tmp_path))
    levels = {cell[:2] for cell in cells}
    expected = [
        {
            "point_id": point["point_id"],
            "layer": layer,
            "zoom": zoom,
            "cover": point["cover"],
            "held_out": point["point_id"] % 5 == 0,
        }
        for point in sample.rows("ground_points")
        for layer, zoom in levels
        if point["lat"] is not None
        and point["lng"] is not None
        and abs(point["lat"]) < 85.0511
        if (
            layer,
            zoom,
            *map(
                math.floor, brute_force.to_grid(point["lng"], point["lat"], 16 << zoom)
            ),
        )
        in cells
    ]
    accuracy = np.mean(
        [
            row["cover"] == row["predicted"]
            for row in rows
            if row["held_out"] and row["cover"]
        ]
    )
    assert_rows_equal(
        ({name: row[name] for name in expected[0]} for row in rows),
        expected,
        "point_id layer zoom",
    )
    assert accuracy >= 0.75
    assert spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )
    assert Catalog(spark, tmp_path / "cover").tiles().world_cells().count() == len(
        cells
    )
    assert {row["predicted"] for row in rows} <= set(
        SpectralForest.load(spark, f"{tmp_path}/model").labels
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path):
    def predict_with_labels(name, label_fn):
        points = [
            point | {"cover": label_fn(point)} for point in odd.rows("ground_points")
        ]
        source = Tables.write(
            tmp_path / name, layer_tiles=odd.rows("layer_tiles"), ground_points=points
        )
        return sorted(
            learning.classify_land_cover(spark, source.path).drop("cover").collect()
        )

    baseline = predict_with_labels("plain", lambda point: point["cover"])
    assert (
        predict_with_labels(
            "changed", lambda point: point["cover"] if point["point_id"] % 5 else "moon"
        )
        == baseline
    )
    untrained_rows = predict_with_labels(
        "unlabelled", lambda point: None if point["point_id"] % 5 else "moon"
    )
    assert {row.predicted for row in untrained_rows} == {None}


def test_cloud_detection_accuracy_on_held_out_scenes(spark, plain_tables, tmp_path):
    rows = collect_rows(learning.detect_clouds(spark, plain_tables.path, tmp_path))
    expected = []
    labelled_count = 0
    for folder in brute_force.group_scene_folders(plain_tables.rows("scene_files")):
        if raster := folder.stacked():
            valid_mask = ~np.isnan(raster.cells).any(axis=0)
            has_qa_band = bool(folder.stacked(["4", "QA"]))
            labelled_count += has_qa_band
            expected.append(
                {
                    "layer": folder.layer,
                    "scene": folder.scene,
                    "cells": valid_mask.sum(),
                    "labelled": has_qa_band,
                }
                | {"held_out": has_qa_band and labelled_count % 3 == 0}
                | {
                    "flagged": (
                        (folder.band("QA").stored[0][valid_mask] & 16 > 0).sum()
                        if has_qa_band
                        else None
                    )
                }
            )
    assert_rows_equal(
        ({name: row[name] for name in expected[0]} for row in rows),
        expected,
        "layer scene",
    )
    cells, flagged, predicted, true_positives = (
        sum(row[name] for row in rows if row["held_out"])
        for name in ("cells", "flagged", "predicted", "hits")
    )
    assert 1 - (flagged + predicted - 2 * true_positives) / cells >= 0.93
    assert flagged < 0.05 * cells or 2 * true_positives / (predicted + flagged) >= 0.8
    masks = collect_rows(spark.read.parquet(f"{tmp_path}/masks"))
    assert sum(mask["cloud"].count(True) for mask in masks) == sum(
        row["predicted"] for row in rows
    )


def test_principal_components(spark, tables, tmp_path):
    spectra_by_level, expected = defaultdict(list), []
    for (layer, zoom, *_), bands in get_complete_cells(tables).items():
        spectra_by_level[layer, zoom].append(bands)
    for (layer, zoom), spectra in spectra_by_level.items():
        _, singular_values, eigenvectors = np.linalg.svd(
            spectra - np.mean(spectra, axis=0), full_matrices=False
        )
        eigenvalues = singular_values**2 / (len(spectra) - 1)
        for i, vector in enumerate(eigenvectors if eigenvalues.any() else []):
            weights = vector * np.sign(vector[np.abs(vector).argmax()])
            expected.append(
                {
                    "layer": layer,
                    "zoom": zoom,
                    "component": i + 1,
                    "cells": len(spectra),
                    "eigenvalue": eigenvalues[i],
                }
                | {"explained": eigenvalues[i] / eigenvalues.sum()}
                | {f"{band}_weight": weight for band, weight in zip(BANDS, weights)}
            )
    assert_rows_equal(
        learning.band_components(spark, tables.path, tmp_path),
        expected,
        "layer zoom component",
    )
    variance_df = (
        Catalog(spark, tmp_path)
        .tiles()
        .world_cells()
        .groupBy("layer", "zoom")
        .agg({"component2": "var_samp"})
    )
    expected_variances = {
        (row["layer"], row["zoom"]): row["eigenvalue"]
        for row in expected
        if row["component"] == 2
    }
    assert {row[:2]: row[2] for row in variance_df.collect()} == pytest.approx(
        expected_variances
    )


def test_seasonal_fit_matches_least_squares(spark, plain_tables):
    expected = []
    for (field_id, layer, zoom), readings in build_time_series(plain_tables).items():
        if (
            len({reading["instant"].utctimetuple().tm_yday for reading in readings})
            >= 6
        ):
            days = [
                (reading["instant"] - parse_utc("2022-01-01")).total_seconds() / 86400
                for reading in readings
            ]
            phase = np.array(days) * math.tau / 365.25
            values = [reading["mean_ndvi"] for reading in readings]
            design_matrix = np.stack(
                [np.ones(len(phase)), np.cos(phase), np.sin(phase)], axis=1
            )
            intercept, a, b = np.linalg.lstsq(design_matrix, values)[0]
            expected.append(
                {
                    "field_id": field_id,
                    "layer": layer,
                    "zoom": zoom,
                    "readings": len(readings),
                    "base_level": intercept,
                }
                | {
                    "amplitude": math.hypot(a, b),
                    "peak_day": math.atan2(b, a) / math.tau % 1 * 365.25,
                }
                | {
                    "rmse": math.sqrt(
                        np.mean((design_matrix @ (intercept, a, b) - values) ** 2)
                    )
                }
            )
    assert_rows_equal(
        learning.fit_field_seasons(spark, plain_tables.path),
        expected,
        "field_id layer zoom",
    )


def test_forecast_outperforms_persistence_baseline(spark, sample, tmp_path):
    rows = collect_rows(learning.forecast_field_ndvi(spark, sample.path, tmp_path))
    rmses = [
        math.sqrt(
            np.mean([(row[prediction_col] - row["mean_ndvi"]) ** 2 for row in rows])
        )
        for prediction_col in ("predicted", "previous_mean")
    ]
    assert rmses[0] < 0.9 * rmses[1]
    assert spark.read.parquet(f"{tmp_path}/errors").first() == pytest.approx(
        (len(rows), *rmses)
    )
    columns = list(rows[0])[:-1]
    expected = [
        row
        for row in sample.defined("field_ndvi_series").to_pylist()
        if row["instant"] >= parse_utc("2023-07-01") and row["previous_instant"]
    ]
    assert_rows_equal(
        *(
            [{name: row[name] for name in columns} for row in dataset]
            for dataset in (rows, expected)
        ),
        "field_id layer zoom instant",
    )


def test_forecast_does_not_leak_imagery_from_target_instant(spark, odd, tmp_path):
    def run_forecast(source, **options):
        return collect_rows(
            learning.forecast_field_ndvi(spark, source.path, **options).drop(
                "mean_ndvi"
            )
        )

    tiles = [
        (
            tile | {"red": tile["nir"], "nir": tile["red"]}
            if tile["instant"] == made_up.INSTANTS[-1]
            else tile
        )
        for tile in odd.rows("timed_tiles")
    ]
    modified_source = Tables.write(
        tmp_path,
        timed_tiles=tiles,
        **{name: odd.rows(name) for name in ("field_vertices", "weather_responses")},
    )
    assert_rows_equal(
        run_forecast(modified_source), run_forecast(odd), "field_id layer zoom instant"
    )
    assert all(
        row["predicted"] == row["previous_mean"]
        for row in run_forecast(odd, since="2020-01-01")
    )


def test_field_percentiles_are_within_rank_error_bound(spark, plain_tables):
    groups = plain_tables.query(
        """SELECT field_id, layer, zoom, year(make_timestamp(epoch_us(instant))) AS image_year, list(ndvi) AS ndvi
           FROM timed_field_cells WHERE ndvi IS NOT NULL GROUP BY ALL"""
    )
    readings = {
        tuple(group.values())[:4]: np.array(group["ndvi"])
        for group in groups.to_pylist()
    }
    rows = collect_rows(approx_field_percentiles(spark, plain_tables.path))
    assert len(rows) == len(readings)
    for row in rows:
        values = readings[tuple(row.values())[:4]]
        assert row["readings"] == len(values) and row["p10"] <= row["p50"] <= row["p90"]
        for percentile in (10, 50, 90):
            assert rank_error(values, row[f"p{percentile}"], percentile / 100) <= 0.02


def test_forest_supports_many_classes(spark):
    cells_df = spark.range(1500).selectExpr(
        *(f"id % 150 AS {band}" for band in BANDS), "string(id % 150) AS cover"
    )
    model = SpectralForest.fit(cells_df, "cover", trees=1, depth=3)
    assert (
        len(model.labels) == 150
        and model.predict(cells_df).where("code IS NOT NULL").count() == 1500
    )


def test_forecast_is_independent_of_shuffle_partitioning(spark, odd, tmp_path, request):
    # Replicate each layer three times so that every field has several readings at the same instant.
    tiles = [
        tile | {"layer": f"{tile['layer']} {copy}"}
        for tile in odd.rows("timed_tiles")
        for copy in range(3)
    ]
    other_tables = {
        name: odd.rows(name) for name in ("field_vertices", "weather_responses")
    }
    source = Tables.write(tmp_path, timed_tiles=tiles, **other_tables)
    baseline = collect_rows(learning.forecast_field_ndvi(spark, source.path))
    request.getfixturevalue("spread")
    assert_rows_equal(
        learning.forecast_field_ndvi(spark, source.path),
        baseline,
        "field_id layer zoom instant",
        1e-6,
    )


def test_forest_rejects_high_cardinality_label(spark):
    cells_df = spark.range(5000).selectExpr("id", *(f"1 AS {band}" for band in BANDS))
    with pytest.raises(ValueError, match="more than 1000 different values"):
        SpectralForest.fit(cells_df, "id", trees=1, depth=1)


def test_clustering_trains_on_all_cells_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    def fit_spy(estimator, vectors_df):
        partition_sizes_df = (
            vectors_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(row["count"] for row in partition_sizes_df.collect())
        return original_fit(estimator, vectors_df)

    partition_sizes, original_fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", fit_spy)
    monkeypatch.setattr("verdigrid.models.clusters.TASK_CELLS", 1024)
    source = Tables.write(
        tmp_path, layer_tiles=[made_up.make_tile_row(x, x=x, gaps=0) for x in range(32)]
    )
    cells = collect_rows(learning.cluster_cells(spark, source.path))
    assert (
        len(cells) == sum(partition_sizes) == 32 * 256
        and max(partition_sizes) <= 2 * 1024
    )
    assert {cell["spectral_class"] for cell in cells} == set(range(6))

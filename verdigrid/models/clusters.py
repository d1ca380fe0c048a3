"""Unsupervised spectral classification with k-means."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row

from verdigrid.functions.cells import all_valid
from verdigrid.functions.sql import double_literal, aliased_exprs, with_exprs
from verdigrid.models.forest import build_feature_vector
from verdigrid.operators.algebra import map_tiles
from verdigrid.storage.scratch import checkpoint, materialize_with_stats
from verdigrid.tiles import TileSet

# A cell takes far more memory as a feature vector than in a tile, so partitions are sized by cell count.
TASK_CELLS = 1 << 19


def cluster_spectral_classes(
    tiles: TileSet, num_classes: int, max_iterations: int
) -> tuple[TileSet, DataFrame]:
    """Cluster the cells of merged tiles, using only cells that are valid in every band.

    Returns tiles with a ``spectral_class`` band, and a DataFrame of each class's cell count and band means.
    Classes are numbered in ascending order of the last band's mean. No class is empty as long as there
    are enough distinct spectra.
    """
    tiles, bands = _repartition_by_cell_count(tiles), tiles.bands
    cells_df = tiles.cells().where(all_valid(*bands)).select(*bands)
    centroids, cluster_stats = np.zeros((1, len(bands))), []
    if not cells_df.isEmpty():
        kmeans = KMeans(k=num_classes, maxIter=max_iterations, tol=1.0, seed=1)
        centroids = np.array(
            kmeans.fit(cells_df.select(build_feature_vector(bands))).clusterCenters()
        )
        cluster_stats = _compute_cluster_stats(cells_df, centroids)
        if len(cluster_stats) < num_classes:
            centroids = _reseed_empty_clusters(
                cells_df, centroids[[row.seed for row in cluster_stats]], num_classes
            )
            cluster_stats = _compute_cluster_stats(cells_df, centroids)

    cluster_stats.sort(key=lambda row: row.centre[::-1])
    class_ids = np.zeros(len(centroids))
    class_ids[[row.seed for row in cluster_stats]] = range(len(cluster_stats))

    def classify(values: np.ndarray) -> np.ndarray:
        distances = ((values - centroids[:, :, None, None]) ** 2).sum(axis=1)
        return np.where(
            np.isnan(distances[0]), np.nan, class_ids[distances.argmin(axis=0)]
        )

    class_summary = pa.table(
        {
            "spectral_class": pa.array(range(len(cluster_stats)), pa.int32()),
            "cells": pa.array([row.cells for row in cluster_stats], pa.int64()),
            **{
                band: pa.array([row.centre[i] for row in cluster_stats], pa.float64())
                for i, band in enumerate(bands)
            },
        }
    )
    return map_tiles(tiles, classify, ["spectral_class"]).convert(
        "INT"
    ), cells_df.sparkSession.createDataFrame(class_summary)


def _repartition_by_cell_count(tiles: TileSet) -> TileSet:
    """Materialize the tiles, repartitioning if needed to keep each partition within about ``TASK_CELLS`` cells."""
    materialized = materialize_with_stats(tiles.frame)
    num_partitions = -(-materialized.rows * tiles.tile_cells // TASK_CELLS)
    if num_partitions <= materialized.frame.rdd.getNumPartitions():
        return tiles.with_frame(materialized.frame)
    return tiles.with_frame(
        checkpoint(materialized.frame.repartition(num_partitions, *tiles.keys))
    )


def _squared_distance_expr(bands: list[str], centroid: np.ndarray) -> str:
    return " + ".join(
        f"({band} - {double_literal(value)}) * ({band} - {double_literal(value)})"
        for band, value in zip(bands, centroid)
    )


def _compute_cluster_stats(cells_df: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Return each non-empty cluster's centroid index (``seed``), cell count and band means (``centre``)."""
    bands = cells_df.columns
    distance_exprs = {
        f"d{i}": _squared_distance_expr(bands, centroid)
        for i, centroid in enumerate(centroids)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {i}" for i, name in enumerate(distance_exprs)
    )
    assigned_df = with_exprs(
        with_exprs(cells_df, **distance_exprs),
        seed=f"CASE least(d0, {', '.join(distance_exprs)}) {when_clauses} END",
    )
    mean_exprs = ", ".join(f"avg({band})" for band in bands)
    return (
        assigned_df.groupBy("seed")
        .agg(*aliased_exprs(cells="count(*)", centre=f"array({mean_exprs})"))
        .collect()
    )


def _reseed_empty_clusters(
    cells_df: DataFrame, nonempty_centroids: np.ndarray, num_classes: int
) -> np.ndarray:
    """Choose new centroids when k-means leaves clusters empty, which can happen with few distinct spectra.

    Each non-empty centroid is snapped to its nearest cell, and the rest are added by farthest-point sampling.
    Every centroid is then a distinct cell's spectrum, so no cluster can be empty.
    """
    bands = cells_df.columns

    def select_spectrum(agg_func: str, centroids: Iterable) -> tuple[float, ...]:
        min_distance_expr = f"array_min(array({', '.join(_squared_distance_expr(bands, centroid) for centroid in centroids)}))"
        return tuple(
            cells_df.selectExpr(
                f"{agg_func}(array({', '.join(bands)}), {min_distance_expr})"
            ).first()[0]
        )

    new_centroids = {
        select_spectrum("min_by", [centroid]) for centroid in nonempty_centroids
    }
    while (
        len(new_centroids) < num_classes
        and (farthest := select_spectrum("max_by", new_centroids)) not in new_centroids
    ):
        new_centroids.add(farthest)
    return np.array(sorted(new_centroids), float)

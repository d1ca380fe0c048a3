"""Principal component analysis (PCA) of the bands, per layer and zoom level."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.cells import all_valid
from verdigrid.functions.sql import aliased_exprs
from verdigrid.operators.skew import lookup_join
from verdigrid.tiles import LEVEL_KEY, TileSet


def compute_principal_axes(tiles: TileSet) -> DataFrame:
    """Compute the principal axes of each level from the cells that are valid in every band.

    Returns one row per level with at least two distinct spectra, holding the number of ``cells``, the
    band ``means``, the ``eigenvalues`` of the sample covariance in descending order, and the concatenated
    unit eigenvectors as ``weights``. Each eigenvector is signed so that its largest-magnitude weight is
    positive. Only the aggregated moments are shuffled.
    """
    bands = tiles.bands
    covariance_exprs = ", ".join(
        f"covar_samp({a}, {b})" for a, b in combinations_with_replacement(bands, 2)
    )
    moments_df = (
        tiles.cells()
        .where(all_valid(*bands))
        .groupBy(*LEVEL_KEY)
        .agg(
            *aliased_exprs(
                cells="count(*)",
                varied=" OR ".join(f"min({band}) < max({band})" for band in bands),
                means=f"array({', '.join(f'avg({band})' for band in bands)})",
                covariances=f"array({covariance_exprs})",
            )
        )
    )

    def decompose_covariance(level: Record) -> Iterator[Record]:
        covariance = np.zeros((len(bands), len(bands)))
        covariance[np.triu_indices(len(bands))] = level["covariances"]
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, "U")
        eigenvectors = eigenvectors.T[::-1]
        signs = np.sign(
            np.take_along_axis(
                eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
            )
        )
        yield level | {
            "eigenvalues": np.maximum(eigenvalues[::-1], 0),
            "weights": eigenvectors * signs,
        }

    schema = derive_schema(
        moments_df,
        [*LEVEL_KEY, "cells", "means"],
        "eigenvalues ARRAY<DOUBLE>, weights ARRAY<DOUBLE>",
    )
    return flat_map_records(moments_df.where("varied"), decompose_covariance, schema)


def project_onto_axes(tiles: TileSet, axes: DataFrame) -> TileSet:
    """Project mean-centred cells onto their level's principal axes, as bands ``component1``, ``component2``, etc."""
    bands = tiles.bands
    component_names = tuple(f"component{i + 1}" for i in range(len(tiles.bands)))

    def project_tile(tile: Record) -> Iterator[Record]:
        centred = (
            np.array([tile[band] for band in bands], float) - tile["means"][:, None]
        )
        yield tile | dict(
            zip(component_names, tile["weights"].reshape(len(bands), -1) @ centred)
        )

    joined_df = lookup_join(
        tiles.frame, axes.select(*LEVEL_KEY, "means", "weights"), LEVEL_KEY, ["x", "y"]
    )
    schema = derive_schema(
        tiles.frame,
        tiles.labels,
        ", ".join(f"{name} ARRAY<DOUBLE>" for name in component_names),
    )
    return tiles.with_frame(
        flat_map_records(joined_df, project_tile, schema), bands=component_names
    )

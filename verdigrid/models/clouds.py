"""Cloud masking with a model trained on the scenes that have a quality band."""

from pyspark.sql import DataFrame

from verdigrid.functions.cells import all_valid
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.models.forest import SpectralForest
from verdigrid.operators.skew import with_row_number
from verdigrid.sources.scene_folders import CLOUD_FLAG, SCENE_KEY
from verdigrid.tiles import BANDS, TileSet, cells_to_tiles

_CLOUD_FLAG_EXPR = f"int(qa) & {CLOUD_FLAG} != 0"


def with_holdout_split(scenes: DataFrame, holdout_interval: int) -> DataFrame:
    """Flag scenes with a quality band as ``labelled``, and every ``holdout_interval``-th of those, by name, as ``held_out``."""
    numbered_df = with_row_number(
        with_exprs(scenes, unlabelled="NOT has_quality"), ["unlabelled", *SCENE_KEY]
    )
    return with_exprs(
        numbered_df,
        labelled="has_quality",
        held_out=f"has_quality AND row_number % {int(holdout_interval)} = 0",
    )


def fit_cloud_model(tiles: TileSet) -> SpectralForest:
    """Train a classifier for the ``qa`` cloud flag on all cells where ``qa`` and the four spectral bands are valid."""
    return SpectralForest.fit(
        tiles.cells().where(all_valid(*BANDS, "qa")), _CLOUD_FLAG_EXPR, trees=1, depth=6
    )


def predict_cloud_masks(tiles: TileSet, model: SpectralForest) -> TileSet:
    """Return tiles with a predicted ``cloud`` band and, for comparison, a ``flagged`` band derived from ``qa``."""
    # A model fitted without training data classifies every cell as cloud-free.
    is_cloud = model.label("BOOLEAN").eqNullSafe(True)
    cells_df = model.predict(tiles.cells().where(all_valid(*BANDS))).withColumn(
        "cloud", is_cloud
    )
    label_columns = [name for name in tiles.labels if name in cells_df.columns]
    return cells_to_tiles(
        with_exprs(cells_df, flagged=_CLOUD_FLAG_EXPR),
        label_columns,
        tiles.layout,
        ["cloud", "flagged"],
    )


def compute_mask_agreement(scenes: DataFrame, masks: TileSet) -> DataFrame:
    """Count each scene's classified ``cells`` and how many are ``flagged``, ``predicted`` as cloud, or both (``hits``)."""
    count_exprs = aliased_exprs(
        cells="count(cloud)",
        flagged="count_if(flagged)",
        predicted="count_if(cloud)",
        hits="count_if(cloud AND flagged)",
    )
    totals_df = masks.cells().groupBy(*SCENE_KEY).agg(*count_exprs)
    totals_df = (
        scenes.select(*SCENE_KEY, "labelled", "held_out")
        .join(totals_df, list(SCENE_KEY), "left")
        .fillna(0)
    )
    totals_df = with_exprs(
        totals_df,
        flagged="IF(labelled, flagged, NULL)",
        hits="IF(labelled, hits, NULL)",
    )
    return totals_df.select(
        *SCENE_KEY, "cells", "labelled", "held_out", "flagged", "predicted", "hits"
    )

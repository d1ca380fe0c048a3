"""Land cover classification, trained on labelled ground-truth points."""

from pyspark.sql import DataFrame

from verdigrid.functions.cells import all_valid
from verdigrid.functions.sql import aliased_exprs
from verdigrid.models.forest import SpectralForest
from verdigrid.storage.scratch import checkpoint
from verdigrid.tiles import BANDS, LEVEL_KEY, POSITION_KEY, TileSet, cells_to_tiles

_SAMPLES_PER_TASK = 20_000


def fit_land_cover(samples_df: DataFrame) -> SpectralForest:
    """Train a classifier for ``cover`` on points with the band values of their cells."""
    # Bootstrap sampling depends on row order, so fix the partitioning and sort order to make training deterministic.
    num_partitions = samples_df.count() // _SAMPLES_PER_TASK + 1
    sorted_df = samples_df.repartition(num_partitions, "point_id").sortWithinPartitions(
        "point_id", *LEVEL_KEY
    )
    return SpectralForest.fit(checkpoint(sorted_df), "cover", trees=12, depth=7)


def predict_land_cover(tiles: TileSet, model: SpectralForest) -> TileSet:
    """Predict the land cover ``code`` for every cell of the merged tiles that has data in all bands."""
    return cells_to_tiles(
        model.predict(tiles.cells().where(all_valid(*BANDS))),
        POSITION_KEY,
        tiles.layout,
        ["code"],
    )


def compute_confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count the labelled ``points`` for each pair of actual ``cover`` and ``predicted`` cover."""
    return (
        predictions_df.where("cover IS NOT NULL")
        .groupBy("cover", "predicted")
        .agg(*aliased_exprs(points="count(*)"))
    )


def accuracy(confusion_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_confusion_counts` into one row with the point count and accuracy."""
    return confusion_df.agg(
        *aliased_exprs(
            points="sum(points)",
            accuracy="sum(IF(cover = predicted, points, 0)) / sum(points)",
        )
    )

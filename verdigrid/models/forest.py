"""Random forest classifier that predicts cell labels from spectral bands."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.cells import ndvi
from verdigrid.storage.files import Location
from verdigrid.tiles import BANDS

# Every tree node stores a count per class, so columns with higher cardinality are rejected as labels.
MAX_CLASSES = 1000

# Trees split on one feature at a time, so normalised band differences are precomputed as features.
_CONTRAST_BAND_PAIRS = (
    ("red", "nir"),
    ("green", "nir"),
    ("red", "green"),
    ("blue", "red"),
)
SPECTRAL_FEATURES = (
    *BANDS,
    *(f"coalesce({ndvi(*pair)}, 0)" for pair in _CONTRAST_BAND_PAIRS),
)


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into the ``features`` vector column that MLlib expects."""
    feature_exprs = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(F.expr(f"array({feature_exprs})")).alias("features")


@dataclass(frozen=True)
class SpectralForest:
    """Sorted training ``labels`` and the fitted ``forest``, which is None if there are fewer than two labels."""

    labels: list
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(cls, cells_df: DataFrame, label_expr: str, trees: int, depth: int) -> Self:
        """Train a classifier for ``label_expr`` on rows that have all four bands.

        Raises ``ValueError`` if there are more than ``MAX_CLASSES`` distinct labels.
        """
        training_df = cells_df.selectExpr(*BANDS, f"{label_expr} AS label")
        labels = sorted(
            row.label
            for row in training_df.select("label").distinct().take(MAX_CLASSES + 1)
        )
        if len(labels) > MAX_CLASSES:
            raise ValueError(
                f"{label_expr} has more than {MAX_CLASSES} different values"
            )
        if len(labels) < 2:
            return cls(labels, None)
        # Declare at least three classes: a binary model carries a summary that Spark can't serialise
        # for tasks once the session has observed metrics.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(labels), 3)}
        }
        label_index = (F.array_position(F.lit(labels), F.col("label")) - 1).alias(
            "label", metadata=label_metadata
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=3, seed=1
        )
        forest = classifier.fit(
            training_df.select(build_feature_vector(SPECTRAL_FEATURES), label_index)
        )
        return cls(labels, forest.setRawPredictionCol("").setProbabilityCol(""))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        labels = json.loads(Location(spark, f"{path}/labels.json").read_text())
        return cls(
            labels,
            (
                RandomForestClassificationModel.load(f"{path}/forest")
                if len(labels) > 1
                else None
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.forest:
            self.forest.save(f"{path}/forest")
        Location(spark, f"{path}/labels.json").publish_text(json.dumps(self.labels))

    def predict(self, cells_df: DataFrame) -> DataFrame:
        """Add ``code``, the index in ``labels`` of each row's predicted label, or null if there are no labels."""
        if self.forest is None:
            return cells_df.withColumn(
                "code", F.lit(0 if self.labels else None).cast("int")
            )
        scored_df = self.forest.transform(
            cells_df.select("*", build_feature_vector(SPECTRAL_FEATURES))
        )
        return scored_df.selectExpr(*cells_df.columns, "int(prediction) AS code")

    def label(self, sql_type: str) -> Column:
        """Decode the ``code`` column into its label, cast to ``sql_type``."""
        return F.get(F.lit(self.labels).cast(f"ARRAY<{sql_type}>"), "code")

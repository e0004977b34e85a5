"""Random forest regression of AQI on weather features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.examples import (
    DEFAULT_SEED,
    Holdout,
    assemble_features,
    build_labelled_examples,
    pair_count,
    build_training_set,
)
from hazeline.schema import FEATURES
from hazeline.sources.folders import Folder

METADATA_FILE = "forest.json"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Splits use variance impurity and a third of the features per node."""

    trees: int = 30
    depth: int = 10
    bins: int = 32
    seed: int = DEFAULT_SEED

    def for_mllib(self) -> dict:
        """Return the keyword arguments shared by all MLlib tree estimators."""
        return {
            "maxBins": self.bins,
            "seed": self.seed,
            "weightCol": "weight",
            # Caching each example's node ID avoids traversing from the root at every level.
            "cacheNodeIds": True,
            "checkpointInterval": 20,
        }


@dataclass(frozen=True)
class Forest:
    """A trained forest with its feature columns and minimum and maximum training label.

    If there were no training examples, ``model`` is None and predictions are null.
    """

    features: Sequence[str]
    label_range: Sequence[float] | None = None
    model: RandomForestRegressionModel | None = None

    @property
    def is_trained(self) -> bool:
        return self.model is not None

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions to a batch or streaming DataFrame. Feature columns must be non-null."""
        if not self.is_trained:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        # Clip to the label range: on tiny inputs, a tree with an empty bootstrap sample predicts 0.
        min_label, max_label = map(F.lit, self.label_range)
        clipped = F.least(
            F.greatest(self.model.getPredictionCol(), min_label), max_label
        )
        predictions = self.model.transform(assemble_features(df, self.features))
        return predictions.select(*df.columns, clipped.alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a new directory."""
        if self.is_trained:
            self.model.write().session(spark).save(f"{path}/model")
        metadata = {"features": list(self.features), "label_range": self.label_range}
        Folder(spark, path).publish_text(METADATA_FILE, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by ``save``."""
        metadata = json.loads(Folder(spark, path).read_text(METADATA_FILE))
        if metadata["label_range"]:
            metadata["model"] = (
                RandomForestRegressionModel.read().session(spark).load(f"{path}/model")
            )
        return cls(**metadata)


def train_forest(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Train a forest to predict ``label`` from continuous features, using ``weight`` if present.

    The examples are scanned more than once, so they should be materialized.
    """
    training_set = build_training_set(examples, features)
    if training_set is None:
        return Forest(features)
    regressor = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        impurity="variance",
        featureSubsetStrategy="onethird",
        predictionCol="_mean_vote",
        **settings.for_mllib(),
    )
    return Forest(features, training_set.label_range, training_set.fit(regressor))


def score_test_pairs(forest: Forest, holdout: Holdout) -> DataFrame:
    """Return each test pair with its ``label`` and ``prediction``, or no rows if untrained.

    Each report is scored once, regardless of how many readings it joins to.
    """
    predictions = build_labelled_examples(
        holdout.pairs_of(forest.predict(holdout.test))
    )
    return predictions.filter(F.lit(forest.is_trained))


def feature_importances(forest: Forest, examples: DataFrame) -> DataFrame:
    """Return each feature's share of the variance the forest explains in its weighted examples."""
    model = forest.model
    importances = model.featureImportances.toArray().tolist() if model else []
    return (
        examples.agg(pair_count().alias("n_train"))
        .select("n_train", F.posexplode(F.lit(importances).cast("array<double>")))
        .select(
            F.get(F.lit(list(forest.features)), "pos").alias("measure"),
            (F.col("pos") + 1).alias("feature_no"),
            F.col("col").alias("importance"),
            "n_train",
            F.lit(model.getNumTrees if model else 0).alias("n_trees"),
        )
    )

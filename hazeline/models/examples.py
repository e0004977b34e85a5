"""Labelled examples and train/test splits."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import DAY, period_number
from hazeline.operators.pairs import Pairs
from hazeline.schema import FEATURES
from hazeline.workspace import materialize

DEFAULT_SEED = 42
TRAIN_PERCENT = 70

# The minimum number of examples that justifies a separate task, and the maximum per task.
EXAMPLES_PER_TASK = (5_000, 500_000)
# Above this many examples per core, a single fit saturates the cluster.
LARGE_FIT_PER_CORE = 200_000
# With node IDs cached for 30 trees, this many examples use about 1.5 GB of cache per core.
MAX_TRACKED_PER_CORE = 3_000_000

_large_fit_lock = Lock()


def build_labelled_examples(pairs: Pairs) -> DataFrame:
    """Return one example per pair, with its AQI as ``label``."""
    return pairs.rows().withColumn("label", F.col("aqi").cast("double"))


def build_weighted_examples(pairs: Pairs) -> DataFrame:
    """Aggregate the pairs into one weighted example per matched report.

    ``weight`` is the pair count, ``label`` the mean AQI and ``label_spread`` its variance. A
    least-squares fit on these is equivalent to one on the pairs, and the row count doesn't grow
    with the number of readings per timestamp.
    """
    return pairs.reports_with(
        F.count("*").cast("double").alias("weight"),
        F.avg("aqi").alias("label"),
        F.var_pop("aqi").alias("label_spread"),
    )


def assemble_features(
    examples: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the given columns, in order and unscaled, into the ``features`` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``features``, ``label``, ``weight``) and their minimum and maximum label."""

    rows: DataFrame
    label_range: Sequence[float]
    per_core: float

    def fit(self, estimator: Estimator) -> Model:
        """Fit a model to the rows. Large fits run one at a time.

        Tree estimators cache their examples and scan them at every level, so concurrent fits
        would evict each other's data to disk. Very large fits also disable node ID caching:
        traversing from the root produces the same trees in less than half the memory.
        """
        if self.per_core > MAX_TRACKED_PER_CORE and estimator.hasParam("cacheNodeIds"):
            estimator = estimator.copy().setCacheNodeIds(False)
        with _large_fit_lock if self.per_core > LARGE_FIT_PER_CORE else nullcontext():
            return estimator.fit(self.rows)


def build_training_set(
    examples: DataFrame, features: Sequence[str]
) -> TrainingSet | None:
    """Prepare examples for MLlib, or return None if there are none.

    Training costs far more per row than a scan, so examples are repartitioned by row count rather
    than bytes, in full waves of one task per core. Partitions are sorted so that a lost partition
    gets the same bootstrap sample when it is recomputed.
    """
    count, *label_range = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not count:
        return None
    cores = examples.sparkSession.sparkContext.defaultParallelism
    min_per_task, max_per_task = EXAMPLES_PER_TASK
    waves = math.ceil(count / (cores * max_per_task))
    num_partitions = min(cores * waves, math.ceil(count / min_per_task))
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1.0)
    selected_df = examples.select(*features, "label", weight.alias("weight"))
    partitioned_df = selected_df.repartition(num_partitions).sortWithinPartitions(
        *selected_df.columns
    )
    return TrainingSet(
        assemble_features(partitioned_df, features), label_range, count / cores
    )


def split_train_test(
    examples: DataFrame, keys: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, which is 'train' for a random 70% of rows and 'test' for the rest.

    With ``keys``, the split is a hash of those columns, so rows with the same key always land in
    the same split regardless of other rows. Without keys, rows are sampled independently and the
    result is materialized so that re-reads and task retries can't reassign a row.
    """
    if keys:
        is_train = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(100)) < TRAIN_PERCENT
    else:
        is_train = F.rand(seed) < TRAIN_PERCENT / 100
    split_df = examples.withColumn("split", F.when(is_train, "train").otherwise("test"))
    return split_df if keys else materialize(split_df, "split")


def get_first_test_day(df: DataFrame, day_col: Column) -> int:
    """Return the first day number after the earliest 70% (rounded down) of distinct days."""
    days = sorted(day for (day,) in df.select(day_col).distinct().collect())
    return days[len(days) * TRAIN_PERCENT // 100] if days else 0


@dataclass(frozen=True)
class Holdout:
    """Weighted train and test examples, with their source pairs."""

    train: DataFrame
    test: DataFrame
    pairs: Pairs

    def pairs_of(self, examples: DataFrame) -> Pairs:
        """Return the pairs underlying the given weighted examples."""
        return replace(
            self.pairs, weather=examples.drop("weight", "label", "label_spread")
        )


def split_holdout_by_day(pairs: Pairs) -> Holdout:
    """Split chronologically, so that models are tested on unseen days."""
    with pairs.sized_shuffles():
        examples = materialize(build_weighted_examples(pairs), "examples")
    is_test = (
        F.col("ts")
        >= get_first_test_day(examples, period_number(F.col("ts"), DAY)) * DAY
    )
    return Holdout(examples.filter(~is_test), examples.filter(is_test), pairs)


def split_holdout_by_timestamp(pairs: Pairs, seed: int = DEFAULT_SEED) -> Holdout:
    """Split randomly, grouping by ``pairs.instant`` because those examples share a label."""
    split_df = split_train_test(build_weighted_examples(pairs), pairs.instant, seed)
    with pairs.sized_shuffles():
        examples = materialize(split_df, "examples")
    return Holdout(
        examples.filter("split = 'train'"), examples.filter("split = 'test'"), pairs
    )


def mean_squared_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the pair count ``n``, ``mse`` and ``label_variance``."""
    return predictions.agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"),
        F.var_pop("label").alias("label_variance"),
    )


def weighted_mean(value: Column) -> Column:
    """Return the mean of ``value``, weighted by each example's pair count."""
    return F.sum(F.col("weight") * value) / F.sum("weight")


def weighted_mse(prediction: Column) -> Column:
    """Return the mean squared error over the pairs underlying the weighted examples."""
    return weighted_mean((F.col("label") - prediction) ** 2 + F.col("label_spread"))


def pair_count() -> Column:
    """Return the number of pairs underlying the weighted examples."""
    return F.coalesce(F.sum("weight"), F.lit(0)).cast("long")

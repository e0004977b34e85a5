"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed number
of features. Each partition computes partial sums for the normal equations, whose size is
independent of the row count. Isotonic regression on leave-one-out scores calibrates the output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hazeline.llm.batches import Batches, map_arrow_batches, to_list_array
from hazeline.llm.text_statistics import STATISTICS_COUNT, compute_text_statistics
from hazeline.session import get_parallelism
from hazeline.workspace import materialize

ROWS_PER_MATMUL = 2048
MIN_ROWS_PER_TASK = 20_000
CALIBRATION_STEPS = 200
# Lower bound on the standard deviation, so that scaling doesn't amplify near-constant features.
MIN_FEATURE_SCALE = 0.1
NO_EVIDENCE_SCORE = 0.5


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), count)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __len__(self) -> int:
        return len(self.phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with a monotonic score-to-probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray
    examples: int

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw_scores = [
            self.features(statistics[rows]) @ self.weights
            for rows in _row_slices(len(statistics))
        ]
        # Round to remove floating-point noise that depends on summation order.
        return np.interp(
            np.concatenate(raw_scores), self.knots, self.probabilities
        ).round(9)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each full ``text``, treating null text as empty."""

    def compute_batch_statistics(batches: Batches) -> Batches:
        for batch in batches:
            values = compute_text_statistics(batch["text"]).ravel()
            statistics = to_list_array(
                values, np.arange(len(batch) + 1) * STATISTICS_COUNT
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    schema = docs.select("doc_id").schema.add("statistics", ArrayType(DoubleType()))
    return map_arrow_batches(
        docs.select("doc_id", "text"), compute_batch_statistics, schema
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``compute_document_statistics`` output.

    Trains on all labelled documents. ``bandwidth`` is the kernel width in standard deviations of
    each statistic. Null ids and labels other than 0 and 1 are ignored, and multiple labels for one
    document are averaged. If the training data has a single class, every score equals that class;
    if it is empty, every score is 0.5.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    joined = statistics.select("doc_id", "statistics").join(
        targets.toDF("doc_id", "y"), "doc_id"
    )
    examples = materialize(joined.drop("doc_id"), "quality-examples")
    stddevs = (F.stddev_pop(F.col("statistics")[i]) for i in range(STATISTICS_COUNT))
    count, mean_label, *stddevs = examples.agg(
        F.count("*"), F.avg("y"), *stddevs
    ).first()
    length_scales = bandwidth * np.array(
        [max(round(stddev or 0, 6), MIN_FEATURE_SCALE) for stddev in stddevs]
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)
    if not count:
        calibration_curve = np.zeros(1), np.array([NO_EVIDENCE_SCORE])
        return QualityModel(
            features, np.zeros(n_features), *calibration_curve, examples=0
        )

    num_partitions = min(
        math.ceil(count / MIN_ROWS_PER_TASK), get_parallelism(examples.sparkSession)
    )
    examples = examples.coalesce(num_partitions)
    gram, moments = _compute_normal_equations(examples, features, mean_label)
    gram_inverse = ridge_inverse(gram, l2_penalty)
    weights = gram_inverse @ moments
    loo_scores = _leave_one_out_scores(
        examples, features, mean_label, gram_inverse, weights
    )
    return QualityModel(features, weights, *_calibrate(loo_scores), examples=count)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``statistics``.

    The score depends only on the text. Duplicate rows and rows with null ids are also scored.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.score(_to_statistics_matrix(batch)),
                }
            )

    schema = statistics.select("doc_id").schema.add("score", "double")
    return map_arrow_batches(
        statistics.select("doc_id", "statistics"), score_batches, schema
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``min_score``.

    Preserves all columns and requires no shuffle. A model with no training examples has no basis
    for filtering, so it keeps every row.
    """

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                model.score(compute_text_statistics(batch["text"])) >= min_score
            )

    return (
        map_arrow_batches(docs, filter_batches, docs.schema) if model.examples else docs
    )


def ridge_inverse(gram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Invert the symmetric matrix ``gram`` with ``l2_penalty`` added to its diagonal.

    Uses an eigendecomposition because OpenBLAS's threaded LU, used by ``inv`` and ``solve``, can
    deadlock in a process that has forked, as PySpark does to start the JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T


def pool_adjacent_violators(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run isotonic regression on ascending bins of (count, sum of scores, sum of labels).

    Returns the mean score and mean label of each pool. Linear interpolation between these points
    preserves the ranking that a step function would lose.
    """
    pools = []
    for pool in bins:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for centred labels y by adding per-partition sums element-wise."""
    dim = len(features) + 1

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((dim, dim))
        for batch in batches:
            statistics = _to_statistics_matrix(batch)
            centred_labels = batch["y"].to_numpy() - mean_label
            for rows in _row_slices(len(batch)):
                augmented = np.column_stack(
                    [features(statistics[rows]), centred_labels[rows]]
                )
                sums += augmented.T @ augmented
        upper_triangle = sums[np.triu_indices(dim)]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "value": upper_triangle}
        )

    partial_sums = map_arrow_batches(examples, sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    total = np.zeros((dim, dim))
    total[np.triu_indices(dim)] = cell_sums["value"].to_numpy()
    total += np.triu(total, 1).T
    return total[:-1, :-1], total[:-1, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    mean_label: float,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Compute each example's leave-one-out score, using the closed form for ridge regression."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            statistics = _to_statistics_matrix(batch)
            labels = batch["y"].to_numpy()
            for rows in _row_slices(len(batch)):
                design_matrix = features(statistics[rows])
                leverage = np.sum(design_matrix @ gram_inverse * design_matrix, axis=1)
                raw_scores = (
                    design_matrix @ weights - leverage * (labels[rows] - mean_label)
                ) / (1 - leverage)
                yield pa.record_batch({"raw": raw_scores, "y": labels[rows]})

    return map_arrow_batches(examples, score_batches, "raw double, y double")


def _calibrate(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on all examples, aggregated into a fixed number of score bins."""
    clipped_score = F.greatest(F.lit(-1.0), F.least("raw", F.lit(1.0)))
    bins = scores.groupBy(F.floor(clipped_score * CALIBRATION_STEPS)).agg(
        F.count("*"), F.sum(clipped_score), F.sum("y")
    )
    return pool_adjacent_violators(np.array(sorted(bins.collect()), float)[:, 1:])


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, STATISTICS_COUNT)


def _row_slices(count: int) -> list[slice]:
    return [
        slice(start, start + ROWS_PER_MATMUL)
        for start in range(0, count, ROWS_PER_MATMUL)
    ]

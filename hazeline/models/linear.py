"""Linear models of AQI. Spark aggregates the pairs; the driver solves only a 7 x 7 system."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.correlate import correlate_columns
from hazeline.operators.pairs import Pairs
from hazeline.schema import FEATURES
from hazeline.session import create_small_df
from hazeline.workspace import materialize

# A measure whose residual variance fraction is below this is collinear with those already selected.
COLLINEARITY_TOLERANCE = 1e-11

MAX_HUBER_PASSES = 200
HUBER_TOLERANCE = 1e-12


def forward_select_measures(
    pairs: Pairs, measures: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank measures by forward selection on the R squared of a least-squares fit of AQI.

    Every fit is derived from the correlation matrix, so the pairs are scanned once. Ties at nine
    decimal places are broken by name. Returns no rows if AQI is constant.
    """
    names = ["aqi", *sorted(measures)]
    correlations = correlate_columns(
        pairs, list(combinations_with_replacement(names, 2))
    )
    with pairs.sized_shuffles():
        rows = correlations.collect()
    residual_cov = np.zeros((len(names), len(names)))
    for row in rows:
        x, y = names.index(row.x), names.index(row.y)
        residual_cov[x, y] = residual_cov[y, x] = row.cr or 0.0

    def partial_out(index: int) -> np.ndarray:
        pivot_row = residual_cov[index]
        has_variance = pivot_row[index] > COLLINEARITY_TOLERANCE
        return (
            residual_cov - np.outer(pivot_row, pivot_row) / pivot_row[index]
            if has_variance
            else residual_cov
        )

    def compute_r_squared(matrix: np.ndarray) -> float:
        return min(1.0, max(0.0, 1.0 - float(matrix[0, 0])))

    steps = []
    candidates = list(range(1, len(names))) if residual_cov[0, 0] else []
    while candidates:
        best = max(
            candidates,
            key=lambda index: round(compute_r_squared(partial_out(index)), 9),
        )
        candidates.remove(best)
        residual_cov = partial_out(best)
        steps.append(
            (len(steps) + 1, names[best], compute_r_squared(residual_cov), rows[0].n)
        )
    schema = "step_no INT, measure STRING, r_squared DOUBLE, n BIGINT"
    return create_small_df(pairs.weather.sparkSession, steps, schema)


def fit_huber_regression(
    pairs: Pairs, measures: Sequence[str] = FEATURES, threshold: float = 25.0
) -> DataFrame:
    """Fit a linear model of AQI that minimises mean Huber loss, and return it as one row.

    The loss is quadratic up to ``threshold`` and linear beyond it, so extreme haze hours can't
    dominate the fit. MLlib's Huber loss isn't used because it estimates its own threshold.
    """
    spark = pairs.weather.sparkSession
    schema = ", ".join(
        [
            "n BIGINT, mean_loss DOUBLE, intercept DOUBLE",
            *[f"b_{name} DOUBLE" for name in measures],
        ]
    )
    readings = pairs.aqi.groupBy(*pairs.instant, "aqi").agg(
        F.count("*").alias("weight")
    )
    examples = materialize(
        pairs.join_reports(readings).select("weight", "aqi", *measures), "examples"
    )
    n, mean_aqi, means, stddevs = examples.agg(
        F.sum("weight"),
        F.avg("aqi"),
        F.array(*[F.avg(name) for name in measures]),
        F.array(
            *[F.expr(f"if(min({m}) < max({m}), stddev_pop({m}), 0)") for m in measures]
        ),
    ).first()
    if not n:
        return create_small_df(spark, [(0, *[None] * (len(measures) + 2))], schema)

    # Standardise the measures, since their raw scales differ by five orders of magnitude.
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    terms = [
        (F.col(m) - mean) * scale for m, mean, scale in zip(measures, means, scales)
    ]
    design_df = examples.select(
        (F.col("weight") / n).alias("share"),
        "aqi",
        *[term.alias(f"z{index}") for index, term in enumerate([F.lit(1.0), *terms])],
    )
    fit = _minimise_huber_loss(
        design_df, np.array([mean_aqi, *[0.0] * len(measures)]), threshold
    )
    slopes = fit.coefficients[1:] * scales
    intercept = float(fit.coefficients[0] - slopes @ means)
    return create_small_df(spark, [(n, fit.loss, intercept, *slopes.tolist())], schema)


@dataclass(frozen=True)
class _HuberEvaluation:
    """Mean loss, negative gradient (``downhill``) and curvature at the given coefficients.

    ``inner`` is the exact Hessian, from residuals within the threshold. Adding ``outer`` gives a
    quadratic upper bound on the loss, so a step based on their sum is guaranteed to descend.
    """

    coefficients: np.ndarray
    loss: float
    downhill: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return np.linalg.lstsq(
            self.inner + damping * self.outer, self.downhill, rcond=1e-14
        )[0]


def _minimise_huber_loss(
    design_df: DataFrame, start: np.ndarray, threshold: float
) -> _HuberEvaluation:
    """Run damped Newton, starting with safe IRLS steps and reducing damping as the loss falls."""
    best = _evaluate_huber_loss(design_df, start, threshold)
    damping = 1.0
    for _ in range(MAX_HUBER_PASSES):
        if best.downhill @ best.step(1e-3) <= HUBER_TOLERANCE * max(best.loss, 1e-6):
            return best
        trial = _evaluate_huber_loss(
            design_df, best.coefficients + best.step(damping), threshold
        )
        if trial.loss < best.loss:
            best, damping = trial, damping / 30
        elif damping < 1:
            damping = min(1.0, damping * 10)
        else:
            return best
    raise RuntimeError(
        f"the robust fit was still improving after {MAX_HUBER_PASSES} passes"
    )


def _evaluate_huber_loss(
    design_df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _HuberEvaluation:
    """Compute the loss, negative gradient and curvature in a single aggregation."""
    size = len(coefficients)
    prediction_sql = " + ".join(
        f"z{index} * {float(b)!r}D" for index, b in enumerate(coefficients)
    )
    threshold_sql = f"{float(threshold)!r}D"
    upper_indices = np.triu_indices(size)

    def build_gram_sql(weight_col: str) -> str:
        return f"array({', '.join(f'sum({weight_col} * z{i} * z{j})' for i, j in zip(*upper_indices))})"

    loss, neg_gradient, *curvatures = (
        design_df.selectExpr("*", f"aqi - ({prediction_sql}) AS error")
        .selectExpr(
            "*",
            f"greatest(-{threshold_sql}, least({threshold_sql}, error)) AS pull",
            f"if(abs(error) <= {threshold_sql}, share, 0) AS inner_weight",
            f"if(abs(error) <= {threshold_sql}, 0, share * {threshold_sql} / abs(error)) AS outer_weight",
        )
        .selectExpr(
            "sum(share * pull * (error - pull / 2))",
            f"array({', '.join(f'sum(share * pull * z{i})' for i in range(size))})",
            build_gram_sql("inner_weight"),
            build_gram_sql("outer_weight"),
        )
        .first()
    )
    inner, outer = np.zeros((2, size, size))
    for matrix, triangle in zip((inner, outer), curvatures):
        matrix[upper_indices] = matrix.T[upper_indices] = triangle
    return _HuberEvaluation(coefficients, loss, np.array(neg_gradient), inner, outer)

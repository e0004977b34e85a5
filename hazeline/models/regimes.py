"""Cluster daily weather into regimes and report the associated air quality."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analysis.air import compute_daily_means
from hazeline.functions.times import utc_date
from hazeline.functions.weather import has_plausible_temperatures
from hazeline.models.examples import DEFAULT_SEED, assemble_features
from hazeline.workspace import materialize

REGIME_MEASURES = ("temp", "dewpt", "windspd")
PLAUSIBLE_WIND_RANGE = (0, 100)

# (max iterations, tolerance) per attempt. An attempt is accepted only if enough points converge.
KMEANS_ATTEMPT_SETTINGS = ((100, 5e-3), (1000, 1e-6))
MIN_CONVERGED_FRACTION = 0.98


def cluster_weather_regimes(
    reports: DataFrame,
    readings: DataFrame,
    num_clusters: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each city-day's mean weather, mean AQI and k-means ``regime`` (1 to ``num_clusters``).

    The weather means exclude implausible reports and are standardised for clustering. AQI is not
    a clustering feature, so differences in haze between regimes are a result rather than an input.
    """
    daily_df = materialize(
        reports.filter(
            has_plausible_temperatures()
            & F.col("windspd").between(*PLAUSIBLE_WIND_RANGE)
        )
        .groupBy("cityname", utc_date(F.col("ts")).alias("obs_date"))
        .agg(*[F.avg(name).alias(name) for name in REGIME_MEASURES]),
        "city-days",
    )
    stats = daily_df.selectExpr(
        *[
            f"array(avg({m}), if(min({m}) < max({m}), stddev_pop({m}), 0))"
            for m in REGIME_MEASURES
        ]
    ).first()
    z_scores = {
        f"{name}_z": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(REGIME_MEASURES, stats)
        if stddev
    }
    if z_scores:
        clustered_df = _run_kmeans(
            daily_df.withColumns(z_scores), list(z_scores), num_clusters, seed
        )
    else:
        clustered_df = daily_df.withColumn("prediction", F.lit(0))
    return clustered_df.join(
        compute_daily_means(readings), ["cityname", "obs_date"], "left"
    ).select(*daily_df.columns, "mean_aqi", (F.col("prediction") + 1).alias("regime"))


def _run_kmeans(
    daily_df: DataFrame, feature_cols: list[str], num_clusters: int, seed: int
) -> DataFrame:
    features_df = assemble_features(daily_df, feature_cols)
    for max_iter, tolerance in KMEANS_ATTEMPT_SETTINGS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=max_iter, tol=tolerance).fit(
            features_df
        )
        clustered_df = model.transform(features_df)
        if (
            _compute_converged_fraction(clustered_df, feature_cols)
            >= MIN_CONVERGED_FRACTION
        ):
            return clustered_df
    raise RuntimeError(f"the weather regimes had not settled after {max_iter} passes")


def _compute_converged_fraction(
    clustered_df: DataFrame, feature_cols: list[str]
) -> float:
    """Return the fraction of points at least as close to their own centroid as to any other."""
    distances = {
        cluster: sum(
            (F.col(name) - mean) ** 2 for name, mean in zip(feature_cols, centroid)
        )
        for cluster, *centroid in clustered_df.groupBy("prediction")
        .avg(*feature_cols)
        .collect()
    }
    assigned_distance = F.coalesce(
        *[
            F.when(F.col("prediction") == cluster, dist)
            for cluster, dist in distances.items()
        ]
    )
    is_converged = assigned_distance <= F.array_min(F.array(*distances.values()))
    return clustered_df.agg(F.avg(is_converged.cast("int"))).first()[0]

"""Queries that correlate the weather history with AQI."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analysis import conditions, lags
from hazeline.jobs.study import sweep_offsets
from hazeline.operators import correlate, ranks, report
from hazeline.operators.pairs import Pairs
from hazeline.operators.views import register_views
from hazeline.plans.inputs import (
    build_history_pairs,
    load_aqi_history,
    load_weather_history,
    materialize_filled_history,
)
from hazeline.schema import REPORT_MEASURES
from hazeline.sources.tables import read_table
from hazeline.workspace import materialize

DAILY_MEANS_QUERY = """
    with weather as (
        select cityname, floor(ts / 86400) as day,
               avg(temp) as temp, avg(windspd) as windspd, avg(visby) as visby
        from origin group by all
    ), air as (
        select cityname, floor(ts / 86400) as day, avg(aqi) as aqi from aqi group by all
    )
    select aqi, temp, windspd, visby from weather join air using (cityname, day)
"""


def correlate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return AQI's correlation with selected columns, flagging the other columns."""
    pairs_df = build_history_pairs(spark, data_dir).select(
        "ts", "aqi", *REPORT_MEASURES
    )
    selected_cols = ("temp", "dewpt", "visby", "windspd", "humidity")
    correlations_df = materialize(
        correlate.correlate_target(pairs_df, "aqi", selected_cols), "correlations"
    )
    report.print_correlations(correlations_df)
    return correlations_df


def correlate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of AQI and the six measures."""
    return correlate.correlate_all(build_history_pairs(spark, data_dir))


def correlate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the measure most correlated with each city's AQI at offsets from -6 to 24 hours."""
    return lags.city_lags(build_history_pairs(spark, data_dir), range(-6, 25))


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the correlation report over all cities, joined by city, at offsets of 0 to 24 hours."""
    correlations_df = correlate.correlate_lags(
        build_history_pairs(spark, data_dir), range(25)
    )
    return report.build_correlation_report(correlations_df, REPORT_MEASURES)


def correlate_lags_time_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate at 3-hour offsets up to 72 hours, joining stations to cities on timestamp only."""
    pairs = build_history_pairs(spark, data_dir)
    correlations_df = lags.lag_correlations(
        Pairs(pairs.weather, pairs.aqi, keys=()), range(0, 73, 3)
    )
    return report.cast_counts_to_bigint(
        materialize(correlations_df, "correlations"), "n"
    )


def correlate_lags_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a lag sweep from -12 to 48 hours over a SQL query that joins daily averages."""
    views = register_views(*materialize_filled_history(spark, data_dir))
    correlations_df = sweep_offsets(
        views, start=-12, end=49, step=12, query=DAILY_MEANS_QUERY
    )
    return correlations_df.selectExpr("offset_hours", "y AS measure", "n", "cr")


def best_lag_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag, up to 36 hours, at which each station's measure correlates best with AQI."""
    return lags.best_lag_per_station(
        build_history_pairs(spark, data_dir), range(0, 37, 3)
    )


def correlate_by_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 48-hour lag sweep per distance ring, to test if distant weather leads AQI by longer."""
    stations_df = read_table(spark, data_dir, "stations")
    return lags.ring_lags(
        build_history_pairs(spark, data_dir), stations_df, range(0, 49, 6)
    )


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's correlations over a rolling four-week window."""
    return lags.rolling_correlation(build_history_pairs(spark, data_dir))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's Spearman correlations, which are robust to outliers."""
    correlations_df = ranks.rank_correlation(
        build_history_pairs(spark, data_dir), by=["cityname"]
    )
    return correlations_df.drop("offset_hours")


def approx_rank_lag_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations over all cities at 12-hour offsets up to one week."""
    return lags.rank_lag_sweep(build_history_pairs(spark, data_dir), range(0, 169, 12))


def correlate_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate relative humidity with AQI for each city."""
    return conditions.correlate_humidity(
        load_weather_history(spark, data_dir), load_aqi_history(spark, data_dir)
    )


def approx_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI in 32 approximate quantile bins of each measure."""
    return conditions.compute_response_curves(build_history_pairs(spark, data_dir))

"""Queries that clean the historical data and measure its quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analysis import quality
from hazeline.functions import text
from hazeline.jobs.load import export_records
from hazeline.operators import clean, fill
from hazeline.plans.inputs import (
    load_aqi_history,
    load_weather_history,
    materialize_filled_history,
)
from hazeline.schema import MEASURES
from hazeline.workspace import new_scratch_path


def mask_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the weather history with null."""
    masked_df = clean.mask_sentinels(load_weather_history(spark, data_dir), MEASURES)
    return masked_df.select("obs_id", "stationid", "ts", *MEASURES)


def first_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first observer remark from each weather report."""
    remark = text.first_remark(F.col("remarks")).alias("remark")
    return load_weather_history(spark, data_dir).select(
        "obs_id", "stationid", "ts", remark
    )


def fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the weather history from each station's last three valid values."""
    return fill.fill_weather(load_weather_history(spark, data_dir).drop("received_at"))


def fill_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the AQI history from each city's last three valid values."""
    return fill.fill_aqi(load_aqi_history(spark, data_dir).drop("received_at"))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both cleaned tables as text and return the formatted line for each row."""
    weather_df, aqi_df = export_records(
        *materialize_filled_history(spark, data_dir), new_scratch_path(spark, "export")
    )
    return weather_df.selectExpr("'weather' AS feed", "obs_id AS row_id", "line").union(
        aqi_df.selectExpr("'aqi'", "reading_id", "line")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values that need imputation, per station and measure."""
    return quality.profile_missing_values(load_weather_history(spark, data_dir))


def fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure gap-fill error on known values, with lookbacks of one, three and six values."""
    return quality.backtest_gap_fill(load_weather_history(spark, data_dir))


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers that pass sentinel masking but lie far outside their station's usual range."""
    return quality.find_outliers(load_weather_history(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station sent no reports."""
    return quality.find_station_outages(load_weather_history(spark, data_dir))

"""Queries that forecast each city's daily AQI."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analysis import air
from hazeline.jobs import outlook
from hazeline.models import forecast
from hazeline.plans.inputs import load_aqi_history, load_weather_history
from hazeline.sources.restore import restored_text, restored_trees
from hazeline.sources.tables import read_table
from hazeline.workspace import materialize, new_scratch_path


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feature table: AQI, weather per distance ring, and future AQI labels."""
    stations_df = read_table(spark, data_dir, "stations")
    return forecast.forecast_features(
        load_weather_history(spark, data_dir),
        load_aqi_history(spark, data_dir),
        stations_df,
    )


def persistence_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of the persistence baseline, which predicts that AQI stays unchanged."""
    return air.persistence_mse(load_aqi_history(spark, data_dir))


def forecast_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast AQI one, two and three days ahead for each day of the holdout period."""
    return forecast.forecast_daily_aqi(_materialize_features(spark, data_dir))


def pick_best_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the next three days has the best air quality for running in each city."""
    return forecast.pick_best_day(_materialize_features(spark, data_dir))


def forecast_from_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models, then predict AQI and the best day per new city-day in raw files."""
    model_path = new_scratch_path(spark, "forecasters")
    outlook.train_and_save_forecasters(
        _materialize_features(spark, data_dir), model_path
    )
    with (
        restored_text(read_table(spark, data_dir, "weather_lines")) as weather_files,
        restored_text(read_table(spark, data_dir, "aqi_lines")) as aqi_files,
        restored_trees(read_table(spark, data_dir, "archive_files")) as archives,
    ):
        return outlook.forecast_download(
            outlook.DownloadPaths(weather_files, aqi_files, archives),
            read_table(spark, data_dir, "stations"),
            model_path,
            new_scratch_path(spark, "outlook"),
        )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-day forecasts over four weeks, retraining weekly."""
    return forecast.backtest_forecasts(_materialize_features(spark, data_dir))


def classify_haze_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of next-day haze for each day of the holdout period."""
    return forecast.classify_haze_days(_materialize_features(spark, data_dir))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(forecast_features(spark, data_dir), "daily-features")

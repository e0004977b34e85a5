"""Daily batch inference: generate per-city forecasts from a raw download using saved models."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analysis.air import HORIZONS
from hazeline.jobs.downloads import AQI_FILE_PATTERN, unpack_archives
from hazeline.jobs.load import TIEBREAKER_COLUMN, with_tiebreaker
from hazeline.jobs.training import print_errors
from hazeline.models.forecast import (
    RING_MEASURES,
    forecast_features,
    train_horizon_models,
    with_forecasts,
)
from hazeline.models.forest import Forest
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.sources.feeds import read_aqi, read_weather
from hazeline.sources.folders import Folder, Paths
from hazeline.sources.text import read_lines
from hazeline.workspace import create_scratch_folder, write_table

HISTORY_FILE = "history.json"


@dataclass(frozen=True)
class DownloadPaths:
    """Paths to each feed's text files and to mixed directory trees, where .csv files are AQI."""

    weather: Paths
    aqi: Paths
    archives: Paths


def train_and_save_forecasters(history_df: DataFrame, model_path: str) -> None:
    """Train on materialized ``forecast_features`` rows; save the models and the last date."""
    spark = history_df.sparkSession
    for horizon, forest in train_horizon_models(
        dict.fromkeys(HORIZONS, history_df)
    ).items():
        forest.save(spark, f"{model_path}/{horizon}d")
    last_day = history_df.agg(F.max("obs_date").cast("string")).first()[0]
    Folder(spark, model_path).publish_text(
        HISTORY_FILE, json.dumps({"last_day": last_day})
    )


def forecast_download(
    download_paths: DownloadPaths,
    stations_df: DataFrame,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Generate forecasts from every city-day in the download after the models' training period.

    Prints each horizon's error where actuals are available. ``<output_path>/forecasts`` holds the
    result, partitioned by day. ``<output_path>/unpacked`` holds the extracted lines and lists the
    files that can't be unpacked.
    """
    spark = stations_df.sparkSession
    forests = {
        horizon: Forest.load(spark, f"{model_path}/{horizon}d") for horizon in HORIZONS
    }
    last_day = json.loads(Folder(spark, model_path).read_text(HISTORY_FILE))["last_day"]
    unpacked_df = unpack_archives(
        spark, download_paths.archives, f"{output_path}/unpacked"
    )
    is_aqi = F.col("file_path").rlike(AQI_FILE_PATTERN)
    weather_lines_df, aqi_lines_df = (
        read_lines(spark, paths)
        .select("line")
        .union(unpacked_df.filter(feed_filter).select("line"))
        for paths, feed_filter in (
            (download_paths.weather, ~is_aqi),
            (download_paths.aqi, is_aqi),
        )
    )
    with create_scratch_folder(spark, "download") as scratch:
        parsed_df = read_weather(weather_lines_df).select(
            "stationid", "ts", *RING_MEASURES
        )
        reports_df = _join_station_city(
            write_table(with_tiebreaker(parsed_df), f"{scratch.path}/reports"),
            stations_df,
        )
        features_df = forecast_features(reports_df, read_aqi(aqi_lines_df), stations_df)
        if last_day:
            features_df = features_df.filter(F.col("obs_date") > last_day)
        forecasts_df = with_forecasts(features_df, forests).sortWithinPartitions(
            "obs_date", "cityname"
        )
        forecasts_df.write.partitionBy("obs_date").parquet(f"{output_path}/forecasts")
    output_df = spark.read.schema(forecasts_df.schema).parquet(
        f"{output_path}/forecasts"
    )
    print_errors(
        output_df, {f"forecast_{horizon}d": f"aqi_{horizon}d" for horizon in HORIZONS}
    )
    return output_df.select(*forecasts_df.columns)


def read_forecast(
    spark: SparkSession, output_path: str, city: str, day: str
) -> DataFrame:
    """Read the saved forecast for ``city`` made on ``day`` (yyyy-MM-dd)."""
    forecasts_df = spark.read.parquet(f"{output_path}/forecasts")
    return forecasts_df.filter((F.col("obs_date") == day) & (F.col("cityname") == city))


def _join_station_city(reports_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Look up each report's city in the station registry, since raw reports don't include one."""
    station_cities_df = stations_df.select("stationid", "cityname").distinct()
    return salted_join(
        reports_df,
        station_cities_df,
        find_skewed_keys(reports_df, ["stationid"]),
        TIEBREAKER_COLUMN,
    )

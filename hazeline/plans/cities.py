"""Queries on each city's air quality, weather and nearby stations."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analysis import air, conditions, haze, network, neighbours
from hazeline.plans.inputs import load_aqi_history, load_weather_history
from hazeline.sources.tables import read_table


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by city and day."""
    return air.daily_aqi(load_aqi_history(spark, data_dir))


def best_running_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleanest day per city and week, and that day's cleanest hour."""
    return air.find_weekly_cleanest_day(load_aqi_history(spark, data_dir))


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate AQI percentiles per city, by month and overall."""
    return air.compute_aqi_percentiles(load_aqi_history(spark, data_dir))


def haze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous haze episodes, with their peak AQI and wind conditions."""
    return haze.find_haze_episodes(
        load_weather_history(spark, data_dir), load_aqi_history(spark, data_dir)
    )


def regional_haze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the haze days of neighbouring cities into regional events."""
    cities_df = read_table(spark, data_dir, "cities")
    return haze.regional_haze_events(load_aqi_history(spark, data_dir), cities_df)


def hourly_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by city and hour, weighting each station equally."""
    return conditions.aggregate_hourly_city_weather(
        load_weather_history(spark, data_dir)
    )


def aqi_by_wind_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's AQI by wind direction sector."""
    return conditions.aqi_by_wind_sector(
        load_weather_history(spark, data_dir), load_aqi_history(spark, data_dir)
    )


def aqi_by_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measured AQI by the first observer remark of each weather report."""
    return conditions.aqi_by_remark(
        load_weather_history(spark, data_dir), load_aqi_history(spark, data_dir)
    )


def stations_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations available to each city, by distance group."""
    cities_df = read_table(spark, data_dir, "cities")
    return network.stations_by_distance(
        cities_df, read_table(spark, data_dir, "stations")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest stations to each city."""
    cities_df = read_table(spark, data_dir, "cities")
    return network.nearest_stations(cities_df, read_table(spark, data_dir, "stations"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting stations and station-hours per day and trailing week."""
    return network.network_coverage(load_weather_history(spark, data_dir))


def aqi_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly AQI with an estimate interpolated from cities within 300 km."""
    cities_df = read_table(spark, data_dir, "cities")
    return neighbours.interpolate_aqi_from_neighbours(
        load_aqi_history(spark, data_dir), cities_df
    )

"""Spatial interpolation of a city's AQI from neighbouring cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.analysis.network import city_points
from hazeline.functions.times import DAY, HOUR, period_number, period_start
from hazeline.functions.weather import is_valid
from hazeline.operators.spatial import join_within_radius
from hazeline.workspace import materialize

# Distances are clamped to this minimum to cap the weight of very close neighbours.
MIN_DISTANCE_KM = 1.0


def interpolate_aqi_from_neighbours(
    readings: DataFrame, cities: DataFrame, radius_km: float = 300
) -> DataFrame:
    """Compute the ``observed`` mean AQI and an interpolated ``estimate`` per city and hour.

    The estimate applies inverse squared distance weighting to the hourly means of the
    ``n_neighbours`` other cities within ``radius_km``. A city-hour is returned if either value
    exists. Hourly means are packed into one row per city and day for the distance join, then
    exploded and aggregated per target city.
    """
    city_points_df = city_points(cities)
    city_days_df = (
        readings.filter(is_valid("aqi"))
        .groupBy("cityname", period_start(F.col("ts"), HOUR).alias("hour_ts"))
        .agg(F.avg("aqi").alias("value"))
        .groupBy("cityname", period_number(F.col("hour_ts"), DAY))
        .agg(F.collect_list(F.struct("hour_ts", "value")).alias("hours"))
        .join(city_points_df, "cityname")
        .selectExpr("cityname AS source", "here AS there", "hours")
    )
    value = F.col("value")
    is_neighbour = F.col("source") != F.col("cityname")
    weight = F.when(
        is_neighbour, F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)) ** -2
    )
    return (
        join_within_radius(
            city_points_df, materialize(city_days_df, "hourly-aqi"), radius_km
        )
        .select("cityname", weight.alias("weight"), F.inline("hours"))
        .groupBy("cityname", "hour_ts")
        .agg(
            F.max(F.when(F.isnull("weight"), value)).alias("observed"),
            F.count("weight").alias("n_neighbours"),
            (F.sum(F.col("weight") * value) / F.sum("weight")).alias("estimate"),
        )
    )

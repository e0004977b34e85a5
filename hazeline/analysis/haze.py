"""Detection of city-level haze episodes and regional haze events."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.analysis.air import compute_daily_means
from hazeline.analysis.network import city_points
from hazeline.functions.geo import chord, is_within
from hazeline.functions.times import HOUR, period_number
from hazeline.functions.weather import is_valid
from hazeline.operators.components import connected_components
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.operators.spatial import grid_cell, join_cells_within_radius
from hazeline.schema import HAZY_AQI
from hazeline.workspace import materialize


def find_haze_episodes(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive hazy hours, with their peak AQI and mean wind speed.

    An hour is hazy if the mean of its valid readings exceeds ``HAZY_AQI``. An hour with no valid
    readings ends the run.
    """
    group_keys = ("cityname", period_number(F.col("ts"), HOUR).alias("hour"))
    hazy_hours_df = (
        readings.filter(is_valid("aqi"))
        .groupBy(*group_keys)
        .agg(F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("peak_aqi"))
        .filter(F.col("mean_aqi") > HAZY_AQI)
    )
    hourly_wind_df = (
        reports.filter(is_valid("windspd"))
        .groupBy(*group_keys)
        .agg(F.sum("windspd").alias("wind_total"), F.count("*").alias("n_winds"))
    )
    episode_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("cityname").orderBy("hour")
    )
    return (
        hazy_hours_df.join(hourly_wind_df, ["cityname", "hour"], "left")
        .withColumn("episode", episode_id)
        .groupBy("cityname", "episode")
        .agg(
            (F.min("hour") * HOUR).alias("start_ts"),
            ((F.max("hour") + 1) * HOUR).alias("end_ts"),
            F.count("*").cast("int").alias("n_hours"),
            F.max("peak_aqi").alias("peak_aqi"),
            (F.sum("wind_total") / F.sum("n_winds")).alias("mean_windspd"),
        )
        .drop("episode")
    )


def regional_haze_events(
    readings: DataFrame, cities: DataFrame, radius_km: float = 120
) -> DataFrame:
    """Annotate each hazy city-day with the start, end and city count of its regional event.

    Hazy city-days are connected if they are at most one day and ``radius_km`` apart, and each
    connected component is an event. A city without coordinates only connects to itself.

    Cities are bucketed into grid cells small enough that any two cities in a cell are in range.
    Each spell (a cell's run of consecutive hazy days) is then a single graph node, so no edges are
    needed within a cell.
    """
    cell_size = chord(radius_km) / math.sqrt(3)
    city_cells_df = city_points(cities).withColumn(
        "cell", grid_cell(F.col("here"), cell_size)
    )
    place_key = F.struct(
        "cell", F.when(F.col("cell").isNull(), F.col("cityname")).alias("city")
    )
    hazy_days_df = materialize(
        compute_daily_means(readings)
        .filter(F.col("mean_aqi") > HAZY_AQI)
        .join(city_cells_df, "cityname", "left")
        .select(
            "cityname", "obs_date", "here", "cell", F.to_json(place_key).alias("place")
        ),
        "hazy-days",
    )
    spells_df = _assign_spell_ids(hazy_days_df)
    events_df = connected_components(
        _build_spell_edges(hazy_days_df, spells_df, cell_size, radius_km)
    ).toDF("spell", "event")
    spell_events_df = spells_df.join(events_df, "spell", "left").select(
        "place", "obs_date", F.coalesce("event", "spell").alias("event")
    )
    members_df = materialize(
        hazy_days_df.join(spell_events_df, ["place", "obs_date"]).select(
            "cityname", "obs_date", "event"
        ),
        "event-members",
    )
    summaries_df = members_df.groupBy("event").agg(
        F.min("obs_date").alias("first_date"),
        F.min_by("cityname", F.struct("obs_date", "cityname")).alias("first_city"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("cityname").alias("n_cities"),
    )
    skewed_keys = find_skewed_keys(members_df, ["event"])
    return salted_join(members_df, summaries_df, skewed_keys, "cityname").drop("event")


def _assign_spell_ids(hazy_days_df: DataFrame) -> DataFrame:
    """Return each place's distinct hazy days, with a ``spell`` id per run of consecutive days."""
    date_window = Window.partitionBy("place").orderBy("obs_date")
    run_id = F.unix_date("obs_date") - F.row_number().over(date_window)
    place_days_df = hazy_days_df.select("place", "cell", "obs_date").distinct()
    return place_days_df.withColumn("spell", F.concat_ws(" ", "place", run_id))


def _build_spell_edges(
    hazy_days_df: DataFrame, spells_df: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    """Build edges between spells in different cells that have at least one city pair in range."""
    sites_df = (
        hazy_days_df.filter(F.col("cell").isNotNull())
        .select("cell", "here", "obs_date")
        .distinct()
    )
    other_sites_df = sites_df.toDF("other_cell", "there", "other_date")
    points_df = sites_df.select("cell", "here").distinct()
    nearby_cells_df = join_cells_within_radius(
        points_df, other_sites_df, cell_size, radius_km, "near_cell"
    ).filter("near_cell > cell")
    join_condition = (
        (F.col("near_cell") == F.col("other_cell"))
        & (F.col("near_date") == F.col("other_date"))
        & is_within(F.col("here"), F.col("there"), radius_km)
    )
    adjacent_days = F.array(*[F.date_add("obs_date", offset) for offset in (-1, 0, 1)])
    cell_spells_df = spells_df.select("cell", "obs_date", "spell")
    return (
        sites_df.join(nearby_cells_df, ["cell", "here"])
        .withColumn("near_date", F.explode(adjacent_days))
        .join(other_sites_df, join_condition, "left_semi")
        .select("cell", "obs_date", "near_cell", "near_date")
        .distinct()
        .join(cell_spells_df.toDF("cell", "obs_date", "a"), ["cell", "obs_date"])
        .join(
            cell_spells_df.toDF("near_cell", "near_date", "b"),
            ["near_cell", "near_date"],
        )
        .select("a", "b")
    )

"""Queries that join the weather history with AQI, through the DataFrame API or SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import align, correlate, report, views
from hazeline.operators.fill import fill_weather
from hazeline.plans.inputs import (
    build_history_pairs,
    register_history_views,
    load_aqi_history,
    load_weather_history,
    materialize_filled_history,
)
from hazeline.schema import MEASURES, REPORT_MEASURES
from hazeline.workspace import materialize

BAD_AIR_QUERY = (
    "select obs_id, reading_id, a.aqi, visby as sight_limit "
    "from origin o join aqi a on o.cityname = a.cityname and o.ts = a.ts "
    "where a.aqi > 100 order by a.aqi desc, obs_id, reading_id"
)

AIR_AFTER_WIND_QUERY = """
    with winds as (select cityName, ts, avg(windSpd) as speed from origin group by cityName, ts)
    select cityname,
           case when speed < 2 then 'calm' when speed < 6 then 'breeze' else 'windy' end as wind,
           count(*) as n_readings,
           avg(aqi) as mean_aqi,
           max(aqi) as max_aqi
    from winds join aqi using (cityname, ts)
    group by all
"""

VIEW_SUMMARY_QUERY = """
    select 'reports' as view_name, count(*) as n_rows, count(distinct stationid) as n_series,
           min(ts) as first_ts, max(ts) as last_ts
    from reports
    union all
    select 'readings', count(*), count(distinct cityname), min(ts), max(ts) from readings
"""


def join_on_city_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gap-filled weather reports and AQI readings on city and timestamp."""
    pairs = build_history_pairs(spark, data_dir).rows()
    return pairs.select(
        "obs_id", "reading_id", "stationid", "cityname", "ts", "aqi", *REPORT_MEASURES
    )


def join_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each AQI reading with its city's weather at offsets of -6, 0, 6 and 12 hours."""
    pairs = build_history_pairs(spark, data_dir).lagged_rows((-6, 0, 6, 12))
    return pairs.select(
        "offset_hours",
        "obs_id",
        "reading_id",
        "cityname",
        "ts",
        "aqi",
        *REPORT_MEASURES,
    )


def join_latest_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each report with its city's latest valid AQI from the preceding three hours."""
    weather = load_weather_history(spark, data_dir).select("obs_id", "cityname", "ts")
    return align.join_latest_aqi(weather, load_aqi_history(spark, data_dir))


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching pairs at offsets from 0 to 100 days, in five-day steps."""
    offsets = range(0, 2401, 120)
    counts = correlate.count_matches(
        load_weather_history(spark, data_dir),
        load_aqi_history(spark, data_dir),
        offsets,
    )
    materialized_counts = materialize(counts, "matches")
    report.warn_on_empty_offsets(offsets, materialized_counts.filter("n_time_only > 0"))
    return report.cast_counts_to_bigint(
        materialized_counts, "n_time_only", "n_same_city"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest pairs, for spot-checking a load."""
    pairs = join_on_city_time(spark, data_dir).drop("stationid", "cityname")
    return report.preview(pairs, ["ts", "obs_id", "reading_id"])


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize both cleaned tables, register them under custom view names and summarize them."""
    registered_views = views.register_views(
        *materialize_filled_history(spark, data_dir), "reports", "readings"
    )
    return registered_views.run_sql(VIEW_SUMMARY_QUERY)


def shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the ``origin`` view by 5 hours, then by -3; the second shift replaces the first."""
    weather = load_weather_history(spark, data_dir).select(
        "obs_id", "stationid", "cityname", "ts", *MEASURES
    )
    view = views.ShiftableView(fill_weather(weather), views.WEATHER_VIEW)
    view.shift(5)
    view.shift(-3)
    return view.read()


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one query with the default row limit, with an explicit LIMIT, and with no limit."""
    registered_views = views.register_views(
        *materialize_filled_history(spark, data_dir)
    )

    def run_query(
        run_name: str, query: str, row_limit: int = views.DEFAULT_ROW_LIMIT
    ) -> DataFrame:
        return registered_views.run_sql(query, row_limit).select(
            F.lit(run_name).alias("run_name"), "*"
        )

    return (
        run_query("default", BAD_AIR_QUERY)
        .union(run_query("own_limit", f"{BAD_AIR_QUERY} LIMIT 1500"))
        .union(run_query("uncapped", BAD_AIR_QUERY, views.NO_ROW_LIMIT))
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = AIR_AFTER_WIND_QUERY,
    shift_hours: int = 6,
) -> DataFrame:
    """Run ad hoc SQL on the cleaned tables.

    By default, aggregate each city's AQI by the wind speed category six hours earlier.
    """
    registered_views = register_history_views(spark, data_dir)
    registered_views.weather.shift(shift_hours)
    return registered_views.run_sql(query, views.NO_ROW_LIMIT)

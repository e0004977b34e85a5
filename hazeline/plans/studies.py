"""Queries that run a study end to end, from raw files to a report or a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analysis import conditions
from hazeline.jobs import downloads, study, training
from hazeline.operators import report
from hazeline.operators.views import NO_ROW_LIMIT
from hazeline.plans.inputs import load_raw_weather_lines, register_study_views
from hazeline.schema import REPORT_MEASURES
from hazeline.session import create_small_df
from hazeline.sources.feeds import WEATHER_WITH_MOISTURE_LAYOUT, read_aqi
from hazeline.sources.restore import unescape_path, restored_trees
from hazeline.sources.tables import read_table
from hazeline.workspace import new_scratch_path

STATION_DAYS_QUERY = (
    "select avg(windspd) meanWind, max(aqi) peak, count(*) n, avg(temp) Warmth, "
    "min(visby) low_visby from origin o, aqi a where o.ts=a.ts "
    "group by stationid, floor(o.ts/86400)"
)


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the correlations at offset 0 and the random forest's test error."""
    return study.run_study(register_study_views(spark, data_dir))


def query_loaded_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default SQL join on the loaded feeds, with no row limit."""
    return register_study_views(spark, data_dir).run_sql(
        study.DEFAULT_JOIN_QUERY, NO_ROW_LIMIT
    )


def join_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loaded reports and readings on timestamp only, keeping the station and city."""
    pairs = register_study_views(spark, data_dir).pairs().rows()
    return pairs.select("stationid", "cityname", "ts", "aqi", *REPORT_MEASURES)


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each measure with AQI at offsets from -6 to 24 hours, in three-hour steps."""
    return study.run_lag_report(
        register_study_views(spark, data_dir), start=-6, end=27, step=3
    )


def sql_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of a lag report on a custom query of peak AQI and weather per station-day."""
    lag_results = study.run_lag_report(
        register_study_views(spark, data_dir, folders=2),
        start=-12,
        end=37,
        step=12,
        query=STATION_DAYS_QUERY,
        target="peak",
        columns=("low_visby", "rain", "Warmth", "meanWind"),
        factor=1000,
    )
    lines = list(enumerate(report.format_report_lines(lag_results), start=1))
    return create_small_df(spark, lines, "line_no INT, report_line STRING")


def study_humidity_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's humidity and precipitation, and predictions with and without them."""
    return study.run_moisture_study(
        register_study_views(spark, data_dir, WEATHER_WITH_MOISTURE_LAYOUT)
    ).select(
        *("stationid", "cityname", "ts", "humidity", "precipitation", "label"),
        *("cr_humidity", "cr_precipitation", "split", "prediction", "prediction_six"),
    )


def train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's random train/test split, with random forest predictions for test rows."""
    pairs = study.train_and_test(register_study_views(spark, data_dir))
    training.print_test_error(pairs.filter("split = 'test'"))
    return pairs.select("stationid", "cityname", "ts", "label", "split", "prediction")


def city_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a correlation report for each city folder in the compressed download."""
    with restored_trees(read_table(spark, data_dir, "archive_files")) as roots:
        reports = downloads.write_city_folder_reports(
            spark, roots, new_scratch_path(spark, "reports")
        )
    return reports.withColumn("folder", unescape_path(F.col("folder")))


def screen_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric raw field with the study's AQI."""
    readings = read_aqi(read_table(spark, data_dir, "study_aqi_lines").select("line"))
    return conditions.screen_raw_fields(
        load_raw_weather_lines(spark, data_dir), readings
    )

"""Input loaders shared by the predefined queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.study import load_study
from hazeline.operators.fill import fill_aqi, fill_weather
from hazeline.operators.pairs import Pairs
from hazeline.operators.skew import repartition_small_scan
from hazeline.operators.views import Views, register_views
from hazeline.session import run_concurrently
from hazeline.sources.feeds import WEATHER, FeedLayout
from hazeline.sources.restore import restored_text
from hazeline.sources.tables import read_table
from hazeline.workspace import materialize


def load_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decoded, uncleaned weather history."""
    return read_table(spark, data_dir, "weather_obs")


def load_aqi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decoded, uncleaned AQI history."""
    return read_table(spark, data_dir, "aqi_obs")


def load_raw_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weather feed lines, repartitioned if needed for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "weather_lines"))


def load_filled_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the weather and AQI tables and fill their gaps."""
    return run_concurrently(
        spark,
        lambda: fill_weather(load_weather_history(spark, data_dir).drop("received_at")),
        lambda: fill_aqi(load_aqi_history(spark, data_dir).drop("received_at")),
    )


def materialize_filled_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the gap-filled tables for queries that read them repeatedly."""
    filled_dfs = load_filled_history(spark, data_dir)
    with Pairs(*filled_dfs).sized_shuffles():
        return run_concurrently(
            spark, *[partial(materialize, df, "filled") for df in filled_dfs]
        )


def build_history_pairs(spark: SparkSession, data_dir: str) -> Pairs:
    """Pair the gap-filled weather reports with AQI readings on city and timestamp."""
    weather_df, aqi_df = load_filled_history(spark, data_dir)
    return Pairs(weather_df.drop("remarks"), aqi_df)


def register_history_views(spark: SparkSession, data_dir: str) -> Views:
    """Register the gap-filled tables as the ``origin`` and ``aqi`` views, for a single query."""
    return register_views(*load_filled_history(spark, data_dir))


def register_study_views(
    spark: SparkSession, data_dir: str, layout: FeedLayout = WEATHER, folders: int = 1
) -> Views:
    """Load the raw weather feed and the study's AQI from text files and register them as views."""
    with (
        restored_text(
            read_table(spark, data_dir, "weather_lines"), folders
        ) as weather_files,
        restored_text(
            read_table(spark, data_dir, "study_aqi_lines"), folders
        ) as aqi_files,
    ):
        return load_study(spark, weather_files, aqi_files, layout=layout)

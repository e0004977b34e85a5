"""Queries that incrementally update persisted tables and return their final state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import incremental, upsert
from hazeline.plans.inputs import (
    load_aqi_history,
    load_raw_weather_lines,
    load_weather_history,
)
from hazeline.sources.store import Store
from hazeline.sources.tables import read_table
from hazeline.workspace import new_scratch_path

# Number of runs that a backfill of daily deliveries is split into.
BACKFILL_RUNS = 3


def incremental_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gap-filled weather table from daily deliveries, oldest first, in several runs."""
    store = Store(spark, new_scratch_path(spark, "origin"))
    lines = load_raw_weather_lines(spark, data_dir)
    for days in _plan_backfill_runs(read_table(spark, data_dir, "weather_lines")):
        incremental.load_new_deliveries(store, lines, days)
    return incremental.read_filled_weather(store)


def merge_weather_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the weather history and upsert the raw delivery into it."""
    store = Store(spark, new_scratch_path(spark, "weather"))
    upsert.merge_weather_history(store, load_weather_history(spark, data_dir))
    upsert.merge_weather_delivery(store, load_raw_weather_lines(spark, data_dir))
    return upsert.read_current_weather(store)


def upsert_aqi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily deliveries into the table of current AQI readings, in several runs."""
    store = Store(spark, new_scratch_path(spark, "aqi"))
    aqi_history = load_aqi_history(spark, data_dir)
    for days in _plan_backfill_runs(aqi_history):
        upsert.upsert_aqi_revisions(store, aqi_history, days)
    return upsert.read_current_aqi(store)


def merge_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the station registry and upsert the fixed-width station lists into it."""
    store = Store(spark, new_scratch_path(spark, "register"))
    upsert.init_station_registry(store, read_table(spark, data_dir, "stations"))
    return upsert.merge_station_lists(
        store, read_table(spark, data_dir, "station_lines")
    )


def _plan_backfill_runs(rows: DataFrame) -> list[list[date]]:
    days = upsert.list_delivery_days(rows)
    boundaries = [len(days) * run // BACKFILL_RUNS for run in range(BACKFILL_RUNS + 1)]
    return [days[start:end] for start, end in zip(boundaries, boundaries[1:])]

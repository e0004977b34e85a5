"""Streaming jobs on the live AQI feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.weather import is_valid
from hazeline.operators.clean import keep_latest
from hazeline.schema import GOOD_AQI, HAZY_AQI
from hazeline.sources.store import Transaction, get_day_partitions
from hazeline.streaming.arrivals import (
    EVENT_TIME_COLUMN,
    event_time_to_epoch,
    with_watermark,
    with_arrival_order,
)
from hazeline.streaming.job import RESULT, StoringJob
from hazeline.workspace import create_scratch_folder, write_table


class MovingAqi(StoringJob):
    """Per-city count, mean and max of valid on-time readings; 24-hour windows, 6-hour slide."""

    COLUMNS = "cityname STRING, start_ts BIGINT, n BIGINT, mean_aqi DOUBLE, max_aqi INT"
    OUTPUT_MODE = "update"

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return (
            with_watermark(readings_df.filter(is_valid("aqi")))
            .groupBy("cityname", F.window(EVENT_TIME_COLUMN, "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("n"),
                F.avg("aqi").alias("mean_aqi"),
                F.max("aqi").alias("max_aqi"),
            )
            .withColumn("start_ts", event_time_to_epoch(F.col("window.start")))
            .drop("window")
        )

    def apply(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(self.spark, "batch") as scratch:
            updates_df = write_table(batch_df, f"{scratch.path}/windows")
            if days := get_day_partitions(updates_df, "start_ts"):
                versions_df = txn.stored_and(RESULT, updates_df, days)
                # A window's count never decreases, so the highest count marks its latest version.
                latest_df = keep_latest(versions_df, ["cityname", "start_ts"], ["n"])
                txn.replace_days(RESULT, latest_df, "start_ts")


class HazeAlerts(StoringJob):
    """Raise an alert when a city's air turns hazy, and clear it once the air is good again.

    A reading is accepted only if it is valid and newer than the city's last accepted reading, so
    late rows and revisions are ignored. The state is each city's last accepted reading.
    """

    COLUMNS = "reading_id BIGINT, cityname STRING, ts BIGINT, aqi INT, alert STRING"
    STATE = "last_accepted"
    ARRIVAL_ORDER = ("batch_id", "arrived", "reading_id")

    def transform(self, readings_df: DataFrame) -> DataFrame:
        # Hysteresis: between the two thresholds the flag is null and the alert state is unchanged.
        is_hazy = F.when(F.col("aqi") > HAZY_AQI, True).when(
            F.col("aqi") <= GOOD_AQI, False
        )
        valid_df = readings_df.filter(is_valid("aqi")).withColumn("hazy", is_hazy)
        return valid_df.select(
            "reading_id", "cityname", "ts", "aqi", "received_at", "hazy"
        )

    def apply(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = txn.stored_and(self.STATE, with_arrival_order(batch_df, batch_id))
        is_transition = (F.col("batch_id") == batch_id) & (
            F.col("hazy") != F.col("was_hazy")
        )
        with create_scratch_folder(self.spark, "batch") as scratch:
            updates_df = self._accepted(readings_df).filter(
                is_transition | F.col("is_last")
            )
            updates_df = write_table(updates_df, f"{scratch.path}/readings")
            alert = F.when(F.col("hazy"), "raised").otherwise("cleared").alias("alert")
            alerts_df = updates_df.filter(is_transition).select(
                "reading_id", "cityname", "ts", "aqi", alert
            )
            txn.append(RESULT, alerts_df)
            txn.replace(
                self.STATE, updates_df.filter("is_last").select(*readings_df.columns)
            )

    def _accepted(self, readings_df: DataFrame) -> DataFrame:
        """Return the accepted readings, with the alert state before and after each.

        Only the first arrival for a timestamp can be accepted. Deduplicating first limits a city's
        window partition to one row per timestamp, however many readings it sends.
        """
        first_arrivals_df = (
            readings_df.groupBy("cityname", "ts")
            .agg(F.min(F.struct(*self.ARRIVAL_ORDER, "aqi", "hazy")).alias("first"))
            .select("cityname", "ts", "first.*")
        )
        city_window = Window.partitionBy("cityname").orderBy(*self.ARRIVAL_ORDER)
        preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
        was_hazy = F.coalesce(
            F.last("hazy", ignorenulls=True).over(preceding_window), F.lit(False)
        )
        return (
            first_arrivals_df.withColumn(
                "newest_ts", F.max("ts").over(preceding_window)
            )
            .filter("newest_ts IS NULL OR ts > newest_ts")
            .withColumns(
                {
                    "was_hazy": was_hazy,
                    "is_last": F.lead("ts").over(city_window).isNull(),
                }
            )
            .withColumn("hazy", F.coalesce("hazy", "was_hazy"))
        )

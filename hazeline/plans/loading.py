"""Queries that read, validate and load raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analysis import drift, network, quality
from hazeline.functions.times import format_utc
from hazeline.jobs import downloads, load
from hazeline.plans.inputs import load_raw_weather_lines, load_weather_history
from hazeline.sources import archives, feeds, text
from hazeline.sources.restore import unescape_path, restored_text, restored_trees
from hazeline.sources.stations import read_inventory
from hazeline.sources.tables import read_table
from hazeline.workspace import materialize, new_scratch_path


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the AQI files into comma-separated fields, without applying a layout."""
    with restored_text(read_table(spark, data_dir, "aqi_lines")) as paths:
        records = text.read_delimited(spark, paths).withColumn(
            "n_fields", F.size("fields")
        )
        return materialize(records.select("line", "n_fields", "fields"), "fields")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded file's line and character counts, or its decompression error."""
    char_count = F.coalesce(F.sum(F.length("line")), F.lit(0))
    with restored_trees(read_table(spark, data_dir, "archive_files")) as roots:
        file_stats = (
            archives.read_archives(spark, roots)
            .groupBy(unescape_path(F.col("file_path")).alias("file_path"), "error")
            .agg(F.count("line").alias("n_lines"), char_count.alias("n_characters"))
            .select("file_path", "n_lines", "n_characters", "error")
        )
        return materialize(file_stats, "overview")


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the downloaded directory tree into a single persisted table of lines."""
    with restored_trees(read_table(spark, data_dir, "archive_files")) as roots:
        lines = downloads.unpack_archives(
            spark, roots, new_scratch_path(spark, "unpacked")
        )
    return lines.withColumn("file_path", unescape_path(F.col("file_path")))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw station reports into typed columns, with null for missing values."""
    return feeds.read_weather(
        load_raw_weather_lines(spark, data_dir).select("line_id", "line")
    )


def read_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw AQI lines into city, timestamp and value, with null for missing values."""
    return feeds.read_aqi(
        read_table(spark, data_dir, "aqi_lines").select("line_id", "line")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the AQI feed's timestamps as America/Chicago local time."""
    parsed = feeds.read_aqi(
        read_table(spark, data_dir, "aqi_lines"), zone="America/Chicago"
    )
    return parsed.select(
        "line_id", "cityname", "ts", format_utc(F.col("ts")).alias("utc_text")
    )


def coerce_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how each distinct raw measure is cast, to find bad values and undeclared sentinels."""
    return quality.audit_conversions(load_raw_weather_lines(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of both feeds with their timestamps."""

    def select_valid_lines(lines: DataFrame, layout: feeds.FeedLayout) -> DataFrame:
        valid_df = feeds.drop_malformed(lines, layout)
        return valid_df.select(
            F.lit(layout.name).alias("feed"), "line_id", "file_path", "ts"
        )

    weather = select_valid_lines(load_raw_weather_lines(spark, data_dir), feeds.WEATHER)
    return weather.union(
        select_valid_lines(read_table(spark, data_dir, "aqi_lines"), feeds.AQI)
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines of both feeds that the loaders reject, with the rejection reason."""
    quarantined_df = load.quarantine_malformed(
        load_raw_weather_lines(spark, data_dir).drop("received_at"),
        read_table(spark, data_dir, "aqi_lines"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined_df.drop("line")


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather files into the persisted, gap-filled ``origin`` table."""
    with restored_text(read_table(spark, data_dir, "weather_lines")) as paths:
        return load.load_weather(spark, paths, new_scratch_path(spark, "origin"))


def load_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the AQI files into the persisted, gap-filled ``aqi`` table."""
    with restored_text(read_table(spark, data_dir, "aqi_lines")) as paths:
        return load.load_aqi(spark, paths, new_scratch_path(spark, "aqi"))


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's monthly counts with stored reports to check download completeness."""
    inventory = read_inventory(read_table(spark, data_dir, "inventory_lines"))
    return network.reconcile_inventory(inventory, load_weather_history(spark, data_dir))


def weather_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each station's newly delivered values from its history."""
    delivery = feeds.read_weather(
        load_raw_weather_lines(spark, data_dir).select("line")
    )
    return drift.compute_delivery_drift(load_weather_history(spark, data_dir), delivery)

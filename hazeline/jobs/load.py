"""Load raw files into validated, gap-filled tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.text import split_fields
from hazeline.operators.fill import fill_gaps
from hazeline.operators.report import format_records, warn_on_rows
from hazeline.operators.series import Series
from hazeline.operators.skew import sized_shuffles
from hazeline.operators.views import AQI_VIEW, WEATHER_VIEW
from hazeline.schema import MEASURES
from hazeline.session import run_concurrently
from hazeline.sources.feeds import AQI, WEATHER, FeedLayout, validate_lines, read_feed
from hazeline.sources.folders import Paths
from hazeline.sources.text import read_lines
from hazeline.workspace import create_scratch_folder, write_table

TIEBREAKER_COLUMN = "copy_no"


def with_tiebreaker(parsed_df: DataFrame) -> DataFrame:
    """Add a unique row ID so that even large groups of duplicate rows can be split into slices.

    The IDs are nondeterministic, so the result must be materialized before use.
    """
    return parsed_df.withColumn(TIEBREAKER_COLUMN, F.monotonically_increasing_id())


def build_feed_series(
    staged_df: DataFrame, layout: FeedLayout, scope: Sequence[str] = ()
) -> Series:
    """Build a series from materialized ``with_tiebreaker`` rows, keyed by ``scope`` and feed key.

    Raw lines have no ID, so rows with the same timestamp are ordered by value, nulls first. Rows
    that still tie get the same fill in any order, so the result is independent of input order.
    """
    return Series.of(
        staged_df, [*scope, layout.key], ["ts", *layout.values, TIEBREAKER_COLUMN]
    )


def load_feed(
    spark: SparkSession,
    paths: Paths,
    layout: FeedLayout,
    output_path: str,
    view_name: str,
    zone: str = "UTC",
) -> DataFrame:
    """Parse a feed's text files, fill gaps, write to ``output_path`` and register a temp view."""
    with create_scratch_folder(spark, "parsed") as scratch:
        parsed_df = read_feed(read_lines(spark, paths).select("line"), layout, zone)
        staged_df = write_table(
            with_tiebreaker(parsed_df), f"{scratch.path}/{layout.name}"
        )
        filled_df = fill_gaps(build_feed_series(staged_df, layout), layout.values)
        with sized_shuffles(spark, staged_df.count()):
            output_df = write_table(filled_df.select(*layout.columns), output_path)
    output_df.createOrReplaceTempView(view_name)
    return output_df


def load_weather(
    spark: SparkSession,
    paths: Paths,
    output_path: str,
    view_name: str = WEATHER_VIEW,
    zone: str = "UTC",
) -> DataFrame:
    """Load folders of raw station reports."""
    return load_feed(spark, paths, WEATHER, output_path, view_name, zone)


def load_aqi(
    spark: SparkSession,
    paths: Paths,
    output_path: str,
    view_name: str = AQI_VIEW,
    zone: str = "UTC",
) -> DataFrame:
    """Load folders of raw hourly AQI readings."""
    return load_feed(spark, paths, AQI, output_path, view_name, zone)


def quarantine_malformed(
    weather_lines_df: DataFrame, aqi_lines_df: DataFrame, output_path: str
) -> DataFrame:
    """Quarantine and return every line that the loaders reject.

    ``<output_path>/lines`` holds the original lines with ``feed``, ``n_fields`` and ``reason``.
    ``<output_path>/counts`` holds the number of kept and dropped lines per file.
    """

    def get_rejected_lines(lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
        return (
            validate_lines(lines_df, layout)
            .filter(F.col("reason").isNotNull())
            .withColumn("n_fields", F.size(split_fields(F.col("line"))))
            .select(
                F.lit(layout.name).alias("feed"),
                *lines_df.columns,
                "n_fields",
                "reason",
            )
        )

    rejected_df = get_rejected_lines(weather_lines_df, WEATHER).unionByName(
        get_rejected_lines(aqi_lines_df, AQI)
    )
    quarantine_df = write_table(rejected_df, f"{output_path}/lines")
    count_deltas_df = (
        weather_lines_df.select(F.lit(WEATHER.name), "file_path", F.lit(1), F.lit(0))
        .union(aqi_lines_df.select(F.lit(AQI.name), "file_path", F.lit(1), F.lit(0)))
        .union(quarantine_df.select("feed", "file_path", F.lit(-1), F.lit(1)))
        .toDF("feed", "file_path", "n_kept", "n_dropped")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_kept", "n_dropped")]
    counts_df = write_table(
        count_deltas_df.groupBy("feed", "file_path").agg(*sum_exprs),
        f"{output_path}/counts",
    )
    warn_on_rows(
        counts_df.filter("n_dropped > 0"), "files with dropped lines, kept and dropped"
    )
    return quarantine_df


def export_records(
    weather_df: DataFrame, aqi_df: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write both cleaned tables as text to ``<output_path>/weather`` and ``<output_path>/aqi``.

    Returns both tables with a ``line`` column holding each row's exported text.
    """
    reports_df = format_records(weather_df, WEATHER.key, MEASURES, ["remarks"])
    readings_df = format_records(aqi_df, AQI.key, ["aqi"])
    run_concurrently(
        weather_df.sparkSession,
        lambda: reports_df.select("line").write.text(f"{output_path}/{WEATHER.name}"),
        lambda: readings_df.select("line").write.text(f"{output_path}/{AQI.name}"),
    )
    return reports_df, readings_df

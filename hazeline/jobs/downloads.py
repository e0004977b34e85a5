"""Extract compressed downloads and run the correlation study for each city folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.analysis.lags import lag_correlations
from hazeline.jobs.load import build_feed_series, with_tiebreaker
from hazeline.operators.fill import fill_gaps
from hazeline.operators.pairs import Pairs
from hazeline.operators.report import warn_on_rows
from hazeline.session import run_concurrently
from hazeline.sources.archives import read_archives
from hazeline.sources.feeds import AQI, WEATHER, FeedLayout, read_feed
from hazeline.sources.folders import Paths
from hazeline.workspace import create_scratch_folder, write_table

AQI_FILE_PATTERN = r"\.csv(\.gz|\.Z)?\z"


def unpack_archives(
    spark: SparkSession, root_paths: Paths, output_path: str
) -> DataFrame:
    """Unpack directory trees into a table and return its ``file_path, line_no, line`` columns.

    Files that can't be unpacked don't fail the job. They are logged and recorded with their
    ``error`` in the ``outcome=unreadable`` partition. Files with no lines are recorded in
    ``outcome=empty``.
    """
    unpacked_df = _write_unpacked_table(spark, root_paths, output_path)
    return unpacked_df.filter("outcome = 'unpacked'").select(
        "file_path", "line_no", "line"
    )


def write_city_folder_reports(
    spark: SparkSession, root_paths: Paths, output_path: str
) -> DataFrame:
    """Correlate each measure with AQI per top-level folder of a download and write the result.

    Each folder is an independent study: its .csv files are AQI, all others are weather, and the
    two are joined on timestamp. The folder is an extra join key, so all studies run in one job.

    The result is written to ``<output_path>/reports``. The sibling table ``unreadable`` lists files
    that can't be unpacked, and ``unpaired`` lists folders with no joined rows.
    """
    with create_scratch_folder(spark, "download") as scratch:
        unpacked_df = _write_unpacked_table(spark, root_paths, f"{scratch.path}/lines")
        write_table(_get_unreadable_files(unpacked_df), f"{output_path}/unreadable")
        unpacked_df = unpacked_df.withColumn(
            "folder", F.substring_index("file_path", "/", 1)
        )
        lines_df = unpacked_df.filter("outcome = 'unpacked'")
        is_aqi = F.col("file_path").rlike(AQI_FILE_PATTERN)

        def parse_and_fill(feed_lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
            parsed_df = read_feed(feed_lines_df.select("folder", "line"), layout).drop(
                "remarks"
            )
            staged_df = write_table(
                with_tiebreaker(parsed_df), f"{scratch.path}/{layout.name}"
            )
            return fill_gaps(
                build_feed_series(staged_df, layout, scope=["folder"]), layout.values
            )

        weather_df, aqi_df = run_concurrently(
            spark,
            lambda: parse_and_fill(lines_df.filter(~is_aqi), WEATHER),
            lambda: parse_and_fill(lines_df.filter(is_aqi), AQI),
        )
        correlations_df = lag_correlations(
            Pairs(weather_df, aqi_df, ["folder"]), [0], by=["folder"]
        )
        sorted_df = correlations_df.drop("offset_hours").sortWithinPartitions("folder")
        reports_df = write_table(sorted_df, f"{output_path}/reports")
        unmatched_df = (
            unpacked_df.select("folder")
            .distinct()
            .join(reports_df, "folder", "left_anti")
        )
        warn_on_rows(
            write_table(unmatched_df, f"{output_path}/unpaired"),
            "folders without pairs",
        )
    return reports_df


def read_folder_report(spark: SparkSession, output_path: str, folder: str) -> DataFrame:
    """Read one folder's rows from the folder-sorted output of ``write_city_folder_reports``."""
    return spark.read.parquet(f"{output_path}/reports").filter(
        F.col("folder") == folder
    )


def _write_unpacked_table(
    spark: SparkSession, root_paths: Paths, output_path: str
) -> DataFrame:
    outcome = F.expr("nvl2(error, 'unreadable', nvl2(line, 'unpacked', 'empty'))")
    lines_df = read_archives(spark, root_paths).withColumn("outcome", outcome)
    lines_df.write.partitionBy("outcome").parquet(output_path)
    unpacked_df = spark.read.schema(lines_df.schema).parquet(output_path)
    warn_on_rows(_get_unreadable_files(unpacked_df), "files that can't be unpacked")
    return unpacked_df


def _get_unreadable_files(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter("outcome = 'unreadable'").select("file_path", "error")

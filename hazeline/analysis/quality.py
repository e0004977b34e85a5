"""Data quality checks on the weather history: missing values, malformed values and outliers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.text import has_fields, leading_fields, to_int
from hazeline.operators.clean import mask_sentinels
from hazeline.operators.fill import trailing_mean_name, with_trailing_means
from hazeline.operators.ranks import lower_median, with_cumulative_counts
from hazeline.operators.series import SLICE_COLUMN, Series
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.schema import MEASURES
from hazeline.sources.feeds import WEATHER, FeedLayout


def audit_conversions(lines: DataFrame, layout: FeedLayout = WEATHER) -> DataFrame:
    """List each measure's distinct raw strings with their counts and parsed integer values.

    Includes every line with enough fields, regardless of its timestamp. Missing-value codes are not
    masked.
    """
    line = F.col("line")
    raw_columns = [
        F.get("fields", position).alias(name)
        for name, position in layout.value_fields.items()
    ]
    return (
        lines.filter(has_fields(line, layout.min_fields))
        .select(
            leading_fields(line, max(layout.value_fields.values()) + 1).alias("fields")
        )
        .select(*raw_columns)
        .unpivot([], layout.values, "measure", "raw_text")
        .groupBy("measure", "raw_text")
        .agg(F.count("*").alias("n"))
        .select(
            "measure", "raw_text", to_int(F.col("raw_text")).alias("int_value"), "n"
        )
    )


def profile_missing_values(reports: DataFrame) -> DataFrame:
    """Profile the missing values that gap filling has to impute, per station and measure.

    ``n_leading`` counts the missing rows before the first valid one, which are filled with 0.
    ``longest_run`` is the maximum number of consecutive missing rows. Runs that cross a slice
    boundary of a skewed station are reconstructed from the per-slice summaries.
    """
    series = _build_station_series(reports)
    running_window = series.within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_no = F.col("row_no")
    valid_row_no = {name: F.when(F.col(name).isNotNull(), row_no) for name in MEASURES}
    numbered_df = series.rows.withColumn(
        "row_no", F.row_number().over(series.within_slice)
    )
    run_lengths_df = numbered_df.withColumns(
        {
            f"{name}_run": row_no - F.max(valid_row_no[name]).over(running_window)
            for name in MEASURES
        }
    )
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_valid"),
            F.coalesce(F.min(valid_row_no[name]) - 1, F.count("*")).alias("n_leading"),
            F.max(valid_row_no[name]).alias("last_valid"),
            F.max(f"{name}_run").alias("inner_run"),
        )
        for name in MEASURES
    ]
    slices_df = run_lengths_df.groupBy("stationid", SLICE_COLUMN).agg(
        F.count("*").alias("n_rows"), F.array(*summaries).alias("summaries")
    )
    preceding_window = series.earlier_slices
    previous_valid_row_no = F.max(F.col("start") + F.col("last_valid")).over(
        preceding_window.partitionBy("stationid", "measure")
    )
    leading_run_length = (
        F.col("start") + F.col("n_leading") - F.coalesce("valid_before", F.lit(0))
    )
    return (
        slices_df.withColumn(
            "start", F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0))
        )
        .select("stationid", SLICE_COLUMN, "start", "n_rows", F.inline("summaries"))
        .withColumn("valid_before", previous_valid_row_no)
        .groupBy("stationid", "measure")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_valid")).alias("n_missing"),
            F.max(F.when(F.col("valid_before").isNull(), leading_run_length)).alias(
                "n_leading"
            ),
            F.max(F.greatest(leading_run_length, "inner_run")).alias("longest_run"),
        )
    )


def backtest_gap_fill(
    reports: DataFrame, history_sizes: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Compute the MAE and MSE of gap filling against known values, per measure and history size."""
    error_columns = {
        f"{name}_{size}": (name, size) for name in MEASURES for size in history_sizes
    }
    trailing_means_df = with_trailing_means(
        _build_station_series(reports), MEASURES, history_sizes
    )
    errors_df = trailing_means_df.select(
        *[
            (F.col(trailing_mean_name(name, size)) - F.col(name))
            .cast("double")
            .alias(error_col)
            for error_col, (name, size) in error_columns.items()
        ]
    )
    score_structs = ", ".join(
        f"struct('{name}' AS measure, {size} AS history_size, count({error_col}) AS n, "
        f"sum(abs({error_col})) AS absolute, sum({error_col} * {error_col}) AS squared)"
        for error_col, (name, size) in error_columns.items()
    )
    metric_exprs = ["try_divide(absolute, n) AS mae", "try_divide(squared, n) AS mse"]
    return (
        errors_df.selectExpr(f"array({score_structs}) AS scores")
        .select(F.inline("scores"))
        .selectExpr("measure", "history_size", "n", *metric_exprs)
    )


def find_outliers(
    reports: DataFrame,
    measures: Sequence[str] = ("windspd", "visby", "temp", "dewpt"),
    threshold: float = 10,
) -> DataFrame:
    """Find valid values more than ``threshold`` MADs from the station's median.

    The MAD (median absolute deviation) is clamped to at least 1, so small changes aren't flagged at
    a station whose values are otherwise constant.
    """
    masked_df = mask_sentinels(reports, measures)
    series_keys = ["stationid", "measure"]
    histogram_df = (
        masked_df.unpivot("stationid", list(measures), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*series_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    skewed_keys = find_skewed_keys(reports, ["stationid"])
    cumulative_df = with_cumulative_counts(histogram_df, series_keys)
    medians_df = (
        cumulative_df.groupBy(*series_keys)
        .agg(lower_median())
        .toDF("stationid", "median_of", "median")
    )
    deviations_df = (
        salted_join(cumulative_df, medians_df, skewed_keys, "value")
        .filter("measure = median_of")
        .selectExpr(*series_keys, "median", "n", "abs(bigint(value) - median) AS value")
    )
    station_stats_df = (
        with_cumulative_counts(deviations_df, series_keys)
        .groupBy("stationid")
        .pivot("measure", list(measures))
        .agg(F.max("median").alias("median"), lower_median().alias("mad"))
    )
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, {name} AS observed, "
        f"{name}_median AS station_median, {name}_mad AS station_mad)"
        for name in measures
    )
    return (
        salted_join(masked_df, station_stats_df, skewed_keys, "obs_id")
        .selectExpr("obs_id", "stationid", f"inline(array({measure_structs}))")
        .filter(
            f"abs(bigint(observed) - station_median) > {threshold} * greatest(station_mad, 1)"
        )
        .select(
            "obs_id",
            "measure",
            "stationid",
            "observed",
            "station_median",
            "station_mad",
        )
    )


def find_station_outages(reports: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times the station's most frequent reporting interval."""
    series = Series.of(reports.select("stationid", "ts"), ["stationid"], ["ts"])
    gaps_df = (
        replace(series, rows=series.rows.distinct())
        .with_previous("ts", "last_ts")
        .selectExpr(
            "stationid", "last_ts", "ts AS next_ts", "ts - last_ts AS gap_seconds"
        )
        .filter(F.col("gap_seconds").isNotNull())
    )
    modal_gap = F.min(F.struct(-F.col("count"), "gap_seconds"))["gap_seconds"]
    modal_gaps_df = (
        gaps_df.groupBy("stationid", "gap_seconds")
        .count()
        .groupBy("stationid")
        .agg(modal_gap.alias("usual_seconds"))
    )
    return salted_join(gaps_df, modal_gaps_df, series.heavy, "last_ts").filter(
        F.col("gap_seconds") > factor * F.col("usual_seconds")
    )


def _build_station_series(reports: DataFrame) -> Series:
    masked_df = mask_sentinels(
        reports.select("obs_id", "stationid", "ts", *MEASURES), MEASURES
    )
    return Series.of(masked_df, ["stationid"], ["ts", "obs_id"])

"""Exact ranks and quantiles from histograms.

Sorting a group's rows would send a skewed group to a single task. Counting distinct values first
leaves one row per value, and high-cardinality groups are then split like any other ``Series``.
A histogram has the grouping columns, ``value`` and the count ``n``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import HOUR
from hazeline.operators.moments import clamp_correlation
from hazeline.operators.pairs import Pairs
from hazeline.operators.series import Series
from hazeline.operators.skew import broadcast_if_small
from hazeline.schema import MEASURES
from hazeline.workspace import materialize


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add ``reached``, the group's row count at or below each value, and ``n_all``, its total."""
    series = Series.of(materialize(histogram, "histogram"), group_cols, [value_col])
    return series.with_running_sum("n", running="reached", total="n_all")


def lower_median(value_col: str = "value") -> Column:
    """Aggregate cumulative counts to the median, using the lower middle value for even counts."""
    return F.min(F.when(2 * F.col("reached") >= F.col("n_all"), F.col(value_col)))


def with_centred_rank(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add ``rank``: the mean rank of each value's rows minus the mean rank of the group."""
    cumulative_df = with_cumulative_counts(histogram, group_cols, value_col)
    return cumulative_df.withColumn("rank", F.expr("reached - (n + n_all) / 2"))


def rank_correlation(
    pairs: Pairs,
    offsets: Sequence[int] = (0,),
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Spearman's ``rho`` of each measure with ``aqi``, per offset and ``by`` join keys.

    The individual pairs are never generated. Readings are ranked, weighted by their number of
    matching reports; each report then contributes the rank sum of its readings to the measure's
    histogram. Offsets are pivoted into columns, so a report is repeated once per measure regardless
    of the number of offsets. These wide rows are built in the task that holds their key's reports
    and are not shuffled. ``rho`` is null with fewer than two pairs or if either column is constant.
    """
    group_cols = [*by, "offset_hours"]
    reading_counts = pairs.aqi.groupBy(*pairs.instant, "aqi").agg(
        F.count("*").alias("n_readings")
    )
    reading_counts = materialize(reading_counts, "readings")
    if partitioner := pairs.dealer():
        prepared_pairs = Pairs(
            pairs.dealt_reports(partitioner, measures),
            partitioner.copy(reading_counts),
            partitioner.keys,
        )
    else:
        prepared_pairs = Pairs(pairs.weather, reading_counts, pairs.keys)
    report_counts = prepared_pairs.weather.groupBy(*prepared_pairs.instant).agg(
        F.count("*").alias("n_reports")
    )
    matched_df = replace(prepared_pairs, weather=report_counts).lagged_rows(offsets)
    aqi_counts = matched_df.groupBy(*group_cols, "aqi").agg(
        F.expr("sum(n_reports * n_readings) AS n")
    )
    aqi_ranks = materialize(
        with_centred_rank(aqi_counts, group_cols, "aqi").dropna(), "ranks"
    )
    aqi_squares = aqi_ranks.groupBy(*group_cols).agg(
        F.expr("sum(n * rank * rank) AS aqi_squares")
    )
    rank_lookup = aqi_ranks.select(*group_cols, "aqi", "rank")
    rank_lookup = (
        partitioner.copy(rank_lookup)
        if partitioner and {*pairs.keys} <= {*by}
        else broadcast_if_small(rank_lookup)
    )
    term_exprs = {"n": "n_readings", "aqi_ranks": "n_readings * rank"}
    offsets = sorted(set(offsets))
    pivot_exprs = {
        f"`{name} at {offset}`": f"sum(if(offset_hours = {offset}, {term}, 0))"
        for offset in offsets
        for name, term in term_exprs.items()
    }
    rank_sums = (
        matched_df.join(rank_lookup, rank_lookup.drop("rank").columns)
        .groupBy(*prepared_pairs.keys, F.expr(f"ts - {HOUR}L * offset_hours AS ts"))
        .agg(*[F.expr(f"{sql} AS {column}") for column, sql in pivot_exprs.items()])
    )

    def aggregate_offset(offset: int) -> Column:
        sum_exprs = (F.sum(f"{name} at {offset}").alias(name) for name in term_exprs)
        return F.struct(F.lit(offset).alias("offset_hours"), *sum_exprs)

    measure_map = F.create_map(
        *[item for name in measures for item in (F.lit(name), name)]
    )
    histogram = (
        prepared_pairs.join_reports(
            rank_sums if partitioner else rank_sums.hint("rebalance")
        )
        .select("*", F.explode(measure_map).alias("measure", "value"))
        .groupBy(*by, "measure", "value")
        .agg(F.array(*map(aggregate_offset, offsets)).alias("offsets"))
        .select(*by, "measure", "value", F.inline("offsets"))
        .filter("n > 0")
    )
    agg_exprs = (
        "sum(n) AS n",
        "sum(rank * aqi_ranks) AS products",
        "sum(n * rank * rank) AS squares",
    )
    rho = F.expr("try_divide(products, sqrt(squares * aqi_squares))")
    return (
        with_centred_rank(histogram, [*group_cols, "measure"])
        .groupBy(*group_cols, "measure")
        .agg(*map(F.expr, agg_exprs))
        .join(aqi_squares, group_cols)
        .select(*group_cols, "measure", "n", clamp_correlation(rho).alias("rho"))
    )

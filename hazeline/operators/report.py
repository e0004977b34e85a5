"""Human-readable formatting of readings and correlations."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import format_utc
from hazeline.operators.correlate import FLAG_COMPUTED

log = logging.getLogger(__name__)

# Notebooks render output with this prefix as a table.
REPORT_HEADER = "%table offset"

# The full data is in a stored table, so a warning lists at most this many rows.
MAX_ROWS_IN_WARNING = 20


def format_records(
    df: DataFrame, key: str, value_cols: Sequence[str], text_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``line`` column with the key, UTC time, values to one decimal, and text columns."""
    formatted_values = [
        F.concat(F.col(name).cast("string"), F.lit(".0")) for name in value_cols
    ]
    fields = [
        F.col(key),
        format_utc(F.col("ts")),
        *formatted_values,
        *map(F.col, text_cols),
    ]
    return df.withColumn("line", _concat_fields(", ", fields))


def format_correlation_line() -> Column:
    """Format a correlation row as 'x y cr flag offset', with ``cr`` to two decimal places."""
    cr = F.when(F.col("cr").isNull(), "null").otherwise(F.format_string("%.2f", "cr"))
    return F.concat_ws(" ", "x", "y", cr, "flag", "offset_hours")


def print_correlations(correlations: DataFrame) -> None:
    """Collect and print correlations, one per line. The input has just one row per column."""
    for (line,) in correlations.select(format_correlation_line()).collect():
        print(line)


def build_correlation_report(
    correlations: DataFrame,
    measures: Sequence[str] | None = None,
    target: str = "aqi",
    factor: int = 100,
) -> DataFrame:
    """Pivot the target's correlations into one row per offset and one column per measure.

    ``measures`` defaults to the distinct ``y`` values in order of first occurrence, which costs an
    extra scan of the input. Names are case-insensitive. Each cell is ``cr * factor`` truncated
    toward zero, and ``report_line`` holds the row as tab-separated text.
    """
    target_df = correlations.filter(
        (F.lower("x") == target.lower()) & (F.col("flag") == FLAG_COMPUTED)
    )
    if measures is None:
        indexed_df = target_df.select(
            F.struct(F.monotonically_increasing_id(), "y").alias("seen"), "y"
        )
        first_occurrences = (
            indexed_df.groupBy(F.lower("y")).agg(F.min("seen")).collect()
        )
        measures = [
            name
            for _, name in sorted(occurrence for _, occurrence in first_occurrences)
        ]
    # Round first so that a perfect correlation is not truncated to 99.
    scaled_cr = F.round(F.col("cr") * factor, 9).cast("int")
    cells = [
        F.max(F.when(F.lower("y") == name.lower(), scaled_cr)) for name in measures
    ]
    line = _concat_fields("\t", [F.col("offset_hours"), *cells])
    return target_df.groupBy("offset_hours").agg(
        *[cell.alias(name) for cell, name in zip(cells, measures)],
        line.alias("report_line"),
    )


def format_report_lines(report: DataFrame) -> list[str]:
    """Format a ``build_correlation_report`` result as a header and rows in offset order."""
    rows = sorted(report.select("offset_hours", "report_line").collect())
    return [
        "\t".join([REPORT_HEADER, *report.columns[1:-1]]),
        *(line for _, line in rows),
    ]


def print_report(report: DataFrame) -> None:
    """Print the output of ``format_report_lines``."""
    print("\n".join(format_report_lines(report)))


def cast_counts_to_bigint(df: DataFrame, *count_cols: str) -> DataFrame:
    """Cast exact count columns to BIGINT. Expects a materialized table with few rows per offset.

    A count that overflows becomes null, and its exact value is logged.
    """
    cast_exprs = {name: F.col(name).try_cast("long") for name in count_cols}
    for name, cast_expr in cast_exprs.items():
        overflow_df = (
            df.filter(cast_expr.isNull()).select("offset_hours", name).distinct()
        )
        for offset, count in sorted(overflow_df.collect()):
            log.warning(
                "%s at offset %d is %d, too large for a BIGINT", name, offset, count
            )
    return df.withColumns(cast_exprs)


def preview(df: DataFrame, order: Sequence[str], count: int = 10) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered in ``row_no``.

    No task sorts more than ``count`` rows.
    """
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def warn_on_empty_offsets(offsets: Iterable[int], matched_df: DataFrame) -> None:
    """Log any offsets missing from the ``offset_hours`` column of a materialized result."""
    matched_offsets = {
        offset for (offset,) in matched_df.select("offset_hours").distinct().collect()
    }
    if empty_offsets := sorted(set(offsets) - matched_offsets):
        log.warning("no rows at offsets %s", ", ".join(map(str, empty_offsets)))


def warn_on_rows(df: DataFrame, message: str) -> None:
    """Log a warning with the row count and first rows of a materialized table, if not empty."""
    sample_rows = df.orderBy(*df.columns).take(MAX_ROWS_IN_WARNING)
    if sample_rows:
        total = (
            len(sample_rows) if len(sample_rows) < MAX_ROWS_IN_WARNING else df.count()
        )
        lines = "".join("\n  " + ": ".join(map(str, row)) for row in sample_rows)
        log.warning("%s (%d in all):%s", message, total, lines)


def _concat_fields(separator: str, fields: Iterable[Column]) -> Column:
    """Concatenate fields as strings, rendering nulls as empty strings to preserve positions."""
    return F.concat_ws(
        separator, *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )

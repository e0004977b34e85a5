"""Imputation of missing values with a trailing mean.

A missing value is replaced with the mean of the previous three valid values, regardless of their
age, truncated toward zero. If there are only one or two, their mean is used; if there are none, the
value is 0. Imputed values never contribute to later means.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.operators.clean import mask_sentinels
from hazeline.operators.series import Series
from hazeline.schema import MEASURES

DEFAULT_FILL_WINDOW = 3


def trailing_mean_name(column: str, history: int) -> str:
    """Return the name of the mean column that ``with_trailing_means`` adds for ``column``."""
    return f"_{column}_mean_of_{history}"


def with_trailing_means(
    series: Series, columns: Sequence[str], window_sizes: Sequence[int]
) -> DataFrame:
    """Give each row the mean of up to ``history`` valid values before it, cut toward zero.

    Each mean is the difference of two running sums, so a long history costs no more than a short
    one. It is null where no valid value came before.
    """
    if min(window_sizes) < 1:
        raise ValueError("a mean needs a history of at least one value")

    def add_means(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        running_aggs, means = {}, {}
        for name in columns:
            total_col = f"_{name}_total"
            count_col = f"_{name}_count"
            running_aggs |= {
                total_col: F.sum(name).over(preceding),
                count_col: F.count(name).over(preceding),
            }
            for history in window_sizes:
                lagged_total = F.expr(
                    f"lag(nvl2(`{name}`, `{total_col}`, NULL), {history}) IGNORE NULLS"
                )
                window_sum = F.col(total_col) - F.coalesce(
                    lagged_total.over(window), F.lit(0)
                )
                divisor = F.expr(f"greatest(1, least(`{count_col}`, {history}))")
                means[trailing_mean_name(name, history)] = F.call_function(
                    "div", window_sum, divisor
                )
        return df.withColumns(running_aggs).withColumns(means).drop(*running_aggs)

    return series.look_back(columns, max(window_sizes), add_means)


def fill_gaps(
    series: Series,
    columns: Sequence[str],
    history: int = DEFAULT_FILL_WINDOW,
    default: int = 0,
) -> DataFrame:
    """Fill nulls in each integer column independently. All columns share one shuffle and sort."""
    dtypes = dict(series.rows.dtypes)
    mean_cols = {name: trailing_mean_name(name, history) for name in columns}
    fill_exprs = {
        name: F.coalesce(name, mean_cols[name], F.lit(default)).cast(dtypes[name])
        for name in columns
    }
    return (
        with_trailing_means(series, columns, [history])
        .withColumns(fill_exprs)
        .drop(*mean_cols.values())
    )


def fill_weather(
    reports: DataFrame, order: Sequence[str] = ("ts", "obs_id")
) -> DataFrame:
    """Mask the missing-value codes of the six measures and fill the gaps per station."""
    return fill_gaps(
        Series.of(mask_sentinels(reports, MEASURES), ["stationid"], order), MEASURES
    )


def fill_aqi(
    readings: DataFrame, order: Sequence[str] = ("ts", "reading_id")
) -> DataFrame:
    """Mask the missing-value code of ``aqi`` and fill the gaps per city."""
    return fill_gaps(
        Series.of(mask_sentinels(readings, ["aqi"]), ["cityname"], order), ["aqi"]
    )

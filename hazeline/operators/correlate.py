"""Pearson correlations between columns, at one or more time offsets.

Results have the columns ``offset_hours, x, y, cr, flag, n``. ``n`` is the number of rows used to
compute ``cr``, which is null if there are fewer than two rows or either column is constant.
``flag`` is 0 for a computed correlation and 1 for a skipped column.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.align import join_lagged
from hazeline.operators.moments import ColumnPair, clamp_correlation
from hazeline.operators.pairs import Pairs
from hazeline.schema import CORRELATION_COLUMNS, REPORT_MEASURES
from hazeline.session import create_small_df

FLAG_COMPUTED = 0
FLAG_SKIPPED = 1


def correlate_columns(
    data: DataFrame | Pairs, column_pairs: Sequence[ColumnPair]
) -> DataFrame:
    """Return one ``x, y, n, cr`` row per column pair, computed in a single pass.

    A row with a null in either column is excluded from that correlation only.
    """
    if isinstance(data, Pairs):
        return data.correlations(column_pairs)

    # A query can produce arbitrary column names, so rename the columns by position.
    renamed_df = data.toDF(*[f"c{index}" for index in range(len(data.columns))])
    column_sql = {
        name: f"double(c{data.columns.index(name)})"
        for pair in column_pairs
        for name in pair
    }
    result_structs = []
    for x, y in column_pairs:
        a, b = column_sql[x], column_sql[y]
        has_variance = " AND ".join(
            f"min(nvl2({other}, {column}, NULL)) < max(nvl2({other}, {column}, NULL))"
            for column, other in ((a, b), (b, a))
        )
        corr_sql = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))"
        count = F.expr(f"regr_count({a}, {b}) AS n")
        cr = F.expr(f"if({has_variance}, {corr_sql}, NULL) AS cr")
        result_structs.append(
            F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), count, cr)
        )
    return (
        renamed_df.agg(F.array(*result_structs).alias("results"))
        .select(F.inline("results"))
        .withColumn("cr", clamp_correlation(F.col("cr")))
    )


def correlate_target(
    data: DataFrame | Pairs,
    target: str = "aqi",
    selected_cols: Sequence[str] = CORRELATION_COLUMNS,
    offset: int = 0,
) -> DataFrame:
    """Correlate ``target`` with the selected columns.

    Returns one row per non-target column, in column order. Unselected columns are flagged as
    skipped, with ``cr`` and ``n`` set to 0. Selected columns missing from the input are ignored,
    but a missing target is an error. ``offset`` only labels the output rows.
    """
    target = require_column(data.columns, target)
    other_cols = [name for name in data.columns if name != target]
    computed_cols = filter_selected_columns(other_cols, selected_cols)
    spark = (data.weather if isinstance(data, Pairs) else data).sparkSession
    skipped_rows = [
        (target, name, 0, 0.0, FLAG_SKIPPED)
        for name in other_cols
        if name not in computed_cols
    ]
    result_df = create_small_df(
        spark, skipped_rows, "x STRING, y STRING, n BIGINT, cr DOUBLE, flag INT"
    )
    if computed_cols:
        computed_df = correlate_columns(
            data, [(target, name) for name in computed_cols]
        )
        result_df = result_df.unionByName(
            computed_df.withColumn("flag", F.lit(FLAG_COMPUTED))
        )
    sorted_df = result_df.orderBy(F.array_position(F.lit(data.columns), F.col("y")))
    return sorted_df.select(
        F.lit(offset).alias("offset_hours"), "x", "y", "cr", "flag", "n"
    )


def correlate_all(
    data: DataFrame | Pairs,
    selected_cols: Sequence[str] = CORRELATION_COLUMNS,
    offset: int = 0,
) -> DataFrame:
    """Return the correlation matrix of the selected columns, one row per off-diagonal cell."""
    columns = [require_column(data.columns, name) for name in selected_cols]
    if len(columns) < 2:
        raise ValueError("a correlation matrix needs at least two columns")
    return correlate_columns(data, list(combinations(columns, 2))).select(
        F.lit(offset).alias("offset_hours"),
        F.expr("inline(array(struct(x, y), struct(y AS x, x AS y)))"),
        "cr",
        F.lit(FLAG_COMPUTED).alias("flag"),
        "n",
    )


def correlate_lags(
    pairs: Pairs,
    offsets: Iterable[int],
    measures: Sequence[str] = REPORT_MEASURES,
    by: Sequence[str] = (),
    target: str = "aqi",
) -> DataFrame:
    """Correlate the target with each measure at every offset, grouped by weather columns.

    All offsets share a single join of per-timestamp moments. Offsets with no pairs yield no rows.
    """
    target, *measures = (
        require_column(pairs.columns, name) for name in (target, *measures)
    )
    return pairs.correlations(
        [(target, name) for name in measures], by, offsets
    ).select(
        *by, "offset_hours", "x", "y", "cr", F.lit(FLAG_COMPUTED).alias("flag"), "n"
    )


def count_matches(
    weather: DataFrame, aqi: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Count the pairs at every offset, both for a time-only join and for a join on city and time.

    Offsets with no pairs get a count of 0. Counts are DECIMAL(38, 0), as they can overflow BIGINT.
    """

    def count_pairs(keys: Sequence[str], name: str) -> DataFrame:
        report_counts = weather.groupBy(*keys, "ts").agg(
            F.count("*").alias("n_reports")
        )
        reading_counts = aqi.groupBy(*keys, "ts").agg(F.count("*").alias("n_readings"))
        pair_count = F.col("n_reports").cast("decimal(18, 0)") * F.col("n_readings")
        matched_df = join_lagged(report_counts, reading_counts, offsets, keys)
        return matched_df.select("offset_hours", pair_count.alias(name))

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return (
        create_small_df(
            weather.sparkSession, [(offset,) for offset in offsets], "offset_hours INT"
        )
        .unionByName(count_pairs([], "n_time_only"), allowMissingColumns=True)
        .unionByName(count_pairs(["cityname"], "n_same_city"), allowMissingColumns=True)
        .groupBy("offset_hours")
        .agg(sum_or_zero("n_time_only"), sum_or_zero("n_same_city"))
    )


def filter_selected_columns(
    columns: Sequence[str], selected_cols: Sequence[str]
) -> list[str]:
    """Return the selected ``columns`` in their original order, ignoring case as SQL does."""
    selected_lower = {name.lower() for name in selected_cols}
    return [name for name in columns if name.lower() in selected_lower]


def require_column(columns: Sequence[str], name: str) -> str:
    """Resolve ``name`` against ``columns``, ignoring case. Raises ``ValueError`` if not found."""
    matches = filter_selected_columns(columns, [name])
    if not matches:
        raise ValueError(f"no column {name!r} among {', '.join(columns)}")
    return matches[0]

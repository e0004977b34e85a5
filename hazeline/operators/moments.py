"""Pearson correlations over a join, computed from moments pre-aggregated on each side.

A timestamp with 1,000 reports and 1,000 readings produces a million pairs, but their moments can
be derived from one row per side: the sum of x over the pairs is the sum of x over the reports times
the number of readings, and so on. Besides its keys, a moments table has these columns:

``n``, ``weight``
    the row count, exact and as a DOUBLE; a time-only join grows quadratically with its inputs, so
    its ``n`` is a DECIMAL(38, 0), while any other ``n`` is a BIGINT
``<x>__sum``, ``<x>__min``, ``<x>__max``
    min and max distinguish a constant column from one that only appears so due to rounding
``<x>__high``, ``<x>__low``
    the sum of squares, split in two because it is the first to exceed a DOUBLE's exact range
``<x>__<y>__dot``
    the sum of products
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazeline.operators.align import join_lagged, join_on_time

ColumnPair = tuple[str, str]

LOW_BITS = 31
COLUMN_STATS = ("sum", "high", "low", "min", "max")


def aggregate_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    product_pairs: Iterable[ColumnPair] = (),
) -> DataFrame:
    """Aggregate the moments of ``columns`` per group.

    Within a group, each column must be null either in all rows or in none.
    """
    agg_exprs = _count_agg_exprs(None)
    for name in columns:
        agg_exprs |= {
            f"{name}__{stat}": sql for stat, sql in _column_agg_exprs(df, name).items()
        }
    agg_exprs |= {
        _dot_product_name(x, y): f"sum(double(`{x}`) * `{y}`)" for x, y in product_pairs
    }
    return _aggregate(df, group_cols, agg_exprs)


def aggregate_unpivoted_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate moments in long format, as the moments of ``value`` per group and ``measure``.

    Unlike in ``aggregate_moments``, each column may have nulls in any of its rows.
    """

    def build_struct_sql(name: str) -> str:
        agg_exprs = _count_agg_exprs(name)
        agg_exprs |= {
            f"value__{stat}": sql for stat, sql in _column_agg_exprs(df, name).items()
        }
        fields = ", ".join(f"{sql} AS {alias}" for alias, sql in agg_exprs.items())
        return f"struct('{name}' AS measure, {fields})"

    records = {"records": f"array({', '.join(map(build_struct_sql, columns))})"}
    return _aggregate(df, group_cols, records).select(*group_cols, F.inline("records"))


def aggregate_pair_moments(
    weather: DataFrame,
    aqi: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    offsets: Iterable[int] | None = None,
) -> DataFrame:
    """Join two ``aggregate_moments`` outputs on ``keys`` and time, and aggregate pairs per group.

    If ``offsets`` is given, the join is lagged and ``group_cols`` may include ``offset_hours``.
    """
    n_weather = "_n_weather" if keys else "cast(_n_weather AS DECIMAL(19, 0))"
    agg_exprs = _pair_agg_exprs(
        _get_moment_columns(weather), _get_moment_columns(aqi), n_weather
    )
    weather = weather.withColumnRenamed("n", "_n_weather").drop("weight")
    return _aggregate(join_moments(weather, aqi, keys, offsets), group_cols, agg_exprs)


def join_moments(
    weather: DataFrame,
    aqi: DataFrame,
    keys: Sequence[str],
    offsets: Iterable[int] | None = None,
) -> DataFrame:
    """Join each weather row to the moments of its matching readings, at each offset if given."""
    aqi = aqi.withColumnRenamed("n", "_n_aqi").drop("weight")
    if offsets is None:
        return join_on_time(weather, aqi, keys)
    return join_lagged(weather, aqi, offsets, keys)


def aggregate_report_moments(
    joined_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    product_pairs: Iterable[ColumnPair] = (),
    counted: str = "true",
) -> DataFrame:
    """Aggregate pair moments from the ``join_moments`` output of unaggregated reports.

    Equivalent to ``aggregate_pair_moments``, but ``columns`` are aggregated after the join. Moments
    are five times as wide as raw values, so this shuffles less when a timestamp has few reports.
    Reports that fail the SQL predicate ``counted`` must have null ``columns`` and form no pairs.
    """
    term_exprs = {
        _dot_product_name(x, y): f"double(`{x}`) * `{y}`" for x, y in product_pairs
    }
    for name in columns:
        term_exprs |= {
            f"{name}__{stat}": sql
            for stat, sql in _column_term_exprs(joined_df, name).items()
        }
    agg_exprs = _pair_agg_exprs(
        list(term_exprs), _get_moment_columns(joined_df.drop(*columns)), "_n_weather"
    )
    term_exprs["_n_weather"] = f"bigint({counted})"
    terms_df = joined_df.withColumns(
        {name: F.expr(sql) for name, sql in term_exprs.items()}
    )
    return _aggregate(terms_df, group_cols, agg_exprs)


def merge_moments(moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the rows of a moments table into one row per group."""
    return moments.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in _merge_agg_exprs(moments).items()]
    )


def compute_rolling_moments(moments: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's moments with the merged moments of its window."""
    return moments.withColumns(
        {name: expr.over(window) for name, expr in _merge_agg_exprs(moments).items()}
    )


def pearson(
    moments: DataFrame, group_cols: Sequence[str], column_pairs: Sequence[ColumnPair]
) -> DataFrame:
    """Return one ``x, y, n, cr`` row for each row of ``moments`` and each column pair.

    ``cr`` is null if ``n`` is less than two or either column is constant.
    """
    columns = sorted({name for pair in column_pairs for name in pair})
    dtypes = dict(moments.dtypes)
    all_integers = all(dtypes[f"{name}__min"] == "int" for name in columns)
    stat_structs = [
        "struct({}) AS `_{}`".format(
            ", ".join(f"double(`{name}__{stat}`) AS {stat}" for stat in COLUMN_STATS),
            name,
        )
        for name in columns
    ]
    pair_structs = ", ".join(
        f"struct('{x}' AS x, '{y}' AS y, `_{x}` AS a, `_{y}` AS b, `{_dot_product_name(x, y)}` AS dot)"
        for x, y in column_pairs
    )
    covariance = _scaled_covariance_sql("0", "dot", "a.sum", "b.sum", all_integers)
    variance_a = _scaled_covariance_sql(
        "a.high", "a.low", "a.sum", "a.sum", all_integers
    )
    variance_b = _scaled_covariance_sql(
        "b.high", "b.low", "b.sum", "b.sum", all_integers
    )
    correlation = F.expr(f"try_divide({covariance}, sqrt({variance_a} * {variance_b}))")
    has_variance = F.expr("a.min < a.max AND b.min < b.max")
    return (
        moments.selectExpr("*", *stat_structs)
        .selectExpr(
            *group_cols,
            "if(weight > 0, n, 0) AS n",
            "weight",
            f"inline(array({pair_structs}))",
        )
        .select(
            *group_cols, "x", "y", "n", F.when(has_variance, correlation).alias("cr")
        )
        .withColumn("cr", clamp_correlation(F.col("cr")))
    )


def pairwise_pearson(
    moments: DataFrame, group_cols: Sequence[str], column_pairs: Sequence[ColumnPair]
) -> DataFrame:
    """Compute ``pearson`` with pairwise deletion, given one moments row per group and null pattern.

    Each correlation uses only the rows in which both of its columns are non-null.
    """

    def build_struct_sql(x: str, y: str) -> str:
        source_cols = {
            "n": "n",
            "weight": "weight",
            _dot_product_name("a", "b"): _dot_product_name(x, y),
        }
        for prefix, name in (("a", x), ("b", y)):
            source_cols |= {
                f"{prefix}__{stat}": f"{name}__{stat}" for stat in COLUMN_STATS
            }
        fields = ", ".join(
            f"`{source}` AS {alias}" for alias, source in source_cols.items()
        )
        both_not_null = f"`{x}__min` IS NOT NULL AND `{y}__min` IS NOT NULL"
        return f"struct('{x}' AS _x, '{y}' AS _y, if({both_not_null}, struct({fields}), NULL) AS sums)"

    exploded_df = moments.selectExpr(
        *group_cols,
        f"inline(array({', '.join(build_struct_sql(*pair) for pair in column_pairs)}))",
    )
    merge_keys = [*group_cols, "_x", "_y"]
    merged_df = merge_moments(exploded_df.select(*merge_keys, "sums.*"), merge_keys)
    return pearson(merged_df, merge_keys, [("a", "b")]).selectExpr(
        *group_cols, "_x x", "_y y", "n", "cr"
    )


def clamp_correlation(correlation: Column) -> Column:
    """Clamp a correlation to [-1, 1], since rounding error can push it slightly out of range."""
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def _scaled_covariance_sql(
    high: str, low: str, sum_x: str, sum_y: str, all_integers: bool
) -> str:
    """Build the SQL for n * sum(x * y) - sum(x) * sum(y).

    Large, tightly clustered values cause catastrophic cancellation, so integer inputs use decimal
    arithmetic and fall back to doubles only on overflow.
    """
    approx_sql = f"(weight * ({high} * {2**LOW_BITS} + {low}) - {sum_x} * {sum_y})"
    if not all_integers:
        return approx_sql
    count, high, low, sum_x, sum_y = (
        f"try_cast({term} AS DECIMAL(28, 0))"
        for term in ("weight", high, low, sum_x, sum_y)
    )
    scaled_dot = f"try_multiply({count}, {high} * {2**LOW_BITS} + {low})"
    return f"coalesce(double(try_subtract({scaled_dot}, try_multiply({sum_x}, {sum_y}))), {approx_sql})"


def _count_agg_exprs(column: str | None) -> dict[str, str]:
    count = f"count(`{column}`)" if column else "count(*)"
    return {"n": count, "weight": f"double({count})"}


def _pair_agg_exprs(
    weather_cols: Sequence[str], aqi_cols: Sequence[str], n_weather: str
) -> dict[str, str]:
    agg_exprs = {
        "n": f"sum({n_weather} * _n_aqi)",
        "weight": "sum(double(_n_weather) * _n_aqi)",
    }
    for names, match_count in ((weather_cols, "_n_aqi"), (aqi_cols, "_n_weather")):
        for name in names:
            merge_func = _get_merge_function(name)
            if merge_func == "sum":
                agg_exprs[name] = f"sum(`{name}` * {match_count})"
            else:
                agg_exprs[name] = f"{merge_func}(if({match_count} > 0, `{name}`, NULL))"
    for x in _get_source_columns(weather_cols):
        for y in _get_source_columns(aqi_cols):
            agg_exprs[_dot_product_name(x, y)] = f"sum(`{x}__sum` * `{y}__sum`)"
    return agg_exprs


def _column_agg_exprs(df: DataFrame, column: str) -> dict[str, str]:
    term_exprs = _column_term_exprs(df, column)
    return {
        stat: f"{_get_merge_function(stat)}({sql})" for stat, sql in term_exprs.items()
    }


def _column_term_exprs(df: DataFrame, column: str) -> dict[str, str]:
    value = f"`{column}`"
    if dict(df.dtypes)[column] == "int":
        square = f"(bigint({value}) * {value})"
        high = f"shiftright({square}, {LOW_BITS})"
        low = f"{square} & {2**LOW_BITS - 1}"
    else:
        high, low = "0", f"double({value}) * {value}"
    return {
        "sum": f"double({value})",
        "high": f"double({high})",
        "low": f"double({low})",
        "min": value,
        "max": value,
    }


def _aggregate(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items()]
    )


def _merge_agg_exprs(moments: DataFrame) -> dict[str, Column]:
    agg_exprs = {
        name: F.expr(f"{_get_merge_function(name)}(`{name}`)")
        for name in _get_moment_columns(moments)
    }
    return {"n": F.sum("n"), "weight": F.sum("weight"), **agg_exprs}


def _dot_product_name(x: str, y: str) -> str:
    return f"{min(x, y)}__{max(x, y)}__dot"


def _get_moment_columns(moments: DataFrame) -> list[str]:
    return [name for name in moments.columns if "__" in name]


def _get_source_columns(names: Sequence[str]) -> list[str]:
    return [name.removesuffix("__sum") for name in names if name.endswith("__sum")]


def _get_merge_function(name: str) -> str:
    stat = name.rpartition("__")[2]
    return stat if stat in ("min", "max") else "sum"

"""Tests for gap filling and the underlying slicing of skewed series."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.operators.fill import fill_gaps
from hazeline.operators.series import SLICE_COLUMN, Series
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows

_ = None

FILL_TEST_CASES = {
    "default, short history, no feedback": (
        [_, 10, _, 21, _, 30, _, _, 41, _],
        [0, 10, 10, 21, 15, 30, 20, 20, 41, 30],
    ),
    "cut toward zero": ([-1, -2, _], [-1, -2, -1]),
    "values count, not rows": ([5, *[_] * 40], [5] * 41),
    "directions are plain numbers": ([350, 10, _], [350, 10, 180]),
    "never valid": ([_, _, _], [0, 0, 0]),
    "no overflow": ([2**31 - 1, 2**31 - 1, 2**31 - 1, _], [2**31 - 1] * 4),
}


def make_series(spark, values_by_key):
    rows = [
        (key, *point)
        for key, values in values_by_key.items()
        for point in enumerate(values)
    ]
    df = create_small_df(spark, rows[::-1], "key STRING, at INT, value INT")
    return Series.of(df, ["key"], ["at"])


def collect_values_by_key(df, column="value"):
    values_by_key = {}
    for key, _at, value in to_sorted_rows(df, "key", "at", column):
        values_by_key.setdefault(key, []).append(value)
    return values_by_key


def compute_reference_fill(values, history, default):
    for index, value in enumerate(values):
        recent_values = [
            previous for previous in values[:index] if previous is not None
        ][-history:]
        fill_value = (
            int(sum(recent_values) / len(recent_values)) if recent_values else default
        )
        yield fill_value if value is None else value


def test_fill_gaps_matches_expected_values(spark, either_way):
    series = make_series(
        spark, {name: values for name, (values, _filled) in FILL_TEST_CASES.items()}
    )
    expected = {name: filled for name, (_values, filled) in FILL_TEST_CASES.items()}
    assert collect_values_by_key(fill_gaps(series, ["value"])) == expected


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    values_by_key=st.dictionaries(
        st.sampled_from(["a", "A", "", None]),
        st.lists(st.none() | st.integers(-50, 50), min_size=10, max_size=80),
        min_size=1,
    ),
    history=st.integers(1, 5),
    default=st.integers(-1, 1),
)
def test_sliced_fill_matches_sequential_reference(
    spark, tiny_pieces, values_by_key, history, default
):
    filled_df = fill_gaps(
        make_series(spark, values_by_key), ["value"], history, default
    )
    assert collect_values_by_key(filled_df) == {
        key: list(compute_reference_fill(values, history, default))
        for key, values in values_by_key.items()
    }


def test_fill_gaps_rejects_zero_history(spark):
    with pytest.raises(ValueError, match="at least one value"):
        fill_gaps(make_series(spark, {"a": [1]}), ["value"], history=0)


def test_tails_returns_last_row_and_last_non_null_values(spark, either_way):
    series = make_series(spark, {"a": [1, 2, _, 3, *[_] * 20], "b": [_, _, _]})
    assert collect_values_by_key(series.tails(["value"], 2), "at") == {
        "a": [1, 3, 23],
        "b": [2],
    }


def test_max_of_preceding_rows_carries_across_slices(spark, either_way):
    series = make_series(spark, {"a": [3, 9, *[1] * 20, 12, 0], "b": [4]})
    preceding_max = collect_values_by_key(
        series.with_earlier_max("value", "highest"), "highest"
    )
    assert preceding_max == {"a": [_, 3, *[9] * 21, 12], "b": [_]}


def test_running_sum_carries_across_slices(spark, either_way):
    summed_df = make_series(spark, {"a": [2] * 30, "b": [7]}).with_running_sum(
        "value", "so_far", "all"
    )
    assert collect_values_by_key(summed_df, "so_far") == {
        "a": list(range(2, 61, 2)),
        "b": [7],
    }
    assert collect_values_by_key(summed_df, "all") == {"a": [60] * 30, "b": [7]}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one key and timestamp."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(60_000).select("id", key.alias("key"), F.lit(0).alias("ts"))


def test_skewed_key_is_sliced_even_with_identical_timestamps(lopsided, tiny_pieces):
    slice_counts_df = (
        Series.of(lopsided, ["key"], ["ts", "id"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 2000
    assert slice_counts_df.filter("key >= 0").count() == 1000


def test_salted_join_salts_only_skewed_key_and_preserves_rows(
    spark, lopsided, tiny_pieces
):
    skewed_keys = find_skewed_keys(lopsided, ["key"])
    assert list(skewed_keys.counts.values()) == [20_000]
    lookup_df = create_small_df(
        spark, [(-1, "a"), (-1, "b"), (7, "c")], "key BIGINT, name STRING"
    )
    counts_df = (
        salted_join(lopsided, lookup_df, skewed_keys, "id", "left")
        .groupBy("name")
        .count()
    )
    assert to_sorted_rows(counts_df) == [
        (None, 39_960),
        ("a", 20_000),
        ("b", 20_000),
        ("c", 40),
    ]

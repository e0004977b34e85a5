"""Tests for lagged joins, correlations and the correlation report."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.operators import correlate
from hazeline.operators.align import join_lagged, shift_time
from hazeline.operators.correlate import (
    correlate_all,
    correlate_lags,
    correlate_target,
    count_matches,
)
from hazeline.operators.moments import (
    aggregate_pair_moments,
    pearson,
    aggregate_moments,
)
from hazeline.operators.pairs import Pairs
from hazeline.operators.ranks import rank_correlation
from hazeline.operators.report import (
    build_correlation_report,
    cast_counts_to_bigint,
    print_correlations,
    print_report,
)
from hazeline.plans import pairing
from hazeline.session import create_small_df
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.measuring import recorded_stages

HOUR = 3600


def make_hourly_table(spark, column, values):
    rows = [("Alpha", hour * HOUR, value) for hour, value in enumerate(values)]
    return create_small_df(spark, rows, f"cityname STRING, ts BIGINT, {column} INT")


@pytest.fixture
def pairs(spark):
    """Return pairs in which AQI is ten times the previous hour's temperature."""
    weather_df = make_hourly_table(spark, "temp", [1, 3, 2, 5, 4, 7])
    return Pairs(weather_df, make_hourly_table(spark, "aqi", [50, 10, 30, 20, 50, 40]))


def test_lag_sweep_finds_lag_and_omits_empty_offsets(pairs, capsys):
    correlations_df = correlate_lags(pairs, [-1, 0, 1, 6], ["temp"])
    assert to_sorted_rows(
        correlations_df.selectExpr("offset_hours", "n", "round(cr, 6)")
    ) == [
        (-1, 5, 0.566707),
        (0, 6, -0.075593),
        (1, 5, 1.0),
    ]
    print_report(build_correlation_report(correlations_df, ["temp"]))
    assert capsys.readouterr().out == "%table offset\ttemp\n-1\t56\n0\t-7\n1\t100\n"


def test_undefined_correlation_is_reported_as_empty_cell(pairs):
    report_df = build_correlation_report(correlate_lags(pairs, [5], ["temp"]), ["temp"])
    assert to_sorted_rows(report_df) == [(5, None, "5\t")]


def test_empty_offsets_are_counted_as_zero(pairs):
    assert to_sorted_rows(count_matches(pairs.weather, pairs.aqi, [0, 3, 6])) == [
        (0, 6, 6),
        (3, 3, 3),
        (6, 0, 0),
    ]


@pytest.mark.parametrize(
    "offsets", [[], [4], [0, 1, 9], range(-7, 9, 3), range(6, -1, -1)]
)
def test_lagged_join_matches_brute_force(spark, offsets):
    rng = random.Random(1)
    rows_by_side = [
        [(n, rng.randrange(-40, 40) * 1800) for n in range(90)] for _side in range(2)
    ]
    joined_df = join_lagged(
        create_small_df(spark, rows_by_side[0], "report INT, ts BIGINT"),
        create_small_df(spark, rows_by_side[1], "reading INT, ts BIGINT"),
        offsets,
    )
    assert to_sorted_rows(
        joined_df, "offset_hours", "report", "reading", "ts"
    ) == sorted(
        (offset, report, reading, read_at)
        for offset in offsets
        for report, reported_at in rows_by_side[0]
        for reading, read_at in rows_by_side[1]
        if reported_at == read_at - offset * HOUR
    )


def test_lag_sweep_matches_correlation_over_shifted_join(pairs):
    joined_df = (
        Pairs(shift_time(pairs.weather, -2), pairs.aqi).rows().select("aqi", "temp")
    )
    expected = to_sorted_rows(correlate_target(joined_df, offset=-2))
    assert_same_rows(to_sorted_rows(correlate_lags(pairs, [-2], ["temp"])), expected)


def test_preserves_precision_for_large_low_variance_values(spark):
    rng = np.random.default_rng(2)
    noise = rng.integers(0, 3, 500)
    aqi = rng.integers(0, 200, 500)
    visby_df = make_hourly_table(spark, "visby", (2**31 - 3 + noise).tolist())
    correlations_df = correlate_lags(
        Pairs(visby_df, make_hourly_table(spark, "aqi", aqi.tolist())), [0], ["visby"]
    )
    assert correlations_df.first().cr == pytest.approx(
        np.corrcoef(noise, aqi)[0, 1], rel=1e-10
    )


def test_skewed_timestamps_do_not_materialize_billions_of_pairs(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS ts", "int(id % 2) AS value")
    skewed_pairs = Pairs(df.toDF("ts", "temp"), df.toDF("ts", "aqi"), keys=())
    assert to_sorted_rows(correlate_lags(skewed_pairs, [0], ["temp"]), "n", "cr") == [
        (2 * 10**10, 1.0)
    ]


def test_pair_counts_beyond_bigint_range_are_exact(pairs, caplog):
    def build_inflated_moments(df, column):
        return aggregate_moments(df, ["ts"], [column]).withColumn(
            "n", F.lit(10**10 + 1)
        )

    moment_dfs = build_inflated_moments(pairs.weather, "temp"), build_inflated_moments(
        pairs.aqi, "aqi"
    )
    pair_moments_df = aggregate_pair_moments(*moment_dfs, [], ["offset_hours"], [0])
    correlations_df = pearson(pair_moments_df, ["offset_hours"], [("aqi", "temp")])
    assert to_sorted_rows(correlations_df, "n") == [(6 * (10**10 + 1) ** 2,)]
    assert to_sorted_rows(cast_counts_to_bigint(correlations_df, "n"), "n") == [(None,)]
    assert f"n at offset 0 is {6 * (10**10 + 1) ** 2}" in caplog.text


def test_offsets_with_overflowing_counts_are_not_logged_as_empty(
    spark, pairs, empty_dir, monkeypatch, caplog
):
    counts_df = count_matches(pairs.weather, pairs.aqi, range(0, 2401, 120))
    overflow_df = counts_df.withColumn(
        "n_time_only", (counts_df.n_time_only + 10) * 10**18
    )
    monkeypatch.setattr(correlate, "count_matches", lambda *_args: overflow_df)
    pairing.count_matches(spark, empty_dir)
    assert f"offset 0 is {16 * 10**18}" in caplog.text and "no rows" not in caplog.text


def test_pairs_with_nulls_match_correlation_over_joined_rows(spark):
    rng = random.Random(3)

    def make_df_with_nulls(num_rows, columns_ddl):
        values = [
            [rng.choice([None, *range(5)]) for _ in range(2)] for _ in range(num_rows)
        ]
        rows = [
            ("Alpha", rng.randrange(9) * HOUR, *row_values, None)
            for row_values in values
        ]
        return create_small_df(
            spark, rows, f"cityname STRING, ts BIGINT, {columns_ddl}"
        )

    pairs_with_nulls = Pairs(
        make_df_with_nulls(60, "temp INT, dewpt INT, visby INT"),
        make_df_with_nulls(30, "aqi INT, pm INT, o3 INT"),
    )
    columns = ["aqi", "pm", "temp", "dewpt", "visby"]
    expected_df = correlate_all(pairs_with_nulls.rows(), columns)
    assert_same_rows(
        to_sorted_rows(correlate_all(pairs_with_nulls, columns)),
        to_sorted_rows(expected_df),
    )
    correlations_df = correlate_lags(pairs_with_nulls, [0], columns[1:])
    assert_same_rows(
        to_sorted_rows(correlations_df), to_sorted_rows(expected_df.filter("x = 'aqi'"))
    )


@pytest.fixture
def answer(spark):
    rows = [
        (1, 10, 1.0, 4, "a"),
        (2, 20, 2.0, 4, "b"),
        (9, 30, 4.0, 4, "c"),
        (3, 99, None, 4, "d"),
    ]
    df = create_small_df(
        spark, rows, "ts INT, aqi INT, b DOUBLE, temp INT, remarks STRING"
    )
    return df.withColumnRenamed("b", "avg(o.windSpd)")


def test_resolves_target_by_name_and_flags_unselected_columns(answer, capsys):
    result_df = correlate_target(
        answer, "AQI", ["avg(o.windspd)", "temp", "humidity"], offset=3
    )
    assert [(row.y, row.n) for row in result_df.collect()] == [
        ("ts", 0),
        ("avg(o.windSpd)", 3),
        ("temp", 4),
        ("remarks", 0),
    ]
    print_correlations(result_df)
    assert capsys.readouterr().out.splitlines() == [
        "aqi ts 0.00 1 3",
        "aqi avg(o.windSpd) 0.98 0 3",
        "aqi temp null 0 3",
        "aqi remarks 0.00 1 3",
    ]


def test_report_infers_columns_from_input_and_ignores_case(answer, capsys):
    result_df = correlate_target(answer, "aqi", ["avg(o.windspd)", "ts"])
    print_report(build_correlation_report(result_df))
    assert capsys.readouterr().out == "%table offset\tts\tavg(o.windSpd)\n0\t4\t98\n"
    assert to_sorted_rows(build_correlation_report(result_df, ["TS"])) == [
        (0, 4, "0\t4")
    ]


def test_correlation_matrix_is_symmetric_and_does_not_require_aqi(answer):
    cr = np.corrcoef([1, 2, 9], [1, 2, 4])[0, 1]
    matrix_df = correlate_all(answer, ["ts", "avg(o.windSpd)"])
    expected = [("avg(o.windSpd)", "ts", cr), ("ts", "avg(o.windSpd)", cr)]
    assert_same_rows(to_sorted_rows(matrix_df, "x", "y", "cr"), expected)


def test_missing_columns_are_rejected(answer):
    with pytest.raises(ValueError, match="no column 'pm10'"):
        correlate_target(answer, "pm10")
    with pytest.raises(ValueError, match="no column 'dewpt'"):
        correlate_all(answer)


def test_rank_correlation_avoids_shuffling_one_row_per_timestamp_and_offset(spark):
    df = spark.range(5000).selectExpr("'Alpha'", f"id * {HOUR}", "int(id % 5)")
    pairs = Pairs(df.toDF("cityname", "ts", "temp"), df.toDF("cityname", "ts", "aqi"))
    with recorded_stages(spark) as stages:
        correlations = to_sorted_rows(
            rank_correlation(pairs, range(0, 100, 5), ["temp"]), "n", "rho"
        )
    assert correlations == [(n, pytest.approx(1)) for n in range(4905, 5001, 5)]
    assert (
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 8 * 5000
    )

"""Tests for physical plan structure, which determines the cost of large runs."""

import re
from datetime import date

import pytest

from hazeline.jobs.upsert import claim_new_deliveries
from hazeline.models import linear
from hazeline.operators.correlate import correlate_columns
from hazeline.plans import cities, cleaning, correlation, loading, pairing
from hazeline.plans.inputs import build_history_pairs, load_aqi_history
from hazeline.sources.store import Store


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w[\w ]*)#\d+", columns)) for columns in exchange_inputs]


def assert_report_shuffles_have_few_columns(plan):
    shuffles_with_ts = [
        columns
        for columns in get_shuffled_columns(plan)
        if columns & {"ts", "_first_ts"}
    ]
    assert shuffles_with_ts and max(map(len, shuffles_with_ts)) <= 12


def test_all_six_fills_share_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.fill_weather(spark, sample_dir))
    assert (steps(plan, "Exchange"), steps(plan, "Sort")) == (1, 1)


def test_sliced_fill_shuffles_all_rows_once_and_reshuffles_skewed_keys(
    spark, sample_dir, tiny_pieces, plan_of
):
    plan = plan_of(cleaning.fill_weather(spark, sample_dir))
    assert [
        steps(plan, operator) for operator in ("Scan", "Exchange", "Sort", r"\w+Join")
    ] == [2, 3, 3, 0]


def test_repeated_sql_reads_materialized_fills(spark, sample_dir, plan_of):
    assert steps(plan_of(pairing.run_sql(spark, sample_dir)), "Window") == 0


def test_filter_pushdown_does_not_duplicate_split_expression(spark, sample_dir, capsys):
    loading.read_weather(spark, sample_dir).filter("ts > 0").explain()
    (projection,) = [
        line for line in capsys.readouterr().out.splitlines() if "split(" in line
    ]
    assert "Project" in projection


def test_lag_sweep_uses_one_join_and_scans_each_table_once(spark, sample_dir, plan_of):
    plan = plan_of(correlation.correlate_lags(spark, sample_dir))
    assert (steps(plan, r"\w+Join"), steps(plan, "Scan")) == (1, 2)
    assert "remarks" not in plan and "Broadcast" not in plan


def test_sql_fills_only_referenced_measures(spark, sample_dir, plan_of):
    plan = plan_of(pairing.adhoc_sql(spark, sample_dir, "select max(temp) from origin"))
    assert "temp" in plan and "visby" not in plan


def test_new_deliveries_filter_is_pushed_down_to_scan(
    spark, sample_dir, plan_of, tmp_path
):
    with Store(spark, str(tmp_path)).change() as change:
        batch_df = claim_new_deliveries(
            change, load_aqi_history(spark, sample_dir), [date(2024, 1, 5)]
        )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at", plan_of(batch_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        cities.nearest_stations,
        cities.stations_by_distance,
        cities.haze_episodes,
        cleaning.suspect_values,
        correlation.correlate_lags_time_only,
        correlation.approx_rank_lag_sweep,
        pairing.join_lagged,
        pairing.join_latest_aqi,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.findall("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_station_lags_shuffle_narrow_reports_once_after_fill(
    spark, awkward_dir, plan_of
):
    plan = plan_of(correlation.best_lag_per_station(spark, awkward_dir))
    assert_report_shuffles_have_few_columns(plan)
    assert sum("temp" in columns for columns in get_shuffled_columns(plan)) == 2


def test_city_lags_do_not_shuffle_per_timestamp_weather_sums(
    spark, awkward_dir, plan_of
):
    assert_report_shuffles_have_few_columns(
        plan_of(correlation.correlate_lags(spark, awkward_dir))
    )


def test_forward_selection_computes_products_after_join(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def correlate_and_capture_plan(pairs, requested_correlations):
        correlations_df = correlate_columns(pairs, requested_correlations)
        plans.append(plan_of(correlations_df))
        return correlations_df

    monkeypatch.setattr(linear, "correlate_columns", correlate_and_capture_plan)
    linear.forward_select_measures(build_history_pairs(spark, awkward_dir))
    (plan,) = plans
    assert_report_shuffles_have_few_columns(plan)

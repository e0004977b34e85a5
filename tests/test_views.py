"""Tests for SQL over the weather and AQI views: row limits, time shifts and lag sweeps."""

import pytest

from hazeline.jobs.study import run_lag_report
from hazeline.operators.correlate import correlate_lags
from hazeline.operators.views import ends_in_limit, register_views
from tests.comparing import assert_same_rows, to_sorted_rows

JOIN_QUERY = "select w.ts, aqi, windSpd from w, a where w.ts = a.ts order by w.ts"


@pytest.fixture
def views(spark):
    hours_df = spark.range(1200)
    weather_df = hours_df.selectExpr("id * 3600 AS ts", "int(id * id % 17) AS windspd")
    aqi_df = hours_df.selectExpr("id * 3600 AS ts", "int(id % 17) AS aqi")
    return register_views(weather_df, aqi_df, weather_name="w", aqi_name="a")


@pytest.mark.parametrize(
    "query, limited",
    [
        ("select * from t limit 5", True),
        ("select * from t LiMiT\n 5 ; ", True),
        ("select * from t limit 5 offset 2 -- the next page", True),
        ("select '--' from t limit /* most */ all", True),
        ("select * from t LIMIT(1500)", True),
        (
            "select limit from t order by limit limit 1000 + length('from') offset (2)",
            True,
        ),
        ("select * from t order by limit desc", False),
        ("select * from t where limit - 1 > t.limit + 2", False),
        ("select 5 limit from t", False),
        ("select speed_limit from t", False),
        ("select * from t -- limit 5", False),
        ("select * from t where note = 'it\\'s limit 5'", False),
        ("select * from (select * from t limit 5)", False),
    ],
)
def test_detects_only_trailing_limit_clause(query, limited):
    assert ends_in_limit(query) is limited


def test_explicit_limit_overrides_row_cap(views):
    assert views.run_sql("select ts as sight_limit from w").count() == 1000
    assert views.run_sql("select * from w LIMIT 1100").count() == 1100
    assert views.run_sql("select * from w", cap=0).count() == 1200
    assert to_sorted_rows(
        views.run_sql("select ts div 3600 from w order by ts desc", cap=1)
    ) == [(1199,)]


@pytest.mark.parametrize("limit", ["(1100)", "1000+100", "CAST(1100 AS INT)"])
def test_limit_accepts_expressions(views, limit):
    assert views.run_sql(f"select * from w LIMIT {limit}").count() == 1100


def test_shifts_are_not_cumulative_and_do_not_affect_training_data(views):
    for hours in (5, -3, 0):
        views.weather.shift(hours)
        assert to_sorted_rows(views.run_sql("select min(ts) from w")) == [
            (hours * 3600,)
        ]
        assert to_sorted_rows(views.pairs().weather.selectExpr("min(ts)")) == [(0,)]


def test_sql_lag_sweep_matches_aggregate_sweep_and_restores_view(views):
    sql_df = views.correlate_lags(JOIN_QUERY.lower(), start=-2, end=3, step=2)
    assert to_sorted_rows(views.run_sql("select min(ts) from w")) == [(0,)]
    aggregate_df = correlate_lags(views.pairs(), [-2, 0, 2], ["windSpd"])
    assert_same_rows(to_sorted_rows(sql_df), to_sorted_rows(aggregate_df))


def test_failed_lag_sweep_restores_view(views):
    views.weather.shift(1)
    with pytest.raises(ValueError, match="no column 'aqi'"):
        views.correlate_lags("select * from w", start=7, end=8)
    assert to_sorted_rows(views.run_sql("select min(ts) from w")) == [(3600,)]


def test_lag_report_uses_query_columns_and_warns_on_empty_offsets(
    views, capsys, caplog
):
    run_lag_report(views, start=0, end=2001, step=2000, query=JOIN_QUERY)
    header, *lines = capsys.readouterr().out.splitlines()
    assert (header, len(lines)) == ("%table offset\twindSpd", 1)
    assert "no rows at offsets 2000" in caplog.text

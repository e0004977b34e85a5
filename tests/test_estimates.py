"""Tests that sketch-based approximations stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from hazeline.plans import cities
from tests.comparing import to_sorted_rows, run_reference_sql_as_pandas


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    readings = run_reference_sql_as_pandas("_valid_aqi", data_dir)
    monthly_readings = readings.assign(
        span=pd.to_datetime(readings.obs_date).dt.strftime("%Y-%m")
    )
    aqi_groups = (
        pd.concat([monthly_readings, readings.assign(span="all")])
        .groupby(["cityname", "span"])
        .aqi
    )
    estimates = to_sorted_rows(cities.approx_aqi_percentiles(spark, data_dir))
    assert len(estimates) == aqi_groups.ngroups
    for city, span, n, *percentiles in estimates:
        values = aqi_groups.get_group((city, span)).to_numpy()
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in values
            assert np.sum(values < estimate) <= (quantile + 0.001) * n + 1
            assert np.sum(values <= estimate) >= (quantile - 0.001) * n - 1


def test_approx_coverage_is_exact_for_small_network(spark, data_dir):
    reports = run_reference_sql_as_pandas("_valid_weather", data_dir).assign(
        hour=lambda df: df.ts // 3600
    )
    obs_dates = pd.to_datetime(reports.obs_date)
    assert to_sorted_rows(cities.approx_network_coverage(spark, data_dir)) == [
        (
            day.date(),
            len(daily_reports),
            daily_reports.stationid.nunique(),
            len(daily_reports.drop_duplicates(["stationid", "hour"])),
            reports.stationid[(day - obs_dates).dt.days.between(0, 6)].nunique(),
        )
        for day, daily_reports in reports.groupby(obs_dates)
    ]

"""Tests for daily forecasts, using synthetic data where AQI depends on the previous day."""

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.models import forecast
from hazeline.plans import forecasting
from hazeline.workspace import materialize
from tests.comparing import to_sorted_rows, run_reference_sql_as_pandas

FIRST_DAY = date(2024, 1, 1)
FIRST_TEST_DAY = FIRST_DAY + timedelta(28)


@pytest.fixture(scope="module")
def days(spark):
    """Return 40 days for 30 cities. Wind lowers next-day AQI; most weather columns are missing."""
    rng = np.random.default_rng(4)
    wind = rng.uniform(0, 10, (30, 40))
    aqi = np.full((30, 40), 130.0)
    for day in range(39):
        aqi[:, day + 1] = (
            0.6 * aqi[:, day] + 110 - 11 * wind[:, day] + rng.normal(0, 5, 30)
        )
    daily_pdf = pd.DataFrame(
        {
            "cityname": np.repeat(
                [f"city {city_index}" for city_index in range(30)], 40
            ),
            "obs_date": [FIRST_DAY + timedelta(day) for day in range(40)] * 30,
            "mean_aqi": aqi.ravel(),
            **dict.fromkeys(forecast.WEATHER_COLUMNS, np.nan),
            "windspd_100km": wind.ravel(),
            "windspd_300km": wind.ravel(),
        }
    )
    for horizon in (1, 2, 3):
        daily_pdf[f"aqi_{horizon}d"] = daily_pdf.groupby("cityname").mean_aqi.shift(
            -horizon
        )
    return materialize(spark.createDataFrame(pa.Table.from_pandas(daily_pdf)), "days")


def perturb_test_labels(daily_df):
    """Add 500 to every label whose target date falls in the test period."""
    for horizon in (1, 2, 3):
        label_col = f"aqi_{horizon}d"
        in_test_period = F.date_add("obs_date", horizon) >= FIRST_TEST_DAY
        daily_df = daily_df.withColumn(
            label_col, F.col(label_col) + 500 * in_test_period.cast("int")
        )
    return daily_df


def test_forecasts_beat_mean_baseline_without_label_leakage(days):
    forecasts_df = forecast.forecast_daily_aqi(days)
    forecasts_pdf = forecasts_df.toPandas()
    assert (len(forecasts_pdf), forecasts_pdf.obs_date.min()) == (
        30 * 12 * 3,
        FIRST_TEST_DAY,
    )
    next_day_pdf = forecasts_pdf[forecasts_pdf.horizon_days == 1].dropna()
    assert (
        np.mean((next_day_pdf.observed - next_day_pdf.prediction) ** 2)
        < 0.7 * next_day_pdf.observed.var()
    )
    perturbed_df = forecast.forecast_daily_aqi(perturb_test_labels(days))
    assert to_sorted_rows(perturbed_df.drop("observed")) == to_sorted_rows(
        forecasts_df.drop("observed")
    )


def test_classifier_ranks_hazy_days_higher_without_label_leakage(days):
    scored_df = forecast.classify_haze_days(days)
    pdf = scored_df.toPandas()
    assert len(pdf) == 30 * 11 and pdf.chance.between(0, 1).all()
    hazy_probs = pdf.chance[pdf.hazy_next].to_numpy()
    clear_probs = pdf.chance[~pdf.hazy_next].to_numpy()
    assert np.mean(hazy_probs[:, None] > clear_probs) > 0.85
    perturbed_df = forecast.classify_haze_days(perturb_test_labels(days))
    assert to_sorted_rows(perturbed_df.drop("hazy_next")) == to_sorted_rows(
        scored_df.drop("hazy_next")
    )


@pytest.mark.parametrize(
    "aqi, chances", [(20.0, [(0.0,)]), (200.0, [(1.0,)]), (None, [])]
)
def test_classifier_handles_single_class_and_empty_training_sets(days, aqi, chances):
    label = F.when(F.col("obs_date") < FIRST_TEST_DAY, aqi).otherwise(F.col("aqi_1d"))
    scored_df = forecast.classify_haze_days(days.withColumn("aqi_1d", label))
    assert to_sorted_rows(scored_df.select("chance").distinct()) == chances


def test_best_day_has_lowest_forecast(days):
    rows = forecast.pick_best_day(days).collect()
    assert len(rows) == 30
    for _city, obs_date, _mean_aqi, *forecasts, best_date in rows:
        assert obs_date == FIRST_DAY + timedelta(39)
        assert best_date == obs_date + timedelta(1 + forecasts.index(min(forecasts)))


def test_horizon_without_labels_has_null_forecast(days):
    labels = {
        "aqi_1d": F.lit(None).cast("double"),
        "aqi_2d": F.lit(87.3),
        "aqi_3d": F.lit(87.3),
    }
    best_days_df = forecast.pick_best_day(days.withColumns(labels))
    forecasts_df = best_days_df.drop("cityname", "obs_date", "mean_aqi").distinct()
    assert to_sorted_rows(forecasts_df) == [
        (None, 87.3, 87.3, FIRST_DAY + timedelta(41))
    ]


def test_backtest_covers_last_four_weeks(spark, sample_dir):
    labeled_pdf = run_reference_sql_as_pandas("forecast_features", sample_dir).dropna(
        subset="aqi_1d"
    )
    weeks = to_sorted_rows(forecasting.backtest_forecasts(spark, sample_dir))
    assert [week[0] for week in weeks] == [1, 2, 3, 4]
    for week_no, start, n_train, n_test, persistence_mse, model_mse in weeks:
        assert start == labeled_pdf.obs_date.max() - timedelta(34 - 7 * week_no)
        week = labeled_pdf[labeled_pdf.obs_date.between(start, start + timedelta(6))]
        assert (n_train, n_test) == ((labeled_pdf.obs_date < start).sum(), len(week))
        assert persistence_mse == pytest.approx(
            np.mean((week.aqi_1d - week.mean_aqi) ** 2)
        )
        assert 0 < model_mse < 2 * persistence_mse


@pytest.fixture(scope="module")
def sample_days(spark):
    """Return daily features for the largest sample, which has enough rows for the thresholds below."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return materialize(forecasting.forecast_features(spark, data_dir), "days")


def test_next_day_forecast_beats_mean_baseline(sample_days):
    forecasts_pdf = forecast.forecast_daily_aqi(sample_days).toPandas()
    daily_pdf = sample_days.toPandas()
    next_day_pdf = forecasts_pdf[forecasts_pdf.horizon_days == 1].dropna()
    train_mean = daily_pdf.aqi_1d[
        daily_pdf.obs_date < forecasts_pdf.obs_date.min() - timedelta(1)
    ].mean()
    model_mse = np.mean((next_day_pdf.observed - next_day_pdf.prediction) ** 2)
    assert model_mse < np.mean((next_day_pdf.observed - train_mean) ** 2)


def test_best_day_forecasts_correlate_with_current_aqi(sample_days):
    best_days_pdf = forecast.pick_best_day(sample_days).toPandas()
    assert best_days_pdf.forecast_1d.corr(best_days_pdf.mean_aqi) > 0.3


def test_backtest_mse_is_comparable_to_persistence_baseline(sample_days):
    backtest_pdf = forecast.backtest_forecasts(sample_days).toPandas()
    assert (backtest_pdf.n_train >= 5000).any()
    assert (backtest_pdf.model_mse < 1.25 * backtest_pdf.persistence_mse).all()


def test_classifier_ranks_hazy_days_higher_on_sample_data(sample_days):
    pdf = forecast.classify_haze_days(sample_days).toPandas()
    hazy_probs = pdf.chance[pdf.hazy_next].to_numpy()
    clear_probs = pdf.chance[~pdf.hazy_next].to_numpy()
    assert np.mean(hazy_probs[:, None] > clear_probs) > 0.65

"""Tests that jobs recover signals injected into synthetic data or present in the sample tables."""

import gzip
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from hazeline.jobs import outlook
from hazeline.plans import forecasting, studies
from hazeline.sources.tables import read_table
from hazeline.workspace import materialize
from tests.comparing import (
    assert_same_table,
    to_sorted_rows,
    run_reference_sql_as_pandas,
    run_reference_sql,
)
from tests.made_up import (
    DAY,
    HOUR,
    clock,
    make_aqi_line_at,
    make_weather_line_at,
    write_tables,
)


def mean_squared_error(pdf, prediction_col, label_col="label"):
    return np.mean((pdf[label_col] - pdf[prediction_col]) ** 2)


def test_humidity_and_precipitation_are_loaded_and_reduce_forest_mse(
    spark, tmp_path, capsys
):
    rng = random.Random(2)
    raw_values = [
        ("40.9", "0.25"),
        ("", "-999.5"),
        ("-999", "abc"),
        ("80", " 1e-1"),
        ("x", "3e10"),
    ]
    cleaned_values = [(40, 0.25), (40, 0.0), (40, 0.0), (80, 0.1), (60, 0.0)]
    valid_values = [(rng.randrange(100), rng.randrange(9) / 4) for _ in range(300)]
    aqi = [
        int(3 * humidity - 20 * rain)
        for humidity, rain in cleaned_values + valid_values
    ]
    data_dir = write_tables(
        tmp_path,
        weather_lines=[
            (
                h,
                "a",
                make_weather_line_at(
                    h * HOUR, temp=rng.randrange(9), f1004=humidity, f27=rain
                ),
                clock(0),
            )
            for h, (humidity, rain) in enumerate(raw_values + valid_values, 1)
        ],
        study_aqi_lines=[
            (h, "b", make_aqi_line_at(h * HOUR, "Alpha", v))
            for h, v in enumerate(aqi, 1)
        ],
    )
    study_pdf = (
        studies.study_humidity_precipitation(spark, data_dir)
        .toPandas()
        .sort_values("ts")
    )
    assert (
        list(zip(study_pdf.humidity, study_pdf.precipitation))
        == cleaned_values + valid_values
    )
    for name in ("humidity", "precipitation"):
        assert list(study_pdf[f"cr_{name}"]) == pytest.approx(
            [study_pdf[name].corr(study_pdf.label)] * len(study_pdf)
        )
    assert (study_pdf.prediction.notna() == (study_pdf.split == "test")).all()
    assert (
        mean_squared_error(study_pdf, "prediction")
        < mean_squared_error(study_pdf, "prediction_six") / 4
    )
    assert "\twinddir\thumidity\tprecipitation\n" in capsys.readouterr().out
    assert {"humidity", "precipitation"} < set(spark.table("origin").columns)


def test_forecast_download_uses_saved_models(spark, tmp_path, capsys):
    """Wind lowers next-day AQI. The download overlaps the end of the 60-day history."""
    wind = np.random.default_rng(3).integers(0, 10, 70).tolist()
    aqi = [200 - 15 * wind[day - 1] for day in range(70)]

    def write_input_tables(name, days):
        (tmp_path / name).mkdir()
        return write_tables(
            tmp_path / name,
            weather_obs=[
                (d, "1", "Alpha", d * DAY, None, wind[d], *[None] * 5, clock(0))
                for d in days
            ],
            aqi_obs=[(day, "Alpha", day * DAY, aqi[day], clock(0)) for day in days],
            stations=[("1", "SITE", "Alpha", "100km", 0.0, 0.0, None)] * 2,
        )

    def make_feed_contents(days):
        weather_lines = [
            "Station,Date",
            *(make_weather_line_at(day * DAY, "1", windspd=wind[day]) for day in days),
        ]
        aqi_lines = [make_aqi_line_at(day * DAY, "Alpha", aqi[day]) for day in days]
        return ["\n".join(lines).encode() for lines in (weather_lines, aqi_lines)]

    history_dir = write_input_tables("history", range(60))
    output_dir = f"{tmp_path}/outlook"
    (tmp_path / "tree").mkdir()
    file_names = (
        "dat.txt",
        "air.csv",
        "tree/dat.txt.gz",
        "tree/air.csv.gz",
        "tree/broken.Z",
    )
    contents = (
        *make_feed_contents(range(58, 66)),
        *map(gzip.compress, make_feed_contents(range(66, 70))),
        b"corrupted",
    )
    for name, content in zip(file_names, contents):
        (tmp_path / name).write_bytes(content)
    daily_df = materialize(forecasting.forecast_features(spark, history_dir), "days")
    outlook.train_and_save_forecasters(daily_df, f"{tmp_path}/models")
    download_paths = outlook.DownloadPaths(
        *(f"{tmp_path}/{name}" for name in ("dat.txt", "air.csv", "tree"))
    )
    stations_df = read_table(spark, history_dir, "stations")
    forecasts_df = outlook.forecast_download(
        download_paths, stations_df, f"{tmp_path}/models", output_dir
    )

    expected = run_reference_sql(
        "forecast_features", write_input_tables("new", range(60, 70))
    )
    assert_same_table(forecasts_df.select(*expected.column_names), expected)
    forecasts_pdf = forecasts_df.toPandas()
    assert (
        mean_squared_error(forecasts_pdf, "forecast_1d", "aqi_1d")
        < forecasts_pdf.aqi_1d.var() / 2
    )
    best_horizons = (
        forecasts_pdf[["forecast_1d", "forecast_2d", "forecast_3d"]]
        .to_numpy()
        .argmin(axis=1)
        + 1
    )
    assert list(forecasts_pdf.best_date - forecasts_pdf.obs_date) == [
        timedelta(int(horizon)) for horizon in best_horizons
    ]
    stored_df = outlook.read_forecast(spark, output_dir, "Alpha", "1970-03-05")
    assert to_sorted_rows(stored_df, "obs_date", "mean_aqi") == [
        (date(1970, 3, 5), aqi[63])
    ]
    unreadable_df = spark.read.parquet(f"{output_dir}/unpacked").where(
        "outcome = 'unreadable'"
    )
    assert to_sorted_rows(unreadable_df, "file_path") == [("broken.Z",)]
    assert capsys.readouterr().out.count("mean squared error of forecast_") == 3


def test_download_forecasts_beat_historical_mean_baseline(spark, sample_dir):
    history_pdf = run_reference_sql_as_pandas("forecast_features", sample_dir)
    forecasts_pdf = forecasting.forecast_from_download(spark, sample_dir).toPandas()
    forecasts_pdf["constant"] = history_pdf.aqi_1d.mean()
    assert forecasts_pdf.obs_date.min() == history_pdf.obs_date.max() + timedelta(1)
    assert mean_squared_error(
        forecasts_pdf, "forecast_1d", "aqi_1d"
    ) < mean_squared_error(forecasts_pdf, "constant", "aqi_1d")

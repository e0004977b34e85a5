"""Forecast a city's daily AQI from its current AQI and the surrounding weather.

All models take the output of ``forecast_features``. Materialize it first, as it is read
repeatedly.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.analysis.air import HORIZONS, compute_daily_means, with_future_means
from hazeline.analysis.network import station_rings
from hazeline.functions.times import utc_date
from hazeline.functions.weather import nullify_missing_codes
from hazeline.models.examples import (
    assemble_features,
    get_first_test_day,
    build_training_set,
)
from hazeline.models.forest import Forest, ForestSettings, train_forest
from hazeline.operators.clean import keep_latest
from hazeline.schema import HAZY_AQI, RINGS
from hazeline.session import run_concurrently, create_small_df

RING_MEASURES = ("temp", "dewpt", "windspd")
WEATHER_COLUMNS = tuple(f"{name}_{ring}" for ring in RINGS for name in RING_MEASURES)
DAILY_FEATURES = ("mean_aqi", *WEATHER_COLUMNS)

# Sentinel for missing weather. It is below every valid mean, so a tree split can isolate it.
UNKNOWN_WEATHER = -1000.0

DAILY_FOREST = ForestSettings(depth=7)

BACKTEST_DDL = (
    "week_no INT, week_start INT, n_train BIGINT, n_test BIGINT, "
    "persistence_mse DOUBLE, model_mse DOUBLE"
)


def forecast_features(
    reports: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return mean AQI, mean weather per ring and the next three days' AQI per city-day with AQI.

    Only valid values from registered stations are included.
    """
    station_days = reports.groupBy(
        "cityname", utc_date(F.col("ts")).alias("obs_date"), "stationid"
    ).agg(
        *[
            F.sum(nullify_missing_codes(name)).alias(f"{name}_total")
            for name in RING_MEASURES
        ],
        *[
            F.count(nullify_missing_codes(name)).alias(f"{name}_n")
            for name in RING_MEASURES
        ],
    )
    ring_means = [
        F.expr(
            f"try_divide(sum({name}_total) FILTER (WHERE ring = '{ring}'), "
            f"sum({name}_n) FILTER (WHERE ring = '{ring}')) AS {name}_{ring}"
        )
        for ring in RINGS
        for name in RING_MEASURES
    ]
    weather = (
        station_days.join(station_rings(stations), "stationid")
        .groupBy("cityname", "obs_date")
        .agg(*ring_means)
    )
    return with_future_means(
        compute_daily_means(readings).join(weather, ["cityname", "obs_date"], "left")
    )


def train_horizon_models(
    train_by_horizon: Mapping[int, DataFrame], settings: ForestSettings = DAILY_FOREST
) -> dict[int, Forest]:
    """Train one forest per horizon on the days that have a label for that horizon."""
    labelled_dfs = [
        _get_labelled_days(df, horizon) for horizon, df in train_by_horizon.items()
    ]
    train_fns = [
        partial(train_forest, df, DAILY_FEATURES, settings) for df in labelled_dfs
    ]
    return dict(
        zip(
            train_by_horizon, run_concurrently(labelled_dfs[0].sparkSession, *train_fns)
        )
    )


def with_forecasts(daily_df: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Add ``forecast_<h>d`` per horizon and ``best_date``, the earliest date with the lowest one."""
    df = _fill_missing_weather(daily_df.withColumn("as_given", F.struct("*")))
    forecast_cols = {horizon: f"forecast_{horizon}d" for horizon in sorted(forests)}
    for horizon, name in forecast_cols.items():
        df = forests[horizon].predict(df, name)
    min_forecast = F.array_min(F.array(*forecast_cols.values()))
    best_horizon = F.coalesce(
        *[F.when(F.col(name) == min_forecast, h) for h, name in forecast_cols.items()]
    )
    best_date = F.date_add("obs_date", best_horizon).alias("best_date")
    return df.select("as_given.*", *forecast_cols.values(), best_date)


def forecast_daily_aqi(
    daily_df: DataFrame, settings: ForestSettings = DAILY_FOREST
) -> DataFrame:
    """Return forecast and ``observed`` AQI at every horizon for the last 30% of days.

    Training uses only labels dated before the test period, to prevent data leakage.
    """
    test_start = get_first_test_day(daily_df, _day_number())
    train_by_horizon = {
        h: daily_df.filter(_day_number() + h < test_start) for h in HORIZONS
    }
    horizon_structs = ", ".join(
        f"struct({h} AS horizon_days, aqi_{h}d AS observed, forecast_{h}d AS prediction)"
        for h in HORIZONS
    )
    forests = train_horizon_models(train_by_horizon, settings)
    forecasts = with_forecasts(daily_df.filter(_day_number() >= test_start), forests)
    return forecasts.selectExpr(
        "cityname", "obs_date", f"inline(array({horizon_structs}))"
    )


def pick_best_day(
    daily_df: DataFrame, settings: ForestSettings = DAILY_FOREST
) -> DataFrame:
    """Forecast the three days after each city's latest date and pick the one with the lowest AQI."""
    latest_df = keep_latest(daily_df, ["cityname"], ["obs_date"])
    forecasts = with_forecasts(
        latest_df, train_horizon_models(dict.fromkeys(HORIZONS, daily_df), settings)
    )
    return forecasts.drop(
        *WEATHER_COLUMNS, *[f"aqi_{horizon}d" for horizon in HORIZONS]
    )


def backtest_forecasts(
    daily_df: DataFrame, num_weeks: int = 4, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Backtest next-day forecasts over the last weeks, retraining weekly on an expanding window.

    Each week's MSE is reported alongside a persistence (no-change) baseline. Weeks with no
    training or test data are omitted.
    """
    spark = daily_df.sparkSession
    labelled_df = _get_labelled_days(daily_df, 1)
    last_day = labelled_df.agg(F.max(_day_number())).first()[0] or 0

    def backtest_week(week_no: int) -> tuple:
        start = last_day + 1 - 7 * (num_weeks + 1 - week_no)
        train_df = labelled_df.filter(_day_number() < start)
        forest = train_forest(train_df, DAILY_FEATURES, settings)
        predictions = forest.predict(
            labelled_df.filter(_day_number().between(start, start + 6))
        )
        mse_exprs = [
            F.avg((F.col("label") - F.col(name)) ** 2)
            for name in ("mean_aqi", "prediction")
        ]
        return (
            week_no,
            start,
            train_df.count(),
            *predictions.agg(F.count("*"), *mse_exprs).first(),
        )

    rows = run_concurrently(
        spark, *[partial(backtest_week, week_no) for week_no in range(1, num_weeks + 1)]
    )
    return (
        create_small_df(spark, rows, BACKTEST_DDL)
        .filter("n_train > 0 AND n_test > 0")
        .withColumn("week_start", F.date_from_unix_date("week_start"))
    )


def classify_haze_days(
    daily_df: DataFrame, settings: ForestSettings = DAILY_FOREST
) -> DataFrame:
    """Predict the probability of next-day haze (``chance``) for the last 30% of days.

    Days with no next-day AQI are omitted. The result is empty if there is no training data.
    """
    test_start = get_first_test_day(daily_df, _day_number())
    examples = (
        _get_labelled_days(daily_df, 1)
        .withColumn("hazy_next", F.col("label") > HAZY_AQI)
        .withColumn("label", F.col("hazy_next").cast("double"))
    )
    train_df = examples.filter(_day_number() + 1 < test_start)
    test_df = examples.filter(_day_number() >= test_start)
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        probability = F.lit(positive_rate).cast("double")
        test_df = test_df.filter(probability.isNotNull())
    else:
        classifier = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.depth, **settings.for_mllib()
        )
        probability = vector_to_array(F.col("probability"))[1]
        model = classifier.fit(build_training_set(train_df, DAILY_FEATURES).rows)
        test_df = model.transform(assemble_features(test_df, DAILY_FEATURES))
    return test_df.select(
        "cityname", "obs_date", "hazy_next", probability.alias("chance")
    )


def _get_labelled_days(daily_df: DataFrame, horizon: int) -> DataFrame:
    """Return the days with a non-null AQI at ``horizon``, using that value as ``label``."""
    label = F.col(f"aqi_{horizon}d")
    return (
        _fill_missing_weather(daily_df)
        .filter(label.isNotNull())
        .withColumn("label", label)
    )


def _fill_missing_weather(daily_df: DataFrame) -> DataFrame:
    return daily_df.fillna(UNKNOWN_WEATHER, list(WEATHER_COLUMNS))


def _day_number() -> Column:
    return F.unix_date("obs_date")

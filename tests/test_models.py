"""Tests for random forests and linear models, using held-out accuracy and NumPy references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from hazeline.jobs.study import train_and_test
from hazeline.models import linear
from hazeline.models.city_forests import train_city_forests, predict_by_city
from hazeline.models.examples import (
    mean_squared_error,
    split_train_test,
    build_training_set,
    build_weighted_examples,
)
from hazeline.models.forest import Forest, ForestSettings, train_forest
from hazeline.operators.pairs import Pairs
from hazeline.operators.views import register_views
from hazeline.plans.inputs import build_history_pairs
from hazeline.schema import FEATURES
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows, run_reference_sql_as_pandas
from tests.made_up import DAY, clock, write_tables

PAIR_ID_COLUMNS = ["obs_id", "reading_id"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=4, depth=4)


def split_train_test_by_day(data_dir):
    pairs_pdf = run_reference_sql_as_pandas("join_on_city_time", data_dir)
    days = np.unique(pairs_pdf.ts // DAY)
    is_train = pairs_pdf.ts // DAY < days[len(days) * 7 // 10]
    return pairs_pdf[is_train], pairs_pdf[~is_train]


def assert_beats_mean_baseline(scored_pdf, train_pdf, test_pdf, features=FEATURES):
    """Assert that predictions cover exactly the test pairs, use only features and beat the mean."""
    merged_pdf = test_pdf.merge(
        scored_pdf, on=PAIR_ID_COLUMNS, validate="one_to_one", suffixes=("", "_scored")
    )
    assert len(merged_pdf) == len(test_pdf) == len(scored_pdf)
    assert (merged_pdf.label == merged_pdf.aqi).all()
    assert merged_pdf.prediction.between(train_pdf.aqi.min(), train_pdf.aqi.max()).all()
    assert (merged_pdf.groupby(list(features)).prediction.nunique() == 1).all()
    assert np.mean((merged_pdf.aqi - merged_pdf.prediction) ** 2) < np.mean(
        (merged_pdf.aqi - train_pdf.aqi.mean()) ** 2
    )
    return merged_pdf


def test_mean_squared_error(spark):
    scored_df = create_small_df(
        spark, [(10, 12), (20, 20), (30, 26)], "label DOUBLE, prediction DOUBLE"
    )
    assert mean_squared_error(scored_df).first() == pytest.approx((3, 20 / 3, 200 / 3))


def test_train_test_split_depends_only_on_key_and_seed(spark):
    def collect_splits(df, seed):
        return to_sorted_rows(split_train_test(df, ["id"], seed).where("id < 100"))

    assert collect_splits(spark.range(100), 1) == collect_splits(
        spark.range(900).repartition(5), 1
    )
    assert collect_splits(spark.range(100), 1) != collect_splits(spark.range(100), 2)


def test_held_out_labels_do_not_leak_into_training(spark):
    aqi_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS ts", "int(id % 11) AS aqi"
    )
    weather_df = aqi_df.select("ts", *[F.col("aqi").alias(name) for name in FEATURES])

    def collect_predictions(readings_df):
        scored_df = train_and_test(register_views(weather_df, readings_df)).where(
            "split = 'test'"
        )
        return to_sorted_rows(scored_df, "ts", "prediction")

    baseline = collect_predictions(aqi_df)
    is_test = F.col("ts").isin([ts for ts, _ in baseline])
    assert (
        collect_predictions(
            aqi_df.withColumn("aqi", aqi_df.aqi + 500 * is_test.cast("int"))
        )
        == baseline
        != []
    )


def test_forest_defaults_to_30_trees_depth_10_and_32_bins(spark, awkward_dir):
    model = train_forest(
        build_weighted_examples(build_history_pairs(spark, awkward_dir))
    ).model
    assert (model.getNumTrees, model.getMaxDepth(), model.getMaxBins()) == (30, 10, 32)
    assert max(tree.depth for tree in model.trees) == 10


@pytest.mark.parametrize(
    "condition", ["true", "false"], ids=["trained", "without examples"]
)
def test_forest_save_load_round_trip_preserves_predictions(
    spark, awkward_dir, tmp_path, condition
):
    examples_df = build_weighted_examples(build_history_pairs(spark, awkward_dir))
    forest = train_forest(
        examples_df.where(condition), ["visby", "temp"], SMALL_FOREST_SETTINGS
    )
    forest.save(spark, str(tmp_path / "forest"))
    loaded_forest = Forest.load(spark, str(tmp_path / "forest"))
    scored_df = loaded_forest.predict(forest.predict(examples_df, "before"))
    assert to_sorted_rows(
        scored_df.selectExpr("before <=> prediction", "before IS NOT NULL").distinct()
    ) == [(True, condition == "true")]


def test_city_forests_learn_per_city_step_functions(spark):
    examples_df = spark.range(400).selectExpr(
        "id AS obs_id",
        "id AS ts",
        "string(id % 2) AS cityname",
        *[f"int(id div 2 % 10) AS {name}" for name in FEATURES],
        "double(if(id % 2 = 0, if(id div 2 % 10 > 2, 90, 10), id div 2 % 10 div 4)) AS label",
        "1D AS weight",
    )
    settings = ForestSettings(trees=3, depth=3)
    scored_df = predict_by_city(
        examples_df, train_city_forests(examples_df, settings), settings
    )
    assert to_sorted_rows(scored_df, "obs_id", "prediction") == to_sorted_rows(
        examples_df, "obs_id", "label"
    )


def write_daily_pair_tables(data_dir, *aqi_by_day):
    timestamps = [day * DAY for day in range(len(aqi_by_day))]
    return write_tables(
        data_dir,
        weather_obs=[
            (ts, "1", "Alpha", ts, 1, 2, 3, 4, 5, 6, None, clock(ts))
            for ts in timestamps
        ],
        aqi_obs=[
            (ts, "Alpha", ts, aqi, clock(ts)) for ts, aqi in zip(timestamps, aqi_by_day)
        ],
        stations=[("1", "SITE", "Alpha", "100km", 0.0, 0.0, None)],
        cities=[("Alpha", 0.0, 0.0)],
    )


def build_design_matrix(pairs_pdf, measures):
    return np.column_stack(
        [np.ones(len(pairs_pdf)), *(pairs_pdf[name] for name in measures)]
    )


def compute_r_squared(pairs_pdf, measures):
    design_matrix = build_design_matrix(pairs_pdf, measures)
    design_matrix /= np.maximum(np.abs(design_matrix).max(axis=0), 1)
    residuals = (
        pairs_pdf.aqi - design_matrix @ np.linalg.lstsq(design_matrix, pairs_pdf.aqi)[0]
    )
    return 1 - np.mean(residuals**2) / np.var(pairs_pdf.aqi)


@pytest.fixture(params=["awkward_dir", "sample_dir", "degenerate"])
def linear_pairs(request, spark):
    if request.param != "degenerate":
        return build_history_pairs(spark, request.getfixturevalue(request.param))
    keys_df = spark.range(9).selectExpr("'Alpha' AS cityname", "id AS ts")
    weather_df = keys_df.selectExpr(
        "*",
        "int(ts) AS temp",
        "int(2 * ts - 3) AS dewpt",
        "0 AS windspd",
        "int(ts * ts % 7) AS winddir",
        "22000 AS cloudhigh",
        "if(ts = 4, 999999, 5000) AS visby",
    )
    return Pairs(
        weather_df, keys_df.selectExpr("*", "int(ts * ts * ts % 11 * 900) AS aqi")
    )


def test_forward_selection_matches_refitting_at_every_step(linear_pairs):
    pairs_pdf = linear_pairs.rows().toPandas()
    selected = []
    for step_no, measure, r_squared, n in to_sorted_rows(
        linear.forward_select_measures(linear_pairs)
    ):
        scores = {
            name: compute_r_squared(pairs_pdf, [*selected, name])
            for name in sorted({*FEATURES} - {*selected})
        }
        selected.append(max(scores, key=lambda name: round(scores[name], 9)))
        assert (step_no, measure, n) == (len(selected), selected[-1], len(pairs_pdf))
        assert r_squared == pytest.approx(scores[measure], abs=1e-10)
    assert len(selected) == 6


def test_further_irls_iterations_do_not_improve_huber_fit(linear_pairs):
    pairs_pdf = linear_pairs.rows().toPandas()
    design_matrix = build_design_matrix(pairs_pdf, FEATURES)
    aqi = pairs_pdf.aqi.to_numpy()

    def huber_loss(fitted):
        errors = np.abs(aqi - fitted)
        return np.where(errors <= 25, errors**2 / 2, 25 * (errors - 12.5)).mean()

    n, mean_loss, *coefficients = linear.fit_huber_regression(linear_pairs).first()
    fitted = design_matrix @ coefficients
    assert (n, mean_loss) == (
        len(pairs_pdf),
        pytest.approx(huber_loss(fitted), rel=1e-9),
    )
    scaled_matrix = design_matrix / np.maximum(np.abs(design_matrix).max(axis=0), 1)
    for _iteration in range(100):
        sqrt_weights = np.sqrt(25 / np.maximum(np.abs(aqi - fitted), 25))
        fitted = (
            scaled_matrix
            @ np.linalg.lstsq(
                scaled_matrix * sqrt_weights[:, None], aqi * sqrt_weights
            )[0]
        )
    assert mean_loss == pytest.approx(huber_loss(fitted), rel=1e-9)


def make_noisy_examples(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS obs_id",
        "id AS ts",
        "string(id % 2) AS cityname",
        *[f"pmod(hash(id, '{name}'), 50) AS {name}" for name in FEATURES],
        "double(pmod(hash(id), 300)) AS label",
        "1D AS weight",
    )


@pytest.fixture
def fits_at_once(monkeypatch):
    """Treat every fit as large, and record the number of concurrent fits as each one starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = Estimator.fit

    def tracked_fit(estimator, df):
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr("hazeline.models.examples.LARGE_FIT_PER_CORE", 0)
    monkeypatch.setattr(Estimator, "fit", tracked_fit)
    return concurrency_counts


def make_daily_pairs(spark):
    examples_df = make_noisy_examples(spark, 28).withColumn("ts", F.col("ts") * DAY)
    readings_df = examples_df.selectExpr("cityname", "ts", "int(label) AS aqi")
    return Pairs(examples_df.drop("label", "weight"), readings_df)


def test_job_count_does_not_scale_with_tree_depth_for_unsplit_cities(spark):
    context = spark.sparkContext

    def count_training_jobs(depth):
        context.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        try:
            train_city_forests(
                make_noisy_examples(spark, 400),
                replace(SMALL_FOREST_SETTINGS, depth=depth),
            )
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert count_training_jobs(8) - count_training_jobs(1) < 7


def test_scores_only_cities_with_both_forest_and_reports(spark):
    examples_df = make_noisy_examples(spark, 60)
    reports_df = examples_df.withColumn(
        "cityname", F.expr("if(cityname = '0', '0', 'elsewhere')")
    )
    scored_df = predict_by_city(
        reports_df,
        train_city_forests(examples_df, SMALL_FOREST_SETTINGS),
        SMALL_FOREST_SETTINGS,
    )
    assert to_sorted_rows(scored_df.dropna(), "obs_id") == [
        (obs_id,) for obs_id in range(0, 60, 2)
    ]
    assert scored_df.count() == 30


def test_very_large_fit_disables_node_id_cache_without_changing_predictions(
    spark, monkeypatch
):
    examples_df = make_noisy_examples(spark, 400)
    cached_forest = train_forest(examples_df, settings=SMALL_FOREST_SETTINGS)
    monkeypatch.setattr("hazeline.models.examples.MAX_TRACKED_PER_CORE", 0)
    uncached_forest = train_forest(examples_df, settings=SMALL_FOREST_SETTINGS)
    assert (
        cached_forest.model.getCacheNodeIds()
        and not uncached_forest.model.getCacheNodeIds()
    )
    assert to_sorted_rows(uncached_forest.predict(examples_df)) == to_sorted_rows(
        cached_forest.predict(examples_df)
    )


def test_training_set_has_at_most_500k_rows_per_partition(spark):
    n_rows = 510_000 * spark.sparkContext.defaultParallelism
    train_df = build_training_set(
        spark.range(n_rows).selectExpr("1 AS temp", "1D AS label"), ["temp"]
    ).rows
    assert n_rows / train_df.rdd.getNumPartitions() <= 500_000

"""Study all stations in a download against a few cities' AQI, joined on timestamp only."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.load import load_aqi, load_feed
from hazeline.jobs.training import print_errors, print_test_error
from hazeline.models.examples import (
    DEFAULT_SEED,
    build_labelled_examples,
    split_train_test,
)
from hazeline.models.forest import ForestSettings, train_forest
from hazeline.operators.correlate import (
    filter_selected_columns,
    correlate_lags,
    require_column,
)
from hazeline.operators.report import (
    build_correlation_report,
    print_report,
    warn_on_empty_offsets,
)
from hazeline.operators.views import (
    AQI_VIEW,
    NO_ROW_LIMIT,
    WEATHER_VIEW,
    Views,
    register_views,
)
from hazeline.schema import CORRELATION_COLUMNS, FEATURES, REPORT_MEASURES
from hazeline.session import run_concurrently, create_small_df
from hazeline.sources.feeds import WEATHER, FeedLayout
from hazeline.sources.folders import Paths
from hazeline.workspace import materialize, new_scratch_path

# Join each weather report to every AQI reading with the same timestamp.
DEFAULT_JOIN_QUERY = (
    "select origin.ts, aqi, temp, dewpt, visby, windspd, cloudhigh, winddir "
    "from origin, aqi where origin.ts = aqi.ts order by origin.ts"
)

NUM_PRINTED_PREDICTIONS = 200

MOISTURE_MEASURES = ("humidity", "precipitation")


def load_study(
    spark: SparkSession,
    weather_paths: Paths,
    aqi_paths: Paths,
    target: str | None = None,
    *,
    weather_name: str = WEATHER_VIEW,
    aqi_name: str = AQI_VIEW,
    weather_zone: str = "UTC",
    aqi_zone: str = "UTC",
    layout: FeedLayout = WEATHER,
) -> Views:
    """Load both feeds and register them as views, so that queries don't reparse the files.

    The tables are written under ``target``. If it is omitted, they are kept in the shared scratch
    folder until the application ends. ``layout`` determines which weather measures are parsed.
    """
    target = target or new_scratch_path(spark, "study")
    weather_df, aqi_df = run_concurrently(
        spark,
        lambda: load_feed(
            spark,
            weather_paths,
            layout,
            f"{target}/{weather_name}",
            weather_name,
            weather_zone,
        ),
        lambda: load_aqi(spark, aqi_paths, f"{target}/{aqi_name}", aqi_name, aqi_zone),
    )
    return register_views(weather_df, aqi_df, weather_name, aqi_name)


def sweep_offsets(
    views: Views,
    start: int = 0,
    end: int = 1,
    step: int = 1,
    query: str | None = None,
    target: str = "aqi",
    columns: Sequence[str] = CORRELATION_COLUMNS,
) -> DataFrame:
    """Correlate ``target`` with ``columns`` at each offset in ``range(start, end, step)``.

    Rows come from the SQL ``query`` if given, otherwise from the default join, which is much
    cheaper. Missing columns are ignored, but it is an error if the target is missing or no columns
    remain. Warns about offsets with no rows and returns the materialized correlations.
    """
    offsets = range(start, end, step)
    measures = _resolve_report_columns(views, query, target, columns)
    if query is None:
        correlations_df = correlate_lags(
            views.pairs(), offsets, measures, target=target
        )
    else:
        correlations_df = views.correlate_lags(
            query, start, end, step, target, measures
        )
    with views.pairs().sized_shuffles():
        materialized_df = materialize(correlations_df, "correlations")
    warn_on_empty_offsets(offsets, materialized_df)
    return materialized_df


def run_lag_report(
    views: Views,
    start: int = 0,
    end: int = 1,
    step: int = 1,
    query: str | None = None,
    target: str = "aqi",
    columns: Sequence[str] = CORRELATION_COLUMNS,
    factor: int = 100,
) -> DataFrame:
    """Print and return the result of ``sweep_offsets`` as a report with one row per offset.

    The headers are the selected columns, with the order and spelling used in the query result.
    """
    correlations_df = sweep_offsets(views, start, end, step, query, target, columns)
    measures = _resolve_report_columns(views, query, target, columns)
    report_df = build_correlation_report(correlations_df, measures, target, factor)
    print_report(report_df)
    return report_df


def train_and_test(
    views: Views,
    seed: int = DEFAULT_SEED,
    forests: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Train a random forest on a random 70% of the joined pairs and score the rest.

    Returns all pairs with ``split``, ``label`` and, for test rows, ``prediction``. To compare
    several models on the same split, pass ``forests`` as a mapping of prediction column name to
    features. Always uses unshifted weather data, regardless of any SQL run on the views.
    """
    forests = forests or {"prediction": FEATURES}
    pairs = views.pairs()
    with pairs.sized_shuffles():
        examples_df = split_train_test(
            build_labelled_examples(pairs).drop("remarks", "aqi"), seed=seed
        )
    train_df = examples_df.filter("split = 'train'")
    test_df = examples_df.filter("split = 'test'")
    settings = ForestSettings(seed=seed)
    train_fns = [
        partial(train_forest, train_df, features, settings)
        for features in forests.values()
    ]
    for prediction_col, forest in zip(
        forests, run_concurrently(train_df.sparkSession, *train_fns)
    ):
        test_df = forest.predict(test_df, prediction_col)
    return materialize(test_df, "predictions").unionByName(
        train_df, allowMissingColumns=True
    )


def run_study(views: Views, seed: int = DEFAULT_SEED) -> DataFrame:
    """Print the offset 0 report, sample predictions and test error; return a one-row summary."""
    correlations_df, scored_df = run_concurrently(
        views.aqi.unshifted.sparkSession,
        partial(sweep_offsets, views),
        partial(train_and_test, views, seed),
    )
    report_df = build_correlation_report(correlations_df, REPORT_MEASURES)
    print_report(report_df)
    report_values = report_df.select(*REPORT_MEASURES).first() or [None] * len(
        REPORT_MEASURES
    )
    n_pairs = int(correlations_df.agg(F.max("n")).first()[0] or 0)

    test_df = scored_df.filter("split = 'test'")
    print("label\tprediction")
    for label, prediction in test_df.select("label", "prediction").take(
        NUM_PRINTED_PREDICTIONS
    ):
        print(f"{label}\t{prediction}")
    metrics = print_test_error(test_df)

    variance = None if metrics.mse is None else metrics.label_variance
    measures_ddl = ", ".join(f"{name} INT" for name in REPORT_MEASURES)
    return create_small_df(
        test_df.sparkSession,
        [(n_pairs, *report_values, metrics.n, metrics.mse, variance)],
        f"n_pairs BIGINT, {measures_ddl}, n_test BIGINT, test_mse DOUBLE, test_variance DOUBLE",
    )


def run_moisture_study(views: Views, seed: int = DEFAULT_SEED) -> DataFrame:
    """Evaluate whether humidity and precipitation improve on the six baseline measures.

    The weather must have been loaded with ``WEATHER_WITH_MOISTURE_LAYOUT``. Prints the correlation
    report and test errors. Returns all pairs with both correlations and, for test rows,
    ``prediction`` (eight measures) and ``prediction_six`` (baseline).
    """
    measures = [*REPORT_MEASURES, *MOISTURE_MEASURES]
    correlations_df = sweep_offsets(views, columns=measures)
    print_report(build_correlation_report(correlations_df, measures))
    feature_sets = {
        "prediction": [*FEATURES, *MOISTURE_MEASURES],
        "prediction_six": FEATURES,
    }
    scored_df = train_and_test(views, seed, feature_sets)
    print_errors(
        scored_df.filter("split = 'test'"), dict.fromkeys(feature_sets, "label")
    )
    corr_by_measure = dict(correlations_df.select("y", "cr").collect())
    return scored_df.withColumns(
        {
            f"cr_{name}": F.lit(corr_by_measure.get(name)).cast("double")
            for name in MOISTURE_MEASURES
        }
    )


def _resolve_report_columns(
    views: Views, query: str | None, target: str, columns: Sequence[str]
) -> list[str]:
    """Return the selected columns, excluding the target, in query or default join order."""
    if query is None:
        joined_columns = views.pairs().columns
        available_columns = list(
            dict.fromkeys(
                [
                    *filter_selected_columns(REPORT_MEASURES, joined_columns),
                    *joined_columns,
                ]
            )
        )
    else:
        available_columns = views.run_sql(query, NO_ROW_LIMIT).columns
    target = require_column(available_columns, target)
    if selected_columns := [
        name
        for name in filter_selected_columns(available_columns, columns)
        if name != target
    ]:
        return selected_columns
    raise ValueError(
        f"none of the chosen columns is among {', '.join(available_columns)}"
    )

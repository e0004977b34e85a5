"""Distribution drift between newly delivered and historical weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.clean import mask_sentinels
from hazeline.operators.ranks import with_cumulative_counts
from hazeline.schema import MEASURES
from hazeline.workspace import materialize

SERIES_KEYS = ["stationid", "measure"]
DATASET_LABELS = ("history", "delivery")


def compute_delivery_drift(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compute valid counts, missing rates and ``drift`` per delivered station and measure.

    Counts and rates are reported for both datasets. The drift is the exact Kolmogorov-Smirnov
    distance between their valid values, or null if either has none. It is computed from one row per
    distinct value, so skewed stations add no extra cost.
    """

    def unpivot_measures(reports: DataFrame, label: str) -> DataFrame:
        masked_df = mask_sentinels(reports, MEASURES).withColumn("side", F.lit(label))
        return masked_df.unpivot(
            ["stationid", "side"], list(MEASURES), "measure", "value"
        )

    histogram_df = materialize(
        unpivot_measures(history, "history")
        .union(unpivot_measures(delivery, "delivery"))
        .groupBy(*SERIES_KEYS, "value")
        .agg(
            *[
                F.count_if(F.col("side") == label).alias(label)
                for label in DATASET_LABELS
            ]
        ),
        "histogram",
    )
    valid_counts = [
        F.expr(f"sum(nvl2(value, {label}, 0)) AS n_{label}") for label in DATASET_LABELS
    ]
    missing_rates = [
        F.expr(
            f"try_divide(sum(nvl2(value, 0, {label})), sum({label})) AS missing_{label}"
        )
        for label in DATASET_LABELS
    ]
    totals_df = (
        histogram_df.groupBy(*SERIES_KEYS)
        .agg(*valid_counts, *missing_rates)
        .filter("missing_delivery IS NOT NULL")
    )
    freq_diffs_df = (
        histogram_df.filter("value IS NOT NULL")
        .join(totals_df.filter("n_history > 0 AND n_delivery > 0"), SERIES_KEYS)
        .selectExpr(
            *SERIES_KEYS, "value", "history / n_history - delivery / n_delivery AS n"
        )
    )
    ks_distance = F.least(F.max(F.abs("reached")), F.lit(1.0)).alias("drift")
    drift_df = (
        with_cumulative_counts(freq_diffs_df, SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(ks_distance)
    )
    return totals_df.join(drift_df, SERIES_KEYS, "left")

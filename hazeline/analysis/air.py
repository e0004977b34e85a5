"""Daily, weekly and monthly AQI statistics per city, from valid readings without imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import DAY, utc_date, utc_hour
from hazeline.functions.weather import is_valid

HORIZONS = (1, 2, 3)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def get_valid_dated_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add the UTC ``obs_date`` and ``hour`` columns."""
    ts = F.col("ts")
    valid_df = readings.filter(is_valid("aqi"))
    return valid_df.withColumns({"obs_date": utc_date(ts), "hour": utc_hour(ts)})


def daily_aqi(readings: DataFrame) -> DataFrame:
    """Compute reading and hour counts, mean/min/max AQI and earliest peak time per city and day."""
    peak_sort_key = F.col("aqi").cast("long") * DAY - F.pmod("ts", F.lit(DAY))
    return (
        get_valid_dated_readings(readings)
        .groupBy("cityname", "obs_date")
        .agg(
            F.count("*").alias("n_readings"),
            F.expr("bit_count(bit_or(shiftleft(1, hour)))").alias("n_hours"),
            F.avg("aqi").alias("mean_aqi"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.max_by("ts", peak_sort_key).alias("peak_ts"),
        )
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute ``mean_aqi`` per city and day."""
    return daily_aqi(readings).select("cityname", "obs_date", "mean_aqi")


def with_future_means(
    daily_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``aqi_<h>d``, the city's mean AQI h calendar days later, or null if there is none."""
    date_window = Window.partitionBy("cityname").orderBy(F.unix_date("obs_date"))
    return daily_df.withColumns(
        {
            f"aqi_{h}d": F.max("mean_aqi").over(date_window.rangeBetween(h, h))
            for h in horizons
        }
    )


def find_weekly_cleanest_day(readings: DataFrame) -> DataFrame:
    """Find the day with the lowest mean AQI per city and week, and that day's lowest hour.

    Weeks start on Monday. Ties resolve to the earliest day or hour.
    """
    hourly_df = (
        get_valid_dated_readings(readings)
        .groupBy("cityname", "obs_date", "hour")
        .agg(F.sum("aqi").alias("total"), F.count("*").alias("n"))
    )
    daily_df = hourly_df.groupBy("cityname", "obs_date").agg(
        F.expr("sum(total) / sum(n) AS mean_aqi"),
        F.expr("min_by(hour, struct(total / n, hour)) AS best_hour"),
    )
    sort_key = F.struct("mean_aqi", "obs_date")
    week_start = F.date_sub("obs_date", F.weekday("obs_date"))
    return daily_df.groupBy("cityname", week_start.alias("week_start")).agg(
        F.count("*").cast("int").alias("n_days"),
        F.min_by("obs_date", sort_key).alias("best_date"),
        F.min("mean_aqi").alias("best_mean"),
        F.max("mean_aqi").alias("worst_mean"),
        F.min_by("best_hour", sort_key).alias("best_hour"),
    )


def persistence_mse(
    readings: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the MSE of a persistence (no-change) daily mean forecast per city and horizon."""
    label_structs = ", ".join(
        f"struct({h} AS horizon_days, aqi_{h}d AS label)" for h in horizons
    )
    return (
        with_future_means(compute_daily_means(readings), horizons)
        .selectExpr("cityname", "mean_aqi", f"inline(array({label_structs}))")
        .filter(F.col("label").isNotNull())
        .groupBy("cityname", "horizon_days")
        .agg(
            F.count("*").alias("n"),
            F.avg((F.col("label") - F.col("mean_aqi")) ** 2).alias("mse"),
            F.var_pop("label").alias("label_variance"),
        )
    )


def compute_aqi_percentiles(
    readings: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate AQI percentiles per city, by month (yyyy-MM) and overall ('all')."""
    month = F.substring_index(F.col("obs_date").cast("string"), "-", 2)
    estimates = F.percentile_approx(
        "aqi", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return (
        get_valid_dated_readings(readings)
        .withColumn("span_name", F.explode(F.array(month, F.lit("all"))))
        .groupBy("cityname", "span_name")
        .agg(
            F.count("*").alias("n"),
            *[
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )

"""Weather conditions associated with poor air quality.

AQI readings are pre-aggregated by timestamp before joining to the weather reports, which avoids a
many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import first_remark, to_int
from hazeline.functions.times import HOUR, period_start
from hazeline.functions.weather import (
    is_valid,
    has_plausible_temperatures,
    relative_humidity,
    nullify_missing_codes,
    wind_sector,
)
from hazeline.operators.moments import pearson
from hazeline.operators.pairs import Pairs
from hazeline.operators.ranks import with_cumulative_counts
from hazeline.schema import HAZY_AQI, MEASURES, MISSING_SENTINEL
from hazeline.sources.feeds import WEATHER, drop_malformed, explode_non_empty_fields

# Inclusive range of the field positions between a raw report's timestamp and its remarks.
SCREENED_FIELDS = (4, 1005)


def aggregate_hourly_city_weather(reports: DataFrame) -> DataFrame:
    """Average the station means per city and hour, so that every station has equal weight."""
    measures = ("temp", "dewpt", "windspd", "visby")
    return (
        reports.groupBy(
            "cityname", period_start(F.col("ts"), HOUR).alias("hour_ts"), "stationid"
        )
        .agg(*[F.avg(nullify_missing_codes(name)).alias(name) for name in measures])
        .groupBy("cityname", "hour_ts")
        .agg(
            F.count("*").alias("n_stations"),
            *[F.avg(name).alias(name) for name in measures],
        )
    )


def aqi_by_wind_sector(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the mean AQI and the fraction of hazy readings per city and wind sector."""
    sector_counts_df = (
        reports.filter(F.col("winddir").between(0, 360))
        .groupBy("cityname", "ts", wind_sector(F.col("winddir")).alias("sector"))
        .agg(F.count("*").alias("n_reports"))
    )
    return (
        sector_counts_df.join(_aggregate_valid_readings(readings), ["cityname", "ts"])
        .groupBy("cityname", "sector")
        .agg(
            F.expr("sum(n_reports * n_readings) AS n"),
            F.expr(
                "sum(n_reports * aqi_total) / sum(n_reports * n_readings) AS mean_aqi"
            ),
            F.expr(
                "sum(n_reports * n_hazy) / sum(n_reports * n_readings) AS hazy_share"
            ),
        )
    )


def aqi_by_remark(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the mean AQI per first remark, treating missing remarks as an empty string."""
    remark = F.coalesce(first_remark(F.col("remarks")), F.lit(""))
    counts_df = reports.groupBy("cityname", "ts", remark.alias("remark")).agg(
        F.count("*").alias("n")
    )
    return (
        counts_df.join(_aggregate_valid_readings(readings), ["cityname", "ts"], "left")
        .groupBy("remark")
        .agg(
            F.expr("sum(n) AS n_reports"),
            F.expr("coalesce(sum(n * n_readings), 0) AS n_pairs"),
            F.expr("sum(n * aqi_total) / sum(n * n_readings) AS mean_aqi"),
        )
    )


def correlate_humidity(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each city's mean relative humidity over joined pairs and its correlation with AQI."""
    humidity_df = reports.filter(has_plausible_temperatures()).select(
        "cityname",
        "ts",
        relative_humidity(F.col("temp"), F.col("dewpt")).alias("humidity"),
    )
    sums_df = Pairs(humidity_df, readings.filter(is_valid("aqi"))).sums(
        ["aqi", "humidity"], by=["cityname"]
    )
    means_df = sums_df.withColumn(
        "mean_humidity", F.col("humidity__sum") / F.col("weight")
    )
    return pearson(
        means_df, ["cityname", "mean_humidity"], [("aqi", "humidity")]
    ).select("cityname", "n", "mean_humidity", "cr")


def compute_response_curves(pairs: Pairs, num_bins: int = 32) -> DataFrame:
    """Compute the mean AQI in approximately equal-frequency bins of each measure.

    Cut point i is the smallest value with at least i / ``num_bins`` of the pairs at or below it. A
    frequent value can span consecutive cut points, in which case only the first bin is non-empty.
    """
    histogram_df = (
        pairs.reports_with(*_reading_aggregates())
        .unpivot(["n_readings", "aqi_total"], list(MEASURES), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.sum("n_readings").alias("n"), F.sum("aqi_total").alias("aqi_total"))
    )
    in_bin = F.col("bin_no") == F.col("own_bin")
    bin_size = F.sum(F.when(in_bin, F.col("n")))
    return (
        with_cumulative_counts(histogram_df, ["measure"])
        .withColumn("own_bin", F.expr(f"int((reached - n) * {num_bins} div n_all) + 1"))
        .withColumn("last_cut", F.expr(f"int(reached * {num_bins} div n_all)"))
        .withColumn(
            "bin_no",
            F.explode(F.sequence("own_bin", F.greatest("own_bin", "last_cut"))),
        )
        .groupBy("measure", "bin_no")
        .agg(
            F.max("value").alias("upper_cut"),
            F.coalesce(bin_size, F.lit(0)).alias("n"),
            (F.sum(F.when(in_bin, F.col("aqi_total"))) / bin_size).alias("mean_aqi"),
        )
    )


def screen_raw_fields(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlate every numeric field of the raw reports with the AQI at the same timestamp.

    Used to find candidate measures for the feed layout. The join key is the timestamp alone, so
    values are matched with readings from every city.
    """
    field_missing_code = F.coalesce(
        *[
            F.when(F.col("field_no") == position, WEATHER.missing_codes[name])
            for name, position in WEATHER.value_fields.items()
        ],
        F.lit(MISSING_SENTINEL),
    )
    values_df = (
        explode_non_empty_fields(drop_malformed(lines.select("line"), WEATHER))
        .filter(F.col("field_no").between(*SCREENED_FIELDS))
        # Most fields are letter flags, which sort after all numbers. Skip their slow failed casts.
        .filter(F.col("text") < "A")
        .select("ts", "field_no", to_int(F.col("text")).alias("value"))
        .filter(~F.col("value").isin(MISSING_SENTINEL, field_missing_code))
    )
    pairs = Pairs(values_df, readings.filter(is_valid("aqi")), keys=())
    sums_df = pairs.sums(["aqi", "value"], by=["field_no"])
    correlations_df = pearson(sums_df, ["field_no"], [("aqi", "value")])
    return correlations_df.select("field_no", F.col("n").cast("long"), "cr")


def _aggregate_valid_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(is_valid("aqi"))
        .groupBy("cityname", "ts")
        .agg(*_reading_aggregates())
    )


def _reading_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_readings"),
        F.sum(F.col("aqi").cast("double")).alias("aqi_total"),
        F.count_if(F.col("aqi") > HAZY_AQI).alias("n_hazy"),
    ]

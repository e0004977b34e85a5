"""Time-based joins between weather reports and AQI readings.

At offset ``k``, an AQI reading at time ``t`` is joined to the weather at ``t - k`` hours, so a
positive offset means earlier weather. ``keys`` are additional join keys, usually ``cityname``;
without them, every station is joined to every city.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import DAY, HOUR, period_number, period_start
from hazeline.functions.weather import is_valid


def shift_time(df: DataFrame, hours: int) -> DataFrame:
    """Shift ``ts`` by a positive or negative number of whole hours."""
    return df.withColumn("ts", F.col("ts") + HOUR * hours) if hours else df


def join_on_time(
    weather: DataFrame, aqi: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join on ``keys`` and exact ``ts``. Times are not rounded, and duplicates fan out."""
    return weather.join(aqi, [*keys, "ts"])


def join_lagged(
    weather: DataFrame, aqi: DataFrame, offsets: Iterable[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``join_on_time`` at every offset in a single join.

    Adds ``offset_hours``; the output ``ts`` is the AQI timestamp. The weather is shuffled once.
    With evenly spaced offsets, each AQI row is shuffled twice regardless of the number of offsets.
    """
    offsets = sorted(set(offsets))
    steps = {next_offset - offset for offset, next_offset in zip(offsets, offsets[1:])}
    if len(offsets) > 2 and len(steps) == 1:
        return _join_offset_range(weather, aqi, offsets, keys)
    offset_seconds = F.col("offset_hours").cast("long") * HOUR
    exploded_df = aqi.withColumn(
        "offset_hours", F.explode(F.lit(offsets).cast("array<int>"))
    )
    joined_df = join_on_time(
        weather, exploded_df.withColumn("ts", F.col("ts") - offset_seconds), keys
    )
    return joined_df.withColumn("ts", F.col("ts") + offset_seconds)


def _join_offset_range(
    weather: DataFrame, aqi: DataFrame, offsets: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Range join at evenly spaced offsets, using time buckets as wide as the offset range.

    A reading's matches fall in its own bucket or the previous one, and have the same timestamp
    modulo the step. Half of the resulting candidates pass the range filter.
    """
    step_seconds = HOUR * (offsets[1] - offsets[0])
    span_seconds = HOUR * (offsets[-1] - offsets[0])
    phase = F.pmod("ts", F.lit(step_seconds))
    bucket = period_number(F.col("ts"), span_seconds)
    reports = (
        shift_time(weather, offsets[0])
        .withColumns({"_phase": phase, "_block": bucket})
        .withColumnRenamed("ts", "_first_ts")
    )
    readings = aqi.withColumn("_phase", phase).withColumn(
        "_block", F.explode(F.array(bucket - 1, bucket))
    )
    delta_seconds = F.col("ts") - F.col("_first_ts")
    return (
        reports.join(readings, [*keys, "_phase", "_block"])
        .filter(delta_seconds.between(0, span_seconds))
        .withColumn("offset_hours", (delta_seconds / HOUR).cast("int") + offsets[0])
        .drop("_first_ts", "_phase", "_block")
    )


def join_latest_aqi(
    weather: DataFrame, aqi: DataFrame, max_age: int = 3 * HOUR
) -> DataFrame:
    """As-of join each report to its city's latest valid AQI, at most ``max_age`` seconds old.

    Adds ``reading_id``, ``aqi`` and ``age_seconds``, all null if there is no match. Readings with
    the same timestamp are deduplicated by keeping the highest id. Validity intervals never
    overlap, so the left join on the hour matches at most one reading per report.
    """
    latest_df = (
        aqi.filter(is_valid("aqi"))
        .groupBy(F.col("cityname").alias("_city"), F.col("ts").alias("_from"))
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by("aqi", "reading_id").alias("aqi"),
        )
    )
    start = F.col("_from")
    end = F.col("_until")
    ts = F.col("ts")
    # Split the intervals by day so that no window partition holds a city's entire history.
    days = F.sequence(
        period_start(start, DAY), period_start(start + max_age, DAY), F.lit(DAY)
    )
    next_start = F.lead(start).over(Window.partitionBy("_city", "_day").orderBy(start))
    hours = F.sequence(
        period_number(F.greatest(start, "_day"), HOUR), period_number(end, HOUR)
    )
    intervals_df = (
        latest_df.withColumn("_day", F.explode(days))
        .withColumn(
            "_until", F.least(next_start - 1, start + max_age, F.col("_day") + DAY - 1)
        )
        .filter(end >= F.col("_day"))
        .withColumn("_hour", F.explode(hours))
    )
    same_hour = (F.col("cityname") == F.col("_city")) & (
        period_number(ts, HOUR) == F.col("_hour")
    )
    return weather.join(
        intervals_df, same_hour & ts.between(start, end), "left"
    ).select(*weather.columns, "reading_id", "aqi", (ts - start).alias("age_seconds"))

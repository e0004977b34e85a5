"""Type casting, cleaning and deduplication of readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import to_int
from hazeline.functions.times import (
    TimestampFormat,
    parse_timestamp_seconds,
    local_to_utc,
)
from hazeline.functions.weather import nullify_missing_codes
from hazeline.schema import MISSING_CODES


def coerce_ints(
    df: DataFrame, columns: Sequence[str], default: int | None = None
) -> DataFrame:
    """Cast string columns to integers, truncating fractions; invalid values become ``default``."""
    fallback = F.lit(default).cast("int")
    return df.withColumns(
        {name: F.coalesce(to_int(F.col(name)), fallback) for name in columns}
    )


def parse_timestamps(
    df: DataFrame, text: Column, timestamp_format: TimestampFormat, zone: str = "UTC"
) -> DataFrame:
    """Parse ``text`` as local time in ``zone`` and add it as UTC ``ts``, or null if invalid."""
    return (
        df.withColumn("ts", text)
        .withColumn("ts", parse_timestamp_seconds(F.col("ts"), timestamp_format))
        .withColumn("ts", local_to_utc(F.col("ts"), zone))
    )


def mask_sentinels(
    df: DataFrame, columns: Sequence[str], codes: Mapping[str, int] = MISSING_CODES
) -> DataFrame:
    """Replace -999 and each column's own missing-value code with null."""
    return df.withColumns(
        {name: nullify_missing_codes(name, codes) for name in columns}
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``.

    The ``summed`` columns are instead totalled over all rows of a key. Uses an aggregation rather
    than a window, so a key with many versions is partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order, *summed)]
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *other_cols)).alias("_latest"), *sum_exprs)
        .select(*keys, "_latest.*", *summed)
        .select(*df.columns)
    )

"""Arrival order, allowed lateness and watermarking for the live feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import DAY, HOUR, epoch_micros, period_number

# A row is on time if it is received within this many seconds before or after its ts.
MAX_DELAY = DAY

# One row may arrive a day early and the next a day late, so on-time rows can be this far out of order.
WATERMARK_DELAY = 2 * MAX_DELAY

# Spark's watermark starts at 1970 and drops older rows, so event time is measured from year 1.
EVENT_TIME_OFFSET = 719_162 * DAY

EVENT_TIME_COLUMN = "event_time"

# State partitions span this many seconds, so a micro-batch rewrites only the affected partitions.
STATE_PARTITION_SECONDS = 6 * HOUR


def filter_on_time(df: DataFrame) -> DataFrame:
    """Keep rows received within ``MAX_DELAY`` of their ``ts``."""
    delay_micros = epoch_micros(F.col("received_at")) - F.try_multiply(
        "ts", F.lit(1_000_000)
    )
    return df.filter(F.abs(delay_micros) <= MAX_DELAY * 1_000_000)


def with_watermark(df: DataFrame) -> DataFrame:
    """Keep on-time rows and watermark ``EVENT_TIME_COLUMN`` to evict state without dropping any."""
    event_time = F.timestamp_seconds(F.col("ts") + EVENT_TIME_OFFSET)
    on_time_df = filter_on_time(df).withColumn(EVENT_TIME_COLUMN, event_time)
    return on_time_df.withWatermark(EVENT_TIME_COLUMN, f"{WATERMARK_DELAY + 1} seconds")


def event_time_to_epoch(event_time: Column) -> Column:
    """Convert an offset event time back to epoch seconds."""
    return F.unix_seconds(event_time) - EVENT_TIME_OFFSET


def with_arrival_order(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Replace ``received_at`` with the arrival sort keys ``batch_id`` and ``arrived``."""
    return (
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .withColumn("arrived", epoch_micros(F.col("received_at")))
        .drop("received_at")
    )


def state_partition_id(ts: Column) -> Column:
    """Return the ID of the state partition that contains a timestamp."""
    return period_number(ts, STATE_PARTITION_SECONDS)

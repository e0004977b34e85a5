"""Date and time arithmetic on epoch seconds, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY


@dataclass(frozen=True)
class TimestampFormat:
    """A fixed-width timestamp format.

    ``pattern`` is the regex that the string must match. ``starts`` holds the 1-based start
    positions of the year, month, day, hour and minute.
    """

    pattern: str
    starts: tuple[int, int, int, int, int]


# yyyyMMdd and HHmm as two comma-separated fields.
COMPACT_TIMESTAMP_FORMAT = TimestampFormat(r"\A[0-9]{8},[0-9]{4}\z", (1, 5, 7, 10, 12))
# yyyy?MM?dd?HH?mm with any separators; anything after the minute is ignored.
SEPARATED_TIMESTAMP_FORMAT = TimestampFormat(
    r"(?s)\A[0-9]{4}(?:.[0-9]{2}){4}", (1, 6, 9, 12, 15)
)


def period_start(ts: Column, period_seconds: int) -> Column:
    """Floor ``ts`` to a multiple of ``period_seconds``, including timestamps before 1970."""
    return ts - F.pmod(ts, F.lit(period_seconds))


def period_number(ts: Column, period_seconds: int) -> Column:
    """Return the index since the epoch of the period containing ``ts``, negative before 1970."""
    return F.call_function(
        "div", period_start(ts, period_seconds), F.lit(period_seconds)
    )


def utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts`` as a DATE."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return (F.pmod(ts, F.lit(DAY)) / HOUR).cast("int")


def format_utc(ts: Column) -> Column:
    """Format ``ts`` as yyyyMMddHHmm in UTC."""
    minute = (F.pmod(ts, F.lit(HOUR)) / MINUTE).cast("int")
    date_str = F.replace(utc_date(ts).cast("string"), F.lit("-"))
    return F.concat(
        date_str, F.lpad((utc_hour(ts) * 100 + minute).cast("string"), 4, "0")
    )


def epoch_micros(ts_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the epoch."""
    epoch_days = F.unix_date(ts_ntz.cast("date")).cast("long")
    minute_start_seconds = (
        epoch_days * DAY + F.hour(ts_ntz) * HOUR + F.minute(ts_ntz) * MINUTE
    )
    micros_of_minute = (F.date_part(F.lit("second"), ts_ntz) * 1_000_000).cast("long")
    return minute_start_seconds * 1_000_000 + micros_of_minute


def parse_timestamp_seconds(text: Column, ts_format: TimestampFormat) -> Column:
    """Parse a timestamp string as UTC into epoch seconds, or null if it is invalid.

    Parsing is strict: 30 February and hour 24 are rejected rather than rolled over.
    """
    year, month, day, hour, minute = (
        F.substring(text, start, width)
        for start, width in zip(ts_format.starts, (4, 2, 2, 2, 2))
    )
    epoch_days = F.unix_date(F.concat_ws("-", year, month, day).try_cast("date")).cast(
        "long"
    )
    epoch_seconds = (
        epoch_days * DAY + hour.try_cast("int") * HOUR + minute.try_cast("int") * MINUTE
    )
    return F.when(
        text.rlike(ts_format.pattern) & (hour < "24") & (minute < "60"), epoch_seconds
    )


def local_to_utc(local_ts: Column, zone: str) -> Column:
    """Convert local wall-clock seconds in ``zone`` to epoch seconds.

    Nonexistent and ambiguous times at a DST transition are interpreted as standard time. Spark does
    this for nonexistent times but picks the first occurrence of an ambiguous one, so the UTC offset
    in effect a day later is preferred whenever it round-trips to the same local time.
    """
    if zone == "UTC":
        return local_ts

    def utc_to_local(ts: Column) -> Column:
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(ts), zone))

    default_ts = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local_ts), zone))
    candidate_ts = local_ts - (utc_to_local(default_ts + DAY) - (default_ts + DAY))
    return F.when(utc_to_local(candidate_ts) == local_ts, candidate_ts).otherwise(
        default_ts
    )

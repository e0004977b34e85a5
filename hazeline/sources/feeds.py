"""Parsers for the two raw feeds: wide positional weather reports and hourly AQI readings.

Every public function takes a batch or streaming DataFrame with a ``line`` column and passes its
other columns through.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import (
    field_at,
    first_remark,
    has_fields,
    leading_fields,
    to_int,
)
from hazeline.functions.times import (
    COMPACT_TIMESTAMP_FORMAT,
    SEPARATED_TIMESTAMP_FORMAT,
    TimestampFormat,
)
from hazeline.operators.clean import coerce_ints, mask_sentinels, parse_timestamps
from hazeline.schema import MISSING_SENTINEL, MISSING_CODES

# A weather report has over a thousand fields, and nearly all the relevant ones come first. Only
# this many leading fields are split; later fields are extracted individually.
LEADING_FIELDS = 24

# Number of consecutive commas worth skipping in a single step.
EMPTY_FIELD_RUN_LENGTH = 32


@dataclass(frozen=True)
class FeedLayout:
    """Record layout of a feed. Field positions are 0-based, and field 0 is the series key.

    ``value_fields`` are integers that get gap-filled. ``amount_fields`` are doubles that default
    to 0 when missing.
    """

    name: str
    key: str
    min_fields: int
    clock: TimestampFormat
    clock_fields: tuple[int, ...]
    value_fields: Mapping[str, int]
    missing_codes: Mapping[str, int] = field(default_factory=dict)
    amount_fields: Mapping[str, int] = field(default_factory=dict)
    remarks_field: int | None = None
    drops_zero_time: bool = False

    @property
    def values(self) -> list[str]:
        return list(self.value_fields)

    @property
    def columns(self) -> list[str]:
        """Column names of a parsed record."""
        remarks = ["remarks"] if self.remarks_field else []
        return [self.key, "ts", *self.values, *self.amount_fields, *remarks]


# Record layouts of the two providers.
WEATHER = FeedLayout(
    name="weather",
    key="stationid",
    min_fields=1008,
    clock=COMPACT_TIMESTAMP_FORMAT,
    clock_fields=(2, 3),
    value_fields={
        "winddir": 7,
        "windspd": 10,
        "cloudhigh": 12,
        "visby": 16,
        "temp": 20,
        "dewpt": 22,
    },
    missing_codes=MISSING_CODES,
    remarks_field=1006,
    drops_zero_time=True,
)
WEATHER_WITH_MOISTURE_LAYOUT = replace(
    WEATHER,
    value_fields={**WEATHER.value_fields, "humidity": 1004},
    amount_fields={"precipitation": 27},
)
AQI = FeedLayout(
    name="aqi",
    key="cityname",
    min_fields=10,
    clock=SEPARATED_TIMESTAMP_FORMAT,
    clock_fields=(2,),
    value_fields={"aqi": 7},
)


def validate_lines(
    lines: DataFrame, layout: FeedLayout, zone: str = "UTC"
) -> DataFrame:
    """Add each line's ``ts`` and rejection ``reason``, which is null for valid lines.

    The reason is the first failed check among 'too_few_fields', 'bad_time' and 'zero_time'. An
    invalid or missing measurement never causes a line to be rejected.
    """
    return _parse_and_validate(lines, layout, zone).select(
        *lines.columns, "ts", "reason"
    )


def drop_malformed(
    lines: DataFrame, layout: FeedLayout, zone: str = "UTC"
) -> DataFrame:
    """Drop headers and malformed lines, and add ``ts`` to the remaining lines."""
    return (
        validate_lines(lines, layout, zone)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def read_feed(lines: DataFrame, layout: FeedLayout, zone: str = "UTC") -> DataFrame:
    """Parse valid lines into the layout's columns, with null for missing values.

    ``zone`` is the time zone of the feed's timestamps.
    """
    valid_df = _parse_and_validate(lines, layout, zone).filter(F.col("reason").isNull())
    masked_df = mask_sentinels(
        coerce_ints(valid_df, layout.values), layout.values, layout.missing_codes
    )
    amount_exprs = {name: _parse_amount(F.col(name)) for name in layout.amount_fields}
    return masked_df.withColumns(amount_exprs).select(
        *lines.drop("line").columns, *layout.columns
    )


def read_weather(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse station reports into ``stationid``, ``ts``, the six measures and ``remarks``."""
    return read_feed(lines, WEATHER, zone)


def read_aqi(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse hourly readings into ``cityname``, ``ts`` and ``aqi``."""
    return read_feed(lines, AQI, zone)


def explode_non_empty_fields(lines: DataFrame) -> DataFrame:
    """Explode each line into one row of ``field_no`` and ``text`` per non-empty field.

    Reports consist mostly of long runs of commas, so these are removed first and only counted.
    """
    passthrough_cols = lines.drop("line").columns
    # Lines never contain a newline, and splitting on a single character avoids a regex.
    delimited_line = F.replace("line", F.lit("," * EMPTY_FIELD_RUN_LENGTH), F.lit("\n"))
    segments_df = lines.withColumn("_pieces", F.split(delimited_line, "\n"))
    preceding_text = F.array_join(F.slice("_pieces", 1, F.col("_runs")), "")
    first_field_no = (
        EMPTY_FIELD_RUN_LENGTH * F.col("_runs")
        + F.size(F.split(preceding_text, ","))
        - 1
    )
    return (
        segments_df.select("*", F.posexplode_outer("_pieces").alias("_runs", "_piece"))
        .filter(F.col("_piece") != "")
        .withColumn("_first", first_field_no)
        .select("*", F.posexplode(F.split("_piece", ",")).alias("_place", "text"))
        .filter(F.col("text") != "")
        .select(
            *passthrough_cols,
            (F.col("_first") + F.col("_place")).alias("field_no"),
            "text"
        )
    )


def _parse_amount(raw_value: Column) -> Column:
    return F.when(
        to_int(raw_value) != MISSING_SENTINEL, raw_value.try_cast("double")
    ).otherwise(0.0)


def _extract_field(position: int) -> Column:
    if position < LEADING_FIELDS:
        return F.get(leading_fields(F.col("line"), LEADING_FIELDS), position)
    return field_at(F.col("line"), position)


def _parse_and_validate(lines: DataFrame, layout: FeedLayout, zone: str) -> DataFrame:
    """Extract the layout's fields as string columns, then add ``ts`` and ``reason``."""
    # Use a single projection so that Spark evaluates common subexpressions only once.
    positions = {**layout.value_fields, **layout.amount_fields}
    field_exprs = {
        name: _extract_field(position) for name, position in positions.items()
    }
    field_exprs[layout.key] = _extract_field(0)
    field_exprs["_clock"] = F.concat_ws(",", *map(_extract_field, layout.clock_fields))
    field_exprs["_is_whole"] = has_fields(F.col("line"), layout.min_fields)
    if layout.remarks_field:
        field_exprs["remarks"] = first_remark(_extract_field(layout.remarks_field))
    extracted_df = lines.withColumns(field_exprs)

    reason = F.when(~F.col("_is_whole"), "too_few_fields").when(
        F.col("ts").isNull(), "bad_time"
    )
    if layout.drops_zero_time:
        reason = reason.when(F.col("ts") == 0, "zero_time")
    # The generator blocks predicate pushdown. Without it, every downstream filter on ts or reason
    # would get its own copy of the split expression.
    validation_cols = F.inline(F.array(F.struct("ts", reason.alias("reason"))))
    return parse_timestamps(extracted_df, F.col("_clock"), layout.clock, zone).select(
        *extracted_df.columns, validation_cols
    )

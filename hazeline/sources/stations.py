"""Parsers for the provider's fixed-width station lists and inventories. Positions are 1-based."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import fixed_width_field, to_count, to_double
from hazeline.operators.clean import keep_latest

# Inclusive (start, end) character positions of the station list fields.
STATION_ID_SPAN = (1, 6)
STATION_NAME_SPAN = (14, 43)
STATION_NUMERIC_SPANS = {
    "latitude": (127, 134),
    "longitude": (136, 144),
    "elevation": (146, 154),
}
STATION_LINE_LENGTH = 154

# Positions of the inventory fields. Inventory lines also start with the station ID.
INVENTORY_YEAR_SPAN = (45, 48)
INVENTORY_COUNT_SPANS = tuple(
    (45 + 5 * month, 48 + 5 * month) for month in range(1, 13)
)


def read_station_lists(lines: DataFrame) -> DataFrame:
    """Parse station lists, keeping each station's last line; skip headers and truncated lines."""
    line = F.col("line")
    stationid = fixed_width_field(line, *STATION_ID_SPAN)
    numeric_cols = [
        to_double(fixed_width_field(line, *span)).alias(name)
        for name, span in STATION_NUMERIC_SPANS.items()
    ]
    stations = lines.filter(
        (F.length(line) >= STATION_LINE_LENGTH) & stationid.rlike("[0-9]{6}")
    ).select(
        "line_id",
        stationid.alias("stationid"),
        fixed_width_field(line, *STATION_NAME_SPAN).alias("station_name"),
        *numeric_cols,
    )
    return keep_latest(stations, ["stationid"], ["line_id"]).drop("line_id")


def read_inventory(lines: DataFrame) -> DataFrame:
    """Parse monthly report counts (``offered``) per station, keeping each station-year's last line.

    Truncated or unparseable counts are null. Totals and blank lines are skipped.
    """
    line = F.col("line")
    year = fixed_width_field(line, *INVENTORY_YEAR_SPAN)
    station_years = lines.filter(year.rlike("[0-9]{4}")).select(
        "line_id",
        F.substring(line, *STATION_ID_SPAN).alias("stationid"),
        year.try_cast("int").alias("obs_year"),
        F.array(
            *[
                to_count(fixed_width_field(line, *span))
                for span in INVENTORY_COUNT_SPANS
            ]
        ).alias("counts"),
    )
    return (
        keep_latest(station_years, ["stationid", "obs_year"], ["line_id"])
        .select(
            "stationid",
            "obs_year",
            F.posexplode("counts").alias("obs_month", "offered"),
        )
        .withColumn("obs_month", F.col("obs_month") + 1)
    )

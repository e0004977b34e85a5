"""Column expressions for weather and AQI values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.schema import MISSING_SENTINEL, MISSING_CODES

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Range of air temperatures observed on Earth, in degrees Celsius.
PLAUSIBLE_CELSIUS_RANGE = (-90, 60)

# Magnus coefficients for saturation vapour pressure (Alduchov and Eskridge, 1996).
MAGNUS_SLOPE = 17.625
MAGNUS_CELSIUS = 243.04


def is_valid(col_name: str, codes: Mapping[str, int] = MISSING_CODES) -> Column:
    """Check that the column's value is neither null nor a missing-value code."""
    return F.col(col_name).isNotNull() & ~F.col(col_name).isin(
        MISSING_SENTINEL, codes.get(col_name, MISSING_SENTINEL)
    )


def nullify_missing_codes(
    col_name: str, codes: Mapping[str, int] = MISSING_CODES
) -> Column:
    """Replace the column's missing-value codes with null."""
    return F.when(
        ~F.col(col_name).isin(MISSING_SENTINEL, codes.get(col_name, MISSING_SENTINEL)),
        F.col(col_name),
    )


def has_plausible_temperatures() -> Column:
    """Check that both ``temp`` and ``dewpt`` are within ``PLAUSIBLE_CELSIUS_RANGE``."""
    return F.col("temp").between(*PLAUSIBLE_CELSIUS_RANGE) & F.col("dewpt").between(
        *PLAUSIBLE_CELSIUS_RANGE
    )


def relative_humidity(temp: Column, dewpt: Column) -> Column:
    """Compute relative humidity (%), capped at 100, from temperature and dew point in Celsius."""

    def log_vapour_pressure(celsius: Column) -> Column:
        return MAGNUS_SLOPE * celsius / (MAGNUS_CELSIUS + celsius)

    humidity = 100 * F.exp(log_vapour_pressure(dewpt) - log_vapour_pressure(temp))
    return F.when(dewpt >= temp, 100.0).otherwise(humidity)


def wind_sector(degrees: Column) -> Column:
    """Map a wind direction in degrees to the nearest of the eight compass points."""
    sector_width = 360 / len(COMPASS_POINTS)
    sector_index = F.pmod(
        F.floor(degrees / sector_width + 0.5), F.lit(len(COMPASS_POINTS))
    )
    return F.get(F.lit(list(COMPASS_POINTS)), sector_index.cast("int"))

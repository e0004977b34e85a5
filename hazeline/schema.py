"""Column names, missing-value sentinels and thresholds shared by all jobs.

Every ``ts`` is in epoch seconds, and hours, days and months are UTC.
"""

# Sentinel for a missing value in any measure or in the AQI.
MISSING_SENTINEL = -999

# Provider-specific missing-value sentinel for each weather measure.
MISSING_CODES = {
    "winddir": 999,
    "windspd": 999,
    "cloudhigh": 99999,
    "visby": 9999,
    "temp": 9999,
    "dewpt": 9999,
}

# Order of the six measures in weather tables, correlation reports and feature vectors.
MEASURES = ("winddir", "windspd", "cloudhigh", "visby", "temp", "dewpt")
REPORT_MEASURES = ("temp", "dewpt", "visby", "windspd", "cloudhigh", "winddir")
FEATURES = ("temp", "dewpt", "windspd", "winddir", "cloudhigh", "visby")

# Default columns to correlate.
CORRELATION_COLUMNS = (
    "aqi",
    "temp",
    "dewpt",
    "visby",
    "cloudhigh",
    "windspd",
    "winddir",
)

# Station groups by approximate distance from their city.
RINGS = ("100km", "300km", "600km", "1000km", "ocean")

# Air quality is hazy above HAZY_AQI and good at or below GOOD_AQI.
HAZY_AQI = 150
GOOD_AQI = 100

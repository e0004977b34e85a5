"""Parquet input tables in a data folder. Schemas are declared explicitly, never inferred."""

from pyspark.sql import DataFrame, SparkSession

MEASURES_DDL = "winddir INT, windspd INT, cloudhigh INT, visby INT, temp INT, dewpt INT"
LINE_DDL = "line_id BIGINT, file_path STRING, line STRING"

SCHEMAS = {
    "weather_obs": (
        f"obs_id BIGINT, stationid STRING, cityname STRING, ts BIGINT, {MEASURES_DDL}, "
        "remarks STRING, received_at TIMESTAMP_NTZ"
    ),
    "aqi_obs": "reading_id BIGINT, cityname STRING, ts BIGINT, aqi INT, received_at TIMESTAMP_NTZ",
    "weather_lines": f"{LINE_DDL}, received_at TIMESTAMP_NTZ",
    "aqi_lines": LINE_DDL,
    "study_aqi_lines": LINE_DDL,
    "station_lines": LINE_DDL,
    "inventory_lines": LINE_DDL,
    "archive_files": "file_path STRING, file_bytes BINARY",
    "stations": (
        "stationid STRING, station_name STRING, cityname STRING, ring STRING, "
        "latitude DOUBLE, longitude DOUBLE, elevation DOUBLE"
    ),
    "cities": "cityname STRING, latitude DOUBLE, longitude DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

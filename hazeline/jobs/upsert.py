"""Upsert deliveries into tables that hold one current row per key.

Each merge is a single ``Store`` transaction, so an interrupted run leaves the table unchanged and
a rerun completes the work. Reports and readings are partitioned by day, and a merge reads and
rewrites only the partitions that its delivery affects.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import first_remark
from hazeline.functions.weather import nullify_missing_codes
from hazeline.operators.clean import keep_latest, mask_sentinels
from hazeline.schema import MEASURES
from hazeline.sources.feeds import WEATHER, read_weather
from hazeline.sources.stations import STATION_NUMERIC_SPANS, read_station_lists
from hazeline.sources.store import Transaction, Store, get_day_partitions
from hazeline.workspace import create_scratch_folder, write_table

WEATHER_TABLE = "weather"
AQI_TABLE = "aqi"
STATIONS_TABLE = "stations"


def arrival_day() -> Column:
    """Return the UTC date of ``received_at``. All rows with the same date form one delivery."""
    return F.col("received_at").cast("date")


def list_delivery_days(df: DataFrame) -> list[date]:
    """Return the distinct arrival dates in ascending order."""
    return sorted(day for (day,) in df.select(arrival_day()).distinct().collect())


def claim_new_deliveries(
    txn: Transaction, df: DataFrame, days: Iterable[date]
) -> DataFrame | None:
    """Mark ``days`` as loaded and return the rows for the new days, or None if none is new."""
    loaded_days = set(txn.progress.get("deliveries", []))
    new_days = sorted({day for day in days if day.isoformat() not in loaded_days})
    if not new_days:
        return None
    txn.progress["deliveries"] = sorted(
        loaded_days | {day.isoformat() for day in new_days}
    )
    # The range predicate is implied by isin, but only the range enables file skipping.
    return df.filter(
        arrival_day().between(new_days[0], new_days[-1]) & arrival_day().isin(new_days)
    )


def upsert_aqi_revisions(
    store: Store, readings_df: DataFrame, days: Iterable[date]
) -> None:
    """Upsert the readings that arrived on ``days``, skipping days that were already applied.

    Keeps the most recently received reading per city and timestamp, even if its value is null.
    ``n_versions`` counts all versions received. Days must be complete but may come in any order.
    """
    with store.change() as txn:
        batch_df = claim_new_deliveries(txn, readings_df, days)
        if batch_df is not None:
            versions_df = batch_df.withColumns(
                {
                    "aqi": nullify_missing_codes("aqi"),
                    "n_versions": F.lit(1).cast("long"),
                }
            )
            latest_df = keep_latest(
                txn.stored_and(AQI_TABLE, versions_df, get_day_partitions(versions_df)),
                keys=["cityname", "ts"],
                order=["received_at", "reading_id"],
                summed=["n_versions"],
            )
            txn.replace_days(AQI_TABLE, latest_df)


def read_current_aqi(store: Store) -> DataFrame:
    """Read the AQI table maintained by ``upsert_aqi_revisions``."""
    schema = "cityname STRING, ts BIGINT, reading_id BIGINT, aqi INT, n_versions BIGINT"
    return store.read(AQI_TABLE, schema)


def merge_weather_history(store: Store, reports_df: DataFrame) -> None:
    """Merge decoded historical reports into the weather table; delivered rows take precedence."""
    masked_df = mask_sentinels(reports_df, MEASURES).withColumn(
        "remarks", first_remark(F.col("remarks"))
    )
    _merge_reports(
        store, _with_precedence_columns(masked_df, "obs_id", delivered=False)
    )


def merge_weather_delivery(store: Store, lines_df: DataFrame) -> None:
    """Parse raw lines and upsert them, keeping the whole highest-precedence row for each key."""
    with create_scratch_folder(store.spark, "delivery") as scratch:
        reports_df = _with_precedence_columns(
            read_weather(lines_df), "line_id", delivered=True
        )
        _merge_reports(store, write_table(reports_df, f"{scratch.path}/reports"))


def read_current_weather(store: Store) -> DataFrame:
    """Read one report per station and timestamp; ``taken_from`` is 'delivery' or 'history'."""
    source = F.when(F.col("delivered"), "delivery").otherwise("history")
    return (
        store.snapshot()
        .read(WEATHER_TABLE)
        .select(*WEATHER.columns, source.alias("taken_from"))
    )


def init_station_registry(store: Store, stations_df: DataFrame) -> None:
    """Initialize the station registry from ``stations_df`` if it doesn't already exist."""
    with store.change() as txn:
        if not txn.has(STATIONS_TABLE):
            txn.replace(STATIONS_TABLE, stations_df.distinct())


def merge_station_lists(store: Store, lines_df: DataFrame) -> DataFrame:
    """Upsert fixed-width station lists into the registry and return the updated table.

    A listed station's name and position are overwritten, even with nulls, while its city and ring
    are preserved. ``outcome`` records whether this merge 'added', 'updated' or 'kept' the station.
    """

    def merge_column(name: str) -> Column:
        return F.when(F.col("listed"), F.col(f"new.{name}")).otherwise(
            F.col(f"old.{name}")
        )

    outcome = (
        F.when(F.isnull("listed"), "kept")
        .when(F.col("known"), "updated")
        .otherwise("added")
    )
    with store.change() as txn:
        existing_df = txn.read(STATIONS_TABLE).withColumn("known", F.lit(True))
        updates_df = read_station_lists(lines_df).withColumn("listed", F.lit(True))
        merged_df = existing_df.alias("old").join(
            updates_df.alias("new"), "stationid", "full"
        )
        txn.replace(
            STATIONS_TABLE,
            merged_df.select(
                "stationid",
                merge_column("station_name").alias("station_name"),
                "cityname",
                "ring",
                *[merge_column(name).alias(name) for name in STATION_NUMERIC_SPANS],
                outcome.alias("outcome"),
            ),
        )
    return txn.read(STATIONS_TABLE)


def _with_precedence_columns(
    reports_df: DataFrame, id_column: str, delivered: bool
) -> DataFrame:
    return reports_df.select(
        *WEATHER.columns,
        F.lit(delivered).alias("delivered"),
        "received_at",
        F.col(id_column).alias("row_id"),
    )


def _merge_reports(store: Store, reports_df: DataFrame) -> None:
    with store.change() as txn:
        candidates_df = txn.stored_and(
            WEATHER_TABLE, reports_df, get_day_partitions(reports_df)
        )
        precedence = ["delivered", "received_at", "row_id"]
        txn.replace_days(
            WEATHER_TABLE, keep_latest(candidates_df, ["stationid", "ts"], precedence)
        )

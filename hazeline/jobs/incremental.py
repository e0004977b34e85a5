"""Incrementally update the gap-filled weather table as deliveries arrive.

The table stores both the reported and the filled values of each report, so an imputed value is
never mistaken for a valid one. A late-arriving report can change subsequent fills, so each run
refills the stations with new data, starting from the day of the earliest new report, and rewrites
the day partitions that changed. The only state needed from earlier days, each station's last valid
values, is checkpointed, so a run reads recent partitions rather than the full history.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import epoch_micros
from hazeline.jobs.load import TIEBREAKER_COLUMN, build_feed_series, with_tiebreaker
from hazeline.jobs.upsert import list_delivery_days, claim_new_deliveries
from hazeline.operators.fill import DEFAULT_FILL_WINDOW, fill_gaps
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.schema import MEASURES
from hazeline.sources.archives import require_unpacked_lines, unpack_lines
from hazeline.sources.feeds import WEATHER, read_weather
from hazeline.sources.folders import Paths
from hazeline.sources.store import Transaction, Store, get_day_partitions, epoch_day
from hazeline.sources.tables import MEASURES_DDL
from hazeline.sources.text import list_files
from hazeline.workspace import create_scratch_folder, write_table

FILLED_WEATHER_TABLE = "origin"
LOADED_FILES_TABLE = "loaded_files"
REPORT_SCHEMA = f"stationid STRING, ts BIGINT, {MEASURES_DDL}, remarks STRING"


def load_new_deliveries(
    store: Store,
    lines_df: DataFrame,
    days: Iterable[date] | None = None,
    zone: str = "UTC",
) -> None:
    """Ingest the deliveries in ``days`` (default: all in ``lines_df``) that aren't loaded yet.

    A delivery is all lines from one full UTC day of ``received_at``. The resulting table matches a
    full load of the same lines, regardless of how deliveries are ordered or batched into runs.
    """
    with store.change() as txn:
        new_lines_df = claim_new_deliveries(
            txn, lines_df, list_delivery_days(lines_df) if days is None else days
        )
        if new_lines_df is not None:
            _ingest_lines(txn, new_lines_df, zone)


def load_landed_files(
    store: Store,
    landing_paths: Paths,
    zone: str = "UTC",
    min_file_age: timedelta = timedelta(minutes=5),
) -> None:
    """Ingest every file not yet recorded in the loaded files table, regardless of its date.

    Files modified within the last ``min_file_age`` may still be being written, so they are deferred
    to a later run. Loaded files are never reread.
    """
    cutoff_micros = (datetime.now(timezone.utc) - min_file_age).timestamp() * 1_000_000
    files_df = list_files(store.spark, landing_paths).filter(
        epoch_micros(F.col("received_at")) <= cutoff_micros
    )
    with store.change() as txn, create_scratch_folder(store.spark, "landed") as scratch:
        if txn.has(LOADED_FILES_TABLE):
            files_df = files_df.join(
                txn.read(LOADED_FILES_TABLE), "file_path", "left_anti"
            )
        new_files_df = write_table(files_df, f"{scratch.path}/files")
        if not new_files_df.isEmpty():
            _ingest_lines(txn, require_unpacked_lines(unpack_lines(new_files_df)), zone)
            txn.append(LOADED_FILES_TABLE, new_files_df.select("file_path"))


def read_filled_weather(store: Store) -> DataFrame:
    """Read the current version of the gap-filled weather table."""
    return store.read(FILLED_WEATHER_TABLE, REPORT_SCHEMA)


def _ingest_lines(txn: Transaction, lines_df: DataFrame, zone: str) -> None:
    with create_scratch_folder(txn.spark, "delivery") as scratch:
        parsed_df = with_tiebreaker(read_weather(lines_df.select("line"), zone))
        reports_df = write_table(parsed_df, f"{scratch.path}/reports")
        first_day = reports_df.agg(F.min(epoch_day())).first()[0]
        if first_day is not None:
            _merge_new_reports(txn, reports_df, first_day, scratch.path)


def _merge_new_reports(
    txn: Transaction, new_df: DataFrame, first_day: int, scratch_path: str
) -> None:
    stored_days = txn.parts(FILLED_WEATHER_TABLE)
    if not stored_days:
        txn.replace_days(FILLED_WEATHER_TABLE, _fill_weather_gaps(new_df))
        return

    reports_df = txn.read(
        FILLED_WEATHER_TABLE, [day for day in stored_days if day >= first_day]
    )
    skewed_keys = find_skewed_keys(reports_df, ["stationid"])
    stations_df = new_df.select("stationid", F.lit(True).alias("has_news")).distinct()
    reports_df = _restore_reported_values(
        reports_df.withColumn("as_stored", F.struct(*MEASURES))
    )
    if checkpoint_table := _advance_checkpoint(
        txn, [day for day in stored_days if day < first_day]
    ):
        reports_df = reports_df.unionByName(
            txn.read(checkpoint_table), allowMissingColumns=True
        )
    affected_df = salted_join(
        reports_df, stations_df, skewed_keys, TIEBREAKER_COLUMN
    ).drop("has_news")
    refilled_df = write_table(
        _fill_weather_gaps(affected_df.unionByName(new_df, allowMissingColumns=True))
        .filter(epoch_day() >= first_day)
        .withColumn("is_changed", ~F.col("as_stored").eqNullSafe(F.struct(*MEASURES)))
        .drop("as_stored"),
        f"{scratch_path}/refilled",
    )

    changed_days = get_day_partitions(refilled_df.filter("is_changed"))
    existing_df = txn.read(FILLED_WEATHER_TABLE, changed_days)
    unaffected_df = salted_join(
        existing_df, stations_df, skewed_keys, TIEBREAKER_COLUMN, "left"
    ).filter("has_news IS NULL")
    updated_df = refilled_df.filter(epoch_day().isin(changed_days)).select(
        *existing_df.columns
    )
    txn.replace_days(
        FILLED_WEATHER_TABLE,
        updated_df.union(unaffected_df.select(*existing_df.columns)),
    )


def _fill_weather_gaps(reports_df: DataFrame) -> DataFrame:
    with_reported_df = reports_df.withColumn("reported", F.struct(*MEASURES))
    return fill_gaps(build_feed_series(with_reported_df, WEATHER), MEASURES)


def _advance_checkpoint(txn: Transaction, unchanged_days: list[int]) -> str | None:
    """Checkpoint each station's last valid values as of the last unchanged day.

    Checkpoints after that day are stale and are dropped. The new one is built from the latest
    remaining checkpoint and the days since. Returns its table name, or None if there is none.
    """
    checkpoint_days = txn.progress.get("bookmarks", [])
    valid_days = [
        day for day in checkpoint_days if unchanged_days and day <= unchanged_days[-1]
    ]
    for day in checkpoint_days[len(valid_days) :]:
        txn.drop(_checkpoint_table_name(day))
    if pending_days := [
        day for day in unchanged_days if not valid_days or day > valid_days[-1]
    ]:
        history_df = _restore_reported_values(
            txn.read(FILLED_WEATHER_TABLE, pending_days)
        )
        if valid_days:
            history_df = history_df.unionByName(
                txn.read(_checkpoint_table_name(valid_days[-1]))
            )
        valid_days.append(pending_days[-1])
        txn.replace(
            _checkpoint_table_name(valid_days[-1]),
            build_feed_series(history_df, WEATHER).tails(MEASURES, DEFAULT_FILL_WINDOW),
        )
    txn.progress["bookmarks"] = valid_days
    return _checkpoint_table_name(valid_days[-1]) if valid_days else None


def _checkpoint_table_name(day: int) -> str:
    return f"bookmark_{day}"


def _restore_reported_values(filled_df: DataFrame) -> DataFrame:
    return filled_df.drop(*MEASURES).select("*", "reported.*").drop("reported")

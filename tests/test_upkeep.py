"""Tests for incremental table updates with late data, reruns and failures, using synthetic data."""

import random
from datetime import date
from pathlib import Path

import pytest

from hazeline.jobs import incremental, upsert
from hazeline.session import create_small_df
from hazeline.sources.folders import Folder
from hazeline.sources.store import Snapshot, Store
from hazeline.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_table, to_sorted_rows, run_reference_sql
from tests.made_up import DAY, clock, make_weather_line_at


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def interrupt_before_commit(run_job):
    """Run a job and interrupt it after it writes its data but before the commit is published."""

    def raise_interrupted(*_args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        run_job()


def make_delivered_lines(spark, *reports):
    """Build a DataFrame of raw weather lines from (arrival day, report day, temperature) tuples."""
    rows = [
        (
            line_id,
            "dat.txt",
            make_weather_line_at(report_day * DAY, temp=temp),
            clock(arrival_day * DAY),
        )
        for line_id, (arrival_day, report_day, temp) in enumerate(reports)
    ]
    return create_small_df(spark, rows, SCHEMAS["weather_lines"])


def test_replace_days_overwrites_only_affected_partitions(spark, store):
    schema = "ts BIGINT, note STRING"
    with store.change() as txn:
        txn.replace_days("t", create_small_df(spark, [(-1, "old"), (0, "old")], schema))
    with store.change() as txn:
        txn.replace_days("t", create_small_df(spark, [(5, "new")], schema))
    assert to_sorted_rows(store.read("t", schema)) == [(-1, "old"), (5, "new")]
    assert to_sorted_rows(store.snapshot().read("t", parts=[-1, 7])) == [(-1, "old")]
    assert [Path(folder).name for folder in store.unused_folders()] == ["epoch_day=0"]


def test_cleanup_preserves_files_from_other_writers(spark, store):
    for writer in (Store(spark, store.folder.path), store, store):
        with writer.change() as txn:
            txn.replace("t", spark.range(3))
    assert len(store.unused_folders()) == 2
    store.tidy()
    assert (len(store.unused_folders()), store.snapshot().read("t").count()) == (1, 3)


def test_commit_size_is_bounded_without_losing_appends(spark, store, monkeypatch):
    monkeypatch.setattr("hazeline.sources.store.MAX_LISTED_APPENDS", 2)

    def append_row(writer, row_id):
        with writer.change() as txn:
            txn.append("t", spark.range(row_id, row_id + 1, numPartitions=1))

    for row_id in range(7):
        if row_id == 2:
            interrupt_before_commit(lambda: append_row(store, -1))
        append_row(Store(spark, store.folder.path) if row_id == 4 else store, row_id)
        store.tidy()
    assert to_sorted_rows(store.read("t", "id BIGINT")) == [
        (row_id,) for row_id in range(7)
    ]
    assert len(store.unused_folders()) == 1
    commit_files = Path(store.folder.path, "commits").glob("*.json")
    assert max(path.read_text().count("data/") for path in commit_files) == 2

    with store.change() as txn:
        txn.replace("t", spark.range(1))
    assert to_sorted_rows(store.read("t", "id BIGINT")) == [(0,)]


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.progress["by"] = "slow"
        with store.change() as fast_txn:
            fast_txn.progress["by"] = "fast"
    assert store.snapshot().progress == {"by": "fast"}


def test_late_report_corrects_imputed_values_after_interrupted_run(spark, store):
    lines_df = make_delivered_lines(
        spark, (5, 1, 10), (5, 3, ""), (5, 4, ""), (6, 2, 20)
    )

    def read_temperatures():
        return [
            temp
            for _, temp in to_sorted_rows(
                incremental.read_filled_weather(store), "ts", "temp"
            )
        ]

    incremental.load_new_deliveries(store, lines_df, [date(1970, 1, 6)])
    interrupt_before_commit(lambda: incremental.load_new_deliveries(store, lines_df))
    assert read_temperatures() == [10, 10, 10]
    for _run in range(2):
        incremental.load_new_deliveries(store, lines_df)
        assert read_temperatures() == [10, 20, 15, 15]


def test_imputes_from_history_without_reading_old_partitions(spark, store, monkeypatch):
    lines_df = make_delivered_lines(spark, (1, 1, 10), (2, 2, ""), (3, 3, ""))
    first_day, second_day, third_day = upsert.list_delivery_days(lines_df)
    incremental.load_new_deliveries(store, lines_df, [first_day])
    incremental.load_new_deliveries(store, lines_df, [second_day])
    days_read, original_read = [], Snapshot.read

    def spy_read(snapshot, table, days=None):
        days_read.extend(day for day in days or [] if day in snapshot.parts(table))
        return original_read(snapshot, table, days)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    incremental.load_new_deliveries(store, lines_df, [third_day])
    assert days_read == [2]
    assert to_sorted_rows(incremental.read_filled_weather(store), "temp") == [(10,)] * 3


def test_very_late_report_rewrites_only_changed_partitions(spark, store):
    lines_df = make_delivered_lines(
        spark, (5, 2, ""), (5, 3, 30), (5, 4, 40), (6, 1, 10)
    )
    for day in upsert.list_delivery_days(lines_df):
        incremental.load_new_deliveries(store, lines_df, [day])
    assert to_sorted_rows(incremental.read_filled_weather(store), "temp") == [
        (10,),
        (10,),
        (30,),
        (40,),
    ]
    assert [Path(folder).name for folder in store.unused_folders()] == ["epoch_day=2"]


def test_revision_upsert_is_idempotent_regardless_of_batching(
    spark, store, awkward_dir
):
    aqi_df = read_table(spark, awkward_dir, "aqi_obs")
    days = upsert.list_delivery_days(aqi_df)
    upsert.upsert_aqi_revisions(store, aqi_df, days[-5:])
    interrupt_before_commit(
        lambda: upsert.upsert_aqi_revisions(store, aqi_df, days[:9])
    )
    for _run in range(2):
        upsert.upsert_aqi_revisions(store, aqi_df, days)
    assert_same_table(
        upsert.read_current_aqi(store),
        run_reference_sql("upsert_aqi_revisions", awkward_dir),
    )


def test_interrupted_merge_preserves_history_and_completes_on_rerun(
    spark, store, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "weather_lines")
    upsert.merge_weather_history(store, read_table(spark, awkward_dir, "weather_obs"))
    history_rows = to_sorted_rows(upsert.read_current_weather(store))
    interrupt_before_commit(lambda: upsert.merge_weather_delivery(store, lines_df))
    assert to_sorted_rows(upsert.read_current_weather(store)) == history_rows
    for _run in range(2):
        upsert.merge_weather_delivery(store, lines_df)
    expected = run_reference_sql("merge_weather_delivery", awkward_dir)
    assert_same_table(upsert.read_current_weather(store), expected)


def test_station_list_merge_is_idempotent(spark, store, awkward_dir):
    def run_merge():
        upsert.init_station_registry(store, read_table(spark, awkward_dir, "stations"))
        station_lines_df = read_table(spark, awkward_dir, "station_lines")
        return to_sorted_rows(
            upsert.merge_station_lists(store, station_lines_df).drop("outcome")
        )

    assert run_merge() == run_merge()

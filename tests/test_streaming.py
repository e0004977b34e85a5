"""Tests for streaming jobs across micro-batches and restarts, using synthetic data."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from hazeline.session import create_small_df
from hazeline.sources.feeds import read_weather
from hazeline.sources.tables import SCHEMAS, read_table
from hazeline.streaming.air import HazeAlerts
from hazeline.streaming.arrivals import STATE_PARTITION_SECONDS
from hazeline.streaming.paired import LiveJoin, RunningCorrelation
from tests.comparing import to_sorted_rows
from tests.made_up import DAY, HOUR, clock
from tests.measuring import recorded_stages


def with_failing_sink(job_class):
    class FailingSinkJob(job_class):
        stops = ["before", "after"]
        is_failing = False

        def transform(self, *feeds):
            df = super().transform(*feeds)
            error_expr = F.raise_error(F.concat(F.lit("stopped at "), "ts"))
            return (
                df.withColumn("ts", error_expr.cast("long")) if self.is_failing else df
            )

        def catch_up(self, *feeds, **options):
            commits_dir = Path(self.path, "checkpoint/commits")
            if self.stops and (commits_dir / "0").exists():
                self.stops, self.is_failing = [], True
                with pytest.raises(StreamingQueryException, match="stopped at"):
                    super().catch_up(*feeds, **options)
                self.is_failing = False
                super().catch_up(*feeds, **options)
                # Simulate a crash between the sink commit and the checkpoint commit.
                for filename in ("1", ".1.crc"):
                    (commits_dir / filename).unlink()
            super().catch_up(*feeds, **options)

    return FailingSinkJob


def with_failing_store(job_class):
    class FailingStoreJob(job_class):
        stops = ["before", "after"]

        def apply_once(self, batch, batch_id):
            failure_point = self.stops.pop(0) if batch_id == 1 and self.stops else None
            if failure_point != "before":
                super().apply_once(batch, batch_id)
            if failure_point:
                raise InterruptedError(failure_point)

        def catch_up(self, *feeds, **options):
            try:
                super().catch_up(*feeds, **options)
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
                self.catch_up(*feeds, **options)

    return FailingStoreJob


def run_in_micro_batches(spark, job, table, *batches):
    for batch_id, rows in enumerate(batches):
        job.apply_once(
            job.transform(create_small_df(spark, rows, SCHEMAS[table])), batch_id
        )
    return job.result()


def test_alert_stays_active_until_aqi_recovers(spark, tmp_path):
    def make_reading(reading_id, hour, aqi):
        return reading_id, "Alpha", hour * HOUR, aqi, clock(reading_id)

    alerts_df = run_in_micro_batches(
        spark,
        HazeAlerts(spark, str(tmp_path)),
        "aqi_obs",
        [make_reading(1, 1, 150), make_reading(2, 2, 151), make_reading(3, 3, 101)],
        [make_reading(4, 3, 20), make_reading(5, 0, 20), make_reading(6, 9, -999)],
        [make_reading(7, 4, 300), make_reading(8, 5, 100), make_reading(9, 6, 50)],
    )
    assert to_sorted_rows(alerts_df, "reading_id", "alert") == [
        (2, "raised"),
        (8, "cleared"),
    ]


def make_hourly_feeds(spark, hours):
    """Return weather and AQI DataFrames with one row per given hour and no arrival delay."""
    reports = [
        (h, "1", "Alpha", h * HOUR, *[h % 7] * 6, None, clock(h * HOUR)) for h in hours
    ]
    readings = [(h, "Alpha", h * HOUR, h % 7, clock(h * HOUR)) for h in hours]
    tables = {"weather_obs": reports, "aqi_obs": readings}
    return [
        create_small_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()
    ]


@pytest.mark.parametrize(
    "job_class, n_feeds, state, kept",
    [
        (RunningCorrelation, 2, RunningCorrelation.WEATHER, 2 * DAY),
    ],
)
def test_small_batch_rewrites_one_partition_and_evicts_expired_state(
    spark, tmp_path, job_class, n_feeds, state, kept
):
    job = job_class(spark, str(tmp_path))

    def apply_batch_and_list_files(batch_id, hours):
        job.apply_once(
            job.transform(*make_hourly_feeds(spark, hours)[:n_feeds]), batch_id
        )
        state_df = job.store.snapshot().read(state)
        assert (
            state_df.agg(F.min("ts")).first()[0]
            > max(hours) * HOUR - kept - STATE_PARTITION_SECONDS
        )
        return set(state_df.inputFiles())

    old_files = apply_batch_and_list_files(0, range(100))
    new_files = apply_batch_and_list_files(1, [100])
    (replaced_file,) = old_files - new_files
    assert len(old_files) == len(new_files) > 3
    apply_batch_and_list_files(2, [120])
    assert not Path(replaced_file.removeprefix("file://")).exists()


def test_live_join_retains_only_recent_state_from_backlog(spark, tmp_path):
    job = LiveJoin(spark, str(tmp_path))
    weather_df, aqi_df = make_hourly_feeds(spark, range(300))
    backlog_df = job.transform(
        weather_df.filter("obs_id != 280"), aqi_df.filter("reading_id != 290")
    )
    job.apply_once(backlog_df, 0)
    for table in (job.WEATHER, job.AIR):
        assert (
            job.store.snapshot().read(table).count()
            <= (2 * DAY + STATE_PARTITION_SECONDS) // HOUR
        )
    late_df = job.transform(
        weather_df.filter("obs_id = 280"), aqi_df.filter("reading_id = 290")
    )
    job.apply_once(late_df, 1)
    assert to_sorted_rows(job.result(), "obs_id", "reading_id") == [
        (hour, hour) for hour in range(300)
    ]


def test_running_correlation_avoids_shuffling_a_row_per_timestamp_and_measure(
    spark, tmp_path
):
    job = RunningCorrelation(spark, str(tmp_path))
    with recorded_stages(spark) as stages:
        job.apply_once(job.transform(*make_hourly_feeds(spark, range(2000))), 0)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5 * 2000
    assert to_sorted_rows(job.result(), "n", "cr") == [(2000, pytest.approx(1))] * 6

"""Tests that task counts scale with table size, even when the session has few shuffle partitions."""

import pytest

from hazeline import session
from hazeline.plans import studies
from hazeline.plans.inputs import register_study_views
from hazeline.session import changed_settings
from hazeline.sources.feeds import WEATHER_WITH_MOISTURE_LAYOUT
from tests.made_up import clock, make_aqi_line_at, make_weather_line_at, write_tables
from tests.measuring import recorded_stages

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
HOUR = 3600
NUM_ROWS = 3000
NUM_CITIES = 100


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write synthetic tables with one weather report and one AQI reading per city and timestamp."""
    weather_rows = []
    aqi_rows = []
    weather_lines = []
    aqi_lines = []
    for row_id in range(NUM_ROWS):
        city, value = str(row_id % NUM_CITIES), row_id % 2
        ts = row_id // NUM_CITIES * 6 * HOUR
        line_ts = (row_id + 1) * HOUR
        weather_rows.append((row_id, city, city, ts, *[value] * 6, None, clock(ts)))
        aqi_rows.append((row_id, city, ts, 50 + value, clock(ts)))
        weather_lines.append(
            (
                row_id,
                "w",
                make_weather_line_at(line_ts, city, temp=value),
                clock(line_ts),
            )
        )
        aqi_lines.append((row_id, "a", make_aqi_line_at(line_ts, city, 50 + value)))
    return write_tables(
        tmp_path_factory.mktemp("even"),
        weather_obs=weather_rows,
        aqi_obs=aqi_rows,
        weather_lines=weather_lines,
        study_aqi_lines=aqi_lines,
    )


@pytest.fixture
def rows_per_task(spark, even_dir, monkeypatch):
    """Return a function that runs a query with the session set to one shuffle partition.

    The function returns the highest average shuffle records read per task of any stage.
    """
    monkeypatch.setattr("hazeline.operators.skew.ROWS_PER_TASK", NUM_ROWS // 8)
    monkeypatch.setattr(
        "hazeline.models.examples.EXAMPLES_PER_TASK", (NUM_ROWS // 3, NUM_ROWS // 3)
    )
    settings = {
        SHUFFLE_PARTITIONS_KEY: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }

    def measure_rows_per_task(query):
        with changed_settings(spark, settings), recorded_stages(spark) as stages:
            assert query(spark, even_dir).collect()
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
        )

    return measure_rows_per_task


def test_overlapping_contexts_use_max_partition_count_and_restore_config(spark):
    with changed_settings(spark, {SHUFFLE_PARTITIONS_KEY: "5"}):
        contexts = [
            session.at_least_partitions(spark, count) for count in (5, 30, 20, 2)
        ]
        assert [context.__enter__() for context in contexts] == [
            False,
            True,
            True,
            False,
        ]
        partition_counts = []
        for context in contexts:
            context.__exit__(None, None, None)
            partition_counts.append(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    assert partition_counts == ["30", "20", "5", "5"]


def test_feed_imputation_limits_rows_per_task(rows_per_task):
    def load_weather(spark, data_dir):
        return register_study_views(
            spark, data_dir, WEATHER_WITH_MOISTURE_LAYOUT
        ).weather.read()

    assert rows_per_task(load_weather) <= NUM_ROWS / 2


def test_study_join_limits_rows_per_task(rows_per_task):
    assert rows_per_task(studies.train_and_test) <= NUM_ROWS / 2


@pytest.mark.parametrize(
    "query", [studies.run_study, studies.study_humidity_precipitation]
)
def test_study_report_aggregation_limits_rows_per_task(rows_per_task, query):
    assert rows_per_task(query) <= NUM_ROWS / 2

"""Tests for the CLI and the output that jobs write to disk, using synthetic input files."""

import gzip
import os
from types import SimpleNamespace

import pytest

from hazeline import workspace
from hazeline.cli import main
from hazeline.jobs import load
from hazeline.jobs.incremental import LOADED_FILES_TABLE, read_filled_weather
from hazeline.session import create_small_df
from hazeline.sources.folders import Folder
from hazeline.sources.store import Store
from hazeline.sources.tables import LINE_DDL
from tests.comparing import to_sorted_rows
from tests.made_up import (
    DAY,
    HOUR,
    MARCH_8_EPOCH_SECONDS,
    make_aqi_line,
    make_aqi_line_at,
    make_weather_line_at,
    unix_compress,
    make_weather_line,
)


@pytest.fixture
def feeds(spark, tmp_path):
    """Write feeds where AQI is 10x the previous hour's temperature; one temperature is missing."""
    temperatures = [1, 3, 2, 5, 4, 7, "", 9, 6, 8]
    weather_lines = [
        make_weather_line_at(hour * HOUR, temp=temp)
        for hour, temp in enumerate(temperatures, 1)
    ]
    aqi_lines = [
        make_aqi_line_at(h * HOUR, "Alpha", 10 * (t or 5))
        for h, t in enumerate(temperatures, 2)
    ]
    (tmp_path / "weather/late").mkdir(parents=True)
    (tmp_path / "weather/1dat.txt").write_text(
        "\n".join(["Station,Date", *weather_lines[5:]])
    )
    compressed = gzip.compress("\n".join(weather_lines[:5]).encode())
    (tmp_path / "weather/late/2dat.txt.gz").write_bytes(compressed)
    (tmp_path / "air.csv").write_text("\n".join(aqi_lines))
    return str(tmp_path / "weather"), str(tmp_path / "air.csv")


def test_prints_usage_when_path_argument_is_missing(capsys):
    with pytest.raises(SystemExit):
        main(["study", "weather-only"])
    assert capsys.readouterr().err.startswith("usage: hazeline study")


def test_wrong_time_zone_shifts_lags(feeds, capsys):
    main(["lags", *feeds, "--start", "1", "--end", "2"])
    main(
        ["lags", *feeds, "--start", "-7", "--end", "-6", "--aqi-zone", "Asia/Shanghai"]
    )
    assert capsys.readouterr().out.splitlines()[1::2] == [
        "1\t100\t\t\t\t\t",
        "-7\t100\t\t\t\t\t",
    ]


def test_lags_command_accepts_target_columns_and_factor(feeds, capsys):
    options = ["--start=1", "--end=2", "--factor=10"]
    main(
        ["lags", *feeds, *options, "--target=TEMP", "--columns", "aqi", "dewpt", "rain"]
    )
    query = "select aqi, avg(temp) as t from origin join aqi using (ts) group by aqi"
    main(["lags", *feeds, *options, f"--sql={query}", "--columns", "T"])
    assert capsys.readouterr().out.splitlines() == [
        *("%table offset\tdewpt\taqi", "1\t\t10"),
        *("%table offset\tt", "1\t10"),
    ]


def test_sql_runs_over_shifted_and_renamed_views(spark, feeds, tmp_path):
    query = "select distinct aqi div temp as ratio from w join aqi using (ts)"
    weather_paths = f"{feeds[0]}/{{0,1}}dat.txt,{feeds[0]}/late"
    options = ["--shift=1", "--weather-name=w", f"--output={tmp_path}/answer"]
    main(["sql", weather_paths, feeds[1], query, *options])
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(10,)]


def test_load_weather_writes_and_registers_table_without_overwriting(
    spark, feeds, tmp_path
):
    command = ["load-weather", feeds[0], f"{tmp_path}/origin"]
    main(command)
    assert to_sorted_rows(spark.sql("select count(*), sum(temp) from origin")) == [
        (10, 50)
    ]
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert spark.read.parquet(f"{tmp_path}/origin").count() == 10


@pytest.mark.parametrize("command, n_rows", [("load-aqi", 10), ("unpack", 21)])
def test_file_commands_write_output_table(
    spark, feeds, tmp_path, tmp_path_factory, command, n_rows
):
    output_path = str(tmp_path_factory.mktemp("tables") / "table")
    main([command, str(tmp_path), output_path])
    assert spark.read.parquet(output_path).count() == n_rows


def test_query_command_runs_predefined_query_by_name(spark, awkward_dir, capsys):
    main(["query", "daily_aqi", awkward_dir, "--show", "1"])
    assert "peak_ts" in capsys.readouterr().out


def test_study_command_prints_report_and_mse(feeds, capsys):
    main(["study", *feeds, "--seed", "1"])
    output_lines = capsys.readouterr().out.splitlines()
    assert (
        output_lines[0]
        == "%table offset\ttemp\tdewpt\tvisby\twindspd\tcloudhigh\twinddir"
    )
    assert output_lines[-1].startswith("test mean squared error: ")


def test_ingest_processes_each_file_exactly_once(spark, feeds, tmp_path):
    command = ["ingest", feeds[0], f"{tmp_path}/job", "--once"]
    main(command)
    (tmp_path / "weather/3dat.txt").write_text(make_weather_line())
    main(command)
    assert spark.read.parquet(f"{tmp_path}/job/result").count() == 11


def test_ingest_processes_unix_compress_files_once_across_restarts(
    spark, feeds, tmp_path
):
    command = ["ingest", feeds[0], f"{tmp_path}/job", "--once"]
    for station in ("first", "second"):
        compressed = unix_compress(make_weather_line(station).encode())
        (tmp_path / f"weather/{station} \N{FOG}.Z").write_bytes(compressed)
        main(command)
    main(command)
    station_counts_df = (
        spark.read.parquet(f"{tmp_path}/job/result").groupBy("stationid").count()
    )
    assert to_sorted_rows(station_counts_df) == [
        ("100001", 10),
        ("first", 1),
        ("second", 1),
    ]


def test_refresh_loads_late_file_for_already_loaded_day(spark, feeds, tmp_path):
    def refresh():
        for path in (tmp_path / "weather").rglob("*"):
            os.utime(path, (MARCH_8_EPOCH_SECONDS, MARCH_8_EPOCH_SECONDS))
        main(["refresh", feeds[0], f"{tmp_path}/store"])
        return to_sorted_rows(read_filled_weather(Store(spark, f"{tmp_path}/store")))

    assert len(refresh()) == 10
    late_line = make_weather_line_at(6 * HOUR + 60, temp=40)
    (tmp_path / "weather/moved in.Z").write_bytes(unix_compress(late_line.encode()))
    full_load_df = load.load_weather(spark, feeds[0], f"{tmp_path}/origin")
    assert refresh() == refresh() == to_sorted_rows(full_load_df)


def test_refresh_skips_recently_modified_and_already_loaded_files(
    spark, feeds, tmp_path
):
    command = ["refresh", feeds[0], f"{tmp_path}/store"]
    store = Store(spark, f"{tmp_path}/store")
    old_file = tmp_path / "weather/late/2dat.txt.gz"
    recent_file = tmp_path / "weather/1dat.txt"
    os.utime(old_file, (MARCH_8_EPOCH_SECONDS, MARCH_8_EPOCH_SECONDS))
    main(command)
    assert to_sorted_rows(store.snapshot().read(LOADED_FILES_TABLE)) == [
        (f"file:{old_file}",)
    ]

    old_file.write_text("corrupted for the test: reading this as gzip would fail")
    os.utime(old_file, (MARCH_8_EPOCH_SECONDS, MARCH_8_EPOCH_SECONDS))
    os.utime(recent_file, (MARCH_8_EPOCH_SECONDS + DAY, MARCH_8_EPOCH_SECONDS + DAY))
    main(command)
    assert to_sorted_rows(
        read_filled_weather(store).selectExpr("count(*)", "sum(temp)")
    ) == [(10, 50)]


def test_quarantine_preserves_raw_lines_and_writes_per_file_counts(spark, tmp_path):
    weather_rows = [
        (1, "a", make_weather_line()),
        (2, "a", " cut ,,"),
        (3, "b", make_weather_line()),
    ]
    aqi_rows = [(1, "a", make_aqi_line(time="never"))]
    input_dfs = [
        create_small_df(spark, rows, LINE_DDL) for rows in (weather_rows, aqi_rows)
    ]
    load.quarantine_malformed(*input_dfs, str(tmp_path))
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lines"), "line", "n_fields", "reason"
    ) == [
        (" cut ,,", 1, "too_few_fields"),
        (make_aqi_line(time="never"), 10, "bad_time"),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("aqi", "a", 0, 1),
        ("weather", "a", 1, 1),
        ("weather", "b", 1, 0),
    ]


def test_export_records_writes_plain_text(spark, tmp_path):
    measures_ddl = (
        "winddir INT, windspd INT, cloudhigh INT, visby INT, temp INT, dewpt INT"
    )
    weather_df = create_small_df(
        spark,
        [("01", 1357000259, 270, 4, 22000, 6000, -3, -8, None)],
        f"stationid STRING, ts BIGINT, {measures_ddl}, remarks STRING",
    )
    aqi_df = create_small_df(
        spark, [("Alpha", -60, 152)], "cityname STRING, ts BIGINT, aqi INT"
    )
    load.export_records(weather_df, aqi_df, str(tmp_path))
    assert to_sorted_rows(
        spark.read.text([f"{tmp_path}/weather", f"{tmp_path}/aqi"])
    ) == [
        ("01, 201301010030, 270.0, 4.0, 22000.0, 6000.0, -3.0, -8.0, ",),
        ("Alpha, 196912312359, 152.0",),
    ]


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_fake_session("yarn", {}))


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with workspace.create_scratch_folder(spark, "test") as scratch:
        scratch.publish_text("note", "text")
        assert scratch.path.startswith(workspace.get_shared_root(spark))
    assert not scratch.exists()


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    input_df = workspace.materialize(spark.range(3), "given")
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(
            workspace.materialize(input_df.filter("id > 0"), "step")
        )
        return intermediate_dfs[0]

    result_df = workspace.materialize_and_clean_up(build, "result")
    assert (input_df.count(), result_df.count()) == (3, 2)
    assert not any(
        Folder(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )

"""Tests for raw feed parsing, using synthetic lines, many of them deliberately malformed."""

import gzip
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from hazeline.operators.clean import coerce_ints
from hazeline.session import create_small_df
from hazeline.sources.feeds import (
    AQI,
    WEATHER,
    validate_lines,
    read_aqi,
    read_feed,
    read_weather,
)
from hazeline.sources.text import read_delimited
from tests.comparing import to_sorted_rows
from tests.made_up import make_aqi_line, make_weather_line


def make_lines_table(spark, *lines):
    return create_small_df(spark, list(enumerate(lines)), "line_id BIGINT, line STRING")


def collect_in_line_order(df, column):
    return [value for _, value in to_sorted_rows(df, "line_id", column)]


def test_read_weather_parses_by_position_and_truncates_decimals(spark):
    line = make_weather_line(
        winddir="270",
        windspd="4.6",
        cloudhigh="22000",
        visby="006000",
        temp="-3.7",
        dewpt="-8.0",
        remarks="haze;auto",
    )
    assert to_sorted_rows(read_weather(make_lines_table(spark, line))) == [
        (0, "100001", 1357000200, 270, 4, 22000, 6000, -3, -8, "haze")
    ]


def test_missing_value_codes_are_specific_to_each_measure(spark):
    missing = dict(
        winddir=999, windspd=999.9, cloudhigh=99999, visby=9999, temp=-999, dewpt="x"
    )
    valid = dict(
        winddir=9999, windspd=0, cloudhigh=9999, visby=999999, temp=999.9, dewpt=999
    )
    parsed_df = read_weather(
        make_lines_table(
            spark, make_weather_line(**missing), make_weather_line(**valid)
        )
    )
    assert to_sorted_rows(parsed_df, *WEATHER.values) == [
        (None,) * 6,
        (9999, 0, 9999, 999999, 999, 999),
    ]


@pytest.mark.parametrize(
    "layout, reasons",
    [
        (
            WEATHER,
            {
                make_weather_line(): None,
                make_weather_line(last="x,,,"): None,
                make_weather_line(last=" "): None,
                make_weather_line(width=1007): "too_few_fields",
                make_weather_line(last=""): "too_few_fields",
                make_weather_line(width=30, day="Date"): "too_few_fields",
                make_weather_line(day="Date"): "bad_time",
                make_weather_line(day="20130230"): "bad_time",
                make_weather_line(time="2400"): "bad_time",
                make_weather_line(day="19700101", time="0000"): "zero_time",
            },
        ),
        (
            AQI,
            {
                make_aqi_line(): None,
                make_aqi_line(time="1970-01-01 00:00"): None,
                make_aqi_line(value="junk"): None,
                "": "too_few_fields",
                make_aqi_line(last=""): "too_few_fields",
                make_aqi_line(time="1/1/2013 8:00"): "bad_time",
                make_aqi_line(time="2013-01-01 8:00"): "bad_time",
            },
        ),
    ],
    ids=["weather", "aqi"],
)
def test_validate_lines_reports_first_matching_rejection_reason(spark, layout, reasons):
    validated_df = validate_lines(make_lines_table(spark, *reasons), layout)
    assert collect_in_line_order(validated_df, "reason") == list(reasons.values())


def test_read_aqi_ignores_timestamp_separators_seconds_and_decimals(spark):
    lines_df = make_lines_table(
        spark, make_aqi_line(), make_aqi_line(time="2013/01/01T08.00:59", value="152.9")
    )
    assert (
        to_sorted_rows(read_aqi(lines_df), *AQI.columns)
        == [("Alpha", 1357027200, 152)] * 2
    )


@pytest.mark.parametrize(
    "zone, wall_to_utc",
    [
        (
            "America/Chicago",
            {
                "2024-03-10 01:59": "2024-03-10 07:59",
                "2024-03-10 02:00": "2024-03-10 08:00",
                "2024-03-10 03:00": "2024-03-10 08:00",
                "2024-11-03 00:59": "2024-11-03 05:59",
                "2024-11-03 01:00": "2024-11-03 07:00",
            },
        ),
        (
            "Australia/Sydney",
            {
                "2024-04-07 02:30": "2024-04-06 16:30",
                "2024-10-06 02:30": "2024-10-05 16:30",
            },
        ),
        ("Asia/Shanghai", {"2013-01-01 08:00": "2013-01-01 00:00"}),
    ],
)
def test_dst_gaps_and_overlaps_resolve_to_standard_time(spark, zone, wall_to_utc):
    parsed_df = read_aqi(
        make_lines_table(
            spark, *[make_aqi_line(time=wall_time) for wall_time in wall_to_utc]
        ),
        zone,
    )
    assert collect_in_line_order(parsed_df, "ts") == [
        datetime.fromisoformat(utc_time).replace(tzinfo=timezone.utc).timestamp()
        for utc_time in wall_to_utc.values()
    ]


@pytest.mark.parametrize("default", [None, 0])
def test_coerce_ints_casts_via_float32(spark, default):
    valid_cases = {
        "12.9": 12,
        "+0012": 12,
        "-3.7": -3,
        " 7 ": 7,
        "1e2": 100,
        "16777217": 16777216,
    }
    invalid_cases = dict.fromkeys(
        ["", "abc", "NaN", "Infinity", "3e10", "2147483647"], default
    )
    coerced_df = coerce_ints(
        make_lines_table(spark, *valid_cases, *invalid_cases), ["line"], default
    )
    assert collect_in_line_order(coerced_df, "line") == [
        *valid_cases.values(),
        *invalid_cases.values(),
    ]


def test_custom_layout_reads_extra_measures_from_any_position(spark):
    custom_layout = replace(
        WEATHER, value_fields={"rain": 27, "humidity": 1004}, missing_codes={"rain": 99}
    )
    lines_df = make_lines_table(
        spark, make_weather_line(f27="3.1", f1004="94"), make_weather_line(f27="99.9")
    )
    assert to_sorted_rows(read_feed(lines_df, custom_layout), "rain", "humidity") == [
        (None, None),
        (3, 94),
    ]


def test_read_delimited_reads_multiple_paths_recursively_without_quoting(
    spark, tmp_path
):
    (tmp_path / "one/deep").mkdir(parents=True)
    (tmp_path / "one/deep/a.txt").write_text('a,"b,c",,\n,,\n')
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b",x, ,"))
    # The lines "a,1" and "b,2" in Unix compress (.Z) format.
    (tmp_path / "one/c.txt.Z").write_bytes(bytes.fromhex("1f9d906158c4502086850c05"))
    records_df = read_delimited(
        spark, [str(tmp_path / "one"), str(tmp_path / "b.txt.gz")]
    )
    assert [fields for (fields,) in to_sorted_rows(records_df, "fields")] == [
        [],
        ["", "x", " "],
        ["a", '"b', 'c"'],
        ["a", "1"],
        ["b", "2"],
    ]


def test_read_delimited_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "a.txt.Z").write_text("The server is busy")
    with pytest.raises(Exception, match="a.txt.Z: neither gzip nor compress data"):
        read_delimited(spark, str(tmp_path)).collect()

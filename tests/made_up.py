"""Synthetic test data: raw lines, compressed files and a directory of edge-case tables.

All names, places and values are fictional, and much of the text is intentionally malformed.
"""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.sources.tables import SCHEMAS

HOUR, DAY = 3600, 86400
# Two days before daylight saving time started in North America in 2024.
MARCH_8_EPOCH_SECONDS = 1709856000

WEATHER_FIELD_POSITIONS = dict(
    winddir=7, windspd=10, cloudhigh=12, visby=16, temp=20, dewpt=22
)
MISSING_VALUE_CODES = dict(
    winddir=999, windspd=999, cloudhigh=99999, visby=9999, temp=9999, dewpt=9999
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

CITY_COORDINATES = {
    "Alpha": (10.0, 179.9),
    "ALPHA": (10.3, -179.6),
    "Alpha ": (10.0, 179.9),
    "O'Hara": (11.2, -179.5),
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}": (90.0, 0.0),
    "Zoe\N{COMBINING DIAERESIS}": (89.5, 120.0),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}": (None, 3.0),
    "\N{FOG}": (91.0, 0.0),
    "": (float("nan"), 0.0),
}
NUMERIC_STRING_CASES = [
    *(
        "",
        "abc",
        "NaN",
        "Infinity",
        "3e10",
        "1e2",
        " 7 ",
        "\t8",
        "+0012",
        "-3.7",
        ".5",
        "5.",
    ),
    *(
        "-999",
        "-999.5",
        "999",
        "999.9",
        "9999",
        "99999",
        "999999",
        "16777217",
        "1 2",
        "--1",
        "1e",
    ),
    *("2147483647", "-2147483648", "\N{ARABIC-INDIC DIGIT THREE}", "1_0", "-0.9"),
]
REMARKS = [
    None,
    "",
    ";",
    ";auto",
    "haze",
    "haze;auto",
    "Haze",
    " haze ;x",
    "\N{FOG};manual",
]


def clock(ts: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=ts, microseconds=micros)


def make_weather_line(
    station="100001",
    day="20130101",
    time="0030",
    remarks="",
    width=1008,
    last="x",
    **values,
) -> str:
    """Build a raw weather line; ``values`` sets measures by name, or any field as ``f<position>``."""
    fields = [station, "", day, time, *[""] * 1002, remarks, ""]
    for name, value in values.items():
        fields[WEATHER_FIELD_POSITIONS.get(name) or int(name[1:])] = str(value)
    return ",".join([*(fields + [""] * width)[: width - 1], last])


def make_weather_line_at(ts: int, station: str = "100001", **values) -> str:
    return make_weather_line(
        station, f"{clock(ts):%Y%m%d}", f"{clock(ts):%H%M}", **values
    )


def make_aqi_line(city="Alpha", time="2013-01-01 08:00", value="152", last="x") -> str:
    return f"{city},x,{time},x,x,x,x,{value},x,{last}"


def make_aqi_line_at(ts: int, city: str, value) -> str:
    return make_aqi_line(city, f"{clock(ts):%Y-%m-%d %H:%M}", value)


def unix_compress(data: bytes) -> bytes:
    """Encode data as a valid but uncompressed .Z file: 9-bit literals, with a clear code every seven."""
    encoded = b"\x1f\x9d\x90"
    for start in range(0, len(data), 7):
        codes = [*data[start : start + 7], *([256] if start + 7 < len(data) else [])]
        bits = sum(code << 9 * index for index, code in enumerate(codes))
        encoded += bits.to_bytes((9 * len(codes) + 7) // 8, "little")
    return encoded


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables that aren't passed are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema({field: ARROW_TYPES[sql_type] for field, sql_type in fields})
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write small tables with station skew, ties, pre-1970 times, extreme values and malformed data."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        weather_obs=_add_random_ids(
            rng, [_random_weather_report(rng) for _ in range(2500)]
        ),
        aqi_obs=_add_random_ids(rng, [_random_aqi_reading(rng) for _ in range(2000)]),
        weather_lines=_add_random_ids(rng, _random_weather_lines(rng)),
        aqi_lines=_add_random_ids(
            rng, [("a/air.csv", line) for line in _random_aqi_lines(rng)]
        ),
        study_aqi_lines=_add_random_ids(
            rng, [("study/air.csv", line) for line in _random_aqi_lines(rng)]
        ),
        station_lines=_add_random_ids(
            rng, [("a/1stn.txt", _random_station_line(rng)) for _ in range(40)]
        ),
        inventory_lines=_add_random_ids(
            rng, [("a/1inv.txt", _random_inventory_line(rng)) for _ in range(40)]
        ),
        archive_files=list(make_edge_case_files(seed).items()),
        stations=_random_station_rows(rng),
        cities=[(name, *coordinates) for name, coordinates in CITY_COORDINATES.items()]
        + [("Far", -60.0, 20.0)],
    )


def make_edge_case_files(seed: int = 7) -> dict[str, bytes]:
    """Return file contents by path: all codecs, corrupt files, odd line endings and names Spark skips."""
    rng = random.Random(seed)

    def make_weather_bytes() -> bytes:
        return "\n".join(
            line for _, line, _ in rng.sample(_random_weather_lines(rng), 60)
        ).encode()

    def make_aqi_bytes() -> bytes:
        return "\r\n".join(_random_aqi_lines(rng)).encode() + b"\r\n"

    special_char_dir = "_s\N{LATIN SMALL LETTER U WITH DIAERESIS}d 100%+"
    return {
        "north/air.csv": b"\xef\xbb\xbf" + make_aqi_bytes(),
        "north/ring/1dat.txt.gz": gzip.compress(make_weather_bytes() + b"\n")
        + gzip.compress(make_weather_bytes()),
        "north/ring/deep/er/2dat.txt.Z": unix_compress(make_weather_bytes()),
        "north/ring/3dat.txt.gz": gzip.compress(make_weather_bytes())[:-20],
        "north": make_weather_bytes(),
        f"{special_char_dir}/air.csv.Z": gzip.compress(make_aqi_bytes()),
        f"{special_char_dir}/.a=b:[c]*/4dat.txt.gz": unix_compress(
            make_weather_bytes()
        ),
        "lonely/air.csv.gz": gzip.compress(make_aqi_bytes()),
        "odd/../ends.txt": b"a\rb\r\n\nc\x0b\x0c\xc2\x85d\xff\xe2\x82\n\n",
        "odd//one-blank.txt": b"\n",
        "odd/upper.GZ": b"plain",
        "odd/only-mark.txt": b"\xef\xbb\xbf",
        "odd/empty.txt": b"",
        "odd/empty.Z": b"",
        "odd/nothing.gz": gzip.compress(b""),
        "odd/message.Z": b"The server is busy",
        "odd/corrupt.Z": b"\x1f\x9d\x90\x61\xfe\xff\xff\xff",
    }


def _add_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-99, 9999), len(rows)), rows)
    ]


def _random_timestamp(rng: random.Random) -> int:
    day = rng.choice(
        [MARCH_8_EPOCH_SECONDS + DAY * rng.randrange(4)] * 6
        + [-DAY, 0, MARCH_8_EPOCH_SECONDS - 27 * DAY]
    )
    return day + HOUR * rng.randrange(24) + rng.choice([0] * 9 + [1800, 1])


def _random_arrival_time(rng: random.Random, ts: int) -> datetime:
    delay = rng.choice([60] * 6 + [HOUR, DAY, -DAY, 3 * DAY, 900 * rng.randrange(96)])
    return clock(ts + delay, rng.choice([0, 0, 0, 1, -1]))


def _random_station_id(rng: random.Random) -> str:
    other_ids = ["000001", "000002", "000003", "000004", "1", "", "000001 "]
    return rng.choice(["999999"] * 4 + other_ids)


def _random_city(rng: random.Random) -> str:
    return rng.choice(["Alpha"] * 5 + list(CITY_COORDINATES))


def _random_weather_report(rng: random.Random) -> tuple:
    station = _random_station_id(rng)
    city = _random_city(rng)
    ts = _random_timestamp(rng)
    values = {
        "winddir": rng.choice([0, 22, 23, 337, 338, 360, 361, -1, rng.randrange(360)]),
        "windspd": None if station == "000002" else rng.randrange(12),
        "cloudhigh": 22000 if city == "ALPHA" else rng.choice([300, 22000]),
        "visby": rng.choice([999999, *range(100, 9000, 300)]),
        "temp": rng.choice([999, *range(-12, 9)]),
        "dewpt": (
            rng.choice([2**31 - 1, -(2**31)])
            if station == "1"
            else rng.randrange(-15, 5)
        ),
    }
    if station == "000004":
        values = dict.fromkeys(values, rng.choice([1, 1, None]))
    else:
        values = {
            name: rng.choice([value] * 7 + [None, -999, MISSING_VALUE_CODES[name]])
            for name, value in values.items()
        }
    return (
        station,
        city,
        ts,
        *values.values(),
        rng.choice(REMARKS),
        _random_arrival_time(rng, ts),
    )


def _random_aqi_reading(rng: random.Random) -> tuple:
    city = _random_city(rng)
    ts = _random_timestamp(rng)
    aqi = rng.choice(
        [None, -999, -5, 100, 101, 150, 151, 999, *[rng.randrange(230)] * 9]
    )
    return city, ts, 160 if city == "O'Hara" else aqi, _random_arrival_time(rng, ts)


def _random_numeric_string(rng: random.Random) -> str:
    return (
        rng.choice(NUMERIC_STRING_CASES)
        if rng.random() < 0.4
        else f"{rng.uniform(-20, 300):.1f}"
    )


def _random_weather_lines(rng: random.Random) -> list[tuple]:
    fields = [*WEATHER_FIELD_POSITIONS, "f4", "f24", "f612", "f1005"]
    lines = [
        make_weather_line_at(
            _random_timestamp(rng),
            _random_station_id(rng),
            remarks=rng.choice([*REMARKS[1:], "fog, then sun"]),
            last=rng.choice(["x", " ", "x,,,"]),
            **{name: _random_numeric_string(rng) for name in fields},
        )
        for _ in range(300)
    ]
    lines += [lines[0]] * 30 + ["", ",,,", "," * 1100, "Station,Date"]
    lines += [
        make_weather_line(width=1007),
        make_weather_line(last=""),
        make_weather_line(width=1200),
    ]
    days = ("Date", "20130230", "20240229", "2013011", "20131301")
    times = ("2400", "0060", "030", "00300", "-030", "0030\x85")
    lines += [make_weather_line(day=day) for day in days] + [
        make_weather_line(time=time) for time in times
    ]
    lines += [make_weather_line(day="19700101", time="0000")]
    return [
        (
            f"a/ring/{file_index}dat.txt",
            line,
            clock(MARCH_8_EPOCH_SECONDS + file_index * DAY // 2 - 1),
        )
        for line in lines
        for file_index in [rng.randrange(9)]
    ]


def _random_aqi_lines(rng: random.Random) -> list[str]:
    lines = [
        make_aqi_line_at(
            _random_timestamp(rng), _random_city(rng), _random_numeric_string(rng)
        )
        for _ in range(250)
    ]
    times = [
        *(
            "2024/03/10T02.00:59",
            "2024-03-10 03:00",
            "2024-11-03 01:30",
            "2024-11-03 00:59",
        ),
        *(
            "1970-01-01 00:00",
            "2024003009008000",
            "2024\N{FOG}03\x8509\N{LINE SEPARATOR}08:00",
        ),
        *(
            "1/1/2013 8:00",
            "2013-01-01 8:00",
            "2013-02-30 08:00",
            "2013-01-01 24:00",
            "Date",
        ),
    ]
    lines += [*lines[:5], *(make_aqi_line(time=time) for time in times)]
    return [*lines, make_aqi_line(last=""), "", ","]


def _random_station_line(rng: random.Random) -> str:
    numeric_strings = ["+31.143", "-08.5", "12", "", "+999.0", "n/a", "1e3", "1 2"]
    station = rng.choice(
        [*(f"{number:06d}" for number in range(1, 25)), "SITE", "00001 "]
    )
    name = rng.choice(
        ["RIDGE", "", "H\N{LATIN CAPITAL LETTER O WITH STROKE}J \N{FOG}", "\tTAB"]
    )
    line = f"{station:6} 99999 {name:30} {'LAND':50} {'PROVINCE':30} "
    line += f"{rng.choice(numeric_strings):>8} {rng.choice(numeric_strings):>9} {rng.choice(numeric_strings):>9}"
    return rng.choice([line] * 5 + [line[:153], line + " more"])


def _random_inventory_line(rng: random.Random) -> str:
    count_strings = ["0", "0", "17", "1480", "****", "", "-1"]
    monthly_counts = "".join(f" {rng.choice(count_strings):>4}" for _ in range(12))
    year = rng.choice(["2024", "2024", "1969", "1970", " 202"])
    line = f"{_random_station_id(rng):6.6} 99999 {'RIDGE':30} {year}{monthly_counts}"
    return rng.choice([line] * 5 + [line[:62], "", "Station-years in all: 6"])


def _random_station_rows(rng: random.Random) -> list[tuple]:
    edge_case_coordinates = [
        (10.0, 179.9),
        (10.0, -180.0),
        (-90.0, 5.0),
        (None, 1.0),
        (5.0, 181.0),
    ]
    station_ids = [
        "999999",
        "",
        "000001",
        "000002",
        "000004",
        *(f"5{number:05d}" for number in range(400)),
    ]
    rows = []
    for station in station_ids:
        near_antimeridian = (rng.gauss(10, 5), (rng.gauss(0, 5) % 360) - 180)
        near_pole = (rng.uniform(78, 90), rng.uniform(-180, 180))
        coordinates = rng.choice(
            [rng.choice(edge_case_coordinates), near_antimeridian, near_pole]
        )
        ring = rng.choice(["100km", "300km", "600km", "1000km", "ocean", "Ocean"])
        rows.append(
            (
                station,
                "SITE",
                _random_city(rng),
                ring,
                *coordinates,
                rng.choice([None, 4.0]),
            )
        )
    return rows + rows[:4]

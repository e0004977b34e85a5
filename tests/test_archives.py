"""Tests for reading compressed downloads. All files are synthetic; some are intentionally corrupt."""

import gzip
import re
import subprocess

import pyarrow.parquet as pq
import pytest

from hazeline.jobs import downloads
from hazeline.plans import loading
from hazeline.sources.archives import list_files_recursive, read_archives, unpack_lines
from hazeline.tasks import unpack
from tests.comparing import to_sorted_rows
from tests.made_up import clock, make_aqi_line_at, make_weather_line_at, unix_compress


def load_file_contents(data_dir):
    table = pq.read_table(f"{data_dir}/archive_files.parquet").to_pydict()
    return dict(zip(table["file_path"], table["file_bytes"]))


def read_lines_with_gzip_cli(path, content):
    """Return a file's lines, decompressing with the gzip CLI if needed, or None if that fails."""
    if path.endswith((".Z", ".gz")):
        result = subprocess.run(["gzip", "-dc"], input=content, capture_output=True)
        if result.returncode:
            return None
        content = result.stdout
    lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
    return lines if lines[-1] else lines[:-1]


def test_unpacks_valid_files_and_logs_corrupt_files(spark, data_dir, caplog):
    lines_by_path = {
        path: read_lines_with_gzip_cli(path, data)
        for path, data in load_file_contents(data_dir).items()
    }
    assert to_sorted_rows(loading.unpack_archives(spark, data_dir)) == sorted(
        (path, *line)
        for path, lines in lines_by_path.items()
        for line in enumerate(lines or [], 1)
    )
    corrupt_paths = [path for path, lines in lines_by_path.items() if lines is None]
    assert f"can't be unpacked ({len(corrupt_paths)} in all)" in caplog.text
    assert all(path in caplog.text for path in corrupt_paths)


def test_archive_summary_counts_lines_per_file(spark, awkward_dir):
    summary_df = loading.read_archives(spark, awkward_dir)
    assert to_sorted_rows(
        summary_df.withColumn("error", summary_df.error.isNotNull())
    ) == sorted(
        (path, len(lines or []), sum(map(len, lines or [])), lines is None)
        for path, content in load_file_contents(awkward_dir).items()
        for lines in [read_lines_with_gzip_cli(path, content)]
    )


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    names = [".c/d.txt", "_old/a.txt", "c00/_b.txt", "c00/deep/er/.e 100%"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    assert to_sorted_rows(read_archives(spark, str(tmp_path))) == [
        (name, 1, name, None) for name in names
    ]
    matched_files_df = list_files_recursive(
        spark, f"{tmp_path}/_o*,{tmp_path}/c00/_b.txt"
    )
    assert to_sorted_rows(matched_files_df, "file_path") == [("_b.txt",), ("a.txt",)]


@pytest.mark.parametrize("stretch_bytes", [1, 10])
def test_reads_uncompressed_file_across_arbitrary_split_boundaries(
    spark, tmp_path, stretch_bytes
):
    bom = "\N{BYTE ORDER MARK}"
    content = (
        f"{bom}a\r\n\r\n\N{FOG}\r\r{'long' * 9}\n{bom}b\n\n".encode() * 3 + b"\xe2end"
    )
    (tmp_path / "big.txt").write_bytes(content)
    lines_df = unpack_lines(list_files_recursive(spark, str(tmp_path)), stretch_bytes)
    assert to_sorted_rows(lines_df, "line_no", "line") == list(
        enumerate(read_lines_with_gzip_cli("", content), 1)
    )


def test_reports_are_readable_by_folder_and_unpaired_folders_are_logged(
    spark, tmp_path, caplog
):
    root = tmp_path / "down load (1)"
    for folder, shift_seconds in (("east", 0), ("west", 0), ("off", 60)):
        (root / folder).mkdir(parents=True)
        hourly_values = [(3600 * hour, hour) for hour in range(1, 4)]
        (root / folder / "dat.txt").write_text(
            "\n".join(make_weather_line_at(ts, temp=n) for ts, n in hourly_values)
        )
        aqi_lines = [
            make_aqi_line_at(ts + shift_seconds, "Alpha", n) for ts, n in hourly_values
        ]
        (root / folder / "air.csv").write_text("\n".join(aqi_lines))
    downloads.write_city_folder_reports(spark, str(root), str(tmp_path / "reports"))
    report_df = downloads.read_folder_report(spark, str(tmp_path / "reports"), "west")
    assert to_sorted_rows(report_df.dropna()) == [("west", "temp", 3, 1.0)]
    assert "folders without pairs (1 in all):\n  off" in caplog.text


def test_all_corrupt_files_and_unpaired_folders_are_written_to_output(spark, tmp_path):
    folders = [f"city{index:02d}" for index in range(30)]
    for folder in folders:
        (tmp_path / "download" / folder).mkdir(parents=True)
        (tmp_path / "download" / folder / "dat.txt.Z").write_text(
            "corrupted for the test"
        )
    downloads.write_city_folder_reports(
        spark, f"{tmp_path}/download", f"{tmp_path}/out"
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable")
    assert to_sorted_rows(unreadable_df, "file_path") == [
        (f"{folder}/dat.txt.Z",) for folder in folders
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out/unpaired")) == [
        (name,) for name in folders
    ]


def blocks_of(path, content):
    path.write_bytes(content)
    return list(unpack.read_file_blocks(path.as_uri(), 0, len(content)))


@pytest.mark.parametrize("pack", [gzip.compress, unix_compress])
def test_file_larger_than_buffer_is_read_completely(monkeypatch, tmp_path, pack):
    monkeypatch.setattr(unpack, "BLOCK_CHARACTERS", 50)
    monkeypatch.setattr(unpack, "HELD_BLOCKS", 2)
    lines = ["\N{FOG}" * (index % 70) for index in range(2000)]
    blocks = blocks_of(tmp_path / "big.Z", pack("\r\n".join(lines).encode()))
    numbered_lines = [
        line
        for block in blocks
        for line in enumerate(block["text"].split("\n"), block["first_line"])
    ]
    assert numbered_lines == list(enumerate(lines, 1))


def test_corruption_at_end_of_large_file_rejects_entire_file(monkeypatch, tmp_path):
    monkeypatch.setattr(unpack, "BLOCK_CHARACTERS", 50)
    bad_checksum_content = gzip.compress(b"line\n" * 50_000)[:-8] + bytes(8)
    (block,) = blocks_of(tmp_path / "big.gz", bad_checksum_content)
    assert "CRC" in block["error"]

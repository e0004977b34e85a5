"""Restore deliveries that are stored as tables to their original file form.

The load jobs read directories of files. These helpers let them reprocess a delivery when only its
table remains. Files are written to the shared scratch directory and deleted when the ``with``
block exits.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.skew import repartition_small_scan
from hazeline.tasks.files import write_files
from hazeline.workspace import create_scratch_folder

# Escapes for segments that path normalization would collapse: ".", ".." and the empty segment.
SEGMENT_START_ESCAPES = {r"\.(?=\.?(/|$))": "%2E", "/": "%2F"}


@contextmanager
def restored_text(lines: DataFrame, folders: int = 1) -> Iterator[str]:
    """Write ``line`` as gzip files to ``folders`` directories and yield the comma-joined paths."""
    with create_scratch_folder(lines.sparkSession, "lines") as scratch_dir:
        paths = [f"{scratch_dir.path}/text-{shard_id}" for shard_id in range(folders)]
        for shard_id, path in enumerate(paths):
            shard_df = lines.filter(F.pmod("line_id", F.lit(folders)) == shard_id)
            repartition_small_scan(shard_df.select("line")).write.text(
                path, compression="gzip"
            )
        yield ",".join(paths)


@contextmanager
def restored_trees(files: DataFrame) -> Iterator[list[str]]:
    """Write each row's ``file_bytes`` to its ``file_path`` and yield the root directories.

    Each path depth gets a separate root, so that a file cannot collide with a directory. Special
    characters are percent-encoded to prevent path traversal outside the root;
    ``unescape_path`` reverses the encoding.
    """
    with create_scratch_folder(files.sparkSession, "files") as scratch_dir:
        escaped_path = _escape_path(F.col("file_path"))
        depth = F.size(F.split(escaped_path, "/"))
        output_files = files.select(
            F.concat_ws("/", depth, escaped_path).alias("file_path"), "file_bytes"
        )
        write_partition = partial(write_files, scratch_dir.uri())
        written_paths = repartition_small_scan(output_files).mapInArrow(
            write_partition, "file_path STRING"
        )
        depths = (
            written_paths.select(F.substring_index("file_path", "/", 1))
            .distinct()
            .collect()
        )
        yield [f"{scratch_dir.path}/{depth}" for (depth,) in depths] or [
            scratch_dir.path
        ]


def unescape_path(escaped_path: Column) -> Column:
    """Decode a path or path segment from ``restored_trees`` to its original value in the table."""
    return F.url_decode(escaped_path)


def _escape_path(path: Column) -> Column:
    escaped_path = F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))
    for pattern, replacement in SEGMENT_START_ESCAPES.items():
        escaped_path = F.regexp_replace(
            escaped_path, f"(?<![^/]){pattern}", replacement
        )
    return escaped_path

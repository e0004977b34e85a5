"""Read directory trees of plain, gzip and Unix compress files into a single DataFrame of lines."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.session import get_parallelism, create_small_df
from hazeline.sources.folders import Folder, Paths, to_path_list
from hazeline.tasks.files import ENTRY_DDL, list_folders
from hazeline.tasks.unpack import (
    BLOCK_DDL,
    COMPRESSED_SUFFIXES,
    SPLIT_COLUMNS,
    count_lines,
    unpack_stretches,
)
from hazeline.workspace import materialize

SPLIT_BYTES = 128 * 2**20


def list_files_recursive(spark: SparkSession, roots: Paths) -> DataFrame:
    """Return a materialized listing of all files under the roots, including hidden and empty ones.

    Each row has the file's ``uri``, its ``size`` and its ``file_path`` relative to its root.
    Executors list the roots, then traverse the subdirectories in parallel.
    """
    uris = [
        uri
        for root in to_path_list(roots)
        for uri in Folder(spark, root).matching_uris()
    ]
    root_entries = create_small_df(spark, [(uri, "", None) for uri in uris], ENTRY_DDL)
    files = (
        root_entries.mapInArrow(partial(list_folders, False), ENTRY_DDL)
        .repartition(get_parallelism(spark))
        .mapInArrow(partial(list_folders, True), ENTRY_DDL)
    )
    return materialize(files, "files")


def unpack_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read materialized ``files``, replacing ``uri`` and ``size`` with ``line_no, line, error``.

    Files ending in .Z or .gz are treated as compressed, with the codec detected from the magic
    bytes. A corrupt compressed file yields no lines, only one row with its ``error``, and a file
    with no lines yields one row of nulls. Text is decoded as UTF-8 with invalid bytes replaced, and
    lines end at LF, CRLF or CR. Uncompressed files are read in parallel splits of ``split_bytes``.
    """
    is_compressed = reduce(
        or_, (F.col("uri").endswith(suffix) for suffix in COMPRESSED_SUFFIXES)
    )
    needs_split = ~is_compressed & (F.col("size") > split_bytes)
    splits = _as_whole_file_splits(files.filter(~needs_split))
    if not files.filter(needs_split).isEmpty():
        splits = splits.unionByName(
            _split_files(files.filter(needs_split), split_bytes)
        )
    return _read_split_lines(splits.repartition(get_parallelism(files.sparkSession)))


def unpack_whole_files(files: DataFrame) -> DataFrame:
    """Like ``unpack_lines``, but with one split per file, so it also supports streaming input."""
    return _read_split_lines(_as_whole_file_splits(files))


def require_unpacked_lines(unpacked_df: DataFrame) -> DataFrame:
    """Keep only the rows that contain a line, failing the job if any file could not be unpacked."""
    error_expr = F.raise_error(F.concat_ws(": ", "file_path", "error"))
    has_line = F.when(F.col("error").isNull(), F.col("line").isNotNull()).otherwise(
        error_expr
    )
    return unpacked_df.filter(has_line).drop("line_no", "error")


def read_archives(spark: SparkSession, roots: Paths) -> DataFrame:
    """Recursively list the files under ``roots`` and read them with ``unpack_lines``."""
    return unpack_lines(list_files_recursive(spark, roots))


def _as_whole_file_splits(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "* EXCEPT (size)", "0L AS start", "size AS end", "0L AS lines_before"
    )


def _split_files(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split uncompressed files into byte ranges and compute each split's line number offset."""
    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = (
        files.withColumn("start", F.explode(start_offsets))
        .withColumn("end", F.least(F.col("start") + split_bytes, "size"))
        .drop("size")
        .repartition(get_parallelism(files.sparkSession))
    )
    line_counts = splits.mapInArrow(
        count_lines, f"{splits.schema.toDDL()}, n_lines BIGINT"
    )
    running_total = F.sum("n_lines").over(Window.partitionBy("uri").orderBy("start"))
    return line_counts.withColumn(
        "lines_before", running_total - F.col("n_lines")
    ).drop("n_lines")


def _read_split_lines(splits: DataFrame) -> DataFrame:
    """Read splits as text blocks and rebalance them, so large compressed files parse in parallel."""
    metadata_df = splits.drop(*SPLIT_COLUMNS)
    blocks = splits.mapInArrow(
        unpack_stretches, f"{metadata_df.schema.toDDL()}, {BLOCK_DDL}"
    )
    line_no = F.expr("lines_before + first_line + position AS line_no")
    return (
        blocks.hint("rebalance")
        .select(
            "*", F.posexplode_outer(F.split("text", "\n")).alias("position", "line")
        )
        .select(*metadata_df.drop("lines_before").columns, line_no, "line", "error")
    )

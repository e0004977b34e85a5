"""Batch and streaming readers that load text files as one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.text import split_fields
from hazeline.sources.archives import require_unpacked_lines, unpack_whole_files
from hazeline.sources.folders import Paths, to_path_list

BINARY_FILE_DDL = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, globs or folders recursively as ``file_path``, ``received_at`` and ``line``.

    Files may be uncompressed, .gz or .Z, and a corrupt file fails the job. As usual in Spark, names
    that start with a dot or an underscore are skipped as in-progress or marker files. Use
    ``read_archives`` for downloads, where no name may be skipped and some files are corrupt.
    """
    text_df = spark.read.text(to_path_list(paths), recursiveFileLookup=True)
    return _union_compressed_lines(
        text_df, _read_binary_files(spark, paths, pathGlobFilter="*.Z")
    )


def read_lines_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming version of ``read_lines`` for files arriving anywhere under ``landing_dir``."""
    text_df = spark.readStream.text(landing_dir, recursiveFileLookup=True)
    compressed_df = spark.readStream.load(
        landing_dir,
        "binaryFile",
        BINARY_FILE_DDL,
        recursiveFileLookup=True,
        pathGlobFilter="*.Z",
    )
    return _union_compressed_lines(text_df, compressed_df)


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List ``read_lines`` inputs without opening them: ``file_path, received_at, uri, size``."""
    return _listing(_read_binary_files(spark, paths))


def read_delimited(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read comma-separated files without a schema, adding a ``fields`` array to each line."""
    return read_lines(spark, paths).withColumn("fields", split_fields(F.col("line")))


def _union_compressed_lines(text_df: DataFrame, compressed_df: DataFrame) -> DataFrame:
    # Spark has no codec for .Z and would read the compressed bytes as text.
    supported_df = text_df.filter(~F.col("_metadata.file_name").endswith(".Z"))
    lines_df = supported_df.select(
        *_file_metadata_columns(), F.col("value").alias("line")
    )
    return lines_df.unionByName(
        require_unpacked_lines(unpack_whole_files(_listing(compressed_df)))
    )


def _read_binary_files(spark: SparkSession, paths: Paths, **options: str) -> DataFrame:
    return spark.read.load(
        to_path_list(paths), "binaryFile", recursiveFileLookup=True, **options
    )


def _listing(binary_files_df: DataFrame) -> DataFrame:
    uri_and_size = F.col("_metadata.file_path").alias("uri"), F.col("length").alias(
        "size"
    )
    return binary_files_df.select(*_file_metadata_columns(), *uri_and_size)


def _file_metadata_columns() -> list[Column]:
    """Return columns for a file's path and its modification time in UTC."""
    since_epoch = "unix_seconds(_metadata.file_modification_time) * INTERVAL 1 SECOND"
    received_at = F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")
    return [F.col("_metadata.file_path"), received_at.alias("received_at")]

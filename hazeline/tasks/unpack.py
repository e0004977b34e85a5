"""Decompress files into blocks of text. Files are streamed, so memory use is independent of size."""

import gzip
import io
import re
import shutil
import subprocess
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import islice
from typing import BinaryIO

import pyarrow as pa

from hazeline.tasks.files import resolve_uri

COMPRESSED_SUFFIXES = (".Z", ".gz")
GZIP_MAGIC = b"\x1f\x8b"
COMPRESS_MAGIC = b"\x1f\x9d"
LINE_END = re.compile(rb"\r\n?|\n")

BLOCK_CHARACTERS = 256 * 1024
HELD_BLOCKS = 128
SEARCH_BYTES = 16 * 1024

# An input split covers the lines that start within a byte range. A compressed file is one split.
SPLIT_COLUMNS = ["uri", "start", "end"]

# A block holds complete lines joined by LF. A file that can't be decompressed yields one error row,
# and a file with no lines yields one row of nulls.
BLOCK_DDL = "first_line BIGINT, text STRING, error STRING"
BLOCK_SCHEMA = pa.schema(
    {"first_line": pa.int64(), "text": pa.string(), "error": pa.string()}
)


class UnpackError(Exception):
    """Raised when a compressed file is corrupt."""


def unpack_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each split to one row per block, replacing ``SPLIT_COLUMNS`` with block columns."""
    for batch in batches:
        splits = enumerate(batch.select(SPLIT_COLUMNS).to_pylist())
        indexed_blocks = (
            (index, block)
            for index, split in splits
            for block in read_file_blocks(**split)
        )
        while chunk := list(islice(indexed_blocks, HELD_BLOCKS)):
            row_indices, blocks = zip(*chunk)
            metadata = batch.drop_columns(SPLIT_COLUMNS).take(pa.array(row_indices))
            block_batch = pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
            column_names = metadata.column_names + block_batch.column_names
            yield pa.record_batch(metadata.columns + block_batch.columns, column_names)


def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n_lines`` to each split of an uncompressed file."""
    for batch in batches:
        counts = [
            sum(block["text"].count("\n") + 1 for block in _read_text_blocks(**split))
            for split in batch.select(SPLIT_COLUMNS).to_pylist()
        ]
        yield batch.append_column("n_lines", pa.array(counts, pa.int64()))


def read_file_blocks(uri: str, start: int, end: int) -> Iterator[dict]:
    """Yield all blocks of a split, or only an error row if the file is corrupt.

    Corruption may only surface at the end of a compressed file, so a file too large to buffer is
    validated in full first and then decompressed again.
    """
    try:
        blocks = _read_text_blocks(uri, start, end)
        buffered = list(islice(blocks, HELD_BLOCKS))
        if uri.endswith(COMPRESSED_SUFFIXES) and sum(1 for _ in blocks):
            buffered, blocks = [], _read_text_blocks(uri, start, end)
        elif not buffered and not start:
            buffered = [{}]
    except (UnpackError, gzip.BadGzipFile, EOFError, zlib.error) as error:
        buffered, blocks = [{"error": str(error)}], []
    yield from buffered
    yield from blocks


def _read_text_blocks(uri: str, start: int, end: int) -> Iterator[dict]:
    filesystem, path = resolve_uri(uri)
    with (
        filesystem.open_input_file(path) as file,
        _open_decompressed(uri, file, start, end) as stream,
    ):
        reader = io.TextIOWrapper(
            stream, encoding="utf-8", errors="replace", newline=None
        )
        first_line = 1
        text = reader.read(BLOCK_CHARACTERS).removeprefix(
            "" if start else "\N{BYTE ORDER MARK}"
        )
        while text:
            text = (text + reader.readline()).removesuffix("\n")
            yield {"first_line": first_line, "text": text}
            first_line += text.count("\n") + 1
            text = reader.read(BLOCK_CHARACTERS)


def _open_decompressed(uri: str, file: pa.NativeFile, start: int, end: int):
    if not uri.endswith(COMPRESSED_SUFFIXES):
        start = _find_next_line_start(file, start)
        end = _find_next_line_start(file, end)
        return file.get_stream(start, end - start)
    magic = file.read(len(GZIP_MAGIC))
    file.seek(0)
    if magic == GZIP_MAGIC:
        return gzip.GzipFile(fileobj=file)
    if magic == COMPRESS_MAGIC:
        return _open_unix_compressed(file)
    raise UnpackError("neither gzip nor compress data" if magic else "empty file")


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for start in range(offset - 1, file.size(), SEARCH_BYTES):
        # Read one extra byte to check whether a trailing CR is followed by LF.
        match = LINE_END.search(file.read_at(SEARCH_BYTES + 1, start))
        if match and match.start() < SEARCH_BYTES:
            return start + match.end()
    return file.size()


@contextmanager
def _open_unix_compressed(file: BinaryIO) -> Iterator[BinaryIO]:
    """Decompress .Z data with the system's gzip, since neither Python nor Hadoop supports it."""
    pipe = subprocess.PIPE
    with (
        ThreadPoolExecutor(1) as thread_pool,
        subprocess.Popen(
            ["gzip", "-dc"], stdin=pipe, stdout=pipe, stderr=pipe
        ) as process,
    ):

        def write_stdin() -> None:
            # gzip stops reading at the first corrupt data and reports it through its exit status.
            with suppress(BrokenPipeError), process.stdin:
                shutil.copyfileobj(file, process.stdin)

        write_future = thread_pool.submit(write_stdin)
        yield process.stdout
        write_future.result()
        error_message = process.stderr.read().decode(errors="replace").strip()
    if process.returncode < 0:
        raise ChildProcessError(f"gzip was ended by signal {-process.returncode}")
    if process.returncode:
        raise UnpackError(error_message)

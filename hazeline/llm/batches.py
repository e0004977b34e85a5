"""Running NumPy and Arrow code in tasks, on a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 2 * 2**20


def map_arrow_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with batches of at most ``MAX_BATCH_BYTES``, or of one longer row."""
    return rows.mapInArrow(lambda batches: work(limit_batch_size(batches)), schema)


def limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Halve batches until they are small enough, and leave out empty ones."""
    for batch in batches:
        if batch.nbytes > MAX_BATCH_BYTES and len(batch) > 1:
            half = len(batch) // 2
            yield from limit_batch_size([batch.slice(0, half), batch.slice(half)])
        elif len(batch):
            yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or booleans; 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Runs laid end to end, as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of number lists; a null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow column of strings; a null string is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]

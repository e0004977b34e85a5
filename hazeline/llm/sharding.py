"""Shuffle a corpus into training shards with a two-pass external shuffle.

Assigning records to buckets uniformly at random and then permuting each bucket uniformly gives a
uniform global permutation (Rao, 1961; Sandelius, 1962), with only one bucket in memory at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import MAX_BATCH_BYTES, lengths_to_offsets
from hazeline.operators.skew import find_skewed_keys
from hazeline.workspace import materialize

RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Estimate a record's size as the UTF-8 length of its text (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write ``docs`` in random order to new ``<path>/shard=<n>`` directories and read them back.

    Each row gets a ``shard`` and a ``slot`` (its position in the shard), both zero-based and
    contiguous. Shard row counts differ by at most one. The order depends only on the rows and the
    arguments, so it is unaffected by input partitioning and task retries.

    All rows and columns are preserved, including nulls and duplicates; existing ``shard`` and
    ``slot`` columns are replaced. Duplicate texts are distributed like any other rows. Rows with
    the same ``doc_id`` and ``text`` share a bucket, unless they form a skewed key. Those rows are
    salted in arrival order, which is the only case in which partitioning affects the result. Empty
    input produces no shard directories.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    spark = docs.sparkSession
    records, keys_and_sizes = _with_random_keys(docs.drop("shard", "slot"), seed)
    total_bytes = keys_and_sizes.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    bucket_offsets = spark.sparkContext.broadcast(
        _compute_bucket_offsets(keys_and_sizes.select(bucket), num_buckets)
    )

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _shuffle_bucket(
            pa.Table.from_batches(batches), bucket_offsets.value, shards, seed
        )

    schema = records.select("record").schema.add("shard", "integer").add("slot", "long")
    sharded_docs = (
        records.select("*", bucket)
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
        .select("record.*", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
    )
    sharded_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(sharded_docs.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    permutation = list(range(size))
    swap_indices = rng.integers(np.arange(size, 0, -1)).tolist()
    for i, j in zip(reversed(range(size)), swap_indices, strict=True):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _with_random_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Pack each row into a ``record`` struct and add a seeded hash key, ``draw``.

    Skewed keys are salted. Returns the keyed records and a materialized table of keys and sizes.
    """
    records = docs.select(
        F.struct("*").alias("record"),
        F.to_json(F.struct(F.isnull("text"), F.struct("*").dropFields("text"))).alias(
            "tiebreak"
        ),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        record_size().alias("size"),
    )
    keys_and_sizes = materialize(records.select("draw", "size"), "draws")
    if skewed_keys := find_skewed_keys(keys_and_sizes, ["draw"]):
        salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
        salted_records = materialize(
            records.filter(skewed_keys.holds_row()).withColumn("draw", salted_key),
            "floods",
        )
        records = records.filter(~skewed_keys.holds_row()).union(salted_records)
        keys_and_sizes = keys_and_sizes.filter(~skewed_keys.holds_row()).union(
            salted_records.select("draw", "size")
        )
    return records, keys_and_sizes


def _compute_bucket_offsets(
    bucket_assignments: DataFrame, num_buckets: int
) -> np.ndarray:
    """Compute each bucket's start offset in the global order, using eight bytes per bucket."""
    bucket_counts = bucket_assignments.groupBy("bucket").count().toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return lengths_to_offsets(counts)


def _shuffle_bucket(
    rows: pa.Table, bucket_offsets: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    bucket = rows["bucket"][0].as_py()
    # Input order is nondeterministic, so sort the rows before applying the seeded permutation.
    sort_keys = rows.select(["draw", "tiebreak"]).append_column(
        "row", pa.array(np.arange(len(rows)))
    )
    order = sort_keys.sort_by([("draw", "ascending"), ("tiebreak", "ascending")])[
        "row"
    ].to_numpy()
    order = order[
        fisher_yates(len(rows), np.random.default_rng([seed % 2**64, bucket]))
    ]

    rows_per_shard, remainder = divmod(int(bucket_offsets[-1]), shards)
    shard_offsets = lengths_to_offsets(rows_per_shard + (np.arange(shards) < remainder))
    records = rows["record"].combine_chunks()
    for batch_indices in np.array_split(
        np.arange(len(rows)), math.ceil(rows.nbytes / MAX_BATCH_BYTES)
    ):
        global_positions = bucket_offsets[bucket] + batch_indices
        shard_ids = np.searchsorted(shard_offsets, global_positions, side="right") - 1
        yield pa.record_batch(
            {
                "record": records.take(order[batch_indices]),
                "shard": shard_ids.astype(np.int32),
                "slot": global_positions - shard_offsets[shard_ids],
            }
        )

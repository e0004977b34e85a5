"""Skewed key detection and salted joins.

All sites without a station number share one station ID, and a large city has far more stations
than a small one, so a single key can account for a large fraction of a table.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.session import at_least_partitions, get_parallelism

# Session config: a key with at most this many rows is never split.
MIN_BUCKET_ROWS_SETTING = "spark.hazeline.minPieceRows"
DEFAULT_MIN_BUCKET_ROWS = 100_000

BUCKETS_PER_TASK = 4
MAX_BUCKETS = 100_000
SAMPLES_PER_BUCKET = 1000
ROWS_PER_TASK = 2_000_000
MAX_BROADCAST_ROWS = 1_000_000
SALT_COLUMN = "_salt"
TASK_COLUMN = "_task"


@dataclass(frozen=True)
class SkewedKeys:
    """Estimated row counts, by key hash, of the keys with more than ``piece_rows`` rows.

    A hash collision only causes a non-skewed key to be treated as skewed; results are unaffected.
    """

    keys: Sequence[str]
    piece_rows: int
    counts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.counts)

    def holds_row(self) -> Column:
        """Return whether the row's key is skewed."""
        return F.xxhash64(*self.keys).isin(*self.counts)

    def pieces(self) -> Column:
        """Return the number of buckets to split the row's key into; 1 if it is not skewed."""
        if not self:
            return F.lit(1)
        key_hashes = F.lit(list(self.counts)).cast("array<long>")
        bucket_counts = F.lit(
            [
                math.ceil(row_count / self.piece_rows)
                for row_count in self.counts.values()
            ]
        )
        num_buckets = F.map_from_arrays(key_hashes, bucket_counts)[
            F.xxhash64(*self.keys)
        ]
        return F.when(self.holds_row(), num_buckets).otherwise(1)


def get_min_bucket_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split."""
    return int(spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS)))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> SkewedKeys:
    """Estimate the row counts of the largest keys and return those above the target bucket size.

    Runs one job over a sample of the key columns; sampling error affects load balance but never
    correctness. Only a few counts per task are collected, regardless of key cardinality: the bucket
    size is at least the mean of the top counts, so no other key can exceed it. ``row_cost`` is the
    cost of processing one row, relative to an ordinary row.
    """
    spark = df.sparkSession
    max_buckets = min(BUCKETS_PER_TASK * get_parallelism(spark), MAX_BUCKETS)
    min_bucket_rows = get_min_bucket_rows(spark) / row_cost
    fraction = min(1.0, SAMPLES_PER_BUCKET / min_bucket_rows)
    estimates_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys))
        .agg(F.ceil(F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > min_bucket_rows)
    )
    top_counts = dict(estimates_df.orderBy(F.desc("rows")).take(max_buckets))
    bucket_rows = math.ceil(
        max(min_bucket_rows, sum(top_counts.values()) / max_buckets)
    )
    skewed_counts = {
        key_hash: count for key_hash, count in top_counts.items() if count > bucket_rows
    }
    return SkewedKeys(keys, bucket_rows, skewed_counts)


def with_salt(
    fact_df: DataFrame, lookup_df: DataFrame, skewed_keys: SkewedKeys, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` as an extra join key to both sides of a join on ``skewed_keys.keys``.

    Fact rows of a skewed key are bucketed by a hash of ``spread_by``, and only that key's lookup
    rows are replicated to each bucket. The join keys must have the same types on both sides.
    """
    num_buckets = skewed_keys.pieces()
    salted_df = fact_df.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), num_buckets))
    return salted_df, lookup_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    skewed_keys: SkewedKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``skewed_keys.keys``, salting the skewed keys of ``fact_df``.

    Adaptive query execution (AQE) can't split a skewed key on its own when the lookup side is an
    aggregate on the join keys.
    """
    if not skewed_keys:
        return fact_df.join(lookup_df, list(skewed_keys.keys), how)
    salted_df, replicated_df = with_salt(fact_df, lookup_df, skewed_keys, spread_by)
    return salted_df.join(replicated_df, [*skewed_keys.keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


@dataclass(frozen=True)
class Dealer:
    """Partitioner that co-locates all rows of a key, or of one salt bucket of a skewed key.

    Joins and aggregations on ``keys`` plus any other columns then need no further shuffle. The
    partition count scales with the fact table. The keys must have the same types in all tables.
    """

    heavy: SkewedKeys
    tasks: int

    @classmethod
    def of(cls, fact_df: DataFrame, keys: Sequence[str], row_cost: int = 1) -> "Dealer":
        """Count the fact rows and detect skewed keys; see ``find_skewed_keys`` for ``row_cost``."""
        num_partitions = max(
            get_parallelism(fact_df.sparkSession),
            math.ceil(fact_df.count() / ROWS_PER_TASK),
        )
        return cls(find_skewed_keys(fact_df, keys, row_cost), num_partitions)

    @property
    def keys(self) -> list[str]:
        """The join keys between salted fact rows and replicated lookup rows."""
        return [*self.heavy.keys, SALT_COLUMN, TASK_COLUMN]

    def deal(self, fact_df: DataFrame, *spread_by: str) -> DataFrame:
        """Repartition each row into one salt bucket of its key, by a hash of ``spread_by``."""
        return self._send(fact_df, F.pmod(F.hash(*spread_by), self.heavy.pieces()))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._send(
            lookup_df, F.explode(F.sequence(F.lit(0), self.heavy.pieces() - 1))
        )

    def _send(self, df: DataFrame, salt: Column) -> DataFrame:
        partition_id = (
            F.pmod(F.hash(*self.heavy.keys), F.lit(self.tasks)) + F.col(SALT_COLUMN)
        ) % self.tasks
        return (
            df.withColumn(SALT_COLUMN, salt)
            .withColumn(TASK_COLUMN, partition_id)
            .repartitionById(self.tasks, TASK_COLUMN)
        )


def sized_shuffles(spark: SparkSession, n_rows: int) -> AbstractContextManager[bool]:
    """Return a context manager that sets at least ``n_rows / ROWS_PER_TASK`` shuffle partitions.

    With a fixed partition count, each task's input grows with the tables until it spills. Unlike
    ``repartition``, this still lets AQE coalesce small partitions and split skewed ones. It applies
    to actions run inside the block, not to plans that are only built there.
    """
    return at_least_partitions(spark, math.ceil(n_rows / ROWS_PER_TASK))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if within ``MAX_BROADCAST_ROWS``."""
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )

"""SparkSession configuration and session-level utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance. Results are the same in any session and time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast based on runtime statistics only; size estimates for gap-filled tables are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Raw reports compress about 40x, so even a small Parquet file is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Buffer each series, or slice of a skewed series, in memory rather than in a spillable sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Streams and repeated runs produce the same plans; cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Per session: the original shuffle partition count, then the counts requested by active contexts.
_shuffle_partition_requests: dict[SparkSession, list[int]] = {}
_partition_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("hazeline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def at_least_partitions(spark: SparkSession, count: int) -> Iterator[bool]:
    """Use at least ``count`` shuffle partitions; yield True if that exceeds the original setting.

    Contexts may nest or overlap across threads. The original setting is restored after the last
    one exits.
    """
    with _partition_lock:
        requests = _shuffle_partition_requests.setdefault(
            spark, [int(spark.conf.get(SHUFFLE_PARTITIONS))]
        )
        exceeds_original = count > requests[0]
        requests.append(count)
        if exceeds_original:
            spark.conf.set(SHUFFLE_PARTITIONS, max(requests))
    try:
        yield exceeds_original
    finally:
        with _partition_lock:
            del requests[requests.index(count, 1)]
            if exceeds_original:
                spark.conf.set(SHUFFLE_PARTITIONS, max(requests))
            if len(requests) == 1:
                del _shuffle_partition_requests[spark]


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's target number of tasks per stage."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs in a thread pool, so that short stages don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))

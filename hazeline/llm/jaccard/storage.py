"""Materialization of the join's intermediate tables without producing many small files."""

from pyspark.sql import DataFrame

from hazeline.workspace import materialize


def store(df: DataFrame, label: str, like: DataFrame) -> DataFrame:
    """Coalesce ``df`` to the partition count of the materialized table ``like`` and materialize it.

    The target count is at least the default parallelism. The session's shuffle partitions are
    sized for the corpus, and these tables are far smaller.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.coalesce(max(default_parallelism, like.rdd.getNumPartitions())), label
    )

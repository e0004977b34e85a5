"""Helpers for joining narrow tables to the corpus, avoiding a shuffle of its texts if possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 2_000_000


def broadcast_if_small(numeric_df: DataFrame) -> DataFrame:
    """Count a materialized table of numeric columns and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed keys.
    """
    is_small = numeric_df.count() * len(numeric_df.columns) <= MAX_BROADCAST_VALUES
    return F.broadcast(numeric_df) if is_small else numeric_df


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with the materialized table ``excluded_df`` on ``doc_id``."""
    ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], "left_anti")

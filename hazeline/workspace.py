"""Intermediate tables stored in the cluster's shared checkpoint directory.

Writing a table truncates its lineage and survives executor loss, so a result that several steps
read is computed only once, even if nodes fail between those steps.
"""

import re
import tempfile
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.folders import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tracks the intermediate table folders that ``materialize_and_clean_up`` deletes on exit.
_intermediate_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "on_the_way", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create a scratch folder under the shared root; ``label`` describes its contents."""
    return ScratchFolder(spark, get_shared_root(spark), label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path for temporary output that need not outlive the application."""
    return f"{create_scratch_folder(spark, label).path}/{label}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` under the shared root and return a DataFrame backed by the stored copy."""
    folder = create_scratch_folder(rows.sparkSession, label)
    if (cleanup_stack := _intermediate_cleanup_stack.get()) is not None:
        cleanup_stack.enter_context(folder)
    return write_table(rows, f"{folder.path}/{label}")


def materialize_and_clean_up(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    with ExitStack() as cleanup_stack:
        token = _intermediate_cleanup_stack.set(cleanup_stack)
        try:
            rows = build_df()
        finally:
            _intermediate_cleanup_stack.reset(token)
        return materialize(rows, label)

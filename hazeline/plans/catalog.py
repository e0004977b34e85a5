"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import (
    cities,
    cleaning,
    correlation,
    forecasting,
    learning,
    live,
    loading,
    pairing,
    studies,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    studies,
    loading,
    upkeep,
    cleaning,
    pairing,
    correlation,
    cities,
    learning,
    forecasting,
    live,
)


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

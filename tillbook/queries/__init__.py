"""Predefined queries over a directory of raw Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, with monetary values as doubles and
counts as bigints. Queries that write tables or run streams use a fresh scratch directory, so they
are safe to rerun. Given a ``state_dir``, they persist state there and resume from the previous run.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    approximate,
    buyers,
    core,
    data_quality,
    explore,
    loading,
    predictions,
    published,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    core,
    published,
    explore,
    loading,
    data_quality,
    sales,
    buyers,
    streams,
    approximate,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

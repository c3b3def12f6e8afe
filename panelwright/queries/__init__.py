"""Predefined queries over a directory containing the input tables from ``sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a
scratch directory and return its output. Each module has a ``_sql`` counterpart with independently
written DuckDB reference queries, and the tests check that both produce the same results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "raw_bars",
    "panels",
    "preprocessing",
    "examples",
    "forecasts",
    "dumps",
    "experiments",
)


def catalog() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }

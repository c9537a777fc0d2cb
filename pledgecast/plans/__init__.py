"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the tables in `pledgecast.sources.tables.TABLES`. Queries that run a job write its
outputs to a scratch directory, which exists for the lifetime of the application.

If a query can be expressed in SQL, the constant `<QUERY>_SQL` in the same module holds the DuckDB equivalent,
over views named after the tables. It is the query's specification, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in this package that return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function).get("return") is DataFrame
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

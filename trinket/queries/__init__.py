"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write data publish to a
new scratch directory; call the job in ``trinket.plans`` or ``trinket.streaming`` to keep its
output. A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests
compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and not name.startswith("_"):
                queries[name] = function
    return queries

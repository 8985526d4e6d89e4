"""Catalog of this package's queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlake import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in the query modules that takes ``(spark, data_dir)``, sorted by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))

"""Catalog of built-in queries: this package's public functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. The first line of each query's docstring describes its result."""
    queries = {}
    for package in (jobs, streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries

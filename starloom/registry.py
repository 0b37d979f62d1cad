"""Discover predefined queries: functions that take a SparkSession and a snapshot directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "quality.queries",
    "incremental.queries",
    "reports.queries",
    "mining.queries",
    "models.queries",
    "streaming.queries",
    "inspection.customers",
    "inspection.products",
    "inspection.sales",
    "inspection.storage",
)


def discover_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [importlib.import_module(f"starloom.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

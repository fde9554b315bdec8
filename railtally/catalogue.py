"""Discovery of the built-in queries."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("models", "plans", "quality", "analytics", "network", "learning", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [importlib.import_module(f"railtally.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

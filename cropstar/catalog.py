"""Registry of the queries in all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "analytics",
    "quality",
    "streaming",
    "models",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in each ``queries`` module. Each takes a session and a directory of tables."""
    modules = (import_module(f"cropstar.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }

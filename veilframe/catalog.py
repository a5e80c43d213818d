"""Registry of named queries: the public functions in each subpackage's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "sources",
    "anonymize",
    "reporting",
    "plans",
    "quality",
    "privacy",
    "estimates",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return queries by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = [
        import_module(f"veilframe.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

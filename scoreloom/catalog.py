"""Finding the named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "streaming",
    "runs",
    "pages",
    "records",
    "reports",
    "analytics",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and a folder of input tables."""
    modules = [import_module(f"scoreloom.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of queries by name, used by the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.queries import (
    dashboard,
    exports,
    intake,
    marketing,
    models,
    runs,
    sentiment,
    streams,
    voice,
)

QUERY_MODULES = (
    intake,
    sentiment,
    voice,
    marketing,
    dashboard,
    runs,
    exports,
    streams,
    models,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of built-in queries. Each takes a SparkSession and a source table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "plans",
    "model",
    "quality",
    "incremental",
    "reports",
    "geo",
    "streaming",
    "learning",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }

"""Discover the named queries available to the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aeroclime import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every topic package, keyed by name."""
    topics = [
        topic.name
        for topic in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if topic.ispkg
    ]
    return {
        name: function
        for topic in topics
        for name, function in vars(importlib.import_module(topic)).items()
        if inspect.isfunction(function)
        and function.__module__ == topic
        and not name.startswith("_")
    }

"""Catalog of named queries: every function in the job packages with the signature ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodring import learning, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Discover queries by signature, so new ones do not need to be registered."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (streaming, plans, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

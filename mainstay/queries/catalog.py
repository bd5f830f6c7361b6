"""Discover the predefined queries and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from mainstay import queries

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == _QUERY_SIGNATURE
    }

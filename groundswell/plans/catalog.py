"""Discovery of the built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from groundswell import plans


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

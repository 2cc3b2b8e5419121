"""Every named query of the library: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "works",
    "network",
    "customers",
    "rates",
    "ledger",
    "audits",
    "streaming",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries by name. Each takes a session and a folder of tables."""
    modules = [import_module(f"fiberbooks.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from studwork.queries import (
    catalog,
    feed,
    hierarchy,
    inventory,
    market,
    metrics,
    models,
    quality,
    recordings,
    retirement,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    catalog,
    hierarchy,
    inventory,
    metrics,
    quality,
    sketches,
    feed,
    market,
    retirement,
    models,
    recordings,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }

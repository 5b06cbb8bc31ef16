"""Catalog of the standard queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "reports",
    "postings",
    "requests",
    "landing",
    "balances",
    "controls",
    "maintenance",
    "streams",
    "insights",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"{__package__}.{package}.queries")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = value
    return queries

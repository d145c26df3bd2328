"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flagfall.plans import (
    boroughs,
    cleaning,
    csv_exports,
    estimates,
    fares,
    filters,
    movement,
    network,
    passengers,
    predictions,
    quality,
    report,
    storage,
    volumes,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    report,
    cleaning,
    filters,
    boroughs,
    volumes,
    fares,
    passengers,
    movement,
    quality,
    csv_exports,
    storage,
    estimates,
    network,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no plain SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

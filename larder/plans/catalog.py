"""Registry of named queries for the CLI and tests."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.plans import (
    bronze,
    estimates,
    fetches,
    firms,
    gold,
    hazards,
    history,
    landing,
    models,
    quality,
    silver,
    streams,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_LAYERS = (landing, fetches, bronze, silver, gold, quality, streams, upkeep)
_ANALYSES = (history, hazards, firms, trends, estimates, models)


def named_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in (*_LAYERS, *_ANALYSES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)

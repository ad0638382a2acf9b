"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import (
    dashboard,
    features,
    forecasts,
    holdings,
    ingest,
    market,
    models,
    quality,
    refresh,
    risk,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    quality,
    holdings,
    risk,
    market,
    features,
    models,
    forecasts,
    dashboard,
    refresh,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Named queries over a folder of captured tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist tables write them to a new folder under ``spark.checkpoint.dir`` and read the result
back. Each module has a companion ``<module>_sql`` with an independent reference implementation in DuckDB
SQL; the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidebook.queries import (
    dashboards,
    gold,
    ingestion,
    layers,
    liquidity,
    live,
    prices,
    quality,
    statistics,
    whales,
)

MODULES = (
    ingestion,
    layers,
    gold,
    dashboards,
    quality,
    liquidity,
    whales,
    prices,
    live,
    statistics,
)


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

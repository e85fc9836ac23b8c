"""Predefined queries: functions of ``(spark, data_dir)`` that compose operators and jobs.

``data_dir`` is a snapshot directory (see :mod:`tickstone.sources.snapshot`). Each ``<area>_sql``
module is an independent DuckDB SQL reference implementation of ``<area>``, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "collecting",
    "storing",
    "upkeep",
    "exporting",
    "catalog",
    "samples",
    "counters",
    "histograms",
    "matching",
    "dashboards",
    "services",
    "resources",
    "health",
    "blind_spots",
    "estimates",
    "dependencies",
    "live",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries (the public functions of the query modules), keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

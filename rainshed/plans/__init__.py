"""Predefined queries. Each takes a SparkSession and the folder of input tables and returns a DataFrame.

Queries that wrap a whole job write its output to a temporary store. To persist the tables, call the job
in ``rainshed.jobs`` or ``rainshed.streaming`` with your own store.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rainshed.plans import (
    areas,
    drought,
    forecast,
    imagery,
    intake,
    rain,
    requests,
    water,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: query
        for module in (areas, rain, forecast, drought, imagery, water, requests, intake)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

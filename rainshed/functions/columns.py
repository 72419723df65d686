"""General-purpose helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression per SparkContext, since building each node requires a JVM call."""
    cached_build = lru_cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(otherwise),
    )


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or 'ok' if all pass."""
    return first_matching_name(
        {name: ~is_true(check) for name, check in checks.items()}, otherwise="ok"
    )


def select_by_key(key: Column, options: Mapping[object, object]) -> Column:
    """Look up ``key`` in ``options`` and return the matching column or constant, or null if there is none."""
    return F.coalesce(
        *(F.when(key == name, F.lit(option)) for name, option in options.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would re-parse
    a document for each predicate. It does not push these filters down through a generator.
    """
    for name, column in columns.items():
        df = df.withColumn(name, F.explode(F.array(column)))
    return df

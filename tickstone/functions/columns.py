"""Small helpers for composing expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys worth inlining as equality predicates; see `equals_any`.
MAX_POINT_LOOKUPS = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter on it. Generator
    output is not inlined, and predicate pushdown still applies to filters on other columns.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def any_of(*conditions: Column) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def equals_any(column: str, values: Sequence) -> Column:
    """Match like ``isin``, with Parquet page skipping per value. A long IN list only pushes down its min and max."""
    if len(values) > 1:
        return equals_any(column, values[::2]) | equals_any(column, values[1::2])
    return F.col(column) == values[0] if values else F.lit(False)


def coalesce_empty_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def total(
    items: Column,
    value_fn: Callable[[Column], Column] = lambda x: x,
    kind: str = "bigint",
) -> Column:
    """Sum ``value_fn`` over an array, using an accumulator of the SQL type ``kind``."""
    return F.aggregate(items, F.lit(0).cast(kind), lambda acc, x: acc + value_fn(x))

"""Aggregation of points across series at each tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every aggregation yields a sample value, so the count is cast to double too.
AGGREGATIONS = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": lambda value: F.count(value).cast("double"),
}


def aggregate_points(
    points: DataFrame,
    by: Sequence[str] = (),
    aggregations: Sequence[str] = tuple(AGGREGATIONS),
) -> DataFrame:
    """Group by the ``by`` columns and ``tick``, returning each aggregation of ``value`` as ``<aggregation>_value``."""
    unknown = set(aggregations) - set(AGGREGATIONS)
    if unknown:
        raise ValueError(
            f"unknown aggregations {sorted(unknown)}; choose from {list(AGGREGATIONS)}"
        )
    agg_exprs = (
        AGGREGATIONS[name]("value").alias(f"{name}_value") for name in aggregations
    )
    return points.groupBy(*by, "tick").agg(*agg_exprs)


def named_aggregate(aggregation: Column, value: str = "value") -> Column:
    """Return an aggregate expression that applies the aggregation named in a grouping column, or null if unknown."""
    return F.coalesce(
        *(
            F.when(aggregation == name, agg_func(value))
            for name, agg_func in AGGREGATIONS.items()
        )
    )

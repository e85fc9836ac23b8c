"""Top-k, bottom-k and quantile operators over groups of vector elements.

Elements are grouped by tick and the values of the ``by`` labels, so one group may contain every series. Elements
with a null or NaN value cannot be ranked and are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.session import materialize

# Up to this rank, Spark applies a per-group limit in each task before the shuffle.
MAX_RANK = 1000

_GROUP_KEYS = ("tick", "_group")
_RANGE_KEYS = (*_GROUP_KEYS, "_range")


def top_elements(
    vector: DataFrame, count: int, by: Sequence[str] = (), lowest: bool = False
) -> DataFrame:
    """Return the ``count`` highest (or ``lowest``) elements of each group, adding a 1-based ``rank``.

    Ties are broken by sorted labels. Each task shuffles at most ``count`` elements per group.
    """
    if not 1 <= count <= MAX_RANK:
        raise ValueError(f"a ranking has 1 to {MAX_RANK} places, not {count}")
    order = F.asc("value") if lowest else F.desc("value")
    group_window = Window.partitionBy("tick", labels.get_values(by)).orderBy(
        order, labels.label_set("labels")
    )
    return (
        _filter_rankable(vector)
        .withColumn("rank", F.row_number().over(group_window))
        .where(F.col("rank") <= count)
    )


def quantile_vector(
    vector: DataFrame, quantile: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return a vector with each group's exact, linearly interpolated ``quantile`` and its ``elements`` count.

    To avoid processing a whole group in one task, its distinct values are counted and range-partitioned. The
    partition totals identify which partitions contain the two nearest ranks, and only those are sorted.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, unlike {quantile}")
    keys = list(dict.fromkeys(by))
    value = F.col("value").cast("double")
    value_counts = (
        _filter_rankable(vector)
        .groupBy("tick", labels.get_values(keys).alias("_group"), value.alias("value"))
        .count()
    )
    # Materialize the partitions so that a task retry cannot sample different range boundaries.
    partitioned = materialize(
        value_counts.repartitionByRange(*_GROUP_KEYS, "value").withColumn(
            "_range", F.spark_partition_id()
        )
    )

    rank = quantile * (F.col("elements") - 1)
    lower_rank = F.floor(rank)
    upper_rank = F.ceil(rank)
    range_counts = (
        partitioned.groupBy(*_RANGE_KEYS)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "before": _count_before(_GROUP_KEYS, "_range"),
                "elements": F.sum("count").over(Window.partitionBy(*_GROUP_KEYS)),
            }
        )
    )
    target_ranges = range_counts.where(
        _contains_rank(lower_rank) | _contains_rank(upper_rank)
    ).drop("count")
    ranked = partitioned.join(target_ranges, list(_RANGE_KEYS)).withColumn(
        "before", F.col("before") + _count_before(_RANGE_KEYS, "value")
    )

    lower, upper = (
        F.max(F.when(_contains_rank(target_rank), value))
        for target_rank in (lower_rank, upper_rank)
    )
    weight = rank - lower_rank
    interpolated = F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
    quantiles = ranked.groupBy(*_GROUP_KEYS, "elements").agg(
        interpolated.alias("value")
    )
    return quantiles.select(
        labels.from_values(keys, "_group").alias("labels"), "tick", "value", "elements"
    )


def _filter_rankable(vector: DataFrame) -> DataFrame:
    return vector.where(F.isnotnull("value") & ~F.isnan("value"))


def _count_before(partition_keys: Sequence[str], order: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_keys).orderBy(order)
    ) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("before"), F.col("before") + F.col("count") - 1)

"""Compute subtotals at multiple aggregation levels in a single pass using grouping sets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.operators.aggregate import AGGREGATIONS

# Maps each level name to the label keys it groups by.
GroupingSets = Mapping[str, Sequence[str]]

GRAND_TOTAL = "all"


def rollup_grouping_sets(*keys: str) -> GroupingSets:
    """Return the ROLLUP grouping sets: every prefix of ``keys``, including the empty one."""
    return _name_grouping_sets(keys[:depth] for depth in range(len(keys) + 1))


def cube_grouping_sets(*keys: str) -> GroupingSets:
    """Return the CUBE grouping sets: every subset of ``keys``."""
    return _name_grouping_sets(
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    )


def aggregate_grouping_sets(
    df: DataFrame, levels: GroupingSets, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at every level, returning ``level``, ``labels``, the ``by`` columns and the ``aggregates``.

    ``df`` must have a ``labels`` map; missing labels are treated as empty. Each output row has exactly the labels of
    its level, including empty ones, so a subtotal over all zones is distinct from the total for series with no zone.

    Spark expands each row once per level and partially aggregates before the shuffle, so the grand total does not
    become a hot key.
    """
    level_keys = {name: frozenset(keys) for name, keys in levels.items()}
    if not levels or len(set(level_keys.values())) < len(levels):
        raise ValueError("name at least one level, and no two with the same labels")
    columns = {
        key: f"_label_{i}"
        for i, key in enumerate(sorted(frozenset().union(*level_keys.values())))
    }
    wide_df = df.withColumns(
        {"_all": F.lit(0), **{name: labels.label(key) for key, name in columns.items()}}
    )
    sets = [
        ["_all", *by, *(columns[key] for key in sorted(keys))]
        for keys in level_keys.values()
    ]
    totals = wide_df.groupingSets(sets, "_all", *by, *columns.values()).agg(
        F.grouping_id().alias("_set"), *aggregates
    )

    def get_grouping_id(keys: frozenset[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(columns)) if key not in keys
        )

    level = F.coalesce(
        *(
            F.when(F.col("_set") == get_grouping_id(keys), name)
            for name, keys in level_keys.items()
        )
    )
    label_map = F.create_map(
        *(expr for key, name in columns.items() for expr in (F.lit(key), name))
    )
    level_labels = F.map_filter(
        label_map.cast("map<string, string>"), lambda _, value: value.isNotNull()
    )
    result_columns = totals.drop("_all", "_set", *columns.values()).columns
    return totals.select(
        level.alias("level"), level_labels.alias("labels"), *result_columns
    )


def aggregate_vector_subtotals(vector: DataFrame, levels: GroupingSets) -> DataFrame:
    """Compute all five aggregations of a query result per tick and level, as ``<aggregation>_value`` columns."""
    agg_exprs = (
        aggregate("value").alias(f"{name}_value")
        for name, aggregate in AGGREGATIONS.items()
    )
    return aggregate_grouping_sets(vector, levels, ["tick"], *agg_exprs)


def _name_grouping_sets(levels: Iterable[Sequence[str]]) -> GroupingSets:
    return {",".join(keys) or GRAND_TOTAL: keys for keys in levels}

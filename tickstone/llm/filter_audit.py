"""Audit what each filter removes under every possible filter order.

A row's outcome depends only on the *bitmask* of filters that it fails. Spark therefore counts rows by part
and bitmask in a single aggregation, and every order is evaluated from those counts without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each part has up to 2^n bitmasks and n! orders. With 8 filters, the step matrix has ten million entries.
MAX_FILTERS = 8

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")
_KEY_COLUMN_TYPES = {
    "part": "string",
    "filter_order": "array<string>",
    "step": "int",
    "filter": "string",
}


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with that step's ``filter`` and counts.

    ``fail_conditions`` maps each filter name to its failure condition. Rows are counted within each part, and
    steps with zero counts are included:

    - ``kept``: rows remaining after this step.
    - ``removed``: rows removed by this step.
    - ``redundant``: rows that fail this filter but were removed by an earlier step.
    - ``unique_fails``: rows that fail only this filter.
    - ``shapley``: this filter's ``removed`` summed over all orders. Dividing by the number of orders gives
      the filter's Shapley value, its fair share of all removals.

    Each entry in ``losses``, a boolean condition or an integer such as a size, adds a column with its sum over
    the rows removed by this step.

    A null condition is treated as a pass, a null loss as 0, and a null part as the empty string. Duplicate rows
    are counted individually. Empty input produces an empty result.
    """
    names, losses = list(fail_conditions), dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    if conflicts := sorted(losses.keys() & {*_KEY_COLUMN_TYPES, *_COUNT_COLUMNS}):
        raise ValueError(f"the audit has columns of its own named {conflicts}")
    mask = sum(
        F.when(fail_conditions[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(names)
    )
    weights = [
        F.coalesce(weight.cast("long"), F.lit(0))
        for weight in (F.lit(1), *losses.values())
    ]
    totals = df.groupBy(
        F.coalesce(F.lit(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    ).agg(F.array(*map(F.sum, weights)).alias("weights"))
    loss_names = list(losses)

    def audit(mask_totals: pa.Table) -> pa.Table:
        return _audit_partition(mask_totals, names, loss_names)

    schema = _KEY_COLUMN_TYPES | dict.fromkeys([*_COUNT_COLUMNS, *loss_names], "long")
    return totals.groupBy("part").applyInArrow(
        audit, ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return each ``part``'s cheapest ``filter_order``, its ``cost``, and the ``worst_cost`` across all orders.

    ``costs`` maps each filter to its cost per input row; unlisted filters cost nothing. Ties are broken
    lexicographically by filter names.
    """
    row_cost = F.coalesce(
        *(F.when(F.col("filter") == name, float(cost)) for name, cost in costs.items()),
        F.lit(0.0),
    )
    # Sum in sorted order so that filter orders with the same step costs get identical floating-point totals.
    step_costs = F.sort_array(
        F.collect_list((F.col("kept") + F.col("removed")) * row_cost)
    )
    orders = audit.groupBy("part", "filter_order").agg(
        F.aggregate(step_costs, F.lit(0.0), lambda acc, x: acc + x).alias("cost")
    )
    cheapest = F.min(F.struct("cost", "filter_order")).alias("best")
    summary = orders.groupBy("part").agg(cheapest, F.max("cost").alias("worst_cost"))
    return summary.select("part", "best.filter_order", "best.cost", "worst_cost")


def compute_removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step for each bitmask and order, or the number of filters if all of them pass.

    This is the min-plus product of the bitmask costs (0 for a failed filter, effectively infinite for a passed
    one) and the filters' ``positions`` in each order.
    """
    num_filters = failed.shape[1]
    costs = np.where(failed, 0, num_filters).astype(np.int8)
    steps = np.full((len(failed), len(positions)), num_filters, np.int8)
    for cost, position in zip(costs.T, positions.T.astype(np.int8), strict=True):
        np.minimum(steps, cost[:, None] + position, out=steps)
    return steps


def _audit_partition(
    mask_totals: pa.Table, filter_names: Sequence[str], loss_names: Sequence[str]
) -> pa.Table:
    """Compute the audit for one part from its per-bitmask totals. Result arrays are indexed by order, then step."""
    num_filters = len(filter_names)
    orders = np.array(list(permutations(range(num_filters))))
    failed = (
        mask_totals["mask"].to_numpy()[:, None] >> np.arange(num_filters) & 1
    ).astype(bool)
    weights = np.array(mask_totals["weights"].to_pylist(), np.int64)

    # An extra final step collects the rows that pass every filter.
    step_totals = np.zeros((len(orders), num_filters + 1, weights.shape[1]), np.int64)
    removal_steps = compute_removal_steps(failed, np.argsort(orders, axis=1))
    np.add.at(step_totals, (np.arange(len(orders)), removal_steps), weights[:, None])
    removed, *loss_totals = np.moveaxis(step_totals[:, :num_filters], 2, 0)

    row_counts = weights[:, 0]
    shapley = np.zeros(num_filters, np.int64)
    np.add.at(shapley, orders, removed)
    metrics = {
        "kept": row_counts.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (row_counts @ failed)[orders] - removed,
        "unique_fails": ((row_counts * (failed.sum(axis=1) == 1)) @ failed)[orders],
        "shapley": shapley[orders],
        **dict(zip(loss_names, loss_totals, strict=True)),
    }
    step_names = pa.array(filter_names).take(orders.ravel())
    order_idx, step_idx = np.divmod(np.arange(orders.size, dtype=np.int32), num_filters)
    key_columns = {
        "part": pa.repeat(mask_totals["part"][0], orders.size),
        "filter_order": pa.ListArray.from_arrays(
            np.arange(len(orders) + 1) * num_filters, step_names
        ).take(order_idx),
        "step": step_idx + 1,
        "filter": step_names,
    }
    return pa.table(
        key_columns | {name: values.ravel() for name, values in metrics.items()}
    )

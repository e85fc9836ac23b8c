"""Derive call and error counts from request counters and build traffic reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.labels import label, only
from tickstone.functions.times import MICROS, Grid
from tickstone.operators import counters
from tickstone.operators.ordering import explode_range, top_n_per_key, with_previous
from tickstone.operators.selection import Selection
from tickstone.operators.subtotals import GroupingSets, aggregate_grouping_sets


def is_server_error() -> Column:
    """Return whether a series counts calls with a 5xx response status."""
    return label("status").startswith("5")


def error_ratio() -> Column:
    """Return ``errors`` divided by ``calls``, or null if there are no calls."""
    return F.try_divide("errors", "calls").alias("error_ratio")


def aggregate_call_totals(
    calls: Selection, by: Sequence[str], **periods: Column
) -> DataFrame:
    """Compute ``calls``, ``errors`` and ``first_time`` (the earliest sample time) per ``by`` labels and named period.

    ``measured`` is false if a group contains only the first samples of its series, which contribute no calls.
    """
    series_columns = [*map(label, by), is_server_error().alias("failed")]
    increases = calls.describe(
        counters.compute_increases(calls.rows, **periods), *series_columns
    )
    return increases.groupBy(*by, *periods).agg(
        F.min("first_time").alias("first_time"),
        or_zero(F.sum("gain")).alias("calls"),
        or_zero(F.sum(F.when(F.col("failed"), F.col("gain")))).alias("errors"),
        (F.count("gain") > 0).alias("measured"),
    )


def aggregate_call_subtotals(
    calls: Selection, levels: GroupingSets, sender_key: str, **periods: Column
) -> DataFrame:
    """Compute ``calls`` and ``errors`` per named period and level in one scan; see :func:`aggregate_grouping_sets`.

    ``senders`` counts the distinct non-empty values of the ``sender_key`` label among a group's contributing series.
    """
    required_labels = only(
        "labels", sender_key, *{key for keys in levels.values() for key in keys}
    ).alias("labels")
    increases = counters.compute_increases(calls.rows, **periods).where(
        F.col("gain").isNotNull()
    )
    return aggregate_grouping_sets(
        calls.describe(increases, required_labels, is_server_error().alias("failed")),
        levels,
        list(periods),
        F.sum("gain").alias("calls"),
        or_zero(F.sum(F.when(F.col("failed"), F.col("gain")))).alias("errors"),
        F.count_distinct(F.nullif(label(sender_key), F.lit(""))).alias("senders"),
    )


def top_n_by_calls(
    totals: DataFrame, period: str, by: Sequence[str], size: int
) -> DataFrame:
    """Return the top ``size`` groups by calls per period, with their ``position`` and ``share`` of the period total."""
    active_groups = totals.where(F.col("calls") > 0)
    period_totals = active_groups.groupBy(period).agg(F.sum("calls").alias("all_calls"))
    top_n = top_n_per_key(active_groups, [period], [F.desc("calls"), *by], size).join(
        period_totals, period
    )
    return top_n.select(
        period,
        "position",
        *by,
        "calls",
        (F.col("calls") / F.col("all_calls")).alias("share"),
    )


def compare_releases(totals: DataFrame, service: str, version: str) -> DataFrame:
    """Compare each version's ``error_ratio`` with that of the service's previous version, in first-seen order."""
    releases = totals.select(
        service, version, "first_time", "calls", "errors", error_ratio()
    )
    return with_previous(
        releases, [service], [version, "error_ratio"], order=["first_time", version]
    ).select(
        *releases.columns,
        F.col("previous")[version].alias("previous_version"),
        F.col("previous.error_ratio").alias("previous_error_ratio"),
    )


def detect_error_budget_burn(
    calls: Selection,
    by: str,
    grid: Grid,
    short_seconds: int,
    long_seconds: int,
    calls_per_allowed_error: int,
    max_burn_rate: float,
) -> DataFrame:
    """Return the ticks at which the error budget burn rate exceeds ``max_burn_rate`` in both windows.

    The long window confirms that the impact is significant, and the short window that it is ongoing. Each
    window ends at its tick (inclusive) and must span a whole number of steps. Returns ``by``, ``tick``,
    ``short_burn``, ``long_burn`` and ``long_errors``.
    """
    window_us = {"short": short_seconds * MICROS, "long": long_seconds * MICROS}
    if any(us <= 0 or us % grid.step for us in window_us.values()):
        raise ValueError("both windows must be positive multiples of the step")
    steps = {name: us // grid.step for name, us in window_us.items()}

    step_tick = F.col("own_tick")
    per_step = aggregate_call_totals(
        calls, [by], own_tick=grid.first_tick_from(F.unix_micros("time"))
    )
    # Expand each step to every tick whose short window contains it, since any of those ticks can fire.
    expanded = explode_range(
        per_step,
        "tick_no",
        step_tick,
        F.least(step_tick + steps["short"] - 1, grid.last_tick_no),
    )
    per_tick = expanded.groupBy(by, "tick_no").agg(
        *(
            F.sum(F.when(F.col("tick_no") == step_tick, F.col(column))).alias(column)
            for column in ("calls", "errors")
        )
    )
    tick_window = Window.partitionBy(by).orderBy("tick_no")
    rolling_sums = per_tick.withColumns(
        {
            f"{name}_{column}": F.sum(column).over(
                tick_window.rangeBetween(1 - length, 0)
            )
            for name, length in steps.items()
            for column in ("calls", "errors")
        }
    )

    def burn_rate(name: str) -> Column:
        calls_in_window = F.col(f"{name}_calls")
        rate = F.when(
            calls_in_window > 0,
            F.col(f"{name}_errors") * calls_per_allowed_error / calls_in_window,
        )
        return rate.alias(f"{name}_burn")

    tick = F.timestamp_micros(grid.tick_us(F.col("tick_no"))).alias("tick")
    burn_rates = rolling_sums.select(
        by, tick, burn_rate("short"), burn_rate("long"), "long_errors"
    )
    return burn_rates.where(
        (F.col("short_burn") > max_burn_rate) & (F.col("long_burn") > max_burn_rate)
    )


def correlate_with_errors(
    values: DataFrame,
    errors: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str],
    min_windows: int,
) -> DataFrame:
    """Join on ``join_keys`` and compute the Pearson ``correlation`` of ``value`` and ``errors`` per ``group_keys``.

    ``windows`` counts the joined pairs. Groups with fewer than ``min_windows`` pairs, or in which either column is
    constant, are excluded.
    """
    stddev_product = F.stddev_pop("value") * F.stddev_pop("errors")
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("errors") < F.max("errors")
    )
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop("value", "errors"), stddev_product)
    )
    return (
        values.join(errors, list(join_keys))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("windows"),
            F.nanvl(correlation, F.lit(None)).alias("correlation"),
        )
        .where((F.col("windows") >= min_windows) & F.col("correlation").isNotNull())
    )

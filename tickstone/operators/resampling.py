"""Resample gauges with unaligned timestamps onto a common time grid."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import MICROS, Grid
from tickstone.operators.downsample import deduplicate_samples
from tickstone.operators.ordering import explode_range, with_previous
from tickstone.operators.selection import Selection, between
from tickstone.operators.sizing import repartition_by_keys, estimate_num_partitions


def interpolate(
    samples: DataFrame,
    grid: Grid,
    max_gap_seconds: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolate each series onto the grid, returning ``series_id``, ``tick`` and ``value``.

    A sample exactly on a tick is used as is, and duplicate timestamps resolve to the largest value. Ticks inside
    a gap longer than ``max_gap_seconds`` are omitted, and there is no extrapolation beyond a series' samples in
    the grid's range. Each sample generates the ticks since the previous sample. If ``num_partitions`` is not
    given, Spark chooses the partition count.
    """
    deduplicated = deduplicate_samples(between(samples, grid.start, grid.end))
    paired = with_previous(
        deduplicated, ["series_id"], ["time", "value"], tasks=num_partitions
    )
    time_us = F.unix_micros("time")
    prev_us = F.unix_micros("previous.time")
    fill_start_us = F.when(
        time_us - prev_us <= max_gap_seconds * MICROS, prev_us + 1
    ).otherwise(time_us)
    ticks = explode_range(
        paired,
        "tick_no",
        grid.first_tick_from(fill_start_us),
        grid.last_tick_until(time_us),
    )
    tick_us = grid.tick_us(F.col("tick_no"))
    value = F.col("value")
    prev_value = F.col("previous.value")
    interpolated = prev_value + (value - prev_value) * F.try_divide(
        tick_us - prev_us, time_us - prev_us
    )
    tick_value = F.when(tick_us == time_us, value).otherwise(interpolated)
    return ticks.select(
        "series_id",
        F.timestamp_micros(tick_us).alias("tick"),
        tick_value.alias("value"),
    )


def pivot_gauges(
    gauges: Selection,
    names: Sequence[str],
    group_label: str,
    grid: Grid,
    max_gap_seconds: int,
) -> DataFrame:
    """Pivot to one row per non-empty ``group_label`` value and ``tick``, with one column per gauge in ``names``.

    Each cell is the mean of its series' :func:`interpolate` values, or null. Every tick between a group's
    first and last sample gets a row. Columns are named by :func:`sanitize_column_name`.
    """
    group_column, *gauge_columns = (
        sanitize_column_name(name) for name in (group_label, *names)
    )
    if (
        not names
        or len({name.lower() for name in (group_column, "tick", *gauge_columns)})
        < len(gauge_columns) + 2
    ):
        raise ValueError(
            f"name at least one gauge, and none whose columns would clash: {list(names)}"
        )
    selected = gauges.where(F.col("name").isin(*names) & (label(group_label) != ""))
    group_key = label(group_label).alias("_group")
    samples = between(selected.rows, grid.start, grid.end)
    time_us = F.unix_micros("time")
    num_partitions = estimate_num_partitions(
        samples,
        ["series_id"],
        grid.last_tick_until(F.max(time_us)) - grid.first_tick_from(F.min(time_us)) + 1,
    )
    values = selected.describe(
        interpolate(selected.rows, grid, max_gap_seconds, num_partitions),
        group_key,
        "name",
    )

    spans = samples.groupBy("series_id")
    spans = selected.describe(
        spans.agg(F.min(time_us).alias("first_us"), F.max(time_us).alias("last_us")),
        group_key,
    )
    spans = spans.groupBy("_group").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )
    first_tick = grid.first_tick_from(F.col("first_us"))
    last_tick = grid.last_tick_until(F.col("last_us"))
    tick = F.timestamp_micros(grid.tick_us(F.col("tick_no"))).alias("tick")
    time_spine = explode_range(
        spans, "tick_no", first_tick, last_tick, grid.most_ticks
    ).select("_group", tick)

    gauge_means = (
        F.avg(F.when(F.col("name") == name, F.col("value"))) for name in names
    )
    # A group's series are in different partitions, so map-side aggregation would only buffer every value.
    repartitioned = repartition_by_keys(
        values.unionByName(time_spine, allowMissingColumns=True),
        ["_group", "tick"],
        num_partitions,
    )
    return (
        repartitioned.groupBy("_group", "tick")
        .agg(*gauge_means)
        .toDF(group_column, "tick", *gauge_columns)
    )


def sanitize_column_name(name: str) -> str:
    """Convert a metric or label name to a column name, replacing characters that need quoting with underscores."""
    return re.sub(r"\W", "_", name, flags=re.ASCII)

"""Rates and increases of counters, which grow monotonically until their process restarts.

Samples are ordered by time, then value. A sample lower than the previous one is a counter reset: the
counter restarted from 0, so its value before the reset is added back.

All operators build on *segments*, which summarize a series over short time ranges. Samples are sorted
only within their segment, which spreads a hot series over many tasks, and steps that need a whole
series process just one row per segment.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.times import MICROS, Grid, ceil_div, floor_div
from tickstone.operators.ordering import SLICE_SECONDS, explode_range
from tickstone.operators.selection import between
from tickstone.operators.sizing import (
    repartition_by_keys,
    get_rows_per_task,
    num_partitions_for_rows,
)

logger = logging.getLogger(__name__)

# A series is assumed to start or end inside a window if the gap at the window boundary is at least
# this many average sample intervals.
EXTRAPOLATION_THRESHOLD_INTERVALS = 1.1

_MIN_SLICES_PER_QUERY = 64
# Hash partitioning may assign several large segments to one task, so keep each well below a task's capacity.
_MIN_SEGMENTS_PER_TASK = 16


def increase(samples: DataFrame, grid: Grid, zero_fill: bool = True) -> DataFrame:
    """Compute each series' increase over ``[tick - lookback, tick]``, extrapolated to the window boundaries.

    Returns the grid's keys, ``tick`` and ``value``. A window with fewer than two samples yields 0, or is
    omitted if ``zero_fill`` is false. Series with no samples in the grid's range, look-back included, are omitted.
    ``samples`` may have a ``copies`` column with the number of identical rows that each row represents.
    """
    if isinstance(grid.step, int) and grid.step > grid.lookback:
        logger.warning(
            "the step (%d s) exceeds the look-back (%d s), so some samples fall into no window",
            grid.step // MICROS,
            grid.lookback // MICROS,
        )
    windows = _aggregate_windows(samples, grid, zero_fill)
    if not zero_fill:
        windows = windows.where(F.col("samples") >= 2)
    tick_us = grid.tick_us(F.col("tick_no"))
    value = _extrapolated_increase(tick_us - grid.lookback, tick_us)
    return windows.select(
        *grid.keys, F.timestamp_micros(tick_us).alias("tick"), value.alias("value")
    )


def rate(samples: DataFrame, grid: Grid, zero_fill: bool = True) -> DataFrame:
    """Compute :func:`increase` as a per-second rate over the look-back window."""
    return increase(samples, grid, zero_fill).withColumn(
        "value", per_second_rate(F.col("value"), grid)
    )


def per_second_rate(increase_value: Column, grid: Grid) -> Column:
    """Convert an increase over the grid's look-back window to a per-second rate."""
    return increase_value / (grid.lookback / MICROS)


def totals(samples: DataFrame) -> DataFrame:
    """Return ``samples``, ``resets``, ``increase`` and ``last_reset`` for each series over all its samples."""
    is_reset = F.col("first_value") < F.col("value_before")
    correction = F.sum(
        F.col("lost") + F.when(is_reset, F.col("value_before")).otherwise(0.0)
    )
    last_reset_us = F.max(
        F.coalesce("last_reset_us", F.when(is_reset, F.col("first_us")))
    )
    return (
        _summarize_segments(samples, ["series_id"], {})
        .groupBy("series_id")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("resets") + F.count_if(is_reset)).alias("resets"),
            (
                F.max_by("last_value", "last_us")
                - F.min_by("first_value", "first_us")
                + correction
            ).alias("increase"),
            F.timestamp_micros(last_reset_us).alias("last_reset"),
        )
    )


def compute_increases(samples: DataFrame, **periods: Column) -> DataFrame:
    """Compute each series' increase per named period, without extrapolation.

    A period is an expression on ``time``. Each sample contributes its delta from the previous sample, or its
    full value after a reset, to its own period. Returns ``series_id``, the periods, ``first_time``, ``gain``
    and ``gain_per_sample``. The last two are null if a period contains only the series' first sample.
    """
    gain = F.sum(
        _null_safe_add(
            _reset_adjusted_delta(F.col("value_before"), F.col("first_value")),
            F.col("gain"),
        )
    )
    return (
        _summarize_segments(samples, ["series_id"], periods)
        .groupBy("series_id", *periods)
        .agg(
            F.timestamp_micros(F.min("first_us")).alias("first_time"),
            gain.alias("gain"),
            F.try_divide(
                gain, F.sum("samples") - F.count_if(F.isnull("value_before"))
            ).alias("gain_per_sample"),
        )
    )


def compute_segment_increases(samples: DataFrame, **split_by: Column) -> DataFrame:
    """Compute the increase per segment, splitting segments wherever a ``split_by`` expression on ``time`` changes.

    Returns ``series_id``, ``first_time``, ``inner_gain`` (the increase after the segment's first sample) and
    ``entry_gain`` (from the sample at ``time_before`` to that first sample). These are null if no such sample exists.
    """
    prev_us = F.lag("last_us").over(Window.partitionBy("series_id").orderBy("first_us"))
    return _summarize_segments(samples, ["series_id"], split_by).select(
        "series_id",
        F.timestamp_micros("first_us").alias("first_time"),
        F.col("gain").alias("inner_gain"),
        _reset_adjusted_delta(F.col("value_before"), F.col("first_value")).alias(
            "entry_gain"
        ),
        F.timestamp_micros(prev_us).alias("time_before"),
    )


def _reset_adjusted_delta(prev_value: Column, value: Column) -> Column:
    return F.when(value < prev_value, value).otherwise(value - prev_value)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _summarize_segments(
    samples: DataFrame,
    keys: Sequence[str],
    split_by: Mapping[str, Column],
    slice_us: Column | int = SLICE_SECONDS * MICROS,
    num_windows: Column | int = 0,
) -> DataFrame:
    """Return one summary row per key and time slice, split further wherever a ``split_by`` expression changes.

    Partition sizing includes ``num_windows``, a per-key aggregate counting the windows later built from the segments.
    """
    num_partitions, slice_no = _plan_partitions(samples, keys, slice_us, num_windows)
    us = F.unix_micros("time")
    low = F.col("low")
    high = F.col("high")
    prev_value = F.col("before")
    segment_keys = [*keys, *split_by, "slice"]
    is_reset = low < prev_value
    summaries = (
        _aggregate_by_timestamp(
            samples, keys, {**split_by, "slice": slice_no}, num_partitions
        )
        .withColumn(
            "before",
            F.lag(high).over(Window.partitionBy(*segment_keys).orderBy("time")),
        )
        .groupBy(*segment_keys)
        .agg(
            F.sum("copies").alias("samples"),
            F.min(us).alias("first_us"),
            F.max(us).alias("last_us"),
            F.min_by(low, us).alias("first_value"),
            F.max_by(high, us).alias("last_value"),
            F.sum(F.when(is_reset, prev_value).otherwise(0.0)).alias("lost"),
            F.count_if(is_reset).alias("resets"),
            F.max(F.when(is_reset, us)).alias("last_reset_us"),
            F.sum(
                _null_safe_add(
                    _reset_adjusted_delta(prev_value, low),
                    F.when(high > low, high - low),
                )
            ).alias("gain"),
        )
    )
    by_time = Window.partitionBy(*keys).orderBy("first_us")
    return repartition_by_keys(summaries, keys, num_partitions).withColumn(
        "value_before", F.lag("last_value").over(by_time)
    )


def _plan_partitions(
    samples: DataFrame,
    keys: Sequence[str],
    slice_us: Column | int,
    num_windows: Column | int,
) -> tuple[int | None, Column]:
    """Return the partition count for the samples and their windows, and an expression for each sample's slice number.

    Each segment is sorted by a single task, so high-frequency series get slices shorter than ``slice_us``. Their
    ids are safe to collect to the driver because there can be only a few of them per task.
    """
    spark = samples.sparkSession
    us = F.unix_micros("time")
    num_slices = floor_div(F.max(us), slice_us) - floor_div(F.min(us), slice_us) + 1
    per_key = samples.groupBy(*keys).agg(
        (F.count("*") + num_windows).alias("_rows"),
        F.ceil(
            F.count("*")
            / num_slices
            * _MIN_SEGMENTS_PER_TASK
            / get_rows_per_task(spark)
        ).alias("_parts"),
    )
    num_rows, num_splits, hot_ids = per_key.agg(
        or_zero(F.sum("_rows")),
        F.max("_parts"),
        F.collect_set(F.when(F.col("_parts") > 1, F.col("series_id"))),
    ).first()
    num_partitions = num_partitions_for_rows(spark, num_rows)
    if num_partitions and hot_ids:
        slice_us = F.when(
            F.col("series_id").isin(hot_ids), ceil_div(F.lit(slice_us), num_splits)
        ).otherwise(slice_us)
    return num_partitions, floor_div(us, slice_us)


def _aggregate_by_timestamp(
    samples: DataFrame,
    keys: Sequence[str],
    split_by: Mapping[str, Column],
    num_partitions: int | None,
) -> DataFrame:
    """Return one row per key and ``time``, with the ``split_by`` columns, ``low``, ``high`` and the ``copies`` count.

    Values with the same timestamp are treated as ascending, so their min and max suffice. An aggregation keeps state
    for every timestamp in its task, so samples that need several partitions are repartitioned before grouping.
    """

    def aggregate(
        df: DataFrame, by: Sequence[str], low: str = "value", high: str = "value"
    ) -> DataFrame:
        copies = F.sum("copies") if "copies" in df.columns else F.count("*")
        return df.groupBy(*by, "time").agg(
            F.min(low).alias("low"), F.max(high).alias("high"), copies.alias("copies")
        )

    if not num_partitions:
        return aggregate(samples, keys).withColumns(split_by)
    # Salt with the input partition id and pre-aggregate, so a heavily duplicated timestamp does not skew one task.
    salted_keys = [*keys, "_reader"]
    segment_keys = [*keys, *split_by]
    salted = repartition_by_keys(
        samples.withColumn("_reader", F.spark_partition_id()),
        [*salted_keys, "time"],
        num_partitions,
    )
    return aggregate(
        repartition_by_keys(
            aggregate(salted, salted_keys).withColumns(split_by),
            segment_keys,
            num_partitions,
        ),
        segment_keys,
        "low",
        "high",
    )


def _aggregate_windows(samples: DataFrame, grid: Grid, zero_fill: bool) -> DataFrame:
    """Return each window's sample count, first and last samples and reset correction, per series and ``tick_no``.

    Segments are split so that all samples in a segment fall in the same range of windows, ``enters`` to ``leaves``.
    """
    us = F.unix_micros("time")
    range_us = F.lit(grid.end - grid.start + grid.lookback)
    slice_us = F.least(
        floor_div(range_us, _MIN_SLICES_PER_QUERY) + 1, F.lit(SLICE_SECONDS * MICROS)
    )
    split_by = {
        "enters": grid.first_tick_from(us),
        "leaves": grid.last_tick_until(us + grid.lookback),
    }
    in_range = between(samples, grid.start - grid.lookback, grid.end)
    if zero_fill:
        num_windows = F.max(grid.last_tick_no) + 1
    else:
        first_tick, last_tick = split_by.values()
        num_windows = F.least(
            F.sum(last_tick - first_tick + 1), F.max(last_tick) - F.min(first_tick) + 1
        )
    exploded = _explode_to_windows(
        _summarize_segments(in_range, grid.keys, split_by, slice_us, num_windows),
        grid,
        zero_fill,
    )

    def when_in_window(column: Column | str) -> Column:
        value = F.col(column) if isinstance(column, str) else column
        return F.when(F.col("tick_no").between(F.col("enters"), F.col("leaves")), value)

    # A reset between two segments applies only to the windows that contain both.
    entry_correction = F.when(
        F.col("tick_no") <= F.col("previous_leaves"), F.col("lost_on_entry")
    ).otherwise(0.0)
    samples_before = F.col("samples_so_far") - F.col("samples")
    return exploded.groupBy(*grid.keys, "tick_no").agg(
        or_zero(
            F.max(when_in_window("samples_so_far"))
            - F.min(when_in_window(samples_before))
        ).alias("samples"),
        F.min(when_in_window("first_us")).alias("first_us"),
        F.max(when_in_window("last_us")).alias("last_us"),
        F.min_by("first_value", when_in_window("first_us")).alias("first_value"),
        F.max_by("last_value", when_in_window("last_us")).alias("last_value"),
        F.sum(
            F.when(F.col("for_resets"), F.col("lost") + entry_correction).otherwise(0.0)
        ).alias("lost"),
    )


def _explode_to_windows(segments: DataFrame, grid: Grid, zero_fill: bool) -> DataFrame:
    """Explode each segment into rows with the ``tick_no`` of every window whose result depends on it.

    A window needs only its first segment, its last segment and any segments with resets, so this produces
    about two rows per tick regardless of how many steps the look-back spans. With ``zero_fill``, a segment
    is also emitted for adjacent empty windows, which gives every tick a row without a join.
    """
    first_tick = F.col("enters")
    last_tick = F.col("leaves")
    by_time = Window.partitionBy(*grid.keys).orderBy("first_us")
    is_reset = F.col("first_value") < F.col("value_before")
    with_neighbours = segments.withColumns(
        {
            "previous_leaves": F.lag(last_tick, 1, -1).over(by_time),
            "next_enters": F.coalesce(
                F.lead(first_tick).over(by_time), grid.last_tick_no + 1
            ),
            "samples_so_far": F.sum("samples").over(
                by_time.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "lost_on_entry": F.when(is_reset, F.col("value_before")).otherwise(0.0),
        }
    )

    def tick_range(first: Column, last: Column, for_resets: bool = False) -> Column:
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            F.lit(for_resets).alias("for_resets"),
        )

    has_resets = (F.col("lost") != 0) | (F.col("lost_on_entry") != 0)
    tick_ranges = F.array(
        tick_range(F.col("previous_leaves") + 1, last_tick),
        tick_range(first_tick, F.col("next_enters") - 1),
        tick_range(
            first_tick,
            F.when(has_resets, last_tick).otherwise(first_tick - 1),
            for_resets=True,
        ),
    )
    first, last = F.col("first"), F.col("last")
    if not zero_fill:
        first, last = F.greatest(first, first_tick), F.least(last, last_tick)
    max_ticks = grid.most_ticks if zero_fill else 0
    return explode_range(
        with_neighbours.select("*", F.inline(tick_ranges)),
        "tick_no",
        first,
        last,
        max_ticks,
    )


def _extrapolated_increase(window_start_us: Column, window_end_us: Column) -> Column:
    """Extrapolate a window's observed increase from its first and last samples to the window boundaries.

    If the gap at a boundary is large, the series is extrapolated by only half an average interval. It is
    never extrapolated back past the time at which the counter would have been 0.
    """
    samples = F.col("samples")
    first_value = F.col("first_value")
    delta = F.col("last_value") - first_value + F.col("lost")
    duration = (F.col("last_us") - F.col("first_us")) / MICROS
    avg_interval = F.try_divide(duration, samples - 1)

    def extrapolation_seconds(gap_us: Column) -> Column:
        gap = gap_us / MICROS
        return F.when(
            gap >= avg_interval * EXTRAPOLATION_THRESHOLD_INTERVALS, avg_interval / 2
        ).otherwise(gap)

    duration_to_zero = F.when(
        (delta > 0) & (first_value >= 0), duration * F.try_divide(first_value, delta)
    )
    duration_to_start = F.least(
        extrapolation_seconds(F.col("first_us") - window_start_us), duration_to_zero
    )
    duration_to_end = extrapolation_seconds(window_end_us - F.col("last_us"))
    factor = F.coalesce(
        F.try_divide(duration + duration_to_start + duration_to_end, duration),
        F.lit(1.0),
    )
    return F.when(samples >= 2, delta * factor).otherwise(0.0)

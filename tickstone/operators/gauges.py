"""Time series operators for gauges: as-of joins, alert rules, smoothing and outlier detection.

Each operator first deduplicates samples, keeping the maximum value per series and timestamp, and then
sorts only within time slices, as described in :mod:`tickstone.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.columns import or_zero, with_column_once
from tickstone.functions.times import (
    MICROS,
    floor_div,
    require_positive,
    seconds_between,
)
from tickstone.operators.downsample import deduplicate_samples
from tickstone.operators.ordering import explode_range, fill_forward, with_previous
from tickstone.operators.selection import Selection

# Weights as small as 2^-512 still fit in a double, and older contributions are negligible at that precision.
_HALF_LIVES_PER_BLOCK = 512
_SLICES_PER_HISTORY = 6


def as_of_join(left: Selection, right: Selection) -> DataFrame:
    """Add ``right_value`` to each left sample: the latest right value at or before it with the same label set.

    Both sides are unioned and the right values are forward-filled per label set, which avoids
    the row explosion of a range join.
    """
    label_key = labels.fingerprint(labels.label_set("labels")).alias("label_key")
    left_df = left.describe(deduplicate_samples(left.rows), label_key)
    right_df = deduplicate_samples(
        right.rows_with(label_key), ["label_key"]
    ).withColumnRenamed("value", "right_value")
    filled = fill_forward(
        left_df.unionByName(right_df, allowMissingColumns=True),
        ["label_key"],
        "right_value",
    )
    return filled.where(F.col("series_id").isNotNull()).select(
        "series_id", "time", "value", "right_value"
    )


def find_threshold_breaches(
    samples: DataFrame, threshold: float, for_seconds: int, max_gap_seconds: int
) -> DataFrame:
    """Find the runs in which a series stayed above ``threshold`` for at least ``for_seconds``.

    A sample at or below the threshold, or a gap over ``max_gap_seconds``, ends a run. Returns ``series_id``,
    ``started_at``, ``fired_at`` (the first sample to reach ``for_seconds``), ``ended_at``, ``samples`` and ``peak``.
    """
    lagged = with_previous(
        deduplicate_samples(samples), ["series_id"], ["time", "value"]
    )
    continues_run = (F.col("previous.value") > threshold) & (
        seconds_between("previous.time", "time") <= max_gap_seconds
    )
    started_at = (
        F.when(continues_run, None).otherwise(F.col("time")).alias("started_at")
    )
    above_threshold = lagged.where(F.col("value") > threshold).select(
        "series_id", "time", "value", started_at
    )
    is_firing = seconds_between("started_at", "time") >= for_seconds
    return (
        fill_forward(above_threshold, ["series_id"], "started_at")
        .groupBy("series_id", "started_at")
        .agg(
            F.min(F.when(is_firing, F.col("time"))).alias("fired_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("samples"),
            F.max("value").alias("peak"),
        )
        .where(F.col("fired_at").isNotNull())
    )


def with_ewma(samples: DataFrame, half_life_seconds: int) -> DataFrame:
    """Add ``smoothed``: an exponentially weighted moving average that decays by elapsed time, not sample count.

    The recurrence ``s = w * s_prev + (1 - w) * value`` expands to a sum in which each sample's
    contribution decays only with its age. This allows two passes: the first smooths each slice independently
    to derive the initial states, and the second smooths each slice again with its state as the first row.
    """
    half_life_us = require_positive("half-life", half_life_seconds) * MICROS
    time_us = F.unix_micros("time")
    value = F.col("value")
    deduped = deduplicate_samples(samples).withColumns(
        {"us": time_us, "slice": floor_div(time_us, half_life_us)}
    )
    initial_states = _compute_initial_states(
        _compute_slice_ewma(deduped, half_life_us), half_life_us
    )
    ewma_df = _compute_slice_ewma(
        deduped.unionByName(initial_states, allowMissingColumns=True), half_life_us
    )

    # Clamp to the running min and max so rounding errors cannot push the average outside the input range.
    running_window = Window.partitionBy("series_id", "slice").orderBy("us")
    lower = F.min(F.coalesce("lowest", value)).over(running_window)
    upper = F.max(F.coalesce("highest", value)).over(running_window)
    smoothed = F.least(F.greatest("smoothed", lower), upper).alias("smoothed")
    return ewma_df.select("series_id", "time", value, smoothed).where(
        F.col("time").isNotNull()
    )


def with_rolling_scores(
    samples: DataFrame, history_seconds: int, min_deviation: float
) -> DataFrame:
    """Compute each sample's z-score against the preceding ``history_seconds`` of its series, excluding itself.

    Adds ``history`` (the window's sample count), ``baseline`` (its mean) and ``score`` (the z-score,
    with the standard deviation floored at ``min_deviation``).

    Spark would recompute a sliding frame for every row, which is quadratic for a high-frequency series.
    Instead, each window is merged from partial aggregates: the remainder of the slice it starts in,
    the full slices that follow, and the earlier rows in the sample's own slice.
    """
    history_us = require_positive("history", history_seconds) * MICROS
    time_us = F.unix_micros("time")
    value = F.col("value")
    own_slice = F.col("own_slice")
    deduped = deduplicate_samples(samples).withColumn(
        "own_slice", floor_div(time_us * _SLICES_PER_HISTORY, history_us)
    )

    # Emit an expiry event (echo = 1) one window length after each sample, the last instant a window includes it.
    expiry_flag = F.col("echo")
    events = deduped.withColumn("echo", F.explode(F.lit([0, 1]))).withColumns(
        {
            "us": time_us + expiry_flag * history_us,
            "slice": own_slice + expiry_flag * _SLICES_PER_HISTORY,
        }
    )
    slice_moments = deduped.groupBy("series_id", own_slice).agg(
        _moments(value).alias("summary")
    )
    full_slice_moments = (
        explode_range(
            slice_moments, "slice", own_slice + 1, own_slice + (_SLICES_PER_HISTORY - 1)
        )
        .groupBy("series_id", "slice")
        .agg(_merge_moments(F.collect_list("summary")).alias("whole_slices"))
    )

    slice_window = Window.partitionBy("series_id", "slice")
    remaining_window = slice_window.orderBy(F.desc_nulls_first("us"))
    preceding_window = slice_window.orderBy("us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    partials = F.array(
        _moments(F.when(expiry_flag == 1, value), remaining_window),
        F.first("whole_slices").over(remaining_window),
        _moments(F.when(expiry_flag == 0, value), preceding_window),
    )
    partials_df = (
        events.unionByName(full_slice_moments, allowMissingColumns=True)
        .withColumn("parts", partials)
        .where(expiry_flag == 0)
    )
    history = F.col("history")
    stddev = F.greatest(F.sqrt(history["variance"]), F.lit(min_deviation))
    return with_column_once(
        partials_df, "history", _merge_moments(F.col("parts"))
    ).select(
        "series_id",
        "time",
        value,
        history["size"].alias("history"),
        history["mean"].alias("baseline"),
        F.try_divide(value - history["mean"], stddev).alias("score"),
    )


def _decay_factor(elapsed_us: Column, half_life_us: int) -> Column:
    return F.pow(0.5, elapsed_us / half_life_us)


def _compute_slice_ewma(samples: DataFrame, half_life_us: int) -> DataFrame:
    """Add ``smoothed``, the EWMA computed independently within each slice. Slices are one half-life long."""
    time_us, value = F.col("us"), F.col("value")
    running_window = Window.partitionBy("series_id", "slice").orderBy(time_us)
    first_value = F.first(value).over(running_window)
    decay_from_slice_start = _decay_factor(F.pmod(time_us, half_life_us), half_life_us)
    contribution = or_zero(
        (value - first_value)
        * (
            1
            - _decay_factor(time_us - F.lag(time_us).over(running_window), half_life_us)
        )
    )
    return samples.withColumn(
        "share", contribution / decay_from_slice_start
    ).withColumn(
        "smoothed",
        first_value + F.sum("share").over(running_window) * decay_from_slice_start,
    )


def _compute_initial_states(ewma_df: DataFrame, half_life_us: int) -> DataFrame:
    """Return the EWMA state preceding each slice except a series' first, as a ``value`` at time ``us``.

    ``lowest`` and ``highest`` are the running min and max at that point. To keep weights within the range of
    a double, the cumulative sum over slices restarts in each block (``era``) and adds in the previous block.
    """
    time_us = F.col("us")
    block_us = _HALF_LIVES_PER_BLOCK * half_life_us
    slices = ewma_df.groupBy("series_id", "slice").agg(
        F.min_by("value", time_us).alias("first_value"),
        F.max_by("smoothed", time_us).alias("smoothed"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.max(time_us).alias("us"),
    )
    series_window = Window.partitionBy("series_id").orderBy("era", "slice")
    # Each slice's EWMA was seeded with its first value. Subtracting that term leaves the slice's own contribution.
    seed_term = or_zero(
        F.col("first_value")
        * _decay_factor(time_us - F.lag(time_us).over(series_window), half_life_us)
    )
    decay_to_block_end = _decay_factor(
        block_us - F.pmod(time_us, block_us), half_life_us
    )
    block_sum = F.sum("share").over(
        Window.partitionBy("series_id", "era").orderBy("slice")
    )
    prev_block_sum = F.sum("share").over(
        Window.partitionBy("series_id").orderBy("era").rangeBetween(-1, -1)
    )
    return (
        slices.withColumn("era", floor_div(time_us, block_us))
        .withColumn("share", (F.col("smoothed") - seed_term) * decay_to_block_end)
        .select(
            "series_id",
            time_us,
            (
                (block_sum + or_zero(prev_block_sum) * 0.5**_HALF_LIVES_PER_BLOCK)
                / decay_to_block_end
            ).alias("value"),
            F.min("lowest").over(series_window).alias("lowest"),
            F.max("highest").over(series_window).alias("highest"),
            F.lead("slice").over(series_window).alias("slice"),
        )
        .where(F.col("slice").isNotNull())
    )


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    statistics = {
        "size": F.count(value),
        "mean": F.avg(value),
        "variance": F.var_pop(value),
    }
    return F.struct(
        *(
            (stat.over(window) if window else stat).alias(name)
            for name, stat in statistics.items()
        )
    )


def _merge_moments(partials: Column) -> Column:
    """Merge an array of partial moments using the pairwise algorithm of Chan, Golub and LeVeque."""

    def merge(acc: Column, partial: Column) -> Column:
        size = acc["size"] + partial["size"]
        weight = partial["size"] / size
        delta = partial["mean"] - acc["mean"]
        variance = (acc["variance"] + weight * delta * delta) * (1 - weight) + partial[
            "variance"
        ] * weight
        merged = F.struct(
            size.alias("size"),
            (acc["mean"] + weight * delta).alias("mean"),
            variance.alias("variance"),
        )
        return (
            F.when(or_zero(partial["size"]) == 0, acc)
            .when(acc["size"] == 0, partial)
            .otherwise(merged)
        )

    return F.aggregate(F.slice(partials, 2, F.size(partials)), partials[0], merge)

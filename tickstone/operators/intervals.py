"""Overlap joins and aggregations between two sets of time intervals, matched by key.

An interval is a row with ``start`` and ``end`` timestamps. Two intervals overlap if their intersection has
positive length, so adjacent intervals do not overlap, and an empty interval overlaps nothing.

:func:`overlap_join` returns the pairs. If only totals are needed, :func:`overlap_totals` computes them without
generating pairs, which keeps the work linear when a large service has an outage during a large incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.times import MICROS, MINUTE, floor_div, seconds_between
from tickstone.operators.joins import GroupLookup
from tickstone.operators.ordering import with_running_totals
from tickstone.session import materialize

BLOCK_INTERVALS = 4096

# The finest bins span 2^26 microseconds, about a minute. Each level is 4 times as wide; the last fits any interval.
_FINEST_BITS = 26
_BITS_PER_LEVEL = 2
_WIDTHS_US = tuple(2**bits for bits in range(_FINEST_BITS, 63, _BITS_PER_LEVEL))

# Summing many timestamps overflows 64 bits, and doubles would lose microsecond precision.
_EXACT_DECIMAL_TYPE = "decimal(19,0)"


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_intervals: int = BLOCK_INTERVALS,
) -> DataFrame:
    """Return one row per overlapping pair, with the columns of both sides and their ``shared_seconds``.

    The right endpoints are renamed to ``right_start`` and ``right_end``. Apart from the endpoints and keys, the
    two sides must not share column names. Both sides are scanned several times.

    Each interval is assigned to the finest level whose bins are at least as wide as the interval, so it spans at
    most two bins. A pair is matched at the level of its longer interval, in the bin where the overlap starts. An
    interval therefore has at most two copies per level in use, regardless of its length. A bin with more than
    ``block_intervals`` on either side is split into tiles, which are distributed across tasks.
    """
    bin_keys = [*keys, "_width", "_bin", "_longer"]
    sides = {"left": _with_bin_width(left), "right": _with_bin_width(right)}
    # Safe to collect: there is only one distinct width per level.
    widths = {
        name: [width for (width,) in side.select("_own").distinct().collect()]
        for name, side in sides.items()
    }
    left_binned = _explode_to_bins(sides["left"], "left", "right", widths["right"])
    right_binned = _explode_to_bins(sides["right"], "right", "left", widths["left"])

    is_left = F.col("_is_left")
    tagged = left_binned.select(*bin_keys, F.lit(True).alias("_is_left")).union(
        right_binned.select(*bin_keys, F.lit(False))
    )
    bin_counts = tagged.groupBy(*bin_keys).agg(
        F.count_if(is_left).alias("_lefts"), F.count_if(~is_left).alias("_rights")
    )
    shared_bins = materialize(bin_counts.where(F.least("_lefts", "_rights") > 0))
    bin_lookup = GroupLookup(shared_bins, bin_keys, F.greatest("_lefts", "_rights"))
    block_counts = [
        F.ceil(F.col(f"_{name}s") / block_intervals).alias(f"_{name}_blocks")
        for name in sides
    ]

    def explode_to_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_block = F.pmod(
            F.xxhash64(F.to_json(F.struct(*df.columns))), f"_{this_side}_blocks"
        )
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"_{other_side}_blocks") - 1)
        )
        with_block_counts = bin_lookup.attach(df, *block_counts)
        return with_block_counts.select(
            *df.columns,
            this_block.alias(f"_{this_side}_block"),
            other_blocks.alias(f"_{other_side}_block"),
        )

    tile_keys = [*bin_keys, "_left_block", "_right_block"]
    right_tiled = explode_to_tiles(right_binned, "right", "left").withColumnsRenamed(
        {"start": "right_start", "end": "right_end"}
    )
    overlap_start = F.greatest("start", "right_start")
    overlap_end = F.least("end", "right_end")
    overlap_starts_in_bin = (overlap_start < overlap_end) & (
        _bin_index(overlap_start) == F.col("_bin")
    )
    pairs = (
        explode_to_tiles(left_binned, "left", "right")
        .join(right_tiled, tile_keys)
        .where(overlap_starts_in_bin)
    )
    return pairs.withColumn(
        "shared_seconds", seconds_between(overlap_start, overlap_end)
    ).drop(*tile_keys[len(keys) :])


def overlap_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return every left row with totals over the right intervals that overlap it, or zeros if there are none.

    ``overlaps`` counts those intervals, and each named entry in ``conditions`` counts the ones that satisfy it.
    ``overlap_seconds`` sums the overlap durations, and ``covered_seconds`` is the time covered by at least one.
    ``left`` is scanned twice.

    Each total is the difference between the per-key running totals at the interval's two endpoints.
    """
    conditions = {"overlaps": F.lit(True), **conditions}
    timeline = GroupLookup(
        materialize(_build_timeline(left, right, keys, conditions)),
        [*keys, "_time"],
        F.col("probes"),
    )

    def with_endpoint_totals(df: DataFrame, endpoint: str, event: str) -> DataFrame:
        totals = F.struct(
            "shared_us",
            "covered_us",
            *(F.col(f"{name}_{event}").alias(name) for name in conditions),
        )
        return timeline.attach(
            df.withColumn("_time", F.col(endpoint)),
            totals.alias(f"_at_{endpoint}"),
            how="left",
        )

    def endpoint_delta(field: str) -> Column:
        return or_zero(
            F.when(
                F.col("start") < F.col("end"),
                F.col(f"_at_end.{field}") - F.col(f"_at_start.{field}"),
            )
        )

    return with_endpoint_totals(
        with_endpoint_totals(left, "start", "ended"), "end", "begun"
    ).select(
        *left.columns,
        *(endpoint_delta(name).alias(name) for name in conditions),
        (endpoint_delta("shared_us").cast("double") / MICROS).alias("overlap_seconds"),
        (endpoint_delta("covered_us").cast("double") / MICROS).alias("covered_seconds"),
    )


def _build_timeline(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    conditions: dict[str, Column],
) -> DataFrame:
    """Compute sweep-line running totals for each key and ``_time`` at which a left interval starts or ends.

    ``probes`` counts the left endpoints at that time. For each condition, ``begun`` counts the right intervals
    that started strictly before that time, and ``ended`` counts those that ended at or before it.
    """
    step = F.col("step")
    left_endpoints = left.select(
        *keys, F.explode(F.array("start", "end")).alias("_time"), F.lit(0).alias("step")
    )
    right_endpoints = right.where(F.col("start") < F.col("end")).select(
        *keys,
        *(condition.alias(name) for name, condition in conditions.items()),
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("_time", "step"),
    )
    counts = {
        f"{name}_{event}": F.count_if(F.col(name) & (step == sign))
        for name in conditions
        for event, sign in (("begun", 1), ("ended", -1))
    }
    events = materialize(
        left_endpoints.unionByName(right_endpoints, allowMissingColumns=True)
        .groupBy(*keys, "_time")
        .agg(
            F.count_if(step == 0).alias("probes"),
            *(count.alias(f"{name}_now") for name, count in counts.items()),
        )
    )

    # For a step function f that changes by d(i) at times t(i), the integral up to t is f(t) * t - sum(d(i) * t(i)).
    def multiply_by_time(value: Column) -> Column:
        return value.cast(_EXACT_DECIMAL_TYPE) * F.unix_micros("_time").cast(
            _EXACT_DECIMAL_TYPE
        )

    active_count, active_delta = (
        F.col(f"overlaps_begun{suffix}") - F.col(f"overlaps_ended{suffix}")
        for suffix in ("", "_now")
    )
    is_covered, was_covered = (
        (count > 0).cast("int") for count in (active_count, active_count - active_delta)
    )
    increments = {name: F.col(f"{name}_now") for name in counts} | {
        "shared_us": multiply_by_time(active_delta)
    }
    running_totals = materialize(
        with_running_totals(events, keys, ["_time"], MINUTE, **increments)
    )
    running_totals = with_running_totals(
        running_totals,
        keys,
        ["_time"],
        MINUTE,
        covered_us=multiply_by_time(is_covered - was_covered),
    )
    return running_totals.where(F.col("probes") > 0).select(
        *keys,
        "_time",
        "probes",
        (multiply_by_time(active_count) - F.col("shared_us")).alias("shared_us"),
        (multiply_by_time(is_covered) - F.col("covered_us")).alias("covered_us"),
        *(
            (F.col(f"{name}_begun") - F.col(f"{name}_begun_now")).alias(f"{name}_begun")
            for name in conditions
        ),
        *(f"{name}_ended" for name in conditions),
    )


def _with_bin_width(intervals: DataFrame) -> DataFrame:
    """Drop empty intervals and add ``_own``, the smallest bin width that fits each interval."""
    length_us = F.try_subtract(F.unix_micros("end"), F.unix_micros("start"))
    candidate_widths = (F.when(length_us <= width, width) for width in _WIDTHS_US)
    bin_width = F.coalesce(*candidate_widths, F.lit(_WIDTHS_US[-1]))
    return intervals.where(F.col("start") < F.col("end")).withColumn("_own", bin_width)


def _explode_to_bins(
    intervals: DataFrame, this_side: str, other_side: str, other_widths: Sequence[int]
) -> DataFrame:
    """Explode each interval into bins at its own level and at the other side's levels where it is the shorter one.

    When two intervals are at the same level, the left one is treated as ``_longer``.
    """

    def level_struct(width: Column, longer_side: str) -> Column:
        return F.struct(
            width.cast("bigint").alias("_width"), F.lit(longer_side).alias("_longer")
        )

    min_other_width = F.col("_own") + int(this_side == "left")
    other_levels = (
        F.when(min_other_width <= width, level_struct(F.lit(width), other_side))
        for width in other_widths
    )
    by_level = intervals.select(
        "*",
        F.inline(
            F.array_compact(
                F.array(level_struct(F.col("_own"), this_side), *other_levels)
            )
        ),
    )
    return by_level.withColumn(
        "_bin",
        F.explode(F.sequence(_bin_index(F.col("start")), _bin_index(F.col("end")))),
    ).drop("_own")


def _bin_index(time: Column) -> Column:
    return floor_div(F.unix_micros(time), F.col("_width"))

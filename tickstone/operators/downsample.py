"""Downsampling to one value per timestamp, step or series.

Timestamp ties are broken by the largest value, so results do not depend on row order. All of these
operators are plain aggregations, so Spark can partially aggregate in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.times import Grid, floor_div, step_start
from tickstone.operators.ordering import explode_range
from tickstone.operators.selection import between


def latest_sample(time: str = "time", value: str = "value") -> Column:
    """Return an aggregate expression for a group's latest sample, as a struct of ``time`` and ``value``."""
    return F.max(F.struct(F.col(time).alias("time"), F.col(value).alias("value")))


def deduplicate_samples(
    samples: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Deduplicate samples by ``keys`` and ``time``, keeping the largest ``value``."""
    return samples.groupBy(*keys, "time").agg(F.max("value").alias("value"))


def latest(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each series' latest ``time`` and ``value`` as of the grid's end, with no staleness limit."""
    in_range = between(samples, None, grid.end)
    return (
        in_range.groupBy(*grid.keys)
        .agg(latest_sample().alias("latest"))
        .select(*grid.keys, "latest.*")
    )


def last_per_step(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each series' last ``value`` in every non-empty step, with the step's start time as ``tick``.

    Steps are aligned to a fixed origin, so a graph keeps its shape when the query range shifts.
    """
    return (
        between(samples, grid.start, grid.end)
        .groupBy(*grid.keys, step_start("time", grid.step).alias("tick"))
        .agg(latest_sample()["value"].alias("value"))
    )


def nearest_per_tick(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return the ``row_time`` and ``value`` of the nearest sample within 1.5 steps, per series and ``tick``.

    ``samples`` must have one row per series and time. Ties go to the earlier sample. Each sample is
    exploded only to the ticks within that tolerance (at most four), which avoids a range join.
    """
    us = F.unix_micros("time")
    tolerance = floor_div(F.lit(grid.step * 3), 2)
    exploded = explode_range(
        samples,
        "tick_no",
        grid.first_tick_from(us - tolerance),
        grid.last_tick_until(us + tolerance),
    )
    tick_us = grid.tick_us(F.col("tick_no"))
    distance_key = F.abs(us - tick_us) * 2 + (us > tick_us).cast("bigint")
    return exploded.groupBy(*grid.keys, F.timestamp_micros(tick_us).alias("tick")).agg(
        F.min_by("time", distance_key).alias("row_time"),
        F.min_by("value", distance_key).alias("value"),
    )

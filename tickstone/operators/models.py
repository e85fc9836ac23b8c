"""Capacity models. Each series or instance gets its own, fitted by aggregation and never gathered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.numbers import is_finite
from tickstone.functions.times import (
    DAY,
    HOUR,
    MICROS,
    floor_div,
    seconds_between,
    timestamp,
    window_start,
)
from tickstone.operators.downsample import deduplicate_samples
from tickstone.session import materialize

# A mean is an outlier if the rough fit misses it this many times as far as it usually misses.
_OUTLIER_RESIDUAL_FACTOR = 8


def fit_linear_trend(samples: DataFrame, project_to: datetime) -> DataFrame:
    """Per series: its ``samples``, the least-squares ``slope_per_day``, and the line's ``projected`` value."""
    day = _days_since(project_to)
    value = F.col("value")
    slope = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.regr_slope(value, day)
    )
    return (
        deduplicate_samples(samples)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("samples"),
            slope.alias("slope_per_day"),
            (F.avg(value) - slope * F.avg(day)).alias("projected"),
        )
    )


def fit_daily_rhythm(samples: DataFrame, origin: datetime) -> DataFrame:
    """Per series, the model ``value = levels[hour of day] + slope_per_day * days``, and its ``samples``.

    Days count from ``origin``. The fit is least squares on the hourly means that are no outliers. The
    slope is measured within each hour of the day, where the rhythm cannot bias it. ``level`` stands in
    for the hours of the day that had no samples.
    """
    series = Window.partitionBy("series_id")
    day = F.col("day")
    value = F.col("value")
    hourly_means = (
        deduplicate_samples(samples)
        .groupBy(
            "series_id",
            window_start("time", HOUR).alias("hour_start"),
            _hour_of_day().alias("hour"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.avg(_days_since(origin)).alias("day"),
            F.avg(value).alias("value"),
        )
        .withColumn("samples", F.sum("samples").over(series))
    )
    per_hour = (
        _drop_outliers(hourly_means)
        .groupBy("series_id", "samples", "hour")
        .agg(
            F.avg(day).alias("mean_day"),
            F.avg(value).alias("mean_value"),
            F.regr_sxx(value, day).alias("day_spread"),
            F.regr_sxy(value, day).alias("joint_spread"),
        )
    )
    slope = or_zero(
        F.try_divide(
            F.sum("joint_spread").over(series), F.sum("day_spread").over(series)
        )
    )
    level = F.col("mean_value") - F.col("slope_per_day") * F.col("mean_day")
    return (
        per_hour.withColumn("slope_per_day", slope)
        .groupBy("series_id", "samples", "slope_per_day")
        .agg(
            F.avg(level).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("hour", level))).alias("levels"),
        )
    )


def backtest_daily_rhythm(
    samples: DataFrame, held_out_from: datetime, min_samples: int
) -> DataFrame:
    """The ``actual`` and ``predicted`` value of each later sample, by a model of the earlier ones alone."""
    held_out = F.col("time") >= timestamp(held_out_from)
    fitted = fit_daily_rhythm(samples.where(~held_out), held_out_from).where(
        F.col("samples") >= min_samples
    )
    level = F.coalesce(F.col("levels")[_hour_of_day()], "level")
    predicted = level + F.col("slope_per_day") * _days_since(held_out_from)
    return (
        deduplicate_samples(samples.where(held_out))
        .join(materialize(fitted), "series_id")
        .select(
            "series_id",
            "time",
            F.col("value").alias("actual"),
            _finite_or_zero(predicted).alias("predicted"),
        )
    )


def backtest_load_model(
    traffic: DataFrame,
    load: DataFrame,
    key: str,
    window_seconds: int,
    held_out: Column,
    min_examples: int,
) -> DataFrame:
    """Predict each key's load from its calls in the ``held_out`` windows, having learnt from the others.

    ``traffic`` has ``calls`` and ``load`` has ``actual``, each per key and ``window_start``. Incidents
    raise the load without traffic and counter glitches do the reverse, which ruins least squares. So
    calls are replaced by the median of three neighbouring windows, and the line is Tukey's resistant
    one, through the medians of the quietest and the busiest third of the examples.
    """
    second = F.unix_seconds("window_start")
    neighbours = (
        Window.partitionBy(key)
        .orderBy(second)
        .rangeBetween(-window_seconds, window_seconds)
    )
    nearby = F.sort_array(F.collect_list("calls").over(neighbours))
    steadied = traffic.withColumn(
        "steady_calls", F.element_at(nearby, F.ceil(F.size(nearby) / 2).cast("int"))
    )
    examples = steadied.join(load, [key, "window_start"]).withColumn(
        "held_out", held_out
    )

    whole_key = Window.partitionBy(key)
    calls = F.col("steady_calls")
    known = F.when(~F.col("held_out"), F.col("actual"))
    third = F.ntile(3).over(Window.partitionBy(key, "held_out").orderBy(calls, second))

    def change_across_thirds(column: Column) -> Column:
        quiet, busy = (
            F.median(F.when(F.col("third") == number, column)).over(whole_key)
            for number in (1, 3)
        )
        return busy - quiet

    slope = F.greatest(
        F.try_divide(change_across_thirds(known), change_across_thirds(calls)),
        F.lit(0.0),
    )
    on_line = F.col("slope") * calls + F.median(known - F.col("slope") * calls).over(
        whole_key
    )
    within_experience = F.least(
        F.greatest(on_line, F.min(known).over(whole_key)), F.max(known).over(whole_key)
    )
    return (
        examples.withColumn("third", F.when(~F.col("held_out"), third))
        .withColumns({"slope": slope, "examples": F.count(known).over(whole_key)})
        .withColumn("predicted", _finite_or_zero(within_experience))
        .where(F.col("held_out") & (F.col("examples") >= min_examples))
        .select(key, "window_start", "calls", "actual", "predicted")
    )


def _drop_outliers(hourly_means: DataFrame) -> DataFrame:
    """Leave out the means that lie far from a rough fit by medians, which a stray reading cannot move."""
    series = Window.partitionBy("series_id")
    same_hour = Window.partitionBy("series_id", "hour")
    day, value = F.col("day"), F.col("value")
    rise, run = (
        column - F.lag(column).over(same_hour.orderBy(day)) for column in (value, day)
    )
    without_growth = value - or_zero("rough_slope") * day
    return (
        hourly_means.withColumn("daily_change", rise / run)
        .withColumn("rough_slope", F.median("daily_change").over(series))
        .withColumn(
            "miss", F.abs(without_growth - F.median(without_growth).over(same_hour))
        )
        .withColumn(
            "fits",
            F.col("miss") <= F.median("miss").over(series) * _OUTLIER_RESIDUAL_FACTOR,
        )
        .where("fits")
    )


def _days_since(origin: datetime) -> Column:
    return seconds_between(timestamp(origin), "time") / DAY


def _hour_of_day() -> Column:
    return F.pmod(floor_div(F.unix_micros("time"), HOUR * MICROS), 24)


def _finite_or_zero(number: Column) -> Column:
    """Sums of values near the largest double overflow; a prediction is finite even then."""
    return F.when(is_finite(number), number).otherwise(0.0)

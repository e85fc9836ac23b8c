"""Data quality checks for stored metrics: reporting gaps, series churn, malformed histograms and unused metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.buckets import normalize_bounds
from tickstone.functions.columns import or_zero, total
from tickstone.functions.numbers import is_finite
from tickstone.functions.times import MICROS, seconds_between, timestamp, window_start
from tickstone.operators.catalog import query_names
from tickstone.operators.ordering import with_previous
from tickstone.operators.selection import MetricTables, Selection, get_sample_times
from tickstone.operators.sessions import aggregate_partial_sessions
from tickstone.schemas import HISTOGRAM
from tickstone.session import materialize


def find_reporting_gaps(
    samples: DataFrame, end_time: datetime, min_seconds: int, usual_multiple: int
) -> DataFrame:
    """Find gaps in each series that exceed both ``min_seconds`` and ``usual_multiple`` times its median interval.

    A gap from the last sample to ``end_time`` has a null ``gap_end``. Long gaps can only occur
    between partial sessions, so individual samples are sorted only for series that have such a gap.
    """
    next_start = F.lead("start").over(Window.partitionBy("series_id").orderBy("start"))
    gap_us = F.unix_micros(F.coalesce("gap_end", timestamp(end_time))) - F.unix_micros(
        "gap_start"
    )
    gaps = materialize(
        aggregate_partial_sessions(samples, ["series_id"], min_seconds)
        .select(
            "series_id", F.col("end").alias("gap_start"), next_start.alias("gap_end")
        )
        .where(gap_us > min_seconds * MICROS)
    )
    median_intervals = compute_median_intervals(
        samples.join(gaps, "series_id", "left_semi")
    )
    return (
        gaps.join(median_intervals, "series_id")
        .where(gap_us > F.col("usual_us") * usual_multiple)
        .withColumns(
            {
                "gap_seconds": gap_us / MICROS,
                "usual_seconds": F.col("usual_us") / MICROS,
            }
        )
        .drop("usual_us")
    )


def compute_median_intervals(samples: DataFrame) -> DataFrame:
    """Return ``usual_us``, the lower median sample interval, for each series with at least three distinct timestamps.

    The median aggregate buffers one count per distinct interval. Intervals sum to the series' time span, so
    their cardinality is bounded regardless of sample rate: under 420,000 in a day.
    """
    intervals = (
        with_previous(
            samples.select("series_id", "time").distinct(), ["series_id"], ["time"]
        )
        .withColumn("us", F.unix_micros("time") - F.unix_micros("previous.time"))
        .groupBy("series_id")
        .agg(
            F.count("us").alias("known"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY us)").alias("usual_us"),
        )
    )
    return intervals.where(F.col("known") >= 2).drop("known")


def count_rows_per_period(
    metrics: MetricTables, period_col: str, period_seconds: int
) -> DataFrame:
    """Count ``stored_rows`` per series and period across both fact tables, omitting empty periods."""
    period_start = window_start("time", period_seconds).alias(period_col)
    return (
        get_sample_times(metrics)
        .groupBy("series_id", period_start)
        .agg(F.count("*").alias("stored_rows"))
    )


def series_churn(
    metrics: MetricTables, period_col: str, period_seconds: int
) -> DataFrame:
    """Count the ``active``, ``appeared`` and ``vanished`` series per metric ``name`` and period.

    A series counts as ``appeared`` if absent from the previous period, and ``first_seen`` if absent from all earlier ones.
    """
    series_window = Window.partitionBy("series_id").orderBy(period_col)
    active_periods = count_rows_per_period(
        metrics, period_col, period_seconds
    ).withColumns(
        {
            "since": seconds_between(F.lag(period_col).over(series_window), period_col),
            "until": seconds_between(
                period_col, F.lead(period_col).over(series_window)
            ),
        }
    )
    return (
        active_periods.join(metrics.series.select("series_id", "name"), "series_id")
        .groupBy("name", period_col)
        .agg(
            F.count("*").alias("active"),
            F.count_if(~F.col("since").eqNullSafe(period_seconds)).alias("appeared"),
            F.count_if(~F.col("until").eqNullSafe(period_seconds)).alias("vanished"),
            F.count_if(F.col("since").isNull()).alias("first_seen"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )


def audit_histograms(metrics: MetricTables, overflow_one_in: int) -> DataFrame:
    """Validate each histogram series' bounds and count its rows with each type of defect.

    A row is ``overflow_heavy`` if more than one in ``overflow_one_in`` of its observations exceed
    the last bound, where quantile estimates are capped at that bound.
    """
    bounds = normalize_bounds("explicit_bounds")
    bounds_ok = (
        (F.size(bounds) > 0)
        & F.forall(bounds, is_finite)
        & (bounds == F.sort_array(F.array_distinct(bounds)))
    )
    series = metrics.series.where(F.col("type") == HISTOGRAM)
    counts = F.col("bucket_counts")
    has_buckets = F.size(counts) > 0
    overflow = total(F.slice(counts, F.col("bounds") + 1, F.size(counts)))
    checks = {
        "stored_rows": F.lit(True),
        "empty_rows": ~has_buckets,
        "wrong_length": has_buckets & (F.size(counts) != F.col("bounds") + 1),
        "wrong_count": has_buckets & (total(counts) != F.col("count")),
        "overflow_heavy": has_buckets & (overflow * overflow_one_in > F.col("count")),
    }
    check_counts = (
        Selection(series, metrics.histograms)
        .rows_with(F.size(bounds).alias("bounds"))
        .groupBy("series_id")
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    )
    bounds_status = series.select("series_id", bounds_ok.alias("bounds_ok"))
    return bounds_status.join(check_counts, "series_id", "left").fillna(0, list(checks))


def find_unused_metrics(metrics: MetricTables, queried_names: DataFrame) -> DataFrame:
    """Return the metrics not referenced by any ``query_name`` in ``queried_names``, with their storage usage."""
    row_counts = (
        get_sample_times(metrics)
        .groupBy("series_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    used_metrics = query_names(metrics.series).join(
        queried_names, "query_name", "left_semi"
    )
    total_rows = row_counts.agg(F.sum("stored_rows")).scalar()
    return (
        metrics.series.join(row_counts, "series_id", "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("series"),
            or_zero(F.sum("stored_rows")).alias("stored_rows"),
        )
        .join(used_metrics, "name", "left_anti")
        .withColumn("row_share", F.try_divide("stored_rows", total_rows))
    )


def find_metadata_mismatches(points: DataFrame, series: DataFrame) -> DataFrame:
    """Find each metadata ``field`` whose ``sent`` value differs from the ``stored`` one, per metric ``name``.

    The join key is ``series_key``. A series keeps the type, unit and description of its first point,
    so later changes are silently ignored and new points are interpreted using the original metadata.
    """
    fields = ("type", "unit", "description")
    sent_metadata = points.groupBy(
        "series_key", *(F.col(field).alias(f"sent_{field}") for field in fields)
    ).count()
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("stored"),
            F.col(f"sent_{field}").alias("sent"),
        )
        for field in fields
    )
    return (
        sent_metadata.join(series.fillna("", list(fields)), "series_key")
        .select("name", "series_id", "count", F.inline(F.array(*comparisons)))
        .where(F.col("stored") != F.col("sent"))
        .groupBy("name", "field", "stored", "sent")
        .agg(
            F.count_distinct("series_id").alias("series"),
            F.sum("count").alias("messages"),
        )
    )

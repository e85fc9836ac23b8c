"""Histogram queries: raw rows, classic series and quantiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import MINUTE, Grid, Span, timestamp, window_start
from tickstone.operators import histograms
from tickstone.operators.aggregate import aggregate_points
from tickstone.operators.selection import Selection, select_histograms
from tickstone.plans.fleet import (
    EVALUATION_TIME,
    NIGHT_SPAN,
    PERCENTILES,
    SERVICE,
    WEB_LATENCY,
)
from tickstone.sources.snapshot import Snapshot


def histogram_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid latency histogram rows in ``NIGHT_SPAN`` with their bucket bounds."""
    return (
        select_histograms(Snapshot(spark, data_dir), WEB_LATENCY)
        .during(NIGHT_SPAN)
        .rows_with("explicit_bounds")
    )


def range_hist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand histograms in ``NIGHT_SPAN`` into ``_bucket``, ``_sum`` and ``_count`` points in five-minute steps."""
    return _classic_histogram_series(
        select_histograms(Snapshot(spark, data_dir)).during(NIGHT_SPAN),
        window_start("time", 5 * MINUTE),
    )


def instant_hist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand histograms in the minute up to the evaluation time into ``_bucket``, ``_sum`` and ``_count`` points."""
    last_minute = Span(
        EVALUATION_TIME - timedelta(seconds=histograms.INSTANT_WINDOW_SECONDS),
        EVALUATION_TIME,
    )
    return _classic_histogram_series(
        select_histograms(Snapshot(spark, data_dir)).during(last_minute),
        timestamp(EVALUATION_TIME),
    )


def range_hist_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cumulative latency buckets by service and upper bound in five-minute steps."""
    latency = select_histograms(Snapshot(spark, data_dir), WEB_LATENCY).during(
        NIGHT_SPAN
    )
    rows = latency.rows_with(label(SERVICE), histograms.bound_texts())
    points = histograms.classic_points(
        rows.withColumn("tick", window_start("time", 5 * MINUTE)), "bucket"
    )
    return aggregate_points(points, [SERVICE, "le"])


def hist_bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's per-second observation rate between consecutive samples."""
    return histograms.bucket_rates(select_histograms(Snapshot(spark, data_dir)).rows)


def hist_quantile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 for each stored histogram row."""
    rows = select_histograms(Snapshot(spark, data_dir)).rows_with("explicit_bounds")
    return rows.select("series_id", "time", *histograms.row_quantiles(PERCENTILES))


def instant_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each histogram's p95 at the evaluation time, both cumulatively and over its latest interval."""
    return histograms.instant_quantile(
        select_histograms(Snapshot(spark, data_dir)), 0.95, Grid.at(EVALUATION_TIME)
    )


def range_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each histogram's p90 since the start of the series, in two-minute steps."""
    return histograms.range_quantile(
        select_histograms(Snapshot(spark, data_dir)),
        0.9,
        Grid.over(NIGHT_SPAN, 2 * MINUTE),
    )


def range_quantile_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each histogram's p95 from the deltas between consecutive samples, in one-minute steps."""
    return _range_p95_of_changes(select_histograms(Snapshot(spark, data_dir)))


def aggregate_of_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' delta-based p95 latency by service to show the typical and worst instance."""
    latency = select_histograms(Snapshot(spark, data_dir), WEB_LATENCY)
    return aggregate_points(
        latency.describe(_range_p95_of_changes(latency), label(SERVICE)), [SERVICE]
    )


def _range_p95_of_changes(selection: Selection) -> DataFrame:
    return histograms.range_quantile(
        selection, 0.95, Grid.over(NIGHT_SPAN, MINUTE), of_changes=True
    )


def _classic_histogram_series(selection: Selection, tick: Column) -> DataFrame:
    points = histograms.classic_points(
        selection.rows_with("name", histograms.bound_texts()).withColumn("tick", tick)
    )
    return points.select(
        "series_id",
        F.concat_ws("_", "name", "component").alias("name"),
        "le",
        "tick",
        "value",
    )

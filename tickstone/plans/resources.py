"""Plans for analysing and forecasting CPU, heap and storage volume usage."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import MINUTE, Span, window_start
from tickstone.operators import gauges, models, shapes, traffic
from tickstone.operators.selection import select_counters, select_gauges
from tickstone.plans.fleet import (
    CPU_BUSY,
    HEAP_LIMIT,
    HEAP_USED,
    INSTANCE,
    NIGHT_SPAN,
    VOLUME_USED,
    WEB_CALLS,
)
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.table import Table

VOLUME_HISTORY_SPAN = Span(datetime(2025, 5, 19, tzinfo=UTC), NIGHT_SPAN.end)
MEAN_PROFILE_SCHEMA = "cluster int, members bigint, mean_profile array<double>"


def heap_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each heap sample by its process's last reported limit; a limit of 0 means unlimited."""
    snapshot = Snapshot(spark, data_dir)
    joined = gauges.as_of_join(
        select_gauges(snapshot, HEAP_USED), select_gauges(snapshot, HEAP_LIMIT)
    )
    renamed = joined.withColumnsRenamed(
        {"value": "used_bytes", "right_value": "limit_bytes"}
    )
    return renamed.withColumn(
        "ratio",
        F.when(F.col("limit_bytes") > 0, F.col("used_bytes") / F.col("limit_bytes")),
    )


def threshold_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when the alert "CPU load above 0.8 for five minutes" would have fired."""
    return gauges.find_threshold_breaches(
        _load_cpu_samples(spark, data_dir),
        0.8,
        for_seconds=5 * MINUTE,
        max_gap_seconds=5 * MINUTE,
    )


def gauge_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponentially weighted moving average of CPU load with a five-minute half-life."""
    return gauges.with_ewma(
        _load_cpu_samples(spark, data_dir), half_life_seconds=5 * MINUTE
    )


def gauge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU samples more than four standard deviations from their series' trailing 30-minute mean."""
    scored = gauges.with_rolling_scores(
        _load_cpu_samples(spark, data_dir), 30 * MINUTE, min_deviation=0.01
    )
    return scored.where((F.col("history") >= 10) & (F.abs("score") > 4)).drop("history")


def volume_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per storage volume to estimate daily growth and project usage one week ahead."""
    trends = models.fit_linear_trend(
        _load_volume_samples(spark, data_dir),
        VOLUME_HISTORY_SPAN.end + timedelta(weeks=1),
    )
    renamed = trends.withColumnsRenamed(
        {"slope_per_day": "bytes_per_day", "projected": "projected_bytes"}
    )
    return renamed.where(F.col("samples") >= 24)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a trend and daily seasonality forecast per storage volume, holding out the last day."""
    holdout_start = VOLUME_HISTORY_SPAN.end - timedelta(days=1)
    return models.backtest_daily_rhythm(
        _load_volume_samples(spark, data_dir), holdout_start, min_samples=72
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instances into four clusters by their normalized overnight CPU load profile in 30-minute steps."""
    profiles = shapes.build_normalized_profiles(
        _load_cpu_samples(spark, data_dir),
        NIGHT_SPAN.start,
        12,
        30 * MINUTE,
        min_span=0.001,
    )
    clustered = shapes.cluster_profiles(profiles, clusters=4)
    centroids = Table(
        spark, make_temp_path(spark, "mean-profiles"), MEAN_PROFILE_SCHEMA
    )
    centroids.replace(shapes.mean_profiles(clustered))
    distance = shapes.distance("profile", "mean_profile").alias("distance")
    with_centroids = clustered.join(F.broadcast(centroids.read()), "cluster")
    return with_centroids.select(
        "series_id", F.col("level").alias("mean_load"), "cluster", distance
    )


def cpu_from_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each instance's CPU load from its call count, holding out every fifth five-minute window."""
    snapshot = Snapshot(spark, data_dir)
    window_seconds = 5 * MINUTE
    window_col = window_start("time", window_seconds).alias("window_start")
    calls = traffic.aggregate_call_totals(
        select_counters(snapshot, WEB_CALLS).during(NIGHT_SPAN),
        [INSTANCE],
        window_start=window_col,
    )
    cpu_samples = (
        select_gauges(snapshot, CPU_BUSY)
        .during(NIGHT_SPAN)
        .rows_with(label(INSTANCE))
        .distinct()
    )
    cpu_load = cpu_samples.groupBy(INSTANCE, window_col).agg(
        F.avg("value").alias("actual")
    )
    is_holdout = F.unix_seconds("window_start") % (5 * window_seconds) == 0
    measured_calls = calls.where(F.col("measured") & (F.col(INSTANCE) != ""))
    return models.backtest_load_model(
        measured_calls, cpu_load, INSTANCE, window_seconds, is_holdout, min_examples=12
    )


def _load_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_gauges(Snapshot(spark, data_dir), CPU_BUSY).rows


def _load_volume_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        select_gauges(Snapshot(spark, data_dir), VOLUME_USED)
        .during(VOLUME_HISTORY_SPAN)
        .rows
    )

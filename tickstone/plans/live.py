"""Streaming plans that run each job over its full input table and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import coalesce_empty_array
from tickstone.functions.times import MINUTE
from tickstone.operators.label_index import Matcher
from tickstone.operators.selection import select_series, with_labels
from tickstone.plans.fleet import (
    BACKLOG,
    CPU_BUSY,
    HEAP_USED,
    INSTANCE,
    PEER,
    PEER_CALLS,
    SERVICE,
    WEB_LATENCY,
    format_labels,
)
from tickstone.schemas import COUNTER, GAUGE, HISTOGRAM
from tickstone.session import make_temp_path
from tickstone.sources.replay import replay
from tickstone.sources.snapshot import Snapshot
from tickstone.streaming.deadlines import WatermarkPolicy
from tickstone.streaming.ingest import CollectorStream, CurrentValues, PointDeduplicator
from tickstone.streaming.panels import (
    GaugePanel,
    QuantilePanel,
    RatePanel,
    SessionTracker,
)
from tickstone.streaming.silence import SilenceAlerts
from tickstone.streaming.thresholds import AlertRule, ThresholdAlerts
from tickstone.streaming.windows import WindowAggregator, evaluate_grace_periods

REPLAY_BATCHES = 3
GRACE_PERIODS = (0, 30, 2 * MINUTE, 10 * MINUTE, 60 * MINUTE)
ALERT_RULES = {
    "overloaded": AlertRule(CPU_BUSY, ">", 0.8, for_seconds=2 * MINUTE),
    "idle": AlertRule(CPU_BUSY, "<", 0.2, for_seconds=2 * MINUTE),
    "behind": AlertRule(BACKLOG, ">", 20, matchers=[Matcher(SERVICE, "!=", "")]),
}


def stream_collect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collector's accepted requests, rejected requests and published points per minute."""
    job = CollectorStream(spark, make_temp_path(spark, "collector"))
    job.catch_up(Snapshot(spark, data_dir).stream("export_requests"))
    return job.counts.current().select(job.counts.columns)


def stream_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queued points, dropping redeliveries and resends."""
    job = PointDeduplicator(spark, make_temp_path(spark, "distinct-points"))
    job.catch_up(Snapshot(spark, data_dir).stream("queue_messages"))
    bounds = coalesce_empty_array("bounds").alias("bounds")
    return job.points.read().select(
        "name", format_labels(), bounds, "timestamp_nano", "msg_id"
    )


def stream_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of each counter and gauge so instant queries can avoid scanning history."""
    job = CurrentValues(spark, make_temp_path(spark, "current-values"))
    job.catch_up(Snapshot(spark, data_dir).stream("queue_messages"))
    return job.read().withColumn("labels", format_labels())


def stream_gauge_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and maximum heap usage per service in five-minute steps."""
    snapshot = Snapshot(spark, data_dir)
    heap_series = select_series(snapshot.series, [GAUGE], HEAP_USED)
    job = GaugePanel(
        spark,
        make_temp_path(spark, "gauge-panel"),
        heap_series,
        SERVICE,
        step_seconds=5 * MINUTE,
    )
    job.catch_up(snapshot.stream("metric_samples"))
    series_count = F.col("count_value").cast("bigint").alias("series")
    return job.read().select(
        F.col("group").alias(SERVICE), "tick", "sum_value", "max_value", series_count
    )


def stream_sum_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calls per second to each peer service every minute, using a five-minute lookback."""
    snapshot = Snapshot(spark, data_dir)
    call_series = select_series(snapshot.series, [COUNTER], PEER_CALLS)
    job = RatePanel(
        spark,
        make_temp_path(spark, "rate-panel"),
        call_series,
        PEER,
        MINUTE,
        lookback_seconds=5 * MINUTE,
    )
    job.catch_up(snapshot.stream("metric_samples"))
    return job.read().withColumnRenamed("group", PEER)


def stream_latency_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency per series in ten-minute windows."""
    snapshot = Snapshot(spark, data_dir)
    latency_series = select_series(snapshot.series, [HISTOGRAM], WEB_LATENCY)
    job = QuantilePanel(
        spark,
        make_temp_path(spark, "quantile-panel"),
        latency_series,
        0.95,
        window_seconds=10 * MINUTE,
    )
    job.catch_up(snapshot.stream("metric_histograms"))
    return job.read().withColumnRenamed("quantile", "p95")


def stream_instance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each service instance's samples into uptime periods, splitting on gaps over ten minutes."""
    snapshot = Snapshot(spark, data_dir)
    job = SessionTracker(
        spark,
        make_temp_path(spark, "sessions"),
        with_labels(snapshot.series),
        INSTANCE,
        10 * MINUTE,
    )
    job.catch_up(snapshot.stream("metric_samples"))
    return job.read().withColumnRenamed("group", INSTANCE)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gauges per service and minute, emit once after a two-minute grace period, and count dropped points."""
    job_dir = make_temp_path(spark, "closed-windows")
    job = WindowAggregator(
        spark,
        job_dir,
        SERVICE,
        MINUTE,
        grace_seconds=2 * MINUTE,
        ahead_seconds=10 * MINUTE,
    )
    job.catch_up(_replay_queue(spark, data_dir, ends=True))
    return job.read().withColumnRenamed("group", SERVICE)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire an alert when a series has no messages for five minutes, and resolve it when messages resume."""
    job = SilenceAlerts(
        spark, make_temp_path(spark, "silence-alerts"), silence_seconds=5 * MINUTE
    )
    job.catch_up(_replay_queue(spark, data_dir, ends=False))
    return job.read().withColumns(
        {"labels": format_labels(), "bounds": coalesce_empty_array("bounds")}
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alert state changes for sustained high or low CPU load and for high service backlog."""
    watermark_policy = WatermarkPolicy(
        MINUTE, grace_seconds=2 * MINUTE, ahead_seconds=10 * MINUTE
    )
    job_dir = make_temp_path(spark, "threshold-alerts")
    job = ThresholdAlerts(
        spark, job_dir, ALERT_RULES, watermark_policy, stale_seconds=5 * MINUTE
    )
    job.catch_up(_replay_queue(spark, data_dir, ends=False))
    return job.read().withColumn("labels", format_labels())


def grace_period_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points and one-minute windows each service would lose under each candidate grace period."""
    messages = Snapshot(spark, data_dir).read("queue_messages")
    costs = evaluate_grace_periods(
        messages, SERVICE, MINUTE, GRACE_PERIODS, ahead_seconds=10 * MINUTE
    )
    return costs.withColumnRenamed("group", SERVICE)


def _replay_queue(spark: SparkSession, data_dir: str, ends: bool) -> DataFrame:
    return replay(
        Snapshot(spark, data_dir).read("queue_messages"),
        make_temp_path(spark, "replay"),
        REPLAY_BATCHES,
        ends,
    )

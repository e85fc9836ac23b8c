"""Approximate aggregations for cases where an exact result would need a row or counter per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label, with_name
from tickstone.functions.times import HOUR, MINUTE, seconds_between, format_utc_hour
from tickstone.operators import health, messages, sketches
from tickstone.operators.selection import select_gauges, with_labels
from tickstone.plans.fleet import PERCENTILES, SERVICE
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.table import Table

HOURLY_SKETCH_SCHEMA = (
    f"{SERVICE} string, hour_start timestamp, stored_rows bigint, sketch binary"
)


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's hourly and all-time active series counts by merging persisted hourly sketches."""
    snapshot = Snapshot(spark, data_dir)
    services = with_labels(snapshot.series).select("series_id", label(SERVICE))
    activity = health.count_rows_per_period(snapshot, "hour_start", HOUR).join(
        services, "series_id"
    )
    hourly_sketches = Table(
        spark, make_temp_path(spark, "series-sketches"), HOURLY_SKETCH_SCHEMA
    )
    hourly_sketches.replace(sketches.series_sketches(activity, [SERVICE, "hour_start"]))
    periods = hourly_sketches.read().withColumn(
        "period", F.explode(F.array(format_utc_hour("hour_start"), F.lit("all")))
    )
    return sketches.active_series(periods, [SERVICE, "period"])


def approx_gauge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each gauge's samples per service, for capacity planning."""
    samples = select_gauges(Snapshot(spark, data_dir)).rows_with("name", label(SERVICE))
    return samples.groupBy("name", SERVICE).agg(
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *sketches.quantile_estimates("value", PERCENTILES),
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's lag from event time to enqueue time; negative lag indicates a fast sender clock."""
    deduplicated = messages.deduplicate_messages(
        Snapshot(spark, data_dir).read("queue_messages")
    )
    points = messages.accepted(messages.decode_messages(deduplicated))
    lags = points.select(
        label(SERVICE), seconds_between("time", "enqueued_at").alias("lag")
    )
    return lags.groupBy(SERVICE).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("lag") > MINUTE).alias("late_messages"),
        F.count_if(F.col("lag") < 0).alias("early_messages"),
        *sketches.quantile_estimates("lag", {"p50_seconds": 0.5, "p99_seconds": 0.99}),
    )


def approx_heavy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: label values and metric names that appear in at least 1% of queue deliveries."""
    points = messages.accepted(
        messages.decode_messages(Snapshot(spark, data_dir).read("queue_messages"))
    )
    point_labels = points.select(with_name("labels", F.col("name")).alias("labels"))
    return sketches.find_frequent_labels(
        point_labels, share=0.01, tolerance=0.002
    ).withColumnRenamed("count", "deliveries")

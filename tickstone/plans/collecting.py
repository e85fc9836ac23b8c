"""Ingestion queries: validate export requests, publish them to the queue and decode queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.jobs.collector import Collector
from tickstone.operators import messages, requests
from tickstone.operators.deltas import accumulate_deltas
from tickstone.plans.fleet import format_labels
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import Store


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export request's validation status, rejection reason and accepted point count."""
    validated = _load_validated_requests(spark, data_dir)
    return validated.select(
        "request_id",
        "status",
        "reason",
        requests.accepted_point_count().alias("received"),
    )


def request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed counter, gauge and histogram points from accepted requests."""
    points = requests.flatten_points(_load_validated_requests(spark, data_dir))
    return points.select("request_id", "point_no", *requests.POINT_COLUMNS).drop(
        "labels"
    )


def request_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final labels of each accepted point, derived from its point and resource attributes."""
    points = requests.flatten_points(_load_validated_requests(spark, data_dir))
    return points.select(
        "request_id",
        "point_no",
        F.explode_outer("labels").alias("label", "label_value"),
    ).dropna()


def request_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per metric that the collector keeps, silently drops or silently stores incorrectly."""
    return requests.count_points_by_kind(_load_validated_requests(spark, data_dir))


def delta_to_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert delta sums to cumulative totals for use in rate and increase queries."""
    totals = accumulate_deltas(
        requests.flatten_points(_load_validated_requests(spark, data_dir))
    )
    return totals.withColumn("labels", format_labels())


def collect_wire_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on raw request bodies, and return each body's status and published totals."""
    collector = Collector(spark, make_temp_path(spark, "collector"))
    collector.collect_bodies(Snapshot(spark, data_dir).read("export_bodies"))
    return collector.receipts.read().select(
        F.col("request_id").alias("body_id"),
        "status",
        "received",
        "histogram_points",
        "label_count",
        "value_total",
    )


def collect_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the decoded requests, and read its messages back as the worker would."""
    collector = Collector(spark, make_temp_path(spark, "collector"))
    collector.collect_requests(Snapshot(spark, data_dir).read("export_requests"))
    published = messages.decode_messages(collector.queue.read()).withColumn(
        "labels", format_labels()
    )
    return published.select(
        *requests.POINT_COLUMNS,
        F.get_json_object("data", "$.trace_id").alias("trace_id"),
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded point from each queue message that conforms to the point schema."""
    points = messages.accepted(_load_decoded_messages(spark, data_dir))
    return points.withColumn("labels", format_labels()).select(
        "msg_id", *requests.POINT_COLUMNS
    )


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write permanently invalid queue messages to the dead-letter table with their reason and original payload."""
    dead_letters = Store(spark, make_temp_path(spark, "store")).dead_letters
    dead_letters.append(messages.dead_letters(_load_decoded_messages(spark, data_dir)))
    return dead_letters.read()


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(Snapshot(spark, data_dir).read("export_requests"))


def _load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(
        messages.deduplicate_messages(Snapshot(spark, data_dir).read("queue_messages"))
    )

"""Data quality checks for metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.times import HOUR, MINUTE
from tickstone.operators import health, messages
from tickstone.operators.expressions import parse_expressions
from tickstone.operators.selection import get_sample_times
from tickstone.plans.fleet import NIGHT_SPAN
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import with_series_key


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in ``NIGHT_SPAN`` longer than both five minutes and three times the series' median interval."""
    sample_times = get_sample_times(Snapshot(spark, data_dir), NIGHT_SPAN)
    return health.find_reporting_gaps(
        sample_times, NIGHT_SPAN.end, min_seconds=5 * MINUTE, usual_multiple=3
    )


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metric's active, new and vanished series per hour to identify labels that cause churn."""
    return health.series_churn(Snapshot(spark, data_dir), "hour_start", HOUR)


def histogram_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each histogram series for defects that cause queries to skip rows or return incorrect quantiles."""
    return health.audit_histograms(Snapshot(spark, data_dir), overflow_one_in=20)


def unused_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that no panel queries, with their storage usage."""
    snapshot = Snapshot(spark, data_dir)
    queried_metrics = parse_expressions(snapshot.read("panel_queries")).select(
        F.col("metric").alias("query_name")
    )
    return health.find_unused_metrics(snapshot, queried_metrics)


def ignored_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type, unit and description changes in the queue that will not be applied to stored series."""
    snapshot = Snapshot(spark, data_dir)
    decoded = messages.decode_messages(
        messages.deduplicate_messages(snapshot.read("queue_messages"))
    )
    points = messages.accepted(decoded).withColumn("series_key", messages.series_key())
    return health.find_metadata_mismatches(points, with_series_key(snapshot.series))

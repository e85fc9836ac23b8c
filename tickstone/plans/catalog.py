"""Catalog queries for series and label metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.jobs import publishing
from tickstone.operators import catalog
from tickstone.plans.fleet import WEB_CALLS, WEB_LATENCY, format_labels
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot

# A dashboard's match list. Entries must equal a stored name exactly, so the last two match nothing.
MATCHED_NAMES = (
    WEB_CALLS,
    WEB_LATENCY,
    "cache.hit.ratio",
    "web_call_seconds_bucket",
    "Heap_Used_Bytes",
)


def series_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct label sets for all metrics and for the metrics in a match list."""
    series = Snapshot(spark, data_dir).series
    all_series, matched_series = (
        catalog.list_series(series, names).select(
            F.lit(request).alias("request"), "name", format_labels()
        )
        for request, names in (("all", None), ("match", MATCHED_NAMES))
    )
    return all_series.unionByName(matched_series)


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every label key in use, numbered in sorted order."""
    return catalog.label_names(Snapshot(spark, data_dir).series)


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of every label, numbered in sorted order as in dashboard drop-downs."""
    return catalog.label_values(Snapshot(spark, data_dir).series)


def catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses of the three catalog endpoints, and read their elements back."""
    series = Snapshot(spark, data_dir).series
    output_dir = make_temp_path(spark, "catalog")
    for endpoint in publishing.ENDPOINTS:
        publishing.publish_catalog(series, f"{output_dir}/{endpoint}", endpoint)
    publishing.publish_catalog(
        series, f"{output_dir}/match", publishing.SERIES_ENDPOINT, MATCHED_NAMES
    )
    return publishing.read_catalog(spark, output_dir).withColumn(
        "labels", format_labels()
    )


def metric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric's stored types, which determine how queries on it are evaluated."""
    return catalog.summarize_metric_types(Snapshot(spark, data_dir).series)


def resolve_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every queryable name to its stored metric and histogram component."""
    series = Snapshot(spark, data_dir).series
    query_names = catalog.query_names(series).select("query_name").distinct()
    stored_types = catalog.summarize_metric_types(series).select(
        F.col("name").alias("base_name"), "types", "series"
    )
    resolved = catalog.resolve_names(query_names, series, "query_name")
    return resolved.join(stored_types, "base_name").select(
        *resolved.columns, "types", "series"
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label cardinality per metric, and how many series would remain if each label were dropped."""
    return catalog.label_cardinality(Snapshot(spark, data_dir).series)


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that cannot be aggregated safely because their series differ in type, unit or bucket bounds."""
    return catalog.find_metadata_conflicts(Snapshot(spark, data_dir).series)

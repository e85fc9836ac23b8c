"""Exports of historical data from the store, each returning a report on the written output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero, total
from tickstone.functions.numbers import finite_sum
from tickstone.functions.times import HOUR, MINUTE, from_nanos, window_start
from tickstone.jobs.exporting import export_history, write_wide_table
from tickstone.operators.requests import (
    METRIC_TYPE_BY_KIND,
    validate_requests,
    flatten_points,
)
from tickstone.plans.fleet import (
    BACKLOG,
    CPU_BUSY,
    TWO_WEEK_SPAN,
    HEAP_USED,
    INSTANCE,
    NIGHT_SPAN,
    WORKERS,
)
from tickstone.schemas import HISTOGRAM
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot


def store_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two weeks of history as export requests and summarize the accepted points per resource and hour."""
    requests = export_history(
        Snapshot(spark, data_dir), make_temp_path(spark, "history"), TWO_WEEK_SPAN
    )
    resource_metrics = F.col("resource_metrics")[0]
    resource_labels = F.transform(
        resource_metrics["resource"]["attributes"],
        lambda attr: F.concat_ws("=", attr.key, attr.value.string_value),
    )
    point_label_count = total(
        resource_metrics["scope_metrics"][0]["metrics"], _count_point_labels
    )
    validated = validate_requests(requests).withColumns(
        {"resource": F.sort_array(resource_labels), "own_labels": point_label_count}
    )
    hour_start = window_start(from_nanos(F.col("timestamp_nano")), HOUR).alias(
        "hour_start"
    )
    is_first_point = F.col("point_no") == 0
    return (
        flatten_points(validated)
        .groupBy("resource", hour_start)
        .agg(
            F.count_if(is_first_point).alias("requests"),
            F.count("*").alias("points"),
            F.count_if(F.col("type") == HISTOGRAM).alias("histogram_points"),
            F.count_distinct("name").alias("metrics"),
            F.sum(F.when(is_first_point, F.col("own_labels"))).alias("point_labels"),
            finite_sum("value").alias("value_total"),
            or_zero(F.sum(F.col("count").cast("double"))).alias("count_total"),
        )
    )


def instance_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of CPU, heap, backlog and workers per instance and minute, filling gaps up to ten minutes."""
    gauges = [CPU_BUSY, HEAP_USED, BACKLOG, WORKERS]
    output_dir = make_temp_path(spark, "instances")
    return write_wide_table(
        Snapshot(spark, data_dir),
        output_dir,
        gauges,
        INSTANCE,
        NIGHT_SPAN,
        MINUTE,
        10 * MINUTE,
    )


def _count_point_labels(metric: Column) -> Column:
    return F.size(
        F.flatten(
            F.coalesce(
                *(
                    metric[kind]["data_points"]["attributes"]
                    for kind in METRIC_TYPE_BY_KIND
                )
            )
        )
    )

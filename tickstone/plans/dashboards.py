"""Dashboard panel queries and exports in the dashboard response format."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label, label_list
from tickstone.functions.times import MINUTE, Grid, Span
from tickstone.jobs.dashboard import Dashboard, ingest, read_panels
from tickstone.operators import counters, panel_queries
from tickstone.operators.downsample import last_per_step
from tickstone.operators.expressions import parse_expressions
from tickstone.operators.selection import select_counters, select_gauges
from tickstone.plans.fleet import (
    EVALUATION_TIME,
    NIGHT_SPAN,
    PEER_CALLS,
    SERVICE,
    WEB_CALLS,
    format_labels,
)
from tickstone.session import materialize, make_temp_path
from tickstone.sources import exports
from tickstone.sources.snapshot import Snapshot

LIVE_PANEL_SPAN = Span(
    datetime(2025, 6, 2, 3, 20, tzinfo=UTC), datetime(2025, 6, 2, 3, 30, tzinfo=UTC)
)


def query_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each panel's expression into the components used by the query endpoints."""
    parsed = parse_expressions(
        Snapshot(spark, data_dir).read("panel_queries").select("query_id", "expr")
    )
    return parsed.withColumn("matchers", label_list("matchers")).drop("expr", "fault")


def serve_range_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each graph panel's range query with its own time range and step."""
    return _execute_panel_queries(spark, data_dir, panel_queries.RANGE_ENDPOINT)


def serve_instant_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each single-value panel's instant query at its own evaluation time."""
    return _execute_panel_queries(
        spark, data_dir, panel_queries.INSTANT_ENDPOINT
    ).withColumnRenamed("tick", "time")


def panel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each panel's full response in the dashboard format and read the result items back."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = make_temp_path(spark, "dashboard")
    Dashboard(spark, output_dir, snapshot).respond(
        snapshot.read("panel_queries"), f"{output_dir}/responses"
    )
    display_columns = {
        "labels": format_labels(),
        "time_micros": F.transform("samples.tick", F.unix_micros),
        "point_values": F.col("samples.value"),
    }
    return (
        read_panels(spark, f"{output_dir}/responses")
        .withColumns(display_columns)
        .drop("samples")
    )


def refused_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel queries rejected by the endpoints, with the reason and any expression error."""
    snapshot = Snapshot(spark, data_dir)
    validated = panel_queries.validate_queries(snapshot, snapshot.read("panel_queries"))
    rejected = validated.where(F.col("refusal").isNotNull())
    return rejected.select(
        "query_id", "endpoint", "expr", "refusal", "fault", "http_status"
    )


def panel_query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and stored rows each panel reads, to identify expensive panels and those with no data."""
    snapshot = Snapshot(spark, data_dir)
    validated = materialize(
        panel_queries.validate_queries(snapshot, snapshot.read("panel_queries"))
    )
    return panel_queries.query_costs(snapshot, validated)


def vector_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``increase(peer_calls_total[15m])`` at one instant as vector items, and read them back."""
    calls = select_counters(Snapshot(spark, data_dir), PEER_CALLS)
    increases = counters.increase(
        calls.rows, Grid.at(EVALUATION_TIME, lookback_seconds=15 * MINUTE)
    )
    output_dir = make_temp_path(spark, "vector")
    exports.write_vector(
        calls.describe(
            increases, F.lit(f"increase({PEER_CALLS})").alias("name"), "labels"
        ),
        output_dir,
    )
    return exports.read_vector(spark, output_dir).withColumn("labels", format_labels())


def matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each gauge's last value per minute as matrix items, and read them back."""
    gauges = select_gauges(Snapshot(spark, data_dir))
    per_series = (
        last_per_step(gauges.rows, Grid.over(NIGHT_SPAN, MINUTE))
        .groupBy("series_id")
        .agg(exports.collect_samples())
    )
    output_dir = make_temp_path(spark, "matrix")
    exports.write_matrix(gauges.describe(per_series, "name", "labels"), output_dir)
    return exports.read_matrix(spark, output_dir).select(
        "name",
        format_labels(),
        F.col("samples.tick").cast("array<bigint>").alias("tick_seconds"),
        F.col("samples.value").alias("point_values"),
    )


def ingest_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export requests through the collector, queue and worker, then compute each service's call rate."""
    store = ingest(
        Snapshot(spark, data_dir).read("export_requests"),
        make_temp_path(spark, "backend"),
        token="snapshot",
    )
    calls = select_counters(store, WEB_CALLS)
    rates = calls.describe(
        counters.rate(calls.rows, Grid.over(LIVE_PANEL_SPAN, MINUTE)), label(SERVICE)
    )
    return rates.groupBy(SERVICE, "tick").agg(
        F.sum("value").alias("value"), F.count("*").alias("series")
    )


def _execute_panel_queries(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    queries = snapshot.read("panel_queries").where(F.col("endpoint") == endpoint)
    points = Dashboard(spark, make_temp_path(spark, "dashboard"), snapshot).refresh(
        queries
    )
    return points.withColumn("labels", format_labels())

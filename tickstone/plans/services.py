"""Plans for service traffic, error and latency metrics over ``NIGHT_SPAN``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label, label_list
from tickstone.functions.times import HOUR, MINUTE, Grid, window_start
from tickstone.operators import histograms, latency, traffic
from tickstone.operators.downsample import last_per_step
from tickstone.operators.selection import (
    Selection,
    select_counters,
    select_gauges,
    select_histograms,
    select_series,
)
from tickstone.plans.fleet import (
    INSTANCE,
    NIGHT_SPAN,
    PERCENTILES,
    ROUTE,
    SERVICE,
    VERSION,
    WEB_CALLS,
    WEB_LATENCY,
    ZONE,
)
from tickstone.schemas import HISTOGRAM
from tickstone.sources.snapshot import Snapshot

HEATMAP_BANDS = (0.05, 0.25, 1.0, 5.0)
APDEX_TARGET_SECONDS = 0.25
# A 99.9% availability SLO allows one error per 1,000 calls. A burn rate of 14.4 consumes 2% of the
# monthly error budget in one hour.
CALLS_PER_ALLOWED_ERROR = 1000
MAX_BURN_RATE = 14.4
DRILLDOWN_GROUPING_SETS = {
    "fleet": [],
    "zone": [ZONE],
    "service": [SERVICE],
    "zone_service": [ZONE, SERVICE],
    "instance": [ZONE, SERVICE, INSTANCE],
}


def service_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call count, error ratio and mean latency per service in 15-minute windows."""
    snapshot = Snapshot(spark, data_dir)
    window_col = window_start("time", 15 * MINUTE)
    calls = traffic.aggregate_call_totals(
        _calls(snapshot), [SERVICE], window_start=window_col
    ).where("measured")
    latencies = Selection(
        select_series(snapshot.series, [HISTOGRAM], WEB_LATENCY), snapshot.histograms
    )
    mean_latencies = latency.mean_latency(
        latencies.during(NIGHT_SPAN), [SERVICE], window_start=window_col
    )
    joined = calls.join(mean_latencies, [SERVICE, "window_start"], "full").fillna(
        0.0, ["calls", "errors"]
    )
    return joined.select(
        SERVICE,
        "window_start",
        "calls",
        "errors",
        traffic.error_ratio(),
        "mean_seconds",
    )


def merged_quantile_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service-wide latency percentiles per five-minute window by merging buckets across instances."""
    latencies = _select_latency_histograms(Snapshot(spark, data_dir))
    merged = histograms.merge_histograms(
        latencies, [SERVICE], window_start=window_start("time", 5 * MINUTE)
    )
    return merged.where(F.col("count") > 0).select(
        SERVICE,
        F.col("explicit_bounds").alias("bounds"),
        "window_start",
        F.col("count").alias("observations"),
        *histograms.row_quantiles(PERCENTILES),
    )


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per route, latency band and five-minute window, across histograms with different bounds."""
    latencies = _select_latency_histograms(Snapshot(spark, data_dir))
    return latency.heatmap(
        latencies, [ROUTE], HEATMAP_BANDS, window_start=window_start("time", 5 * MINUTE)
    )


def latency_apdex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly Apdex score per service and route."""
    latencies = _select_latency_histograms(Snapshot(spark, data_dir))
    return latency.apdex(
        latencies,
        [SERVICE, ROUTE],
        APDEX_TARGET_SECONDS,
        hour_start=window_start("time", HOUR),
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes when a service's five-minute and one-hour error budget burn rates both breach the threshold."""
    calls = _calls(Snapshot(spark, data_dir))
    grid = Grid.over(NIGHT_SPAN, MINUTE)
    return traffic.detect_error_budget_burn(
        calls, SERVICE, grid, 5 * MINUTE, HOUR, CALLS_PER_ALLOWED_ERROR, MAX_BURN_RATE
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's top ten routes by call count per hour, with their share of total calls."""
    calls = _calls(Snapshot(spark, data_dir))
    totals = traffic.aggregate_call_totals(
        calls, [SERVICE, ROUTE], hour_start=window_start("time", HOUR)
    )
    return traffic.top_n_by_calls(totals, "hour_start", [SERVICE, ROUTE], size=10)


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's error ratio with that of the service's previous release."""
    totals = traffic.aggregate_call_totals(
        _calls(Snapshot(spark, data_dir)), [SERVICE, VERSION]
    )
    return traffic.compare_releases(totals, SERVICE, VERSION)


def gauge_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauges positively or negatively correlated with their service's errors over at least an hour of windows."""
    snapshot = Snapshot(spark, data_dir)
    failed_calls = _calls(snapshot).where(traffic.is_server_error())
    errors = traffic.aggregate_call_totals(
        failed_calls, [SERVICE], tick=window_start("time", 5 * MINUTE)
    ).where("measured")
    gauges = select_gauges(snapshot)
    gauge_points = gauges.describe(
        last_per_step(gauges.rows, Grid.over(NIGHT_SPAN, 5 * MINUTE)),
        "name",
        label(SERVICE),
    )
    correlations = traffic.correlate_with_errors(
        gauge_points,
        errors.where(F.col(SERVICE) != ""),
        [SERVICE, "tick"],
        ["series_id", "name", SERVICE],
        min_windows=12,
    )
    return correlations.where(F.abs("correlation") >= 0.5)


def fleet_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call, error and instance counts at the fleet, zone, service and instance levels."""
    calls = _calls(Snapshot(spark, data_dir))
    totals = traffic.aggregate_call_subtotals(
        calls, DRILLDOWN_GROUPING_SETS, INSTANCE, hour_start=window_start("time", HOUR)
    )
    return totals.withColumn("labels", label_list("labels")).withColumnRenamed(
        "senders", "instances"
    )


def _calls(snapshot: Snapshot) -> Selection:
    return select_counters(snapshot, WEB_CALLS).during(NIGHT_SPAN)


def _select_latency_histograms(snapshot: Snapshot) -> Selection:
    return select_histograms(snapshot, WEB_LATENCY).during(NIGHT_SPAN)

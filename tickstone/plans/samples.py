"""Plans for selecting, downsampling and aggregating raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import MINUTE, Grid
from tickstone.operators.aggregate import AGGREGATIONS, aggregate_points
from tickstone.operators.downsample import last_per_step, latest
from tickstone.operators.selection import (
    Selection,
    select_counters,
    select_gauges,
    select_scalars,
    select_series,
)
from tickstone.operators.steadiness import StabilitySummary
from tickstone.operators.summaries import summarise_series
from tickstone.plans.fleet import (
    CPU_BUSY,
    TWO_WEEK_SPAN,
    EVALUATION_TIME,
    NIGHT_SPAN,
    SERVICE,
    WEB_CALLS,
    ZONE,
    format_labels,
)
from tickstone.schemas import COUNTER
from tickstone.sources.snapshot import Snapshot


def select_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw samples of successful GET calls in ``NIGHT_SPAN``, including duplicates and non-finite values."""
    snapshot = Snapshot(spark, data_dir)
    series = select_series(
        snapshot.series, [COUNTER], WEB_CALLS, {"verb": "GET", "status": "200"}
    )
    samples = (
        Selection(series, snapshot.samples)
        .during(NIGHT_SPAN)
        .rows_with(F.col("labels")[SERVICE].alias(SERVICE))
    )
    return samples.select("series_id", SERVICE, "time", "value")


def instant_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and timestamp of each counter and gauge as of ``EVALUATION_TIME``."""
    scalars = select_scalars(Snapshot(spark, data_dir))
    points = latest(scalars.facts, Grid.at(EVALUATION_TIME))
    return scalars.describe(points, "name").select("series_id", "name", "time", "value")


def range_gauge_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each gauge for graphing, keeping the last sample per seven-minute step."""
    return _last_per_step(select_gauges(Snapshot(spark, data_dir)), 7 * MINUTE)


def range_counter_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each counter to its last raw value per five-minute step, leaving counter resets visible."""
    return _last_per_step(select_counters(Snapshot(spark, data_dir)), 5 * MINUTE)


def series_custom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' time-weighted mean, change count and longest constant-value period over two weeks."""
    scalars = select_scalars(Snapshot(spark, data_dir)).during(TWO_WEEK_SPAN)
    summaries = summarise_series(scalars.rows, StabilitySummary())
    return scalars.describe(summaries, "name").select(
        "series_id", "name", *summaries.columns[1:]
    )


def gauge_aggregate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five aggregations of CPU load by service and zone in five-minute steps."""
    cpu_load = select_gauges(Snapshot(spark, data_dir), CPU_BUSY)
    points = cpu_load.describe(
        last_per_step(cpu_load.rows, Grid.over(NIGHT_SPAN, 5 * MINUTE)),
        label(SERVICE),
        label(ZONE),
    )
    non_empty_labels = F.map_filter(
        F.create_map(F.lit(SERVICE), SERVICE, F.lit(ZONE), ZONE),
        lambda _, value: value != "",
    )
    aggregated = aggregate_points(points, [SERVICE, ZONE]).withColumn(
        "labels", non_empty_labels
    )
    return aggregated.select(
        SERVICE,
        ZONE,
        "tick",
        format_labels(),
        *(f"{name}_value" for name in AGGREGATIONS),
    )


def aggregate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and maximum across each metric's reporting series in 11-minute steps."""
    scalars = select_scalars(Snapshot(spark, data_dir))
    points = scalars.describe(
        last_per_step(scalars.facts, Grid.over(NIGHT_SPAN, 11 * MINUTE)), "name"
    )
    return aggregate_points(points, ["name"], ["count", "sum", "max"])


def _last_per_step(selection: Selection, step_seconds: int) -> DataFrame:
    points = last_per_step(selection.rows, Grid.over(NIGHT_SPAN, step_seconds))
    return selection.describe(points, "name").select(
        "series_id", "name", "tick", "value"
    )

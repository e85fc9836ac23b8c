"""Convert stored rows back into nested export requests of bounded size (the inverse of flattening)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone import __version__, schemas
from tickstone.functions import labels
from tickstone.functions.times import HOUR, Span, floor_div, window_start
from tickstone.operators.ordering import with_row_number
from tickstone.operators.requests import CUMULATIVE
from tickstone.operators.selection import MetricTables, Selection, during, select_series
from tickstone.operators.sizing import estimate_num_partitions
from tickstone.schemas import COUNTER, GAUGE, HISTOGRAM, METRIC_TYPES

_REQUEST_KEYS = ("resource_key", "hour_start", "part")
_METRIC_COLUMNS = ("name", "description", "unit", "type")
_READING_COLUMNS = ("time", "value", "sum", "count", "bucket_counts")


def to_requests(
    metrics: MetricTables, span: Span, resource_labels: Sequence[str], max_points: int
) -> DataFrame:
    """Batch the rows in ``span`` into requests, returning each request's ``resource_metrics`` and ``last_time``.

    Each row is exported once, including duplicates and non-finite values, unless its fact table does not match its
    series type. Empty labels are dropped. Labels in ``resource_labels`` become resource attributes and the rest become
    point attributes. Each resource and UTC hour is split into the fewest requests of at most ``max_points`` points.

    Rows are numbered with a distributed sort, so no aggregation group is larger than one request. Labels are shuffled
    once per series in a request and only copied onto each point in the final projection.
    """
    if max_points < 1:
        raise ValueError(f"a request must hold at least one point, not {max_points}")
    samples = during(metrics.samples, span).withColumn("in_histograms", F.lit(False))
    histograms = during(metrics.histograms, span).withColumn(
        "in_histograms", F.lit(True)
    )
    selection = Selection(
        select_series(metrics.series, METRIC_TYPES),
        samples.unionByName(histograms, True),
    )
    label_map = labels.drop_empty("labels")
    resource_attrs, point_attrs = (
        _build_attributes(fn(label_map, *resource_labels))
        for fn in (labels.only, labels.without)
    )

    rows = selection.rows_with(
        labels.fingerprint(resource_attrs).alias("resource_key"), "type"
    )
    rows = rows.where(F.col("in_histograms") == (F.col("type") == HISTOGRAM)).select(
        "resource_key",
        window_start("time", HOUR).alias("hour_start"),
        "series_id",
        *_READING_COLUMNS,
        # Use the input partition ID as a tiebreaker for heavily duplicated rows.
        F.spark_partition_id().alias("reader"),
    )
    num_partitions = estimate_num_partitions(selection.facts)
    numbered = with_row_number(
        rows, _REQUEST_KEYS[:2], ["series_id", "time", "reader"], num_partitions
    )
    batched = numbered.withColumn("part", floor_div(F.col("position") - 1, max_points))
    batched = (
        batched.repartition(num_partitions, *_REQUEST_KEYS)
        if num_partitions
        else batched.repartition(*_REQUEST_KEYS)
    )
    per_series = batched.groupBy(*_REQUEST_KEYS, "series_id").agg(
        F.sort_array(F.collect_list(F.struct(*_READING_COLUMNS))).alias("readings"),
        F.max("time").alias("last_time"),
    )
    enriched = selection.describe(
        per_series,
        *_METRIC_COLUMNS,
        "explicit_bounds",
        resource_attrs.alias("resource"),
        point_attrs.alias("own"),
    )
    common_aggs = [
        F.first("resource").alias("resource"),
        F.max("last_time").alias("last_time"),
    ]
    series_agg = F.collect_list(F.struct("own", "explicit_bounds", "readings")).alias(
        "series"
    )
    per_metric = enriched.groupBy(*_REQUEST_KEYS, *_METRIC_COLUMNS).agg(
        series_agg, *common_aggs
    )
    metrics_agg = F.collect_list(F.struct(*_METRIC_COLUMNS, "series")).alias("metrics")
    per_request = per_metric.groupBy(*_REQUEST_KEYS).agg(metrics_agg, *common_aggs)
    scope = F.struct(F.lit("tickstone"), F.lit(__version__))
    payload = F.array(
        F.struct(
            F.struct("resource"),
            F.array(F.struct(scope, F.transform("metrics", _build_metric))),
        )
    )
    return per_request.select(
        "last_time", payload.cast(schemas.RESOURCE_METRICS).alias("resource_metrics")
    )


# Field order in the structs below must match `schemas.RESOURCE_METRICS`, since the cast assigns names by position.


def _build_attributes(label_map: Column) -> Column:
    def build_attribute(entry: Column) -> Column:
        return F.struct(
            entry["key"],
            F.struct(
                entry["value"], *map(_typed_null, ("boolean", "string", "double"))
            ),
        )

    return F.transform(labels.label_set(label_map), build_attribute)


def _build_point(series: Column, reading: Column, *value_fields: Column) -> Column:
    time_nanos = (F.unix_micros(reading["time"]).cast("decimal(19,0)") * 1000).cast(
        "string"
    )
    return F.struct(series["own"], _typed_null("string"), time_nanos, *value_fields)


def _build_number_point(series: Column, reading: Column) -> Column:
    return _build_point(series, reading, _typed_null("string"), reading["value"])


def _build_histogram_point(series: Column, reading: Column) -> Column:
    count = reading["count"].cast("string")
    bucket_counts = reading["bucket_counts"].cast("array<string>")
    return _build_point(
        series, reading, count, reading["sum"], bucket_counts, series["explicit_bounds"]
    )


def _build_metric(metric: Column) -> Column:
    def build_points(point_builder: Callable[[Column, Column], Column]) -> Column:
        def build_series_points(series: Column) -> Column:
            return F.transform(
                series["readings"], lambda reading: point_builder(series, reading)
            )

        return F.flatten(F.transform(metric["series"], build_series_points))

    data_by_kind = {
        COUNTER: F.struct(
            build_points(_build_number_point), F.lit(CUMULATIVE), F.lit(True)
        ),
        GAUGE: F.struct(build_points(_build_number_point)),
        HISTOGRAM: F.struct(build_points(_build_histogram_point)),
    }
    metadata = (metric[field] for field in _METRIC_COLUMNS[:3])
    return F.struct(
        *metadata,
        *(F.when(metric["type"] == kind, data) for kind, data in data_by_kind.items()),
    )


def _typed_null(kind: str) -> Column:
    return F.lit(None).cast(kind)

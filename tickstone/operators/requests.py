"""Validate nested export requests and flatten them into data points. Neither step requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import attributes, labels
from tickstone.functions.columns import (
    any_of,
    let,
    coalesce_empty_array,
    or_zero,
    total,
    with_column_once,
)
from tickstone.functions.numbers import parse_integer
from tickstone.schemas import COUNTER, GAUGE, HISTOGRAM
from tickstone.sources.wire import decode_bodies

# HTTP status codes returned by the collector.
STATUS_ACCEPTED = 200
STATUS_REJECTED = 400
STATUS_UNSUPPORTED_MEDIA_TYPE = 415

PROTOBUF_CONTENT_TYPE = "application/x-protobuf"
CUMULATIVE = "AGGREGATION_TEMPORALITY_CUMULATIVE"
DELTA = "AGGREGATION_TEMPORALITY_DELTA"

# Maps each field that can hold data points to its metric type. The first field present takes precedence.
METRIC_TYPE_BY_KIND = {"sum": COUNTER, "gauge": GAUGE, "histogram": HISTOGRAM}

POINT_COLUMNS = (
    "name",
    "description",
    "unit",
    "type",
    "timestamp_nano",
    "labels",
    "value",
    "sum",
    "count",
    "bucket_counts",
    "explicit_bounds",
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``status`` to each request, and a ``reason`` if it is rejected.

    A single error rejects the whole request, so clients never have to guess which points were ingested.
    The reason is ``missing`` for a missing required field and ``not_integer`` for an invalid integer.
    """
    resources = F.col("resource_metrics")
    reason = F.when(
        resources.isNull() | F.exists(resources, _has_missing_required_field), "missing"
    ).when(F.exists(resources, _has_invalid_integer), "not_integer")
    validated = with_column_once(requests, "reason", reason)
    return validated.withColumn(
        "status",
        F.when(F.col("reason").isNull(), STATUS_ACCEPTED).otherwise(STATUS_REJECTED),
    )


def decode_and_validate_bodies(bodies: DataFrame) -> DataFrame:
    """Decode HTTP bodies into validated requests, using ``body_id`` as the ``request_id``.

    Bodies with an unsupported content type are not decoded and are rejected with the reason ``content_type``.
    """
    is_supported = _is_supported_content_type()
    requests = bodies.select(
        F.col("body_id").alias("request_id"),
        "received_at",
        "content_type",
        decode_bodies(supported_body()).alias("resource_metrics"),
    )
    status_columns = {
        "status": F.when(is_supported, F.col("status")).otherwise(
            STATUS_UNSUPPORTED_MEDIA_TYPE
        ),
        "reason": F.when(is_supported, F.col("reason")).otherwise("content_type"),
    }
    return validate_requests(requests).withColumns(status_columns).drop("content_type")


def supported_body() -> Column:
    """Return the request ``body``, or null if its content type is unsupported."""
    return F.when(_is_supported_content_type(), F.col("body"))


def accepted_point_count() -> Column:
    """Return the number of points in a validated request, or 0 if it was rejected."""

    def count_points(metric: Column) -> Column:
        return F.coalesce(*_point_counts_by_kind(metric), F.lit(0))

    return or_zero(
        total(
            _accepted_resources(),
            lambda resource: total(_resource_metrics(resource), count_points),
        )
    )


def flatten_points(validated: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode accepted requests into one row per point, with the request columns, ``point_no`` and ``POINT_COLUMNS``.

    ``point_no`` is the zero-based position of the point in its request. Resource labels override
    point labels. With ``keep_empty``, a request without points produces one row with a null
    ``point_no``. ``is_delta`` flags points from sums with delta temporality.
    """
    points = F.flatten(F.transform(_accepted_resources(), _resource_points))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    request_columns = [name for name in validated.columns if name != "resource_metrics"]
    number = F.col("point.number")
    histogram = F.col("point.histogram")
    point_entries = attributes.to_label_entries(
        F.coalesce(number["attributes"], histogram["attributes"])
    )
    raw_timestamp = F.coalesce(number["time_unix_nano"], histogram["time_unix_nano"])
    value = F.coalesce(
        parse_integer(number["as_int"]).cast("double"), number["as_double"], F.lit(0.0)
    )
    return validated.select(
        *request_columns, explode(points).alias("point_no", "point")
    ).select(
        *request_columns,
        "point_no",
        "point.name",
        F.coalesce("point.description", F.lit("")).alias("description"),
        F.coalesce("point.unit", F.lit("")).alias("unit"),
        "point.type",
        parse_integer(raw_timestamp).alias("timestamp_nano"),
        let(
            F.concat(point_entries, "point.resource_entries"), labels.from_entries
        ).alias("labels"),
        F.when(number.isNotNull(), value).alias("value"),
        histogram["sum"].alias("sum"),
        parse_integer(histogram["count"]).alias("count"),
        F.transform(histogram["bucket_counts"], parse_integer).alias("bucket_counts"),
        F.when(
            histogram.isNotNull(), coalesce_empty_array(histogram["explicit_bounds"])
        ).alias("explicit_bounds"),
        "point.is_delta",
    )


def count_points_by_kind(validated: DataFrame) -> DataFrame:
    """Count entries, requests and points per metric ``name`` and ``kind`` across accepted requests.

    ``shadowed_points`` are dropped because their metric also has a higher-precedence kind. ``doubtful_points``
    are stored as counters even though their sum is non-cumulative or non-monotonic.
    """
    metric = F.col("metric")
    point_counts = _point_counts_by_kind(metric)
    ingested_count = F.coalesce(*point_counts, F.lit(0))
    present_kinds = [
        F.when(metric[field].isNotNull(), kind)
        for field, kind in METRIC_TYPE_BY_KIND.items()
    ]
    is_non_counter_sum = ~metric["sum"]["is_monotonic"] | (
        metric["sum"]["aggregation_temporality"] != CUMULATIVE
    )
    entries = F.explode(
        F.flatten(F.transform(_accepted_resources(), _resource_metrics))
    ).alias("metric")
    return (
        validated.select("request_id", entries)
        .groupBy(
            metric["name"].alias("name"),
            F.coalesce(*present_kinds, F.lit("unsupported")).alias("kind"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("request_id").alias("requests"),
            F.sum(ingested_count).alias("points"),
            F.sum(sum(map(or_zero, point_counts)) - ingested_count).alias(
                "shadowed_points"
            ),
            F.sum(F.when(is_non_counter_sum, ingested_count).otherwise(0)).alias(
                "doubtful_points"
            ),
        )
    )


def _is_supported_content_type() -> Column:
    return F.lower("content_type").contains(PROTOBUF_CONTENT_TYPE)


def _accepted_resources() -> Column:
    return F.when(F.col("status") == STATUS_ACCEPTED, F.col("resource_metrics"))


def _resource_metrics(resource: Column) -> Column:
    return F.flatten(resource["scope_metrics"]["metrics"])


def _point_counts_by_kind(metric: Column) -> list[Column]:
    return [F.array_size(metric[field]["data_points"]) for field in METRIC_TYPE_BY_KIND]


def _resource_points(resource: Column) -> Column:
    """Return the points to ingest from a resource, each with its metric's fields and the resource's label entries."""

    def metric_points(metric: Column, resource_entries: Column) -> Column:
        common_fields = [
            metric[field].alias(field) for field in ("name", "description", "unit")
        ]
        common_fields.append(resource_entries.alias("resource_entries"))
        common_fields.append(
            metric["sum"]["aggregation_temporality"].eqNullSafe(DELTA).alias("is_delta")
        )

        def points_for_kind(field: str, kind: str) -> Column:
            def build_point_struct(point: Column) -> Column:
                number, histogram = (
                    (F.lit(None), point) if kind == HISTOGRAM else (point, F.lit(None))
                )
                type_fields = [
                    F.lit(kind).alias("type"),
                    number.alias("number"),
                    histogram.alias("histogram"),
                ]
                return F.struct(*common_fields, *type_fields)

            return F.transform(metric[field]["data_points"], build_point_struct)

        return F.coalesce(
            *(
                points_for_kind(field, kind)
                for field, kind in METRIC_TYPE_BY_KIND.items()
            ),
            F.array(),
        )

    return let(
        attributes.to_label_entries(resource["resource"]["attributes"]),
        lambda entries: F.flatten(
            F.transform(
                _resource_metrics(resource), lambda item: metric_points(item, entries)
            )
        ),
    )


def _has_missing_required_field(resource: Column) -> Column:
    """Check for a null required field anywhere in a resource. A null element counts as missing all its fields."""

    def has_null_field(parent: Column, *fields: str) -> Column:
        return any_of(*(parent[field].isNull() for field in fields))

    def is_incomplete_point(point: Column) -> Column:
        return has_null_field(point, "time_unix_nano") | attributes.has_missing_field(
            point["attributes"]
        )

    def is_incomplete_histogram_point(point: Column) -> Column:
        null_checks = (
            F.exists(point[field], F.isnull)
            for field in ("bucket_counts", "explicit_bounds")
        )
        return any_of(
            is_incomplete_point(point),
            has_null_field(point, "count", "bucket_counts"),
            *null_checks,
        )

    def is_incomplete_data(data: Column, point_predicate, *fields: str) -> Column:
        is_incomplete = has_null_field(data, "data_points", *fields) | F.exists(
            data["data_points"], point_predicate
        )
        return data.isNotNull() & is_incomplete

    def is_incomplete_metric(metric: Column) -> Column:
        return any_of(
            has_null_field(metric, "name"),
            is_incomplete_data(
                metric["sum"],
                is_incomplete_point,
                "aggregation_temporality",
                "is_monotonic",
            ),
            is_incomplete_data(metric["gauge"], is_incomplete_point),
            is_incomplete_data(metric["histogram"], is_incomplete_histogram_point),
        )

    return any_of(
        has_null_field(resource, "resource"),
        attributes.has_missing_field(resource["resource"]["attributes"]),
        _resource_metrics(resource).isNull(),
        F.exists(_resource_metrics(resource), is_incomplete_metric),
    )


def _has_invalid_integer(resource: Column) -> Column:
    """Check whether any string that flattening reads as an integer fails to parse."""

    def is_unparsable(text: Column) -> Column:
        return text.isNotNull() & parse_integer(text).isNull()

    def is_invalid_point(point: Column) -> Column:
        return is_unparsable(point["time_unix_nano"]) | attributes.has_invalid_integer(
            point["attributes"]
        )

    def is_invalid_number_point(point: Column) -> Column:
        return is_invalid_point(point) | is_unparsable(point["as_int"])

    def is_invalid_histogram_point(point: Column) -> Column:
        return (
            is_invalid_point(point)
            | is_unparsable(point["count"])
            | F.exists(point["bucket_counts"], is_unparsable)
        )

    def is_invalid_metric(metric: Column) -> Column:
        numbers = F.coalesce(
            metric["sum"]["data_points"], metric["gauge"]["data_points"]
        )
        has_invalid_histogram = F.exists(
            metric["histogram"]["data_points"], is_invalid_histogram_point
        )
        return F.when(numbers.isNull(), has_invalid_histogram).otherwise(
            F.exists(numbers, is_invalid_number_point)
        )

    has_invalid_attribute = attributes.has_invalid_integer(
        resource["resource"]["attributes"]
    )
    return has_invalid_attribute | F.exists(
        _resource_metrics(resource), is_invalid_metric
    )

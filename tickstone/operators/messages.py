"""Serialize and deserialize metric points as JSON queue messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.columns import all_of, coalesce_empty_array, with_column_once
from tickstone.functions.numbers import is_finite, parse_integer, parse_number
from tickstone.functions.strict_json import is_text, parse_members, parse_record
from tickstone.functions.times import from_nanos
from tickstone.operators.requests import POINT_COLUMNS
from tickstone.schemas import HISTOGRAM, METRIC_TYPES

# Spark coerces any JSON value to a string but does not parse quoted numbers as numeric. Members that
# must be strings are therefore read as variants, which preserve their type, and numbers are read as strings.
_RAW_MESSAGE = (
    "name variant, description variant, unit variant, type string, timestamp_nano string, "
    "attributes map<string, variant>, value string, sum string, count string, "
    "bucket_counts array<string>, explicit_bounds array<string>"
)
_TEXT_MEMBERS = ("name", "description", "unit")
_NUMBER_MEMBERS = {
    "timestamp_nano": parse_integer,
    "value": parse_number,
    "sum": parse_number,
    "count": parse_integer,
}
_LIST_MEMBERS = {"bucket_counts": parse_integer, "explicit_bounds": parse_number}


def serialize_message() -> Column:
    """Serialize a row's ``POINT_COLUMNS`` to a JSON message with a new trace ID."""
    members = [
        F.col(name).alias("attributes" if name == "labels" else name)
        for name in POINT_COLUMNS
    ]
    return F.to_json(F.struct(*members, F.expr("uuid()").alias("trace_id")))


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``msg_id``."""
    return deliveries.dropDuplicates(["msg_id"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``POINT_COLUMNS``, the point's ``time``, and a rejection ``reason`` if it cannot be stored.

    The point columns are null for the reasons ``empty``, ``not_object`` and ``bad_schema``. For ``no_value``
    and ``incomplete_histogram``, the point matches the schema but lacks numeric fields required by its type.
    """
    payload = F.col("data")
    raw, point = F.col("raw"), F.col("point")
    parsed = with_column_once(messages, "raw", parse_record(payload, _RAW_MESSAGE))
    converted = with_column_once(
        parsed, "point", F.when(_has_required_members(raw), _typed_point(raw))
    )
    decoded = with_column_once(
        converted, "point", F.when(_numeric_casts_succeeded(raw, point), point)
    )
    is_histogram = F.col("point.type") == HISTOGRAM
    has_histogram_members = all_of(
        *(point[member].isNotNull() for member in ("sum", "count", "bucket_counts"))
    )
    parse_failure_reason = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(parse_members(payload).isNull(), "not_object")
        .otherwise("bad_schema")
    )
    rejection_reason = (
        F.when(point.isNull(), parse_failure_reason)
        .when(~is_histogram & F.col("point.value").isNull(), "no_value")
        .when(is_histogram & ~has_histogram_members, "incomplete_histogram")
    )
    return decoded.select(
        *messages.columns,
        *(f"point.{name}" for name in POINT_COLUMNS),
        from_nanos(F.col("point.timestamp_nano")).alias("time"),
        rejection_reason.alias("reason"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that match the point schema."""
    return decoded.where(F.col("name").isNotNull())


def filter_storable(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that can be written to the store."""
    return accepted(decoded).where(F.col("reason").isNull())


def filter_finite_scalars(decoded: DataFrame) -> DataFrame:
    """Return the decoded counter and gauge messages that have a finite value."""
    return decoded.where((F.col("type") != HISTOGRAM) & is_finite("value"))


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return permanently rejected messages with their rejection reason and original payload."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "msg_id", "enqueued_at", "reason", "data"
    )


def series_bounds() -> Column:
    """Return the bucket bounds of a point's series: a possibly empty array for histograms, null otherwise."""
    return F.when(F.col("type") == HISTOGRAM, coalesce_empty_array("explicit_bounds"))


def series_key() -> Column:
    """Build a point's series key from its name, labels and bucket bounds."""
    return labels.series_key(F.col("name"), F.col("labels"), series_bounds())


def _has_required_members(raw: Column) -> Column:
    return all_of(
        raw["type"].isin(*METRIC_TYPES),
        raw["timestamp_nano"].isNotNull(),
        *(is_text(raw[name]) for name in _TEXT_MEMBERS),
        F.forall(F.map_values(raw["attributes"]), is_text),
    )


def _typed_point(raw: Column) -> Column:
    return F.struct(
        *(raw[name].cast("string").alias(name) for name in (*_TEXT_MEMBERS, "type")),
        labels.from_entries(F.map_entries(raw["attributes"]))
        .cast("map<string, string>")
        .alias("labels"),
        *(parse(raw[name]).alias(name) for name, parse in _NUMBER_MEMBERS.items()),
        *(
            F.transform(raw[name], parse).alias(name)
            for name, parse in _LIST_MEMBERS.items()
        ),
    )


def _numeric_casts_succeeded(raw: Column, point: Column) -> Column:
    scalar_checks = (
        raw[name].isNull() | point[name].isNotNull() for name in _NUMBER_MEMBERS
    )
    array_checks = (
        raw[name].isNull() | F.forall(point[name], F.isnotnull)
        for name in _LIST_MEMBERS
    )
    return all_of(*scalar_checks, *array_checks)

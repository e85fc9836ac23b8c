"""Builders for small test inputs. All names, labels and numbers that tests pass to them are synthetic."""

import json
import struct
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstone.functions.times import epoch_us
from tickstone.plans.fleet import NIGHT_SPAN
from tickstone.sources.snapshot import TABLE_SCHEMAS, Snapshot

CUMULATIVE = "AGGREGATION_TEMPORALITY_CUMULATIVE"
ABSENT = object()
YEAR = 365 * 86_400


def at(seconds):
    """Return the timestamp ``seconds`` after ``NIGHT_SPAN.start``."""
    return NIGHT_SPAN.start + timedelta(seconds=seconds)


def to_epoch_nanos(seconds):
    return epoch_us(at(seconds)) * 1000


def make_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def snapshot(spark, folder, **tables):
    """Write and return a snapshot with the given rows per table; all other tables are empty."""
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return Snapshot(spark, str(folder))


def add_file(folder, table, rows):
    """Append rows to a snapshot table as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number:04d}.parquet")


def series(
    series_id, name, kind, labels=None, bounds=None, unit="1", description="made up"
):
    attributes = labels if isinstance(labels, str) else json.dumps(labels or {})
    return series_id, name, description, unit, kind, attributes, bounds, None


def samples(series_id, *points):
    """Build sample rows from (seconds after ``NIGHT_SPAN.start``, value) pairs."""
    return [(series_id, at(seconds), float(value)) for seconds, value in points]


def make_histogram_row(series_id, seconds, bucket_counts, count=None, total=1.0):
    return (
        series_id,
        at(seconds),
        total,
        sum(bucket_counts) if count is None else count,
        bucket_counts,
    )


def make_message_json(**overrides):
    """Apply ``overrides`` to a valid gauge message and serialize it to JSON; ``ABSENT`` omits a field."""
    defaults = {
        "name": "load",
        "description": "",
        "unit": "",
        "type": "gauge",
        "timestamp_nano": to_epoch_nanos(0),
        "attributes": {},
        "value": 1,
    }
    return json.dumps(
        {
            name: value
            for name, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def make_delivery(msg_id, data=ABSENT, **overrides):
    return msg_id, at(600), make_message_json(**overrides) if data is ABSENT else data


def sent(msg_id, enqueued_at, dated=None, **overrides):
    return (
        msg_id,
        at(enqueued_at),
        make_message_json(
            timestamp_nano=to_epoch_nanos(enqueued_at if dated is None else dated),
            **overrides,
        ),
    )


def make_malformed_delivery(msg_id, enqueued_at):
    return msg_id, at(enqueued_at), "{made-up junk"


def make_attribute(key, value):
    """Build an OTLP attribute. Pass a dict to set the value's fields directly."""
    field_by_type = {
        str: "string_value",
        bool: "bool_value",
        int: "int_value",
        float: "double_value",
    }
    if type(value) in field_by_type:
        value = {
            field_by_type[type(value)]: str(value) if type(value) is int else value
        }
    return {"key": key, "value": value}


def point(seconds=0, attributes=(), **fields):
    return {
        "time_unix_nano": str(to_epoch_nanos(seconds)),
        "attributes": [make_attribute(*pair) for pair in attributes],
    } | fields


def counter_metric(name, *points, **fields):
    defaults = {
        "data_points": list(points),
        "aggregation_temporality": CUMULATIVE,
        "is_monotonic": True,
    }
    return {"name": name, "sum": defaults | fields}


def gauge_metric(name, *points):
    return {"name": name, "gauge": {"data_points": list(points)}}


def make_histogram_metric(name, *points):
    return {"name": name, "histogram": {"data_points": list(points)}}


def resource(*metrics, attributes=()):
    return {
        "resource": {"attributes": [make_attribute(*pair) for pair in attributes]},
        "scope_metrics": [{"metrics": list(metrics)}],
    }


def request(request_id, *resources, seconds=0):
    return request_id, at(seconds), list(resources)


def make_range_panel(query_id, expr, start=0, end=600, step=60):
    start, end = (None if seconds is None else at(seconds) for seconds in (start, end))
    return query_id, at(21_600), "query_range", expr, None, start, end, step


def make_instant_panel(query_id, expr, seconds=None, requested_at=21_600):
    return (
        query_id,
        at(requested_at),
        "query",
        expr,
        None if seconds is None else at(seconds),
        None,
        None,
        None,
    )


def encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_varint_field(field_number, value):
    return encode_varint(field_number * 8) + encode_varint(value)


def encode_fixed64_field(field_number, struct_format, value):
    return encode_varint(field_number * 8 + 1) + struct.pack(f"<{struct_format}", value)


def encode_bytes_field(field_number, *parts):
    payload = b"".join(
        part.encode() if isinstance(part, str) else part for part in parts
    )
    return encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload

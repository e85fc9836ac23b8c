"""Tests for the collector. All requests and bodies are synthetic, and many are intentionally malformed."""

import json
import math
import struct
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    counter_metric,
    make_dataframe,
    gauge_metric,
    make_histogram_metric,
    to_epoch_nanos,
    point,
    request,
    resource,
    encode_bytes_field,
    encode_fixed64_field,
    encode_varint_field,
)
from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from tickstone import schemas
from tickstone.jobs.collector import Collector
from tickstone.operators import requests
from tickstone.plans import collecting, collecting_sql
from tickstone.sources import wire

PROTOBUF = "application/x-protobuf"


def collect_points(spark, *export_requests):
    validated_df = requests.validate_requests(
        make_dataframe(spark, export_requests, schemas.EXPORT_REQUESTS)
    )
    return (
        requests.flatten_points(validated_df)
        .orderBy("request_id", "point_no")
        .collect()
    )


def test_labels_are_filtered_renamed_stringified_and_merged(spark):
    point_attributes = [
        ("http.route", "/a"),
        ("secure", False),
        ("status", {"int_value": "007"}),
        ("whole", 42.0),
        ("part", 42.5),
        ("both", {"string_value": "text", "bool_value": True}),
        ("shard.no", 1),
        ("shard_no", 2),
        ("shard_no", ""),
        ("unset", {}),
        ("zone", "point"),
        ("kept", "point"),
        ("otel.scope.name", "x"),
        ("own.otel.scope.name", "x"),
    ]
    resource_attributes = [
        ("zone", "resource"),
        ("kept", ""),
        ("telemetry.sdk.name", "x"),
    ]
    (point_row,) = collect_points(
        spark,
        request(
            1,
            resource(
                gauge_metric("g", point(0, point_attributes)),
                attributes=resource_attributes,
            ),
        ),
    )
    assert point_row.labels == {
        "http_route": "/a",
        "secure": "false",
        "status": "7",
        "whole": "42",
        "part": "42.5",
        "both": "text",
        "shard_no": "2",
        "zone": "resource",
        "kept": "point",
        "own_otel_scope_name": "x",
    }


def test_uses_first_metric_type_and_numbers_points_in_request_order(spark):
    multi_type_metric = counter_metric(
        "c", point(as_int="4", as_double=9.0)
    ) | gauge_metric("c", point(as_int="junk"))
    histogram = make_histogram_metric("h", point(count="3", bucket_counts=["1", "2"]))
    export_request = request(
        1,
        resource(multi_type_metric, {"name": "summary"}),
        resource(histogram, gauge_metric("g", point())),
    )
    assert [
        (p.point_no, p.type, p.value, p.bucket_counts, p.explicit_bounds)
        for p in collect_points(spark, export_request)
    ] == [
        (0, "counter", 4.0, None, None),
        (1, "histogram", None, [1, 2], []),
        (2, "gauge", 0.0, None, None),
    ]


def test_published_messages_match_points_and_labels(spark, data_dir):
    labels = {}
    for request_id, point_no, key, value in rows(
        run_sql(collecting_sql.REQUEST_POINT_LABELS, data_dir)
    ):
        labels.setdefault((request_id, point_no), []).append(f"{key}={value}")
    points = rows(run_sql(collecting_sql.REQUEST_POINTS, data_dir))
    published = rows(collecting.collect_to_queue(spark, data_dir))
    expected = [
        (*row[2:7], sorted(labels.get(row[:2], [])), *row[7:]) for row in points
    ]
    assert_same_rows([row[:-1] for row in published], expected)
    assert len({uuid.UUID(row[-1]) for row in published}) == len(points)


def test_queue_preserves_request_order_across_tasks_and_calls(spark, tmp_path):
    def make_requests_df(request_ids):
        padding = [("noise", "".join(uuid.uuid4().hex for _ in range(4_000)))]
        metrics = {
            n: gauge_metric("g", point(2 * n, padding), point(2 * n + 1))
            for n in request_ids
        }
        return make_dataframe(
            spark,
            [request(n, resource(metric)) for n, metric in metrics.items()],
            schemas.EXPORT_REQUESTS,
        )

    collector = Collector(spark, str(tmp_path))
    for token, request_ids in [
        ("a", range(19, -1, -1)),
        ("a", range(20)),
        ("b", []),
        ("c", [21, 20]),
    ]:
        collector.collect_requests(make_requests_df(request_ids), token)
    assert len(collector.queue.read().inputFiles()) > 3
    messages = collector.queue.read().orderBy("msg_id").collect()
    assert [json.loads(message.data)["timestamp_nano"] for message in messages] == [
        to_epoch_nanos(n) for n in range(44)
    ]
    assert (
        len({message.msg_id for message in messages}) == 44
        and messages[-1].msg_id < 1_000
    )
    assert_same_rows(
        collector.receipts.read().select("request_id", "received"),
        [(n, 2) for n in range(22)],
    )


def body(*metric_fields, resource_fields=()):
    metric = encode_bytes_field(2, encode_bytes_field(1, "made_up"), *metric_fields)
    return encode_bytes_field(
        1, encode_bytes_field(1, *resource_fields), encode_bytes_field(2, metric)
    )


TIME = encode_fixed64_field(3, "Q", to_epoch_nanos(0))
NUMBER_POINT = encode_bytes_field(1, TIME, encode_fixed64_field(6, "q", -5))
GAUGE = encode_bytes_field(5, NUMBER_POINT)
UNKNOWN_FIELDS = (
    encode_varint_field(90, 1)
    + encode_bytes_field(91, b"\xff")
    + b"\x65four"
    + b"\x63\x08\x01\x64"
)
NEGATIVE_ATTRIBUTE = encode_bytes_field(
    1,
    encode_bytes_field(1, "offset"),
    encode_bytes_field(2, encode_varint_field(3, -4)),
)
BUCKETS = encode_bytes_field(6, struct.pack("<2Q", 1, 2))


def test_returns_status_per_body_and_isolates_failures(spark, tmp_path):
    bad_request = (400, 0, 0, 0, 0.0)
    cases = [
        (PROTOBUF, body(GAUGE), (200, 1, 0, 0, -5.0)),
        (
            "Application/X-Protobuf; v=1",
            body(GAUGE, resource_fields=[NEGATIVE_ATTRIBUTE]),
            (200, 1, 0, 1, -5.0),
        ),
        (
            PROTOBUF,
            UNKNOWN_FIELDS + body(UNKNOWN_FIELDS, encode_varint_field(2, 7), GAUGE),
            (200, 1, 0, 0, -5.0),
        ),
        (PROTOBUF, body(GAUGE, GAUGE) + body(GAUGE), (200, 3, 0, 0, -15.0)),
        (
            PROTOBUF,
            body(
                encode_bytes_field(
                    5,
                    encode_bytes_field(1, TIME, encode_fixed64_field(4, "d", math.inf)),
                )
            ),
            (200, 1, 0, 0, 0.0),
        ),
        (PROTOBUF, body(encode_bytes_field(11, NUMBER_POINT)), (200, 0, 0, 0, 0.0)),
        (
            PROTOBUF,
            body(
                encode_bytes_field(
                    7,
                    NUMBER_POINT,
                    encode_varint_field(2, 1),
                    encode_varint_field(3, 1),
                )
            ),
            (200, 1, 0, 0, -5.0),
        ),
        (
            PROTOBUF,
            body(encode_bytes_field(7, NUMBER_POINT, encode_varint_field(2, 2))),
            bad_request,
        ),
        (
            PROTOBUF,
            body(
                encode_bytes_field(
                    9,
                    encode_bytes_field(
                        1, TIME, encode_fixed64_field(4, "Q", 3), BUCKETS
                    ),
                )
            ),
            (200, 1, 1, 0, 0.0),
        ),
        (
            PROTOBUF,
            body(encode_bytes_field(9, encode_bytes_field(1, TIME, BUCKETS))),
            bad_request,
        ),
        (
            PROTOBUF,
            body(
                encode_bytes_field(
                    5, encode_bytes_field(1, encode_fixed64_field(3, "Q", 2**63))
                )
            ),
            bad_request,
        ),
        (PROTOBUF, body(encode_bytes_field(5)), bad_request),
        (PROTOBUF, body(GAUGE, encode_bytes_field(3, b"\xff\xfe")), bad_request),
        *(
            (PROTOBUF, body(GAUGE) + suffix, bad_request)
            for suffix in (b"\x00", b"\x63", b"\x64", b"\x10" + b"\x80" * 11)
        ),
        *(
            (PROTOBUF, body(GAUGE)[:length], bad_request)
            for length in range(len(body(GAUGE)))
        ),
        (PROTOBUF, None, bad_request),
        ("application/json", body(GAUGE), (415, 0, 0, 0, 0.0)),
        (None, body(GAUGE), (415, 0, 0, 0, 0.0)),
    ]
    body_rows = [
        (n, at(0), content_type, payload)
        for n, (content_type, payload, _) in enumerate(cases)
    ]
    make_dataframe(spark, body_rows, schemas.EXPORT_BODIES).write.parquet(
        str(tmp_path / "export_bodies.parquet")
    )
    expected = [(n, *outcome) for n, (_, _, outcome) in enumerate(cases)]
    assert_same_rows(collecting.collect_wire_bodies(spark, str(tmp_path)), expected)


def test_decodes_every_field_by_its_otlp_field_number(spark):
    def encode_attribute(field_number, value):
        return encode_bytes_field(
            field_number, encode_bytes_field(1, "k"), encode_bytes_field(2, value)
        )

    time_fields = encode_fixed64_field(2, "Q", 11) + encode_fixed64_field(3, "Q", 12)
    number_point = encode_bytes_field(
        1,
        time_fields,
        encode_fixed64_field(4, "d", 0.5),
        encode_fixed64_field(6, "q", -6),
        encode_attribute(7, encode_varint_field(2, 0)),
    )
    bounds = encode_bytes_field(7, struct.pack("<d", 0.25))
    totals = encode_fixed64_field(4, "Q", 3) + encode_fixed64_field(5, "d", 1.5)
    histogram_point = encode_bytes_field(
        1,
        time_fields,
        totals,
        BUCKETS,
        bounds,
        encode_attribute(9, encode_varint_field(3, -4)),
    )
    metadata_fields = (
        encode_bytes_field(field_number, text)
        for field_number, text in enumerate(["name", "description", "unit"], 1)
    )
    data_fields = (
        encode_bytes_field(5, number_point),
        encode_bytes_field(
            7, number_point, encode_varint_field(2, 1), encode_varint_field(3, 1)
        ),
        encode_bytes_field(9, histogram_point),
    )
    scope = encode_bytes_field(
        1, encode_bytes_field(1, "scope"), encode_bytes_field(2, "v1")
    )
    attributes = encode_attribute(1, encode_bytes_field(1, "text")), encode_attribute(
        1, encode_fixed64_field(4, "d", 2.5)
    )
    payload = encode_bytes_field(
        1,
        encode_bytes_field(1, *attributes),
        encode_bytes_field(
            2, scope, encode_bytes_field(2, *metadata_fields, *data_fields)
        ),
    )

    def with_attributes(*values, **fields):
        return {
            "attributes": [{"key": "k", "value": value} for value in values]
        } | fields

    timestamps = {"start_time_unix_nano": "11", "time_unix_nano": "12"}
    number_data = {
        "data_points": [
            with_attributes(
                {"bool_value": False}, **timestamps, as_double=0.5, as_int="-6"
            )
        ]
    }
    histogram_values = {
        "count": "3",
        "sum": 1.5,
        "bucket_counts": ["1", "2"],
        "explicit_bounds": [0.25],
    }
    metric = {
        **{text: text for text in ("name", "description", "unit")},
        "gauge": number_data,
        "sum": number_data | {"aggregation_temporality": 1, "is_monotonic": True},
        "histogram": {
            "data_points": [
                with_attributes({"int_value": "-4"}, **timestamps, **histogram_values)
            ]
        },
    }
    decoded = (
        make_dataframe(spark, [(payload,)], "body binary")
        .select(wire.decode_bodies(F.col("body")))
        .toArrow()
    )
    assert without_absent(decoded[0][0].as_py()) == [
        {
            "resource": with_attributes(
                {"string_value": "text"}, {"double_value": 2.5}
            ),
            "scope_metrics": [
                {"scope": {"name": "scope", "version": "v1"}, "metrics": [metric]}
            ],
        }
    ]


def build_protobuf_request_class():
    """Build the request message class from ``wire.PROTO_SCHEMA`` using Google's protobuf library."""
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    message_factory = pytest.importorskip("google.protobuf.message_factory")
    file_descriptor = descriptor_pb2.FileDescriptorProto(
        name="made_up.proto", syntax="proto2"
    )
    for message_name, fields in wire.PROTO_SCHEMA.items():
        message = file_descriptor.message_type.add(name=message_name)
        for field_number, (name, declared_type) in fields.items():
            base_type = declared_type.rstrip("*").replace("temporality", "int32")
            type_kwargs = (
                {"type": "TYPE_MESSAGE", "type_name": base_type}
                if base_type in wire.PROTO_SCHEMA
                else {}
            )
            label = (
                "LABEL_REPEATED" if declared_type.endswith("*") else "LABEL_OPTIONAL"
            )
            message.field.add(
                name=name,
                number=field_number,
                label=label,
                **type_kwargs or {"type": f"TYPE_{base_type.upper()}"},
            )
    return message_factory.GetMessages([file_descriptor])["Request"]


def without_absent(value):
    if isinstance(value, dict):
        return {
            name: without_absent(item)
            for name, item in value.items()
            if item is not None
        }
    if isinstance(value, list):
        return list(map(without_absent, value))
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return {name: number for number, name in wire.TEMPORALITIES.items()}.get(
        value, value
    )


def test_decoding_matches_protobuf_library(spark, fleet_dir):
    request_class = build_protobuf_request_class()
    json_format = pytest.importorskip("google.protobuf.json_format")
    protobuf_message = pytest.importorskip("google.protobuf.message")
    path = f"{fleet_dir}/export_bodies.parquet"
    expected = {}
    for body_row in pq.read_table(path).to_pylist():
        try:
            message = request_class.FromString(body_row["body"] or b"")
        except protobuf_message.DecodeError:
            message = request_class()
        expected[body_row["body_id"]] = json_format.MessageToDict(
            message, preserving_proto_field_name=True
        )
    bodies_df = spark.read.parquet(path)
    decoded = bodies_df.select(
        "body_id", wire.decode_bodies(F.col("body")).alias("resource_metrics")
    ).toArrow()
    assert {
        row.pop("body_id"): without_absent(row) for row in decoded.to_pylist()
    } == expected
    assert {
        row["status"]
        for row in collect_records(collecting.collect_wire_bodies(spark, fleet_dir))
    } == {200, 400, 415}

"""Decode OTLP request bodies from the Protocol Buffers wire format.

Spark's ``from_protobuf`` requires a jar that is not installed by default, and it cannot distinguish a missing
list from an empty one, which validation requires. This step therefore runs on Arrow batches: the protobuf
library parses each body, and the messages are converted to Arrow columns field by field. Attributes make up most
of the messages and are nearly all duplicates, so they stay serialized until Arrow has deduplicated them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, compress
from operator import attrgetter, itemgetter, methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickstone import schemas

# OTLP metrics message definitions, as field number: (name, type). A trailing * marks a repeated field.
PROTO_SCHEMA = {
    "Request": {1: ("resource_metrics", "ResourceMetrics*")},
    "ResourceMetrics": {
        1: ("resource", "Resource"),
        2: ("scope_metrics", "ScopeMetrics*"),
    },
    "Resource": {1: ("attributes", "KeyValue*")},
    "ScopeMetrics": {1: ("scope", "Scope"), 2: ("metrics", "Metric*")},
    "Scope": {1: ("name", "string"), 2: ("version", "string")},
    "Metric": {
        1: ("name", "string"),
        2: ("description", "string"),
        3: ("unit", "string"),
        5: ("gauge", "Gauge"),
        7: ("sum", "Sum"),
        9: ("histogram", "Histogram"),
    },
    "Gauge": {1: ("data_points", "NumberPoint*")},
    "Sum": {
        1: ("data_points", "NumberPoint*"),
        2: ("aggregation_temporality", "temporality"),
        3: ("is_monotonic", "bool"),
    },
    "Histogram": {1: ("data_points", "HistogramPoint*")},
    "NumberPoint": {
        2: ("start_time_unix_nano", "fixed64"),
        3: ("time_unix_nano", "fixed64"),
        4: ("as_double", "double"),
        6: ("as_int", "sfixed64"),
        7: ("attributes", "KeyValue*"),
    },
    "HistogramPoint": {
        2: ("start_time_unix_nano", "fixed64"),
        3: ("time_unix_nano", "fixed64"),
        4: ("count", "fixed64"),
        5: ("sum", "double"),
        6: ("bucket_counts", "fixed64*"),
        7: ("explicit_bounds", "double*"),
        9: ("attributes", "KeyValue*"),
    },
    "KeyValue": {1: ("key", "string"), 2: ("value", "AnyValue")},
    "AnyValue": {
        1: ("string_value", "string"),
        2: ("bool_value", "bool"),
        3: ("int_value", "int64"),
        4: ("double_value", "double"),
    },
}
# Maps aggregation temporality enum values to their names.
TEMPORALITIES = {
    0: "AGGREGATION_TEMPORALITY_UNSPECIFIED",
    1: "AGGREGATION_TEMPORALITY_DELTA",
    2: "AGGREGATION_TEMPORALITY_CUMULATIVE",
}

# Maps protobuf scalar types to Arrow types. Integers are later cast to strings, as in OTLP's decoded form.
_ARROW_SCALAR_TYPES = {
    "string": pa.string(),
    "bool": pa.bool_(),
    "int64": pa.int64(),
    "fixed64": pa.uint64(),
    "sfixed64": pa.int64(),
    "double": pa.float64(),
}


def decode_bodies(body: Column) -> Column:
    """Decode ``resource_metrics`` from a binary request, returning null if it has none or is malformed."""
    result_type = DataType.fromDDL(schemas.RESOURCE_METRICS)
    arrow_type = to_arrow_type(result_type)

    def decode_batch(bodies: pa.Array) -> pa.Array:
        return _ProtobufDecoder().requests(bodies, arrow_type)

    return F.arrow_udf(decode_batch, result_type)(body)


class _ProtobufDecoder:
    def __init__(self) -> None:
        # Import lazily so that protobuf is only required when decoding bodies.
        from google.protobuf.message import DecodeError

        self._malformed = DecodeError
        self._full = _build_message_classes({})
        self._shallow = _build_message_classes({"KeyValue": "bytes"})

    def requests(self, bodies: pa.Array, arrow_type: pa.DataType) -> pa.Array:
        parsed = list(map(self._parse, bodies.fill_null(b"").to_pylist()))
        return self._column(parsed, *PROTO_SCHEMA["Request"][1], arrow_type)

    def _parse(self, body: bytes):
        """Parse a request, leaving attributes as bytes. A malformed body or attribute yields an empty request."""
        try:
            self._full["Request"].FromString(body)
        except self._malformed:
            body = b""
        return self._shallow["Request"].FromString(body)

    def _column(
        self, messages: Sequence, name: str, field_type: str, arrow_type: pa.DataType
    ) -> pa.Array:
        """Extract one field from the messages as an Arrow array. Missing fields and empty lists become null."""
        if field_type.endswith("*"):
            lists = list(map(itemgetter(slice(None)), map(attrgetter(name), messages)))
            lengths = np.fromiter(map(len, lists), np.int32, len(lists))
            items = self._values(
                list(chain.from_iterable(lists)),
                field_type.rstrip("*"),
                arrow_type.value_type,
            )
            offsets = np.append(0, lengths.cumsum())
            return pa.ListArray.from_arrays(
                offsets, items, arrow_type, mask=pa.array(lengths == 0)
            )
        has_field = list(map(methodcaller("HasField", name), messages))
        values = self._values(
            list(map(attrgetter(name), compress(messages, has_field))),
            field_type,
            arrow_type,
        )
        validity_mask = np.array(has_field, bool)
        return values.take(pa.array(validity_mask.cumsum() - 1, mask=~validity_mask))

    def _values(
        self, values: list, proto_type: str, arrow_type: pa.DataType
    ) -> pa.Array:
        if proto_type == "KeyValue":
            encoded = pa.array(values, pa.large_binary()).dictionary_encode()
            distinct = list(
                map(self._full[proto_type].FromString, encoded.dictionary.to_pylist())
            )
            return self._structs(distinct, proto_type, arrow_type).take(encoded.indices)
        if proto_type in PROTO_SCHEMA:
            return self._structs(values, proto_type, arrow_type)
        if proto_type == "temporality":
            return pa.array(
                map(TEMPORALITIES.get, values, map(str, values)), arrow_type
            )
        return pa.array(values, _ARROW_SCALAR_TYPES[proto_type]).cast(arrow_type)

    def _structs(
        self, messages: list, message_type: str, arrow_type: pa.DataType
    ) -> pa.Array:
        field_types = dict(PROTO_SCHEMA[message_type].values())
        columns = [
            self._column(messages, field.name, field_types[field.name], field.type)
            for field in arrow_type
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))


def _build_message_classes(type_overrides: Mapping[str, str]) -> dict[str, type]:
    """Build message classes from :data:`PROTO_SCHEMA`, replacing field types according to ``type_overrides``."""
    from google.protobuf import descriptor_pb2, message_factory

    # Edition 2023 tracks field presence (unset vs. zero) and validates that strings are UTF-8.
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="metrics.proto", syntax="editions", edition="EDITION_2023"
    )
    type_overrides = {"temporality": "int32", **type_overrides}
    for message_type, fields in PROTO_SCHEMA.items():
        message_proto = file_proto.message_type.add(name=message_type)
        for number, (name, field_type) in fields.items():
            item_type = type_overrides.get(
                field_type.rstrip("*"), field_type.rstrip("*")
            )
            type_kwargs = (
                {"type": "TYPE_MESSAGE", "type_name": item_type}
                if item_type in PROTO_SCHEMA
                else {"type": f"TYPE_{item_type.upper()}"}
            )
            label = "LABEL_REPEATED" if field_type.endswith("*") else "LABEL_OPTIONAL"
            message_proto.field.add(
                name=name, number=number, label=label, **type_kwargs
            )
    return message_factory.GetMessages([file_proto])

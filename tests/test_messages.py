"""Tests for message decoding. All messages are synthetic, and many are deliberately malformed."""

import math

from tests.building import ABSENT, make_delivery, make_dataframe, make_message_json
from tests.comparing import assert_same_rows
from tickstone import schemas
from tickstone.functions.labels import label_list
from tickstone.operators import messages

HISTOGRAM = {"type": "histogram", "sum": 0, "count": 0, "bucket_counts": []}

TEXTS_BY_REASON = {
    None: [
        make_message_json(),
        make_message_json(value=0, relay={"hops": [1, None]}, fault="x"),
        make_message_json(**HISTOGRAM),
        f"\n {make_message_json()} \t",
        make_message_json().replace('"name"', '"n\\u0061me"'),
    ],
    "empty": [None, ""],
    "not_object": [
        " ",
        "null",
        "17",
        "flush",
        f"[{make_message_json()}]",
        make_message_json()[:-1],
        make_message_json() + "}",
        make_message_json() * 2,
        make_message_json().replace('"', "'"),
        make_message_json(unit="a b").replace("a b", "a\nb"),
    ],
    "bad_schema": [
        "{}",
        make_message_json().replace('"name"', '"Name"'),
        *(
            make_message_json(**{field: ABSENT})
            for field in ("description", "type", "timestamp_nano", "attributes")
        ),
        *(make_message_json(name=value) for value in (None, 5, ["load"])),
        *(make_message_json(type=value) for value in ("summary", "Gauge")),
        *(
            make_message_json(timestamp_nano=value)
            for value in (1.5, 2**63, "soon", True)
        ),
        *(
            make_message_json(attributes=value)
            for value in ([], "{}", {"a": 1}, {"a": None}, {"a": {}})
        ),
        *(
            make_message_json(value=value)
            for value in ("n/a", "", "1d", "0x1p3", False, [1])
        ),
        *(
            make_message_json(bucket_counts=value)
            for value in (1, "[1]", "", [1.5], [None], [[1]], {})
        ),
        make_message_json(explicit_bounds=["wide"]),
        make_message_json(count=0.5),
    ],
    "no_value": [
        make_message_json(value=None),
        make_message_json(type="counter", value=ABSENT, sum=1),
    ],
    "incomplete_histogram": [
        make_message_json(**HISTOGRAM | {field: None})
        for field in ("sum", "count", "bucket_counts")
    ],
}


def decode(spark, payloads):
    deliveries = [
        make_delivery(msg_id, payload) for msg_id, payload in enumerate(payloads)
    ]
    return messages.decode_messages(
        make_dataframe(spark, deliveries, schemas.QUEUE_MESSAGES)
    )


def test_assigns_first_matching_rejection_reason(spark):
    expected = [
        (payload, reason)
        for reason, payloads in TEXTS_BY_REASON.items()
        for payload in payloads
    ]
    assert_same_rows(
        decode(spark, [payload for payload, _ in expected]).select("data", "reason"),
        expected,
    )


def test_decodes_quoted_and_non_finite_numbers_without_precision_loss(spark):
    payloads = [
        make_message_json(
            timestamp_nano=2**63 - 1, value=math.nan, bucket_counts=["7", 2**53 + 1]
        ),
        make_message_json(
            timestamp_nano="-12",
            value="-Infinity",
            explicit_bounds=[1, "0.1", math.inf],
        ),
    ]
    assert_same_rows(
        decode(spark, payloads).select(
            "timestamp_nano", "value", "bucket_counts", "explicit_bounds"
        ),
        [
            (2**63 - 1, math.nan, [7, 2**53 + 1], None),
            (-12, -math.inf, None, [1.0, 0.1, math.inf]),
        ],
    )


def test_preserves_special_characters_and_keeps_last_duplicate_label(spark):
    payload = make_message_json(
        name='q"\\\n🌧', attributes={"a": "1", "twin": "2", "b": ""}
    ).replace("twin", "a")
    assert_same_rows(
        decode(spark, [payload]).select("name", label_list("labels")),
        [('q"\\\n🌧', ["a=2", "b="])],
    )

"""Generators for a small synthetic snapshot dominated by edge cases.

It contains rows exactly on window boundaries, ties, duplicates, conflicting and orphaned records, and
deliberately malformed strings.
"""

import math
import random

from tests import building as build
from tests.building import (
    ABSENT,
    make_attribute,
    counter_metric,
    make_delivery,
    gauge_metric,
    make_histogram_metric,
    to_epoch_nanos,
    point,
)

SERVICES = ["basket", "ledger", "finder", "Basket", "basket ", "é", "é", "", None]
BOUNDS = [
    [0.05, 0.25, 1.0],
    [0.1, 0.25, 0.5, 4.0, 9.0],
    [-1.0, 0.0, 1e-5, 1e7, 1e16],
    [2.0, 1.0],
    [0.25],
    [],
    None,
]
EDGE_CASE_LABELS = [
    {},
    {"a": "b=c"},
    {"a=b": "c"},
    {"a1": "x", "a": "y"},
    {"le": "own", "__name__": "impostor"},
    {"mood": "🌧", "ｍood": "ｆine"},
    {"quote": 'say "hi" \\ back\n', "empty": ""},
]
EXPRESSIONS = [
    "cpu_busy_ratio",
    'cpu_busy_ratio{site_zone=""}',
    "avg(cpu_busy_ratio) by (service_name, site_zone)",
    "count(mixed) by (__name__, le)",
    "mixed",
    "min(worker_count)",
    "rate(web_calls_total[2m])",
    'sum(rate(web_calls_total{verb="GET"})) by (status, status)',
    "MAX(Increase(peer_calls_total[0.6h])) BY (peer_service)",
    "rate(web_calls_total[0.4h])",
    "rate(cpu_busy_ratio[5m])",
    "web_call_seconds",
    "web_call_seconds_count",
    "sum(web_call_seconds) by (__name__)",
    "avg(web_call_seconds) by (le)",
    "sum(rate(web_call_seconds_bucket[0s])) by (le, route)",
    "histogram_quantile(0.9, web_call_seconds_bucket[1m])",
    "histogram_quantile(0, web_call_seconds)",
    "histogram_quantile(0.5, rate(web_call_seconds_sum[10m]))",
    "histogram_quantile(0.5, rate(web_call_seconds[0s]))",
    "histogram_quantile(0.95, max(rate(web_call_seconds_bucket[5m])) by (service_name))",
    "histogram_quantile(1.5, mixed_bucket)",
    "histogram_quantile(0.5, up)",
    'sum(up{job="a",le="b"}) by (other)',
    '{service_name="basket"}',
    "1+1",
    "-2.5",
    "sum by (route) (web_calls_total)",
    "",
    None,
]


def write_edge_case_snapshot(spark, folder, seed=1):
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    return build.snapshot(
        spark,
        folder,
        metric_series=[
            build.series(*entry, unit=rng.choice(["s", "s", "", None]))
            for entry in catalog
        ],
        metric_samples=_generate_samples(rng, catalog),
        metric_histograms=_generate_histograms(rng, catalog),
        queue_messages=_generate_deliveries(rng, catalog),
        export_requests=_generate_requests(rng),
        panel_queries=_generate_panel_queries(rng),
    )


def _generate_catalog(rng):
    metric_specs = [
        ("web_calls_total", "counter", 24),
        ("peer_calls_total", "counter", 14),
        ("web_call_seconds", "histogram", 14),
        ("cpu_busy_ratio", "gauge", 12),
        ("heap_used_bytes", "gauge", 5),
        ("volume_used_bytes", "gauge", 3),
        ("worker_count", "gauge", 2),
        ("web_call_seconds_count", "counter", 1),
        ("web_calls_total", "gauge", 1),
        ("nested_sum", "histogram", 1),
        *(("mixed", kind, 2) for kind in ("counter", "gauge", "histogram")),
    ]
    series_by_key = {}
    for name, kind, num_series in metric_specs:
        for _ in range(num_series):
            label_choices = {
                "service_name": SERVICES,
                "service_instance_id": ["i1", "i2", "i3", "", None],
                "service_version": ["1.0", "1.10", "1.2", None],
                "site_zone": ["north", "", None],
                "route": ["/a", "/A", "/b", None],
                "verb": ["GET", "GET", "get"],
                "status": ["200", "200", "500", "503", " 500", None],
                "peer_service": SERVICES[:4] + [""],
            }
            labels = {
                key: value
                for key, values in label_choices.items()
                if (value := rng.choice(values)) is not None
            }
            labels |= rng.choice(EDGE_CASE_LABELS)
            bounds = (
                rng.choice(BOUNDS[:2] * 2 + BOUNDS) if kind == "histogram" else None
            )
            series_by_key[name, tuple(sorted(labels.items())), tuple(bounds or ())] = (
                name,
                kind,
                labels,
                bounds,
            )
    catalog = list(series_by_key.values())
    heap_labels = [
        labels for name, _, labels, _ in catalog if name == "heap_used_bytes"
    ]
    catalog += [
        ("heap_limit_bytes", "gauge", dict(reversed(labels.items())), None)
        for labels in heap_labels[1:]
    ]
    catalog += [
        ("heap_limit_bytes", "gauge", heap_labels[1], [1.0]),
        ("heap_used_bytes", "gauge", heap_labels[1], [1.0]),
    ]
    catalog += [("twins", "counter", labels, None) for labels in EDGE_CASE_LABELS]
    invalid_label_json = ["[1]", "{", '{"a":"b"} x']
    catalog += [
        (f"unlabelled_{i}", "gauge", text, None)
        for i, text in enumerate(invalid_label_json)
    ]
    catalog += [
        ("silent", "gauge", {}, None),
        ("silent", "histogram", {}, [1.0, math.inf]),
    ]
    return [(i * 7 - 20, *entry) for i, entry in enumerate(catalog)]


def _generate_time_offsets(rng, interval):
    """Return offsets in seconds from ``NIGHT_SPAN.start``: regular intervals with outages, plus a few outliers."""
    offset = rng.choice([0, 0, 0, 6, 30, 0.000001])
    outages = [rng.randrange(21_600) for _ in range(2)]
    start, end = rng.choice(
        [(-600, 22_000), (-600, 22_000), (0, 9_000), (15_000, 22_000)]
    )
    regular_offsets = [
        second + offset
        for second in range(start, end, interval)
        if not any(0 < second - outage < 1_300 for outage in outages)
    ]
    return regular_offsets + rng.sample(
        [
            -1_748_811_600.5,
            -1_748_000_000,
            -700_000,
            -700_001,
            31_000_000,
            16_200,
            21_600,
        ],
        3,
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_samples(rng, catalog):
    rows = build.samples(999_999, (0, 1), (60, 2), (-700_000, 3), (5_000, math.nan))
    for series_id, name, kind, _, _ in catalog:
        if name == "volume_used_bytes":
            slope = rng.choice([0, 2, -1])
            for hour in range(-340, 8):
                used_bytes = 1e9 + slope * hour + 40 * math.sin(hour * math.pi / 12)
                rows += build.samples(series_id, (hour * 3_600, used_bytes))
        elif name != "silent":
            interval = (
                5_000
                if kind == "histogram" or "limit" in name
                else rng.choice([20, 60, 60, 150, 300, 400])
            )
            value = 0.0
            for second in _generate_time_offsets(rng, interval):
                if kind == "counter":
                    value = (
                        rng.choice([0, 3, -2])
                        if rng.random() < 0.04
                        else value + rng.choice([0, 1, 7.5])
                    )
                elif rng.random() < 0.12:
                    value = rng.choice([0, 0.25, 0.8, 0.875, 1])
                rows += build.samples(series_id, (second, value))
                if rng.random() < 0.06:
                    rows += build.samples(
                        series_id,
                        (second, rng.choice([value + 0.5, 0, math.nan, -math.inf])),
                    )
    return _add_duplicates(rng, rows)


def _generate_histograms(rng, catalog):
    rows = [
        build.make_histogram_row(999_998, 0, [1, 2]),
        build.make_histogram_row(catalog[0][0], 60, [1]),
    ]
    for series_id, name, kind, _, bounds in catalog:
        if kind == "histogram" and name != "silent":
            counts = [0] * (len(bounds or []) + 1)
            for second in _generate_time_offsets(
                rng, rng.choice([30, 60, 120, 180, 400])
            ):
                counts = [
                    0 if rng.random() < 0.02 else count + rng.choice([0, 0, 1, 5])
                    for count in counts
                ]
                rows.append(
                    build.make_histogram_row(
                        series_id, second, counts, total=sum(counts) / 4
                    )
                )
                if rng.random() < 0.12:
                    conflicting_counts = rng.choice(
                        [
                            [],
                            counts[:-1],
                            [*counts, 3],
                            counts[::-1],
                            [2**31 - 1] * len(counts),
                        ]
                    )
                    count, total = rng.choice([None, 0, sum(counts)]), rng.choice(
                        [1.0, math.nan]
                    )
                    rows.append(
                        build.make_histogram_row(
                            series_id,
                            second + rng.choice([0, 1]),
                            conflicting_counts,
                            count,
                            total,
                        )
                    )
    return _add_duplicates(rng, rows)


def _generate_deliveries(rng, catalog):
    edge_case_overrides = [
        {"value": None},
        {"value": math.nan},
        {"value": -math.inf},
        {"value": "2.5"},
        {"value": "n/a"},
        {"value": True},
        {"sum": ABSENT},
        {"bucket_counts": []},
        {"bucket_counts": [1, None]},
        {"bucket_counts": "1"},
        {"explicit_bounds": [7]},
        {"type": "counter"},
        {"type": "Gauge"},
        {"unit": "other"},
        {"unit": 1},
        {"name": "brand_new"},
        {"attributes": {"a": 1}},
        {"timestamp_nano": -1_500},
        {"timestamp_nano": str(to_epoch_nanos(5))},
        {"timestamp_nano": 2**63},
    ]
    rows = [
        make_delivery(-i, data)
        for i, data in enumerate([None, "", " ", "[]", "{}", '{"name": "cut'], 1)
    ]
    for msg_id in rng.sample(range(10_000), 500):
        _, name, kind, labels, bounds = rng.choice(catalog)
        fields = {
            "name": name,
            "type": kind,
            "attributes": (
                dict(rng.sample(list(labels.items()), len(labels)))
                if isinstance(labels, dict)
                else {}
            ),
            "timestamp_nano": to_epoch_nanos(rng.choice([0, 60, 3_600, 21_700]))
            + rng.choice([0, 0, -501, -500, 499]),
            "value": rng.choice([0, 1, 2.5]),
            "sum": 1.5,
            "count": 3,
            "bucket_counts": [1, "2"],
            "explicit_bounds": bounds,
        }
        rows.append(
            make_delivery(
                msg_id,
                **fields
                | (rng.choice(edge_case_overrides) if rng.random() < 0.4 else {}),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_requests(rng):
    values = [
        "x",
        "",
        True,
        7,
        2.0,
        -0.0,
        2.5e-5,
        1e23,
        math.nan,
        {},
        {"int_value": " +07 "},
    ]
    values.append({"string_value": "s", "int_value": "junk"})
    keys = ["a.b", "a_b", "service.name", "telemetry.sdk.name", "Otel.scope.x", ""]
    edge_case_overrides = [
        {"time_unix_nano": None},
        {"time_unix_nano": "soon"},
        {"time_unix_nano": str(2**63)},
        {"attributes": [None]},
        {"attributes": [make_attribute("otel.scope.x", None)]},
        {"attributes": [make_attribute("otel.scope.x", {"int_value": "junk"})]},
        {"attributes": [make_attribute("k", {"int_value": "1.5"})]},
        {"attributes": None},
    ]

    def generate_point(second, **fields):
        attributes = [
            (rng.choice(keys), rng.choice(values))
            for _ in range(rng.choice([0, 0, 0, 3]))
        ]
        return point(second, attributes, **fields) | (
            rng.choice(edge_case_overrides) if rng.random() < 0.04 else {}
        )

    def generate_resource(second):
        value_fields = rng.choice(
            [
                {"as_int": str(second)},
                {"as_double": 1.5},
                {"as_int": "3", "as_double": 9.0},
                {},
            ]
        )
        bucket_fields = {
            "count": "3",
            "bucket_counts": rng.choice([["1", "2"]] * 20 + [[], ["x"], [None], None]),
        }
        timing_metric = make_histogram_metric(
            "timing",
            generate_point(second, sum=rng.choice([1.0, None]), **bucket_fields),
        )
        calls_metric = rng.choice([counter_metric] * 3 + [gauge_metric])(
            "web_calls_total", generate_point(second, **value_fields)
        )
        edge_case_metrics = [
            {"name": "no_kind"},
            gauge_metric("no_points"),
            counter_metric("falling", generate_point(second), is_monotonic=False),
            timing_metric | gauge_metric("two_kinds", generate_point(second)),
        ]
        service_attributes = [("service.name", rng.choice(["basket", "ledger", ""]))]
        return build.resource(
            calls_metric,
            timing_metric,
            rng.choice(edge_case_metrics),
            attributes=service_attributes,
        )

    malformed_resources = [
        None,
        [],
        [None],
        [{"scope_metrics": []}],
        [{"resource": {}, "scope_metrics": [{}]}],
    ]
    malformed_resources += [
        [build.resource(metric)]
        for metric in (None, {"name": "x", "gauge": {}}, {"name": "x", "sum": {}})
    ]
    rows = [
        (-i, build.at(0), resources)
        for i, resources in enumerate(malformed_resources, 1)
    ]
    for request_id in rng.sample(range(10_000), 120):
        second = rng.randrange(22_400, 23_500, 30)
        resources = (generate_resource(second) for _ in range(rng.choice([1, 1, 3])))
        rows.append(build.request(request_id, *resources, seconds=second))
    return rows


def _generate_panel_queries(rng):
    rows = [
        build.make_range_panel(-1, "up", start=None),
        build.make_range_panel(-2, "up", step=0),
        build.make_range_panel(-3, "up", step=None),
        build.make_range_panel(-4, "rate(web_calls_total)", start=600, end=540),
    ]
    for i, expr in enumerate(EXPRESSIONS):
        start = rng.choice([0, 17, 15_000])
        rows.append(
            build.make_range_panel(
                2 * i, expr, start, start + 1_800, rng.choice([45, 60, 420])
            )
        )
        rows.append(
            build.make_instant_panel(2 * i + 1, expr, rng.choice([None, 600, 16_217]))
        )
    return rows

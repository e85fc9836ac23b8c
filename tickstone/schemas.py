"""Schemas for each pipeline stage: export requests, queue messages, store tables and panel queries."""

COUNTER = "counter"
GAUGE = "gauge"
HISTOGRAM = "histogram"
METRIC_TYPES = (COUNTER, GAUGE, HISTOGRAM)

SERIES = (
    "series_id bigint, name string, description string, unit string, type string, "
    "attributes string, explicit_bounds array<double>, created_at timestamp"
)
SAMPLES = "series_id bigint, time timestamp, value double"
HISTOGRAMS = "series_id bigint, time timestamp, sum double, count bigint, bucket_counts array<bigint>"

QUEUE_MESSAGES = "msg_id bigint, enqueued_at timestamp, data string"

PANEL_QUERIES = (
    "query_id bigint, asked_at timestamp, endpoint string, expr string, eval_time timestamp, "
    "range_start timestamp, range_end timestamp, step_seconds int"
)

# Schema of a decoded OTLP metrics request. 64-bit integers are represented as decimal strings.
_ATTRIBUTES = """attributes array<struct<
    key string,
    value struct<string_value string, bool_value boolean, int_value string, double_value double>>>"""
_POINT = f"{_ATTRIBUTES}, start_time_unix_nano string, time_unix_nano string"
_NUMBER_POINTS = f"data_points array<struct<{_POINT}, as_int string, as_double double>>"
_HISTOGRAM_POINTS = f"""data_points array<struct<
    {_POINT}, count string, sum double, bucket_counts array<string>, explicit_bounds array<double>>>"""
_METRICS = f"""metrics array<struct<
    name string, description string, unit string,
    sum struct<{_NUMBER_POINTS}, aggregation_temporality string, is_monotonic boolean>,
    gauge struct<{_NUMBER_POINTS}>,
    histogram struct<{_HISTOGRAM_POINTS}>>>"""
RESOURCE_METRICS = f"""array<struct<
    resource struct<{_ATTRIBUTES}>,
    scope_metrics array<struct<scope struct<name string, version string>, {_METRICS}>>>>"""

EXPORT_REQUESTS = (
    f"request_id bigint, received_at timestamp, resource_metrics {RESOURCE_METRICS}"
)
EXPORT_BODIES = (
    "body_id bigint, received_at timestamp, content_type string, body binary"
)

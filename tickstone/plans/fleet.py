"""Metric names, label keys and time ranges used by the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column

from tickstone.functions.labels import label, label_list
from tickstone.functions.times import Span

WEB_CALLS = "web_calls_total"
WEB_LATENCY = "web_call_seconds"
PEER_CALLS = "peer_calls_total"
CPU_BUSY = "cpu_busy_ratio"
HEAP_USED = "heap_used_bytes"
HEAP_LIMIT = "heap_limit_bytes"
VOLUME_USED = "volume_used_bytes"
BACKLOG = "backlog_depth"
WORKERS = "worker_count"

SERVICE = "service_name"
INSTANCE = "service_instance_id"
VERSION = "service_version"
PEER = "peer_service"
ZONE = "site_zone"
ROUTE = "route"

# Time range for range queries and evaluation time for instant queries.
NIGHT_SPAN = Span(
    datetime(2025, 6, 1, 21, tzinfo=UTC), datetime(2025, 6, 2, 3, tzinfo=UTC)
)
EVALUATION_TIME = datetime(2025, 6, 2, 1, 30, tzinfo=UTC)
# The two weeks up to the end of NIGHT_SPAN.
TWO_WEEK_SPAN = Span(datetime(2025, 5, 19, tzinfo=UTC), NIGHT_SPAN.end)

# Maintenance deletes the retired service and downsamples rows older than the retention cutoff.
RETIRED_SERVICE = "basket"
RETENTION_CUTOFF = datetime(2025, 5, 26, tzinfo=UTC)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def format_labels() -> Column:
    """Format ``labels`` as sorted ``key=value`` strings for reports."""
    return label_list("labels").alias("labels")


def is_retired() -> Column:
    """Return whether a series belongs to the retired service."""
    return label(SERVICE) == RETIRED_SERVICE

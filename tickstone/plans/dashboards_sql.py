"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.dashboards`."""

from tickstone.plans.collecting_sql import REQUEST_CTES
from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    EVALUATION_TIME,
    SERIES,
    timestamp_from_nanos,
    grid_increases,
    last_per_step,
    format_labels,
    samples,
)

_PEER_CALLS = samples("type = 'counter' AND name = 'peer_calls_total'")
_LIVE_PANEL_SPAN = (
    "TIMESTAMPTZ '2025-06-02 03:20:00+00'",
    "TIMESTAMPTZ '2025-06-02 03:30:00+00'",
)
_LABELS_WITHOUT_NAME = (
    "list_sort(list_filter(map_entries(label_map), lambda e: e.key <> '__name__'))"
)

VECTOR_EXPORT = f"""
SELECT 'increase(peer_calls_total)' AS name, {format_labels(_LABELS_WITHOUT_NAME)} AS labels, tick, increase AS value
FROM {grid_increases(_PEER_CALLS, 1, 900, EVALUATION_TIME, EVALUATION_TIME)} JOIN {SERIES} USING (series_id)
"""

MATRIX_EXPORT = f"""
SELECT name, {format_labels("entries")} AS labels, list(epoch(tick)::BIGINT ORDER BY tick, value) AS tick_seconds,
    list(value ORDER BY tick, value) AS point_values
FROM (SELECT *, {_LABELS_WITHOUT_NAME} AS entries FROM {last_per_step(f"type = 'gauge' AND {IN_NIGHT_SPAN}", 60)})
GROUP BY name, entries
"""

INGEST_TO_DASHBOARD = f"""
WITH {REQUEST_CTES},
label_sets AS (
    SELECT request_id, point_no, list([label, label_value] ORDER BY label) AS entries,
        max(label_value) FILTER (label = 'service_name') AS service
    FROM point_labels GROUP BY ALL),
stored AS (
    SELECT *, {timestamp_from_nanos()} AS time, dense_rank() OVER (ORDER BY entries) AS series_id,
        first(type) OVER (PARTITION BY entries ORDER BY request_id, point_no) AS series_type
    FROM points LEFT JOIN label_sets USING (request_id, point_no)
    WHERE name = 'web_calls_total' AND len(coalesce(explicit_bounds, [])) = 0),
calls AS (SELECT * FROM stored WHERE series_type = 'counter' AND isfinite(value))
SELECT coalesce(service, '') AS service_name, tick, sum(increase / 300) AS value, count(*) AS series
FROM {grid_increases("calls", 60, 300, *_LIVE_PANEL_SPAN)}
JOIN (SELECT DISTINCT series_id, service FROM calls) USING (series_id) GROUP BY ALL
"""

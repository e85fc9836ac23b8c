"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.exporting`."""

from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    IN_TWO_WEEK_SPAN,
    SERIES,
    bucket,
    elapsed_seconds,
    label,
    format_labels,
    samples,
    ticks,
)

_RESOURCE_KEYS = (
    "('service_name', 'service_instance_id', 'service_version', 'site_zone')"
)
_GAUGES = ("cpu_busy_ratio", "heap_used_bytes", "backlog_depth", "worker_count")

STORE_HISTORY_EXPORT = f"""
WITH points AS (
    SELECT *, list_filter(map_entries(label_map), lambda e: e.value <> '') AS entries,
        {format_labels(f"list_filter(entries, lambda e: e.key IN {_RESOURCE_KEYS})")} AS resource
    FROM {SERIES} JOIN (
        SELECT series_id, time, value FROM metric_samples
        UNION ALL BY NAME SELECT series_id, time, count FROM metric_histograms) USING (series_id)
    WHERE {IN_TWO_WEEK_SPAN} AND if(count IS NULL, type IN ('counter', 'gauge'), type = 'histogram'))
SELECT resource, {bucket(3600)} AS hour_start, (count(*) + 999) // 1000 AS requests, count(*) AS points,
    count(count) AS histogram_points, count(DISTINCT name) AS metrics,
    sum(len(entries) - len(resource))::BIGINT AS point_labels,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_total, coalesce(sum(count::DOUBLE), 0) AS count_total
FROM points GROUP BY resource, hour_start
"""

INSTANCE_WIDE_TABLE = f"""
WITH kept AS (
    SELECT series_id, name, {label("service_instance_id")}, time, max(value) AS value
    FROM {samples(f"type = 'gauge' AND name IN {_GAUGES} AND {IN_NIGHT_SPAN}")}
    WHERE service_instance_id <> '' GROUP BY ALL),
frame AS (
    SELECT service_instance_id, tick
    FROM (SELECT service_instance_id, min(time) AS first_time, max(time) AS last_time FROM kept GROUP BY ALL)
    JOIN {ticks(60)} ON tick BETWEEN first_time AND last_time),
cells AS (
    SELECT s.service_instance_id, s.name, s.tick,
        if(a.time = b.time, a.value,
           a.value + (b.value - a.value) * {elapsed_seconds("a.time", "s.tick")} / {elapsed_seconds("a.time", "b.time")}) AS value
    FROM (FROM (SELECT DISTINCT series_id, name, service_instance_id FROM kept), {ticks(60)}) s
    ASOF JOIN kept a ON a.series_id = s.series_id AND a.time <= s.tick
    ASOF JOIN kept b ON b.series_id = s.series_id AND b.time >= s.tick
    WHERE b.time <= a.time + to_seconds(600))
SELECT service_instance_id, tick, {", ".join(f"avg(value) FILTER (name = '{name}') AS {name}" for name in _GAUGES)}
FROM frame LEFT JOIN cells USING (service_instance_id, tick) GROUP BY ALL
"""

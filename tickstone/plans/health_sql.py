"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.health`."""

from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    MESSAGES,
    NIGHT_END,
    SAMPLE_TIMES,
    SERIES,
    bucket,
    elapsed_seconds,
)

REPORTING_GAPS = f"""
WITH silences AS (
    SELECT series_id, time AS gap_start, lead(time) OVER (PARTITION BY series_id ORDER BY time) AS gap_end,
        {elapsed_seconds("time", f"coalesce(gap_end, {NIGHT_END})")} AS gap_seconds
    FROM (SELECT DISTINCT series_id, time FROM {SAMPLE_TIMES} WHERE {IN_NIGHT_SPAN})),
usual AS (
    SELECT series_id, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM silences WHERE gap_end IS NOT NULL GROUP BY series_id HAVING count(*) >= 2)
SELECT * FROM silences JOIN usual USING (series_id)
WHERE gap_seconds > 300 AND round(gap_seconds * 1e6) > 3 * round(usual_seconds * 1e6)
"""

SERIES_CHURN = f"""
WITH hours AS (SELECT series_id, {bucket(3600)} AS hour_start, count(*) AS n FROM {SAMPLE_TIMES} GROUP BY ALL)
SELECT name, h.hour_start, count(*) AS active, count(*) - count(earlier.n) AS appeared,
    count(*) - count(later.n) AS vanished, count(*) FILTER (h.hour_start = first_hour) AS first_seen,
    sum(h.n)::BIGINT AS stored_rows
FROM (SELECT *, min(hour_start) OVER (PARTITION BY series_id) AS first_hour FROM hours) h
JOIN metric_series USING (series_id)
LEFT JOIN hours earlier ON earlier.series_id = h.series_id AND earlier.hour_start = h.hour_start - to_hours(1)
LEFT JOIN hours later ON later.series_id = h.series_id AND later.hour_start = h.hour_start + to_hours(1)
GROUP BY ALL
"""

HISTOGRAM_AUDIT = f"""
SELECT series_id,
    coalesce(list_bool_and(list_transform(bounds, lambda b, i: isfinite(b) AND (i = 1 OR b > bounds[i - 1]))), false)
        AS bounds_ok,
    count(time) AS stored_rows, count(*) FILTER (len(bucket_counts) = 0) AS empty_rows,
    count(*) FILTER (len(bucket_counts) NOT IN (0, len(bounds) + 1)) AS wrong_length,
    count(*) FILTER (list_sum(bucket_counts) <> count) AS wrong_count,
    count(*) FILTER (len(bucket_counts) > 0
        AND 20 * coalesce(list_sum(bucket_counts[len(bounds) + 1:]), 0) > count) AS overflow_heavy
FROM {SERIES} LEFT JOIN metric_histograms USING (series_id) WHERE type = 'histogram' GROUP BY series_id, bounds
"""

IGNORED_METADATA_CHANGES = f"""
SELECT name, field, stored, sent, count(DISTINCT series_id) AS series, count(*) AS messages
FROM (SELECT s.name, series_id, unnest(['type', 'unit', 'description']) AS field,
          coalesce(unnest([s.type, s.unit, s.description]), '') AS stored,
          unnest([m.type, m.unit, m.description]) AS sent
      FROM {MESSAGES} m JOIN {SERIES} s
          ON s.name = m.name AND list_sort(map_entries(s.label_map)) = m.entries AND s.bounds = m.bounds
      WHERE fits)
WHERE stored <> sent GROUP BY ALL
"""

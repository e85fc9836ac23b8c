"""DuckDB SQL for the exact results that :mod:`tickstone.plans.estimates` approximates."""

from tickstone.plans.shared_sql import (
    DELIVERIES,
    MESSAGES,
    SAMPLE_TIMES,
    SERIES,
    elapsed_seconds,
    label,
    samples,
)

EXACT_ACTIVE_SERIES = f"""
SELECT service_name, period, count(*) AS stored_rows, count(DISTINCT series_id) AS active_series
FROM (SELECT series_id, {label("service_name")},
          unnest([strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H'), 'all']) AS period
      FROM {SAMPLE_TIMES} JOIN {SERIES} USING (series_id))
GROUP BY ALL
"""

SORTED_GAUGE_VALUES = f"""
SELECT name, {label("service_name")}, list(value ORDER BY value) AS sorted_values
FROM {samples("type = 'gauge'")} GROUP BY ALL
"""

SORTED_INGEST_LAGS = f"""
SELECT {label("service_name")}, list_sort(list({elapsed_seconds("time", "enqueued_at")})) AS sorted_lags
FROM {MESSAGES} WHERE fits GROUP BY ALL
"""

EXACT_LABEL_DELIVERIES = f"""
WITH accepted AS (SELECT * FROM {DELIVERIES} WHERE fits)
SELECT label, label_value, count(*) AS deliveries, (SELECT count(*) FROM accepted) AS all_deliveries
FROM (FROM (SELECT unnest(map_keys(label_map)) AS label, unnest(map_values(label_map)) AS label_value FROM accepted)
      WHERE label <> '__name__' UNION ALL SELECT '__name__', name FROM accepted)
GROUP BY label, label_value
"""

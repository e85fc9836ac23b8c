"""DuckDB reference queries for :mod:`tickstone.plans.upkeep`."""

from tickstone.plans.shared_sql import (
    MESSAGES,
    SAMPLE_TIMES,
    SERIES,
    bucket,
    grid_increases,
    format_labels,
    samples,
)

_UTC_DAY = "(time AT TIME ZONE 'UTC')::DATE"
_STATISTICS = "count(*) AS samples, min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value"

LOAD_STORE_BY_DAY = f"""
SELECT fact, {_UTC_DAY} AS utc_day, count(name) AS loaded_rows, count(*) - count(name) AS quarantined_rows,
    count(DISTINCT series_id) FILTER (name IS NOT NULL) AS series,
    min(time) FILTER (name IS NOT NULL) AS first_time, max(time) FILTER (name IS NOT NULL) AS last_time
FROM {SAMPLE_TIMES} LEFT JOIN (FROM metric_series WHERE type IN ('counter', 'gauge', 'histogram')) USING (series_id)
GROUP BY ALL
"""

CASCADE_DELETE_SERIES = f"""
SELECT name, count(DISTINCT series_id) FILTER (retired) AS series_deleted,
    count(*) FILTER (retired AND fact = 'samples') AS samples_deleted,
    count(*) FILTER (retired AND fact = 'histograms') AS histograms_deleted,
    count(DISTINCT series_id) FILTER (NOT retired) AS series_left,
    count(*) FILTER (NOT retired AND fact = 'samples') AS samples_left,
    count(*) FILTER (NOT retired AND fact = 'histograms') AS histograms_left
FROM (SELECT *, coalesce(label_map['service_name'] = 'basket', false) AS retired FROM {SERIES})
LEFT JOIN {SAMPLE_TIMES} USING (series_id) GROUP BY name
"""

COMPACT_STORE = """
WITH ranked AS (
    SELECT 'samples' AS fact, series_id, if(isfinite(value), value, 0) AS amount,
        row_number() OVER w AS place, rank() OVER w AS first_place_of_equals
    FROM metric_samples WINDOW w AS (PARTITION BY series_id, time ORDER BY value DESC)
    UNION ALL
    SELECT 'histograms', series_id, count, row_number() OVER v, rank() OVER v
    FROM metric_histograms
    WINDOW v AS (PARTITION BY series_id, time ORDER BY count DESC, bucket_counts DESC, sum DESC))
SELECT fact, series_id, count(*) AS rows_before, count(*) FILTER (place > first_place_of_equals) AS repeats,
    count(*) FILTER (place > 1 AND place = first_place_of_equals) AS conflicts,
    count(*) FILTER (place = 1) AS rows_after, sum(amount) FILTER (place = 1) AS kept_total
FROM ranked GROUP BY ALL
"""

APPLY_STORE_RETENTION = f"""
WITH judged AS (
    SELECT series_id, value, time < TIMESTAMPTZ '2025-05-26 00:00:00+00' AS is_old,
        row_number() OVER (PARTITION BY fact, series_id, {_UTC_DAY} ORDER BY time DESC, value DESC) = 1
            OR NOT is_old AS stays
    FROM (SELECT series_id, time, value, 'samples' AS fact FROM metric_samples
          UNION ALL SELECT series_id, time, NULL, 'histograms' FROM metric_histograms))
SELECT series_id, count(stays) = 0 AS series_removed, count(*) FILTER (NOT stays) AS rows_dropped,
    count(*) FILTER (stays) AS rows_left,
    coalesce(sum(value) FILTER (stays AND is_old AND isfinite(value)), 0) AS old_total
FROM metric_series LEFT JOIN judged USING (series_id)
GROUP BY series_id HAVING series_removed OR rows_dropped > 0
"""

RECLAIM_STORE_SPACE = f"""
WITH retired AS (SELECT series_id FROM {SERIES} WHERE label_map['service_name'] = 'basket'),
per_series AS (
    SELECT fact AS store_table, {_UTC_DAY}::VARCHAR AS period, series_id, count(*) AS stored,
        if(max(time) < TIMESTAMPTZ '2025-05-26 00:00:00+00', 1, stored) AS kept
    FROM {SAMPLE_TIMES} GROUP BY store_table, period, series_id
    UNION ALL
    SELECT 'series', 'all', series_id, 1, (series_id IN (SELECT series_id FROM {SAMPLE_TIMES}))::INTEGER FROM metric_series),
judged AS (SELECT *, if(series_id IN (FROM retired), 0, kept) AS on_disk FROM per_series)
SELECT store_table, period, sum(stored)::BIGINT AS rows_before, sum(on_disk)::BIGINT AS rows_on_disk,
    count(*) FILTER (on_disk > 0) AS series_on_disk, rows_before - rows_on_disk AS rows_freed
FROM judged GROUP BY store_table, period
"""

RELABEL_STORE = f"""
WITH tidied AS (
    SELECT *, list_sort(list_filter(list_transform(map_entries(label_map), lambda e: {{
        'key': e.key,
        'value': if(e.key = 'site_zone',
            translate(trim(e.value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), e.value)
    }}), lambda e: e.key <> 'visit_id' AND e.value <> '')) AS entries
    FROM {SERIES}),
merged AS (
    SELECT *, min(series_id) OVER equals AS survivor, count(*) OVER equals AS source_series
    FROM tidied WINDOW equals AS (PARTITION BY name, entries, bounds)),
instants AS (
    SELECT survivor, count(*) FILTER (fact = 'samples') AS samples, count(*) FILTER (fact = 'histograms') AS histograms,
        count(DISTINCT series_id) AS reporting
    FROM {SAMPLE_TIMES} JOIN merged USING (series_id) GROUP BY survivor, time)
SELECT series_id, name, type, {format_labels("entries")} AS labels, source_series,
    coalesce(sum(samples), 0)::BIGINT AS sample_rows, coalesce(sum(histograms), 0)::BIGINT AS histogram_rows,
    count(*) FILTER (reporting > 1) AS clashing_times
FROM merged LEFT JOIN instants USING (survivor) WHERE series_id = survivor
GROUP BY series_id, name, type, entries, source_series
"""

BUILD_ROLLUP_TIERS = f"""
SELECT tier_seconds, series_id, {bucket("tier_seconds")} AS bucket_start, {_STATISTICS},
    max(time) AS last_time, last(value ORDER BY time, value) AS last_value
FROM metric_samples, (VALUES (300), (3600), (86400)) tiers(tier_seconds) WHERE isfinite(value) GROUP BY ALL
"""

REFRESH_ROLLUP = f"""
WITH everything AS (
    SELECT series_id, time, value, NULL AS msg_id FROM metric_samples
    UNION ALL
    SELECT series_id, time, value, msg_id FROM {MESSAGES} m
    JOIN {SERIES} s ON s.name = m.name AND list_sort(map_entries(s.label_map)) = m.entries AND len(s.bounds) = 0
    WHERE fits AND m.type <> 'histogram')
SELECT series_id, {bucket(3600)} AS hour_start, count(msg_id) AS added, {_STATISTICS},
    last(value ORDER BY time, value) AS last_value
FROM everything WHERE isfinite(value) GROUP BY series_id, hour_start HAVING added > 0
"""

RECORD_RATES = f"""
SELECT name || ':rate5m' AS name, {format_labels("kept")} AS labels, tick, sum(increase / 300) AS value
FROM {grid_increases(samples("type = 'counter'"), step=300, lookback=300)} JOIN (
    SELECT series_id, name, list_sort(list_filter(map_entries(label_map),
        lambda e: e.value <> '' AND e.key NOT IN ('service_instance_id', 'visit_id'))) AS kept
    FROM {SERIES}) USING (series_id)
GROUP BY name, kept, tick
"""

"""DuckDB reference queries for :mod:`tickstone.plans.storing`."""

from tickstone.plans.shared_sql import (
    MESSAGES,
    SAMPLE_TIMES,
    SERIES,
    bucket,
    format_labels,
)

STORE_QUEUE_STREAM = f"""
SELECT name, {format_labels("entries")} AS labels, bounds,
    count(*) FILTER (reason IS NULL AND type <> 'histogram') AS sample_rows,
    count(*) FILTER (reason IS NULL AND type = 'histogram') AS histogram_rows,
    min(time) FILTER (reason IS NULL) AS first_time, max(time) FILTER (reason IS NULL) AS last_time
FROM {MESSAGES} WHERE fits GROUP BY name, entries, bounds
"""

STORE_QUEUE_RESTART = f"""
WITH stored AS (SELECT *, {format_labels()} AS labels FROM {MESSAGES} WHERE reason IS NULL)
SELECT msg_id, name, labels, time, value FROM stored WHERE type <> 'histogram'
UNION ALL BY NAME SELECT msg_id, name, labels, time, sum, count, bucket_counts FROM stored WHERE type = 'histogram'
"""

STORE_MERGE_QUEUE = f"""
WITH everything AS (
    SELECT series_id, name, list_sort(map_entries(label_map)) AS entries, bounds, fact, time
    FROM {SERIES} LEFT JOIN {SAMPLE_TIMES} USING (series_id)
    UNION ALL
    SELECT NULL, name, entries, bounds,
        CASE WHEN reason IS NULL THEN if(type = 'histogram', 'histograms', 'samples') END,
        CASE WHEN reason IS NULL THEN time END
    FROM {MESSAGES} WHERE fits)
SELECT max(series_id) AS known_id, name, {format_labels("entries")} AS labels, bounds,
    count(*) FILTER (fact = 'samples') AS sample_rows, count(*) FILTER (fact = 'histograms') AS histogram_rows,
    count(fact) FILTER (series_id IS NULL) AS added_rows, max(time) AS last_time
FROM everything GROUP BY name, entries, bounds
"""

STORE_UPKEEP_CYCLE = f"""
WITH everything AS (
    SELECT name, list_sort(map_entries(label_map)) AS entries, bounds, label_map['service_name'] AS service,
        true AS maintained, fact, time, value, count
    FROM {SERIES} JOIN (
        SELECT series_id, 'samples' AS fact, time, value FROM metric_samples
        UNION ALL BY NAME SELECT series_id, 'histograms' AS fact, time, count FROM metric_histograms) USING (series_id)
    UNION ALL
    SELECT name, entries, bounds, label_map['service_name'], enqueued_at < TIMESTAMPTZ '2025-06-02 03:10:00+00',
        CASE WHEN reason IS NULL THEN if(type = 'histogram', 'histograms', 'samples') END AS fact,
        if(reason IS NULL, time, NULL), if(fact = 'samples', value, NULL), if(fact = 'histograms', count, NULL)
    FROM {MESSAGES} WHERE fits),
remaining AS (
    FROM everything WHERE NOT maintained
    UNION ALL
    FROM everything WHERE maintained AND fact IS NOT NULL AND service IS DISTINCT FROM 'basket'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY name, entries, bounds, fact,
            if(time < TIMESTAMPTZ '2025-05-26 00:00:00+00', {bucket(86_400)}, time)
        ORDER BY time DESC, value DESC, count DESC))
SELECT name, {format_labels("entries")} AS labels, bounds, count(*) FILTER (fact = 'samples') AS sample_rows,
    count(*) FILTER (fact = 'histograms') AS histogram_rows, min(time) AS first_time, max(time) AS last_time,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_total, coalesce(sum(count::DOUBLE), 0) AS count_total
FROM remaining GROUP BY name, entries, bounds
"""

QUEUE_STORE_RECONCILIATION = f"""
WITH ids AS (
    SELECT name, list_sort(map_entries(label_map)) AS entries, bounds, min(series_id) AS series_id
    FROM {SERIES} GROUP BY ALL),
points AS (
    SELECT *, if(type = 'histogram', 'histograms', 'samples') AS fact
    FROM {MESSAGES} LEFT JOIN ids USING (name, entries, bounds) WHERE reason IS NULL),
stored AS (
    SELECT *, 'samples' AS fact FROM metric_samples
    UNION ALL BY NAME SELECT *, 'histograms' AS fact FROM metric_histograms)
SELECT msg_id, p.fact, p.series_id, p.time, count(s.fact) AS stored_rows,
    count(*) FILTER (s.value = p.value OR s.sum = p.sum AND s.count = p.count AND s.bucket_counts = p.bucket_counts)
        AS equal_rows,
    CASE WHEN p.series_id IS NULL THEN 'unknown_series' WHEN stored_rows = 0 THEN 'missing'
         WHEN equal_rows > 0 THEN 'stored' ELSE 'conflict' END AS state
FROM points p LEFT JOIN stored s ON s.fact = p.fact AND s.series_id = p.series_id AND s.time = p.time
GROUP BY msg_id, p.fact, p.series_id, p.time
"""

# The merged catalog, excluding the IDs of new series because the worker assigns them.
MERGED_CATALOG = f"""
WITH mentions AS (
    SELECT series_id, NULL AS msg_id, name, list_sort(map_entries(label_map)) AS entries, bounds,
        description, unit, type
    FROM {SERIES}
    UNION ALL SELECT NULL, msg_id, name, entries, bounds, description, unit, type FROM {MESSAGES} WHERE fits)
SELECT name, {format_labels("entries")} AS labels, bounds, series_id AS known_id, description, unit, type,
    count(msg_id) OVER (PARTITION BY name, entries, bounds) AS messages
FROM mentions QUALIFY row_number() OVER (PARTITION BY name, entries, bounds ORDER BY msg_id NULLS FIRST) = 1
"""

QUEUE_DRAIN_BATCHES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY msg_id) AS place, count(*) OVER () AS total,
        (place - 1) // ((total + 4) // 5) + 1 AS batch_no
    FROM {MESSAGES}),
mentions AS (
    SELECT DISTINCT batch_no, name, entries, bounds FROM numbered WHERE fits
    UNION ALL SELECT 0, name, list_sort(map_entries(label_map)), bounds FROM {SERIES}),
series AS (
    SELECT batch_no, count(*) FILTER (since < batch_no) AS known, count(*) FILTER (since = batch_no) AS new
    FROM (SELECT *, min(batch_no) OVER (PARTITION BY name, entries, bounds) AS since FROM mentions) GROUP BY batch_no)
SELECT batch_no, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id, count(*) AS messages,
    count(*) FILTER (reason IS NULL AND type <> 'histogram') AS sample_rows,
    count(*) FILTER (reason IS NULL AND type = 'histogram') AS histogram_rows, count(reason) AS dead_letters,
    coalesce(max(known), 0) AS known_series, coalesce(max(new), 0) AS new_series, min(total - place) AS backlog
FROM numbered LEFT JOIN series USING (batch_no) GROUP BY batch_no
"""

"""DuckDB SQL reference queries for :mod:`tickstone.plans.catalog`."""

from tickstone.plans.shared_sql import SERIES, format_labels

_LABEL_PAIRS = f"(SELECT name, unnest(map_keys(label_map)) AS label, unnest(map_values(label_map)) AS value FROM {SERIES})"

_QUERY_NAMES = """(
    SELECT name, name AS query_name FROM metric_series
    UNION SELECT name, name || unnest(['_bucket', '_sum', '_count']) FROM metric_series WHERE type = 'histogram')"""

SERIES_LIST = f"""
WITH label_sets AS (
    SELECT name, {format_labels("entries")} AS labels
    FROM (SELECT DISTINCT name, list_sort(map_entries(label_map)) AS entries FROM {SERIES}))
SELECT 'all' AS request, * FROM label_sets
UNION ALL SELECT 'match', * FROM label_sets WHERE name IN (
    'web_calls_total', 'web_call_seconds', 'cache.hit.ratio', 'web_call_seconds_bucket', 'Heap_Used_Bytes')
"""

LABEL_NAMES = f"""
SELECT label, row_number() OVER (ORDER BY label) AS position FROM (SELECT label FROM {_LABEL_PAIRS} UNION SELECT '__name__')
"""

LABEL_VALUES = f"""
SELECT *, row_number() OVER (PARTITION BY label ORDER BY label_value) AS position
FROM (SELECT label, value AS label_value FROM {_LABEL_PAIRS} WHERE label <> '__name__'
      UNION SELECT '__name__', name FROM metric_series)
"""

CATALOG_RESPONSES = f"""
SELECT 'series' AS endpoint, request AS argument, 'success' AS status, NULL::BIGINT AS position, NULL AS entry,
    if(list_filter(labels, lambda text: starts_with(text, '__name__=')) = [],
       list_sort(list_append(labels, '__name__=' || name)), labels) AS labels
FROM ({SERIES_LIST})
UNION ALL SELECT 'labels', '', 'success', position, label, NULL FROM ({LABEL_NAMES})
UNION ALL SELECT 'label_values', label, 'success', v.position, label_value, NULL
FROM ({LABEL_NAMES}) LEFT JOIN ({LABEL_VALUES}) v USING (label)
"""

METRIC_TYPES = """
SELECT name, list(DISTINCT type ORDER BY type) AS types, count(*) AS series, 'histogram' IN types AS is_histogram
FROM metric_series GROUP BY name
"""

RESOLVE_METRIC_NAMES = f"""
WITH resolved AS (
    SELECT query_name, stem IN (SELECT name FROM metric_series WHERE type = 'histogram') AS is_histogram, stem
    FROM (SELECT DISTINCT query_name, regexp_replace(query_name, '_(bucket|sum|count)$', '') AS stem
          FROM {_QUERY_NAMES}))
SELECT query_name, name AS base_name, nullif(query_name[len(name) + 2:], '') AS component, is_histogram,
    list(DISTINCT type ORDER BY type) AS types, count(*) AS series
FROM resolved JOIN metric_series ON name = if(is_histogram, stem, query_name) GROUP BY ALL
"""

LABEL_CARDINALITY = f"""
WITH spread AS (
    SELECT name, label, sum(n)::BIGINT AS series, count(*) AS distinct_values,
        first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_series
    FROM (SELECT name, label, value, count(*) AS n FROM {_LABEL_PAIRS} GROUP BY ALL) GROUP BY ALL)
SELECT spread.*,
    count(DISTINCT list_sort(list_filter(map_entries(label_map), lambda e: e.key <> label))) AS sets_without
FROM spread JOIN {SERIES} USING (name) GROUP BY ALL
"""

METADATA_CONFLICTS = f"""
WITH described AS (
    SELECT *, count(*) OVER (PARTITION BY name, type, unit, layout) AS alike
    FROM (SELECT name, type, coalesce(unit, '') AS unit, if(type = 'histogram', bounds, NULL) AS layout FROM {SERIES}))
SELECT name, list(DISTINCT type ORDER BY type) AS types, list(DISTINCT unit ORDER BY unit) AS units,
    count(DISTINCT layout) AS layouts, count(*) AS series, count(*) - max(alike) AS deviating
FROM described GROUP BY name HAVING len(types) > 1 OR len(units) > 1 OR layouts > 1
"""

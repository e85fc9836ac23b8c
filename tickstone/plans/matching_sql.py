"""DuckDB SQL equivalents of the plans in :mod:`tickstone.plans.matching`."""

from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    SAMPLE_TIMES,
    SERIES,
    grid_increases,
    label,
    last_per_step,
    samples,
)

SELECT_BY_PATTERNS = f"""
WITH labelled AS (
    SELECT series_id, name, {label("status")}, {label("verb")}, {label("site_zone")}, {label("service_name")},
        {label("route")}
    FROM {SERIES}),
hits AS (
    SELECT 'failures' AS selector, * FROM labelled
    WHERE name = 'web_calls_total' AND regexp_full_match(status, '5..|429', 's') AND verb <> 'PUT'
    UNION ALL SELECT 'other_zones', * FROM labelled
    WHERE regexp_full_match(name, 'heap_.*_bytes', 's') AND NOT regexp_full_match(site_zone, '(fjord|mesa)-[0-9]+')
    UNION ALL SELECT 'unowned', * FROM labelled WHERE service_name = ''
    UNION ALL SELECT 'either', * FROM labelled
    WHERE ends_with(route, '/list') OR service_name = 'finder' AND site_zone <> '')
SELECT selector, series_id, name, count(time) AS stored_rows, max(time) AS last_time
FROM hits LEFT JOIN (FROM {SAMPLE_TIMES} WHERE {IN_NIGHT_SPAN}) USING (series_id) GROUP BY ALL
"""

VECTOR_MATCH_RATIO = f"""
WITH rates AS (
    SELECT series_id, tick, increase / 300 AS value, {label("service_name")}, {label("route")}, {label("verb")},
        {label("status")}
    FROM {grid_increases(samples("type = 'counter' AND name = 'web_calls_total'"), 300, 300)}
    JOIN {SERIES} USING (series_id)),
errors AS (
    SELECT *, count(*) OVER (PARTITION BY tick, service_name, route) AS left_elements
    FROM rates WHERE starts_with(status, '5')),
totals AS (SELECT tick, service_name, route, verb, sum(value) AS total FROM rates GROUP BY ALL HAVING total > 0),
paired AS (
    SELECT series_id, tick, left_elements, count(total) AS right_elements, max(value / total) AS share
    FROM errors LEFT JOIN totals USING (tick, service_name, route) GROUP BY ALL)
SELECT matching, series_id, tick, left_elements, right_elements,
    CASE WHEN right_elements = 0 THEN 'unmatched'
         WHEN right_elements > 1 OR matching = 'one_to_one' AND left_elements > 1 THEN 'ambiguous'
         ELSE 'matched' END AS outcome,
    if(outcome = 'matched', share, NULL) AS value
FROM paired, (VALUES ('one_to_one'), ('many_to_one')) matchings(matching)
"""


def _gauge_above_threshold(metric_name: str, threshold: float) -> str:
    return f"""(
        SELECT series_id, name, tick, value, {label("service_name")}, {label("site_zone")}
        FROM {last_per_step(f"type = 'gauge' AND name = '{metric_name}' AND {IN_NIGHT_SPAN}", 300)} WHERE value > {threshold})"""


VECTOR_SET_OPERATIONS = f"""
WITH busy AS {_gauge_above_threshold("cpu_busy_ratio", 0.8)}, behind AS {_gauge_above_threshold("backlog_depth", 20)}
SELECT operation, series_id, name, tick, value FROM (
    SELECT 'and' AS operation, * FROM busy SEMI JOIN behind USING (tick, service_name, site_zone)
    UNION ALL SELECT 'unless', * FROM busy ANTI JOIN behind USING (tick, service_name, site_zone)
    UNION ALL SELECT 'or', * FROM busy
    UNION ALL SELECT 'or', * FROM behind ANTI JOIN busy USING (tick, service_name, site_zone))
"""

PEER_LOAD_OUTLIERS = f"""
SELECT series_id, {label("service_name")}, tick, value, 1.5 * quantile_cont(value, 0.5) OVER peers AS threshold
FROM {last_per_step(f"type = 'gauge' AND name = 'cpu_busy_ratio' AND {IN_NIGHT_SPAN}", 300)}
WINDOW peers AS (PARTITION BY tick, service_name)
QUALIFY count(*) OVER peers >= 3 AND value > threshold
"""


def _call_rates(metric_name: str, group_label: str) -> str:
    return f"""(
        SELECT {label(group_label)}, tick, sum(increase / 900) AS rate
        FROM {grid_increases(samples(f"type = 'counter' AND name = '{metric_name}'"), 900, 900)}
        JOIN {SERIES} USING (series_id) GROUP BY ALL)"""


TRAFFIC_DROPS = f"""
WITH calls AS {_call_rates("web_calls_total", "service_name")},
shares AS (
    SELECT now.tick, now.service_name, round(now.rate / earlier.rate, 9) AS kept_share
    FROM calls now JOIN calls earlier
        ON now.service_name = earlier.service_name AND now.tick = earlier.tick + to_seconds(3600)
    WHERE earlier.rate > 0)
SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY kept_share, service_name)::INTEGER AS rank,
    service_name, kept_share
FROM shares WHERE kept_share < 1 QUALIFY rank <= 5
"""

PEER_CALL_BALANCE = f"""
SELECT peer_service AS service_name, made.tick, if(served.rate IS NULL, 'unmatched', 'matched') AS outcome,
    made.rate / served.rate AS value
FROM {_call_rates("peer_calls_total", "peer_service")} made
LEFT JOIN {_call_rates("web_calls_total", "service_name")} served
    ON served.service_name = peer_service AND served.tick = made.tick AND served.rate > 0
"""

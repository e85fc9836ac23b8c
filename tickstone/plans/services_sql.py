"""DuckDB reference queries for :mod:`tickstone.plans.services`."""

from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    CALL_INCREASES,
    SERIES,
    bucket,
    histogram_rows,
    deduplicated_histogram_rows,
    label,
    last_per_step,
    quantile,
    ticks,
)

_SERVICE = label("service_name")
_CALLS_AND_ERRORS = """coalesce(sum(gain), 0) AS calls, coalesce(sum(error_gain), 0) AS errors,
    errors / nullif(calls, 0) AS error_ratio"""

_BUCKET_INCREASES = f"""(
    SELECT *, bounds[i] AS upper_bound FROM (
        SELECT {_SERVICE}, {label("route")}, bounds, time, unnest(rises) AS gain, generate_subscripts(rises, 1) AS i
        FROM {deduplicated_histogram_rows(histogram_rows(f"name = 'web_call_seconds' AND {IN_NIGHT_SPAN}"))}
        WHERE earlier_time IS NOT NULL))"""

SERVICE_OVERVIEW = f"""
WITH timings AS (
    SELECT label_map, time, sum - lag(sum) OVER w AS sum_change, count - lag(count) OVER w AS count_change
    FROM (SELECT DISTINCT series_id, time, sum, count FROM metric_histograms) JOIN {SERIES} USING (series_id)
    WHERE type = 'histogram' AND name = 'web_call_seconds' AND {IN_NIGHT_SPAN} AND isfinite(sum)
    WINDOW w AS (PARTITION BY series_id ORDER BY time, count, sum))
SELECT {_SERVICE}, {bucket(900)} AS window_start, {_CALLS_AND_ERRORS},
    sum(greatest(sum_change, 0)) / nullif(sum(greatest(count_change, 0)), 0) AS mean_seconds
FROM (SELECT label_map, time, gain, error_gain FROM {CALL_INCREASES} WHERE gain IS NOT NULL
      UNION ALL BY NAME SELECT * FROM timings WHERE count_change IS NOT NULL)
GROUP BY service_name, window_start
"""

MERGED_QUANTILE_BY_SERVICE = f"""
WITH merged AS (
    SELECT service_name, bounds, window_start, sum(gain)::BIGINT AS count, list(gain ORDER BY i) AS bucket_counts
    FROM (SELECT service_name, bounds, {bucket(300)} AS window_start, i, sum(gain) AS gain
          FROM {_BUCKET_INCREASES} GROUP BY ALL)
    GROUP BY ALL)
SELECT service_name, bounds, window_start, count AS observations,
    {quantile(0.5)} AS p50, {quantile(0.95)} AS p95, {quantile(0.99)} AS p99
FROM merged WHERE count > 0
"""

LATENCY_HEATMAP = f"""
WITH cells AS (
    SELECT route, {bucket(300)} AS window_start,
        coalesce(list_filter(['0.05', '0.25', '1.0', '5.0'], lambda b: b::DOUBLE >= upper_bound)[1], '+Inf') AS band,
        sum(gain)::BIGINT AS observations
    FROM {_BUCKET_INCREASES} GROUP BY ALL)
SELECT *, observations / sum(observations) OVER (PARTITION BY route, window_start) AS share
FROM cells WHERE observations > 0
"""

LATENCY_APDEX = f"""
SELECT service_name, route, {bucket(3600)} AS hour_start, sum(gain)::BIGINT AS observations,
    sum(if(upper_bound <= 0.25, gain, 0))::BIGINT AS satisfied,
    sum(if(upper_bound > 0.25 AND upper_bound <= 1, gain, 0))::BIGINT AS tolerating,
    (satisfied + tolerating / 2) / observations AS apdex
FROM {_BUCKET_INCREASES} GROUP BY service_name, route, hour_start HAVING observations > 0
"""

ERROR_BUDGET_BURN = f"""
WITH sums AS (
    SELECT service_name, tick, sum(gain) AS long_calls, coalesce(sum(error_gain), 0) AS long_errors,
        sum(gain) FILTER (time > tick - to_seconds(300)) AS short_calls,
        sum(error_gain) FILTER (time > tick - to_seconds(300)) AS short_errors
    FROM (SELECT {_SERVICE}, time, gain, error_gain FROM {CALL_INCREASES})
    JOIN {ticks(60)} ON time > tick - to_seconds(3600) AND time <= tick GROUP BY ALL)
SELECT service_name, tick, 1000 * short_errors / short_calls AS short_burn,
    1000 * long_errors / long_calls AS long_burn, long_errors
FROM sums WHERE short_calls > 0 AND long_calls > 0
    AND 10000 * short_errors > 144 * short_calls AND 10000 * long_errors > 144 * long_calls
"""

TOP_ROUTES = f"""
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY calls DESC, service_name, route)::INT AS position,
    service_name, route, calls, calls / sum(calls) OVER (PARTITION BY hour_start) AS share
FROM (SELECT {bucket(3600)} AS hour_start, {_SERVICE}, {label("route")}, sum(gain) AS calls
      FROM {CALL_INCREASES} GROUP BY ALL)
WHERE calls > 0 QUALIFY position <= 10
"""

RELEASE_COMPARISON = f"""
SELECT *, lag(service_version) OVER w AS previous_version, lag(error_ratio) OVER w AS previous_error_ratio
FROM (SELECT {_SERVICE}, {label("service_version")}, min(time) AS first_time, {_CALLS_AND_ERRORS}
      FROM {CALL_INCREASES} GROUP BY service_name, service_version)
WINDOW w AS (PARTITION BY service_name ORDER BY first_time, service_version)
"""

GAUGE_ERROR_CORRELATION = f"""
WITH failures AS (
    SELECT {_SERVICE}, {bucket(300)} AS tick, sum(error_gain) AS errors
    FROM {CALL_INCREASES} WHERE error_gain IS NOT NULL GROUP BY ALL)
SELECT series_id, name, service_name, count(*) AS windows, corr(value, errors) AS correlation
FROM (SELECT *, {_SERVICE} FROM {last_per_step(f"type = 'gauge' AND {IN_NIGHT_SPAN}", 300)})
JOIN failures USING (service_name, tick) WHERE service_name <> ''
GROUP BY series_id, name, service_name
HAVING windows >= 12 AND count(DISTINCT value) > 1 AND count(DISTINCT errors) > 1 AND abs(correlation) >= 0.5
"""

FLEET_DRILLDOWN = f"""
WITH gains AS (
    SELECT gain, error_gain, {bucket(3600)} AS hour_start, {label("site_zone")}, {label("service_name")},
        {label("service_instance_id")}, 'site_zone=' || site_zone AS zone, 'service_name=' || service_name AS service
    FROM {CALL_INCREASES} WHERE gain IS NOT NULL),
levels AS (
    SELECT *, unnest(['fleet', 'zone', 'service', 'zone_service', 'instance']) AS level,
        unnest([[], [zone], [service], [service, zone],
                ['service_instance_id=' || service_instance_id, service, zone]]) AS labels
    FROM gains)
SELECT level, labels, hour_start, sum(gain) AS calls, coalesce(sum(error_gain), 0) AS errors,
    count(DISTINCT nullif(service_instance_id, '')) AS instances
FROM levels GROUP BY level, labels, hour_start
"""

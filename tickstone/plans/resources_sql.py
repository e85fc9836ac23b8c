"""DuckDB SQL equivalents of the plans in :mod:`tickstone.plans.resources`, plus queries for their model inputs."""

from tickstone.plans.shared_sql import (
    IN_NIGHT_SPAN,
    CALL_INCREASES,
    NIGHT_END,
    bucket,
    elapsed_seconds,
    label,
    samples,
)


def _deduplicated_gauge_samples(metric_name: str, condition: str = "true") -> str:
    """Build a subquery that deduplicates gauge samples, keeping the maximum value per series and timestamp."""
    return f"""(
        SELECT series_id, list_sort(map_entries(label_map)) AS entries, time, max(value) AS value
        FROM {samples(f"type = 'gauge' AND name = '{metric_name}' AND {condition}")} GROUP BY ALL)"""


_CPU = _deduplicated_gauge_samples("cpu_busy_ratio")
_CPU_AT_NIGHT = samples(
    f"type = 'gauge' AND name = 'cpu_busy_ratio' AND {IN_NIGHT_SPAN}"
)
_VOLUMES = _deduplicated_gauge_samples(
    "volume_used_bytes",
    f"time BETWEEN TIMESTAMPTZ '2025-05-19 00:00:00+00' AND {NIGHT_END}",
)

HEAP_UTILISATION = f"""
SELECT u.series_id, u.time, u.value AS used_bytes, l.value AS limit_bytes,
    CASE WHEN l.value > 0 THEN u.value / l.value END AS ratio
FROM {_deduplicated_gauge_samples("heap_used_bytes")} u LEFT JOIN {_deduplicated_gauge_samples("heap_limit_bytes")} l
    ON l.entries = u.entries AND l.time <= u.time
QUALIFY row_number() OVER (PARTITION BY u.series_id, u.time ORDER BY l.time DESC, l.value DESC) = 1
"""

THRESHOLD_ALERT_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(lag(value) OVER w > 0.8 AND {elapsed_seconds("lag(time) OVER w", "time")} <= 300, false) AS continues
    FROM {_CPU} WINDOW w AS (PARTITION BY series_id ORDER BY time)),
runs AS (
    SELECT *, max(if(continues, NULL, time)) OVER (PARTITION BY series_id ORDER BY time) AS started_at
    FROM marked WHERE value > 0.8)
SELECT series_id, started_at, min(time) FILTER (time >= started_at + to_seconds(300)) AS fired_at,
    max(time) AS ended_at, count(*) AS samples, max(value) AS peak
FROM runs GROUP BY series_id, started_at HAVING fired_at IS NOT NULL
"""

GAUGE_SMOOTHING = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT series_id, time, value, row_number() OVER w AS n,
        pow(0.5, {elapsed_seconds("lag(time) OVER w", "time")} / 300) AS kept
    FROM {_CPU} WINDOW w AS (PARTITION BY series_id ORDER BY time)),
averaged AS (
    SELECT series_id, time, value, n, value AS smoothed FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.series_id, s.time, s.value, s.n, kept * smoothed + (1 - kept) * s.value
    FROM averaged a JOIN numbered s ON s.series_id = a.series_id AND s.n = a.n + 1)
SELECT series_id, time, value, smoothed FROM averaged
"""

GAUGE_OUTLIERS = f"""
SELECT s.series_id, s.time, s.value, avg(h.value) AS baseline,
    (s.value - baseline) / greatest(stddev_pop(h.value), 0.01) AS score
FROM {_CPU} s JOIN {_CPU} h
    ON h.series_id = s.series_id AND h.time >= s.time - to_seconds(1800) AND h.time < s.time
GROUP BY s.series_id, s.time, s.value HAVING count(*) >= 10 AND abs(score) > 4
"""

VOLUME_GROWTH_TREND = f"""
SELECT series_id, count(*) AS samples, regr_slope(value, days) AS bytes_per_day,
    regr_intercept(value, days) AS projected_bytes
FROM (SELECT *, {elapsed_seconds("TIMESTAMPTZ '2025-06-09 03:00:00+00'", "time")} / 86400 AS days FROM {_VOLUMES})
GROUP BY series_id HAVING samples >= 24
"""

# Holdout samples with a naive baseline forecast: each series' last training value.
HELD_OUT_VOLUME_SAMPLES = f"""
WITH split AS (SELECT *, time >= TIMESTAMPTZ '2025-06-01 03:00:00+00' AS held_out FROM {_VOLUMES})
SELECT series_id, time, value AS actual, naive FROM split JOIN (
    SELECT series_id, arg_max(value, time) AS naive FROM split WHERE NOT held_out
    GROUP BY series_id HAVING count(*) >= 72) USING (series_id)
WHERE held_out
"""

# Holdout windows with a naive baseline prediction: each instance's training mean.
HELD_OUT_LOAD_WINDOWS = f"""
WITH examples AS (
    SELECT *, epoch(window_start) % 1500 = 0 AS held_out
    FROM (SELECT {label("service_instance_id")}, {bucket(300)} AS window_start, sum(gain) AS calls
          FROM {CALL_INCREASES} WHERE gain IS NOT NULL GROUP BY ALL)
    JOIN (SELECT {label("service_instance_id")}, {bucket(300)} AS window_start, avg(value) AS actual
          FROM (SELECT DISTINCT * FROM {_CPU_AT_NIGHT}) GROUP BY ALL) USING (service_instance_id, window_start)
    WHERE service_instance_id <> '')
SELECT service_instance_id, window_start, calls, actual, naive FROM examples JOIN (
    SELECT service_instance_id, avg(actual) AS naive FROM examples WHERE NOT held_out
    GROUP BY service_instance_id HAVING count(*) >= 12) USING (service_instance_id)
WHERE held_out
"""

HALF_HOURLY_LOADS = f"""
SELECT series_id, list(mean ORDER BY half_hour) AS means
FROM (SELECT series_id, {bucket(1800)} AS half_hour, avg(value) AS mean FROM {_CPU_AT_NIGHT}
      WHERE time < {NIGHT_END} GROUP BY ALL)
GROUP BY series_id HAVING count(*) = 12 AND max(mean) - min(mean) >= 0.001
"""

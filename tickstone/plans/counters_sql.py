"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.counters`."""

from tickstone.plans.shared_sql import (
    ALL_AGGREGATIONS,
    EVALUATION_TIME,
    SERIES,
    grid_increases,
    label,
    samples,
)

_COUNTERS = samples("type = 'counter'")
_CALLS = samples("type = 'counter' AND name = 'web_calls_total'")

COUNTER_INCREASE_RAW = f"""
SELECT series_id, name, count(*) AS samples, count(*) FILTER (value < earlier) AS resets,
    last(value ORDER BY time, value) - first(value ORDER BY time, value)
        + coalesce(sum(earlier) FILTER (value < earlier), 0) AS increase,
    max(time) FILTER (value < earlier) AS last_reset
FROM (SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY time, value) AS earlier FROM {_COUNTERS})
GROUP BY ALL
"""

RANGE_RATE = f"SELECT series_id, tick, increase / 300 AS value FROM {grid_increases(_CALLS, 60, 300)}"

RANGE_INCREASE = f"SELECT series_id, tick, increase AS value FROM {grid_increases(_COUNTERS, 180, 3600)}"

INSTANT_RATE = f"""
SELECT series_id, name, increase, increase / 300 AS rate
FROM {grid_increases(_COUNTERS, 1, 300, EVALUATION_TIME, EVALUATION_TIME)} JOIN metric_series USING (series_id)
"""

SUM_RATE_BY = f"""
SELECT {label("service_name")}, {label("status")}, tick, sum(increase / 300) AS value
FROM {grid_increases(_CALLS, 60, 300)} JOIN {SERIES} USING (series_id) GROUP BY ALL
"""

FLEET_INCREASE_TOTAL = f"""
SELECT tick, {ALL_AGGREGATIONS}
FROM (SELECT tick, increase AS value FROM {grid_increases(_CALLS, 900, 600)}) GROUP BY tick
"""

LOCAL_DAY_INCREASE = f"""
WITH dated AS (
    SELECT DISTINCT time_zone, series_id, name, {label("service_name")}, time, value,
        (time AT TIME ZONE time_zone)::DATE AS local_day
    FROM {_COUNTERS}, (VALUES ('Europe/Berlin'), ('America/St_Johns'), ('Asia/Kathmandu')) zones(time_zone)
    WHERE year(local_day) = 2025),
paired AS (SELECT *, lag(value) OVER (PARTITION BY time_zone, series_id ORDER BY time, value) AS earlier FROM dated)
SELECT time_zone, name, service_name, local_day, local_day::TIMESTAMP AT TIME ZONE time_zone AS day_start,
    (epoch((local_day + 1)::TIMESTAMP AT TIME ZONE time_zone) - epoch(day_start))::INTEGER AS day_seconds,
    count(DISTINCT series_id) AS series, sum(if(value < earlier, value, value - earlier)) AS increase,
    increase / day_seconds AS rate
FROM paired WHERE earlier IS NOT NULL GROUP BY time_zone, name, service_name, local_day
"""

"""DuckDB SQL equivalents of the plans in :mod:`tickstone.plans.samples`."""

from tickstone.plans.shared_sql import (
    ALL_AGGREGATIONS,
    IN_NIGHT_SPAN,
    IN_TWO_WEEK_SPAN,
    EVALUATION_TIME,
    SERIES,
    elapsed_seconds,
    label,
    last_per_step,
    samples,
)

SELECT_BY_LABELS = f"""
SELECT series_id, label_map['service_name'] AS service_name, time, value
FROM metric_samples JOIN {SERIES} USING (series_id)
WHERE type = 'counter' AND name = 'web_calls_total' AND {IN_NIGHT_SPAN}
    AND label_map['verb'] = 'GET' AND label_map['status'] = '200'
"""

INSTANT_LATEST = f"""
SELECT DISTINCT ON (series_id) series_id, name, time, value
FROM {samples(f"type IN ('counter', 'gauge') AND time <= {EVALUATION_TIME}")} ORDER BY time DESC, value DESC
"""

RANGE_GAUGE_LAST = f"""
SELECT series_id, name, tick, value FROM {last_per_step(f"type = 'gauge' AND {IN_NIGHT_SPAN}", 420)}
"""

RANGE_COUNTER_LAST = f"""
SELECT series_id, name, tick, value FROM {last_per_step(f"type = 'counter' AND {IN_NIGHT_SPAN}", 300)}
"""

GAUGE_AGGREGATE_BY = f"""
SELECT service_name, site_zone, tick,
    list_filter(['service_name=' || nullif(service_name, ''), 'site_zone=' || nullif(site_zone, '')],
        lambda text: text IS NOT NULL) AS labels,
    {ALL_AGGREGATIONS}
FROM (SELECT *, {label("service_name")}, {label("site_zone")}
      FROM {last_per_step(f"type = 'gauge' AND name = 'cpu_busy_ratio' AND {IN_NIGHT_SPAN}", 300)})
GROUP BY service_name, site_zone, tick
"""

AGGREGATE_BY_NAME = f"""
SELECT name, tick, count(*)::DOUBLE AS count_value, sum(value) AS sum_value, max(value) AS max_value
FROM {last_per_step(f"type IN ('counter', 'gauge') AND {IN_NIGHT_SPAN}", 660)} GROUP BY ALL
"""

SERIES_CUSTOM_SUMMARY = f"""
WITH kept AS (
    SELECT series_id, name, time, max(value) AS value
    FROM {samples(f"type IN ('counter', 'gauge') AND {IN_TWO_WEEK_SPAN}")} GROUP BY ALL),
held AS (
    SELECT *, {elapsed_seconds("time", "lead(time) OVER w")} AS seconds, value IS DISTINCT FROM lag(value) OVER w AS opens_run
    FROM kept WINDOW w AS (PARTITION BY series_id ORDER BY time)),
runs AS (
    SELECT *, max(if(opens_run, time, NULL)) OVER (PARTITION BY series_id ORDER BY time) AS since,
        {elapsed_seconds("since", "time")} AS flat
    FROM held)
SELECT series_id, name, count(*) AS samples, coalesce(sum(value * seconds) / sum(seconds), max(value)) AS weighted_mean,
    count(*) FILTER (opens_run) - 1 AS changes, max(flat) AS flat_seconds,
    first(since ORDER BY flat DESC, since) AS flat_since
FROM runs GROUP BY series_id, name
"""

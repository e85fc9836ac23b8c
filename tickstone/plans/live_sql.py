"""Batch DuckDB SQL equivalents of the streaming plans in :mod:`tickstone.plans.live`."""

from tickstone.plans.collecting_sql import REQUEST_CTES
from tickstone.plans.shared_sql import (
    MESSAGES,
    SERIES,
    bucket,
    elapsed_seconds,
    histogram_rows,
    window_increases,
    deduplicated_histogram_rows,
    label,
    last_per_step,
    bucket_increases,
    format_labels,
    quantile,
    samples,
)

_PEER_CALLS = samples("type = 'counter' AND name = 'peer_calls_total'")
_MINUTES_AFTER_SAMPLES = f"""(
    SELECT DISTINCT series_id, {bucket(60)} + to_minutes(unnest(range(6))) AS tick, 300 AS lookback
    FROM {_PEER_CALLS})"""

STREAM_COLLECT_COUNTS = f"""
WITH {REQUEST_CTES}
SELECT {bucket(60, "received_at")} AS minute_start,
    count(DISTINCT request_id) FILTER (reason IS NULL) AS accepted,
    count(DISTINCT request_id) FILTER (reason IS NOT NULL) AS refused,
    count(*) FILTER (type = 'counter') AS counter_points, count(*) FILTER (type = 'gauge') AS gauge_points,
    count(*) FILTER (type = 'histogram') AS histogram_points
FROM verdicts LEFT JOIN points USING (request_id) GROUP BY ALL
"""

# List all message IDs for each distinct point, since arrival order determines which one deduplication keeps.
POINTS_WITH_THEIR_MESSAGES = f"""
SELECT name, {format_labels("entries")} AS labels, bounds, timestamp_nano, list(msg_id) AS msg_ids
FROM {MESSAGES} WHERE reason IS NULL GROUP BY name, entries, bounds, timestamp_nano
"""

STREAM_LATEST_VALUE = f"""
SELECT name, {format_labels("entries")} AS labels, timestamp_nano, value, msg_id
FROM {MESSAGES} WHERE fits AND type <> 'histogram' AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY name, entries ORDER BY timestamp_nano DESC, value DESC, msg_id) = 1
"""

STREAM_GAUGE_PANEL = f"""
SELECT {label("service_name")}, tick, sum(value) AS sum_value, max(value) AS max_value, count(*) AS series
FROM {last_per_step("type = 'gauge' AND name = 'heap_used_bytes'", 300)} GROUP BY ALL
"""

STREAM_SUM_RATE = f"""
SELECT {label("peer_service")}, tick, sum(increase / 300) AS value, count(*) AS series
FROM {window_increases(_PEER_CALLS, _MINUTES_AFTER_SAMPLES)} JOIN {SERIES} USING (series_id) WHERE n >= 2 GROUP BY ALL
"""

STREAM_LATENCY_QUANTILE = f"""
WITH ends AS (
    SELECT series_id, bounds, {bucket(600)} AS window_start,
        greatest(arg_max(count, time) - arg_min(count, time), 0) AS observations,
        arg_min(bucket_counts, time) AS earliest, arg_max(bucket_counts, time) AS latest
    FROM {deduplicated_histogram_rows(histogram_rows("name = 'web_call_seconds'"))} GROUP BY ALL HAVING count(*) >= 2)
SELECT series_id, window_start, observations, {quantile(0.95, "gained", "observations")} AS p95
FROM (SELECT *, {bucket_increases("earliest", "latest")} AS gained FROM ends)
"""

STREAM_INSTANCE_SESSIONS = f"""
WITH instants AS (
    SELECT {label("service_instance_id")}, time, count(*) AS n
    FROM metric_samples JOIN {SERIES} USING (series_id) WHERE service_instance_id <> '' GROUP BY ALL),
marked AS (
    SELECT *, {elapsed_seconds("lag(time) OVER (PARTITION BY service_instance_id ORDER BY time)", "time")} > 600 AS opens
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service_instance_id ORDER BY time) AS session_no
    FROM marked)
SELECT service_instance_id, min(time) AS session_start, max(time) AS session_end, sum(n)::BIGINT AS samples
FROM numbered GROUP BY service_instance_id, session_no
"""

STREAM_CLOSED_WINDOWS = f"""
WITH judged AS (
    SELECT name, {label("service_name")}, {bucket(60)} AS window_start,
        enqueued_at >= window_start + to_seconds(180) AS late, time > enqueued_at + to_seconds(600) AS early,
        if(late OR early, NULL, value) AS counted
    FROM {MESSAGES} WHERE fits AND type = 'gauge' AND isfinite(value))
SELECT name, service_name, window_start, count(counted) AS points, min(counted) AS min_value,
    max(counted) AS max_value, avg(counted) AS avg_value, count(*) FILTER (late) AS late_points,
    count(*) FILTER (early) AS early_points
FROM judged GROUP BY ALL
"""

STREAM_SILENCE_ALERTS = f"""
WITH silences AS (
    SELECT name, {format_labels("entries")} AS labels, bounds, enqueued_at AS silent_since,
        lead(enqueued_at) OVER (PARTITION BY name, entries, bounds ORDER BY enqueued_at) AS heard_again
    FROM {MESSAGES} WHERE fits
    QUALIFY coalesce(heard_again, (SELECT max(enqueued_at) FROM queue_messages)) > enqueued_at + to_seconds(300))
SELECT name, labels, bounds, silent_since + to_seconds(300) AS changed_at, 'firing' AS state, silent_since FROM silences
UNION ALL SELECT name, labels, bounds, heard_again, 'resolved', silent_since FROM silences WHERE heard_again IS NOT NULL
"""

STREAM_THRESHOLD_ALERTS = f"""
WITH closed AS (SELECT max(enqueued_at) - to_seconds(180) FROM queue_messages),
rules(rule, name, lowest, highest, held) AS (VALUES
    ('overloaded', 'cpu_busy_ratio', '-inf'::DOUBLE, 0.8, 120), ('idle', 'cpu_busy_ratio', 0.2, 'inf'::DOUBLE, 120),
    ('behind', 'backlog_depth', '-inf'::DOUBLE, 20, 0)),
levels AS (
    SELECT rule, name, entries, held, {bucket(60)} AS tick, value, value NOT BETWEEN lowest AND highest AS breached
    FROM {MESSAGES} JOIN rules USING (name)
    WHERE fits AND type = 'gauge' AND isfinite(value) AND (rule <> 'behind' OR label_map['service_name'] <> '')
        AND enqueued_at < tick + to_seconds(180) AND time <= enqueued_at + to_seconds(600) AND tick <= (FROM closed)
    QUALIFY row_number() OVER (PARTITION BY rule, entries, tick ORDER BY time DESC, value DESC) = 1),
breaches AS (
    SELECT *, lag(breached) OVER alert AND tick <= lag(tick) OVER alert + to_seconds(300) AS goes_on,
        lead(tick) OVER alert AS next_tick, lead(value) OVER alert AS next_value
    FROM levels WINDOW alert AS (PARTITION BY rule, entries ORDER BY tick) QUALIFY breached),
firing AS (
    SELECT *, max(if(goes_on, NULL, tick)) OVER (PARTITION BY rule, entries ORDER BY tick) AS active_since
    FROM breaches QUALIFY tick >= active_since + to_seconds(held)),
episodes AS (
    SELECT rule, name, {format_labels("entries")} AS labels, active_since, min(tick) AS first_tick,
        first(value ORDER BY tick) AS first_value, max(tick) + to_seconds(300) AS stale_tick,
        last(next_tick ORDER BY tick) AS end_tick, last(next_value ORDER BY tick) AS end_value
    FROM firing GROUP BY rule, name, entries, active_since)
SELECT rule, name, labels, first_tick AS tick, 'firing' AS state, active_since, first_value AS value FROM episodes
UNION ALL SELECT rule, name, labels, end_tick, 'resolved', active_since, end_value FROM episodes
WHERE end_tick <= stale_tick
UNION ALL SELECT rule, name, labels, stale_tick, 'expired', active_since, NULL FROM episodes
WHERE coalesce(end_tick > stale_tick, true) AND stale_tick <= (FROM closed)
"""

GRACE_PERIOD_COSTS = f"""
WITH windows AS (
    SELECT name, {label("service_name")}, {bucket(60)} AS window_start, grace_seconds, count(*) AS n,
        count(*) FILTER (enqueued_at >= {bucket(60)} + to_seconds(60 + grace_seconds)) AS late
    FROM {MESSAGES}, unnest([0, 30, 120, 600, 3600]) graces(grace_seconds)
    WHERE fits AND type = 'gauge' AND isfinite(value) AND time <= enqueued_at + to_seconds(600) GROUP BY ALL)
SELECT service_name, grace_seconds, sum(n)::BIGINT AS points, sum(late)::BIGINT AS late_points, count(*) AS windows,
    count(*) FILTER (late BETWEEN 1 AND n - 1) AS incomplete_windows, count(*) FILTER (late = n) AS lost_windows
FROM windows GROUP BY ALL
"""

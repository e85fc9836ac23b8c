"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.histograms`."""

from tickstone.plans.shared_sql import (
    ALL_AGGREGATIONS,
    IN_NIGHT_SPAN,
    EVALUATION_TIME,
    NIGHT_END,
    NIGHT_START,
    bucket,
    classic_points,
    elapsed_seconds,
    histogram_rows,
    deduplicated_histogram_rows,
    label,
    quantile,
    ticks,
)

_LATENCY = histogram_rows(f"name = 'web_call_seconds' AND {IN_NIGHT_SPAN}")
_WITH_LOOKBACK = f"time BETWEEN {NIGHT_START} - to_seconds(300) AND {NIGHT_END}"


def _histogram_lookback_rows(seconds: int) -> str:
    return histogram_rows(
        f"time BETWEEN {EVALUATION_TIME} - to_seconds({seconds}) AND {EVALUATION_TIME}"
    )


def _nearest_histogram_rows(condition: str, step: int) -> str:
    distance = f"abs({elapsed_seconds('time', 'tick')})"
    return f"""(
        SELECT * FROM {deduplicated_histogram_rows(histogram_rows(condition))} JOIN {ticks(step)} ON {distance} <= 1.5 * {step}
        QUALIFY row_number() OVER (PARTITION BY series_id, tick ORDER BY {distance}, time) = 1)"""


HISTOGRAM_FETCH = f"SELECT series_id, time, sum, count, bucket_counts, explicit_bounds FROM {_LATENCY}"

RANGE_HIST_SERIES = f"""
SELECT series_id, name || '_' || component AS name, le, {bucket(300)} AS tick, value
FROM {classic_points(histogram_rows(IN_NIGHT_SPAN))}
"""

INSTANT_HIST_SERIES = f"""
SELECT series_id, name || '_' || component AS name, le, {EVALUATION_TIME} AS tick, value
FROM {classic_points(_histogram_lookback_rows(60))}
"""

RANGE_HIST_AGGREGATE = f"""
SELECT {label("service_name")}, le, {bucket(300)} AS tick, {ALL_AGGREGATIONS}
FROM {classic_points(_LATENCY)} WHERE component = 'bucket' GROUP BY ALL
"""

HIST_BUCKET_RATES = f"""
SELECT series_id, time, (i - 1)::INT AS bucket_no, {elapsed_seconds("earlier_time", "time")} AS seconds,
    rise / coalesce(seconds, 1) AS bucket_rate, count_rise / coalesce(seconds, 1) AS count_rate
FROM (SELECT *, unnest(rises) AS rise, generate_subscripts(rises, 1) AS i FROM {deduplicated_histogram_rows(histogram_rows())})
"""

HIST_QUANTILE_ROWS = f"""
SELECT series_id, time, {quantile(0.5)} AS p50, {quantile(0.95)} AS p95, {quantile(0.99)} AS p99
FROM {histogram_rows()}
"""

INSTANT_QUANTILE = f"""
SELECT DISTINCT ON (series_id) series_id, time AS row_time, {quantile(0.95)} AS value,
    {quantile(0.95, "rises", "count_rise")} AS rate_value
FROM {deduplicated_histogram_rows(_histogram_lookback_rows(300))} ORDER BY time DESC
"""

RANGE_QUANTILE = f"""
SELECT series_id, tick, time AS row_time, {quantile(0.9)} AS value FROM {_nearest_histogram_rows(IN_NIGHT_SPAN, 120)}
"""

RANGE_QUANTILE_RATE = f"""
SELECT series_id, tick, time AS row_time, {quantile(0.95, "rises", "count_rise")} AS value
FROM {_nearest_histogram_rows(_WITH_LOOKBACK, 60)}
"""

AGGREGATE_OF_QUANTILES = f"""
SELECT {label("service_name")}, tick, {ALL_AGGREGATIONS}
FROM (SELECT *, {quantile(0.95, "rises", "count_rise")} AS value
      FROM {_nearest_histogram_rows(f"name = 'web_call_seconds' AND {_WITH_LOOKBACK}", 60)})
GROUP BY ALL
"""

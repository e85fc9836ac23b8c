"""Shared SQL fragments for the DuckDB reference queries.

The queries are deliberately naive, using range joins and window functions over entire series, so
that their logic is independent of the Spark plans they validate.
"""

NIGHT_START = "TIMESTAMPTZ '2025-06-01 21:00:00+00'"
NIGHT_END = "TIMESTAMPTZ '2025-06-02 03:00:00+00'"
EVALUATION_TIME = "TIMESTAMPTZ '2025-06-02 01:30:00+00'"
IN_NIGHT_SPAN = f"time BETWEEN {NIGHT_START} AND {NIGHT_END}"
IN_TWO_WEEK_SPAN = f"time BETWEEN TIMESTAMPTZ '2025-05-19 00:00:00+00' AND {NIGHT_END}"

ALL_AGGREGATIONS = """sum(value) AS sum_value, avg(value) AS avg_value, min(value) AS min_value,
    max(value) AS max_value, count(*)::DOUBLE AS count_value"""

SERIES = """(
    SELECT *, coalesce(explicit_bounds, []) AS bounds,
        CASE WHEN try(json_type(attributes) = 'OBJECT' AND list_has_all(['VARCHAR'], json_type(attributes, '$.*')))
             THEN json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"') ELSE MAP {} END AS label_map
    FROM metric_series)"""

SAMPLE_TIMES = """(
    SELECT series_id, time, 'samples' AS fact FROM metric_samples
    UNION ALL SELECT series_id, time, 'histograms' FROM metric_histograms)"""


def label(key: str) -> str:
    """Select a label as a grouping column aliased to its key, defaulting to an empty string."""
    return f"coalesce(label_map['{key}'], '') AS {key}"


def format_labels(entries: str = "map_entries(label_map)") -> str:
    """Format label entries as a sorted list of ``key=value`` strings."""
    return f"list_sort(list_transform({entries}, lambda e: e.key || '=' || e.value))"


def bucket(seconds: int | str, time: str = "time") -> str:
    """Floor a timestamp to the start of its UTC time bucket."""
    return f"time_bucket(to_seconds({seconds}), {time} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"


def elapsed_seconds(start: str, end: str) -> str:
    """Compute the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def ticks(step: int, start: str = NIGHT_START, end: str = NIGHT_END) -> str:
    """Generate evaluation timestamps every ``step`` seconds from ``start`` to ``end``, inclusive."""
    return (
        f"(SELECT unnest(generate_series({start}, {end}, to_seconds({step}))) AS tick)"
    )


def samples(condition: str) -> str:
    """Select finite samples matching ``condition``, joined to their series metadata."""
    return f"(SELECT * FROM metric_samples JOIN {SERIES} USING (series_id) WHERE isfinite(value) AND {condition})"


def last_per_step(condition: str, step: int) -> str:
    """Select the latest sample per series and step, joined to its series metadata."""
    return f"""(
        SELECT *, {bucket(step)} AS tick FROM {samples(condition)}
        QUALIFY row_number() OVER (PARTITION BY series_id, tick ORDER BY time DESC, value DESC) = 1)"""


def window_increases(points: str, windows: str) -> str:
    """Add the sample count ``n`` and extrapolated ``increase`` to ``windows`` (series_id, tick, lookback)."""
    return f"""(
        WITH windows AS (SELECT * FROM {windows}),
        in_window AS (
            SELECT w.series_id, tick, lookback, time, value,
                lag(value) OVER (PARTITION BY w.series_id, tick, lookback ORDER BY time, value) AS earlier
            FROM (SELECT DISTINCT series_id, tick, lookback FROM windows) w LEFT JOIN {points} p
                ON p.series_id = w.series_id AND time BETWEEN tick - to_seconds(lookback) AND tick),
        measured AS (
            SELECT series_id, tick, lookback, count(value) AS n,
                first(value ORDER BY time, value) AS opening,
                last(value ORDER BY time, value) - opening
                    + coalesce(sum(earlier) FILTER (value < earlier), 0) AS rise,
                {elapsed_seconds("min(time)", "max(time)")} AS span,
                span / (n - 1) AS spacing,
                {elapsed_seconds("tick - to_seconds(lookback)", "min(time)")} AS start_gap,
                {elapsed_seconds("max(time)", "tick")} AS end_gap
            FROM in_window GROUP BY series_id, tick, lookback),
        extended AS (
            SELECT *, least(if(start_gap >= 1.1 * spacing, spacing / 2, start_gap),
                            if(rise > 0 AND opening >= 0, span * opening / rise, NULL))
                + if(end_gap >= 1.1 * spacing, spacing / 2, end_gap) AS gaps
            FROM measured)
        SELECT windows.*, n,
            CASE WHEN n < 2 THEN 0 WHEN span = 0 THEN rise ELSE rise * (span + gaps) / span END AS increase
        FROM windows JOIN extended USING (series_id, tick, lookback))"""


def grid_increases(
    points: str,
    step: int,
    lookback: int,
    start: str = NIGHT_START,
    end: str = NIGHT_END,
) -> str:
    """Evaluate :func:`window_increases` at every tick for series with a sample in ``[start - lookback, end]``."""
    time_filter = f"time BETWEEN {start} - to_seconds({lookback}) AND {end}"
    series = f"(SELECT DISTINCT series_id FROM {points} WHERE {time_filter})"
    return window_increases(
        points,
        f"(SELECT *, {lookback} AS lookback FROM {series}, {ticks(step, start, end)})",
    )


CALL_INCREASES = f"""(
    SELECT *, CASE WHEN value < earlier THEN value ELSE value - earlier END AS gain,
        if(starts_with(label_map['status'], '5'), gain, NULL) AS error_gain
    FROM (SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY time, value) AS earlier
          FROM (SELECT DISTINCT * FROM {samples(f"type = 'counter' AND name = 'web_calls_total' AND {IN_NIGHT_SPAN}")})))"""


def histogram_rows(condition: str = "true") -> str:
    """Select histogram rows with non-empty bounds and bucket counts, joined to their series metadata."""
    return f"""(
        SELECT * REPLACE (bucket_counts::BIGINT[] AS bucket_counts)
        FROM metric_histograms JOIN {SERIES} USING (series_id)
        WHERE type = 'histogram' AND len(bounds) > 0 AND len(bucket_counts) > 0 AND {condition})"""


def bucket_increases(previous: str, current: str) -> str:
    """Compute element-wise deltas between two bucket count lists, clamped at zero."""
    min_length = f"least(len({previous}), len({current}))"
    return f"list_transform(range(1, {min_length} + 1), lambda i: greatest({current}[i] - {previous}[i], 0))"


def deduplicated_histogram_rows(rows: str, keys: str = "series_id") -> str:
    """Deduplicate histograms by key and time and add increases; each key's first row uses its cumulative counts."""
    return f"""(
        SELECT *, if(earlier_time IS NULL, count, greatest(count - earlier_count, 0)) AS count_rise,
            if(earlier_time IS NULL, bucket_counts, {bucket_increases("earlier_buckets", "bucket_counts")}) AS rises
        FROM (
            SELECT *, lag(time) OVER w AS earlier_time, lag(count) OVER w AS earlier_count,
                lag(bucket_counts) OVER w AS earlier_buckets
            FROM (SELECT * FROM {rows} QUALIFY row_number()
                  OVER (PARTITION BY {keys}, time ORDER BY count DESC, bucket_counts DESC) = 1)
            WINDOW w AS (PARTITION BY {keys} ORDER BY time)))"""


def quantile(
    q: float | str, counts: str = "bucket_counts", count: str = "count"
) -> str:
    """Estimate a histogram quantile by linear interpolation. Requires a ``bounds`` column."""
    rank = f"({q})::DOUBLE * {count}"
    target_bucket = f"list_filter(range(1, len({counts}) + 1), lambda i: list_sum({counts}[1:i]) >= {rank})[1:1]"
    lower = "if(i = 1, 0, bounds[i - 1])"
    fraction = f"({rank} - list_sum({counts}[1:i]) + {counts}[i]) / {counts}[i]"
    estimate = f"{lower} + (bounds[i] - {lower}) * if({counts}[i] > 0, {fraction}, 0)"
    return f"""CASE WHEN {count} = 0 OR {q} NOT BETWEEN 0 AND 1 THEN 0
        ELSE coalesce(list_transform({target_bucket}, lambda i: {estimate})[1], bounds[-1]) END"""


def classic_points(rows: str) -> str:
    """Explode histogram rows into classic Prometheus points with ``component``, ``le`` and ``value`` columns."""
    return f"""(
        WITH stored AS (SELECT * FROM {rows})
        SELECT stored.*, 'bucket' AS component, bound::VARCHAR AS le, list_sum(bucket_counts[1:i])::DOUBLE AS value
        FROM stored, unnest(bounds) WITH ORDINALITY b(bound, i) WHERE i <= len(bucket_counts)
        UNION ALL SELECT *, 'bucket', '+Inf', count FROM stored
        UNION ALL SELECT *, 'sum', NULL, sum FROM stored
        UNION ALL SELECT *, 'count', NULL, count FROM stored)"""


def try_parse_bigint(text: str) -> str:
    """Parse a decimal string as a 64-bit integer, returning null if it is invalid."""
    return rf"if(regexp_full_match({text}, '\s*[+-]?\d+\s*'), try_cast({text} AS BIGINT), NULL)"


def timestamp_from_nanos(nanos: str = "timestamp_nano") -> str:
    """Convert epoch nanoseconds to a timestamp, rounding half up to the nearest microsecond."""
    shifted = f"({nanos}::HUGEINT + 500)"
    return f"make_timestamptz((({shifted} - ({shifted} % 1000 + 1000) % 1000) // 1000)::BIGINT)"


_MATCHES_POINT_SCHEMA = " AND ".join(
    [
        *(
            f"json_type(doc, '$.{field}') = 'VARCHAR'"
            for field in ("name", "description", "unit")
        ),
        "type IN ('counter', 'gauge', 'histogram') AND timestamp_nano IS NOT NULL",
        "json_type(doc, '$.attributes') = 'OBJECT'",
        "list_has_all(['VARCHAR'], json_type(doc, '$.attributes.*'))",
        *(
            f"((doc->>'{field}') IS NULL OR {field} IS NOT NULL)"
            for field in ("value", "sum", "count")
        ),
        *(
            f"((doc->>'{field}') IS NULL OR list_count({field}) = len({field}))"
            for field in ("bucket_counts", "explicit_bounds")
        ),
    ]
)

DELIVERIES = f"""(
    SELECT *, coalesce({_MATCHES_POINT_SCHEMA}, false) AS fits,
        CASE WHEN coalesce(data, '') = '' THEN 'empty'
             WHEN doc IS NULL THEN 'not_object'
             WHEN NOT fits THEN 'bad_schema'
             WHEN type <> 'histogram' AND value IS NULL THEN 'no_value'
             WHEN type = 'histogram' AND (sum IS NULL OR count IS NULL OR bucket_counts IS NULL)
             THEN 'incomplete_histogram' END AS reason,
        list_sort(map_entries(label_map)) AS entries,
        if(type = 'histogram', coalesce(explicit_bounds, []), []) AS bounds,
        {timestamp_from_nanos()} AS time
    FROM (
        SELECT *, doc->>'name' AS name, doc->>'description' AS description, doc->>'unit' AS unit,
            doc->>'type' AS type, {try_parse_bigint("(doc->>'timestamp_nano')")} AS timestamp_nano,
            json_transform(doc->'attributes', '"MAP(VARCHAR, VARCHAR)"') AS label_map,
            try_cast(doc->>'value' AS DOUBLE) AS value, try_cast(doc->>'sum' AS DOUBLE) AS sum,
            {try_parse_bigint("(doc->>'count')")} AS count,
            if(json_type(doc, '$.bucket_counts') = 'ARRAY',
               list_transform(doc->>'$.bucket_counts[*]', lambda x: {try_parse_bigint("x")}), NULL) AS bucket_counts,
            if(json_type(doc, '$.explicit_bounds') = 'ARRAY',
               try_cast(doc->>'$.explicit_bounds[*]' AS DOUBLE[]), NULL) AS explicit_bounds
        FROM (SELECT *, if(try(json_type(data)) = 'OBJECT', data, NULL) AS doc FROM queue_messages)))"""

MESSAGES = f"(SELECT DISTINCT ON (msg_id) * FROM {DELIVERIES})"

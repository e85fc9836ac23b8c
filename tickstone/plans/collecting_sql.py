"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.collecting`."""

from tickstone.plans.shared_sql import MESSAGES, try_parse_bigint, format_labels

# One CTE per nesting level; each row carries the array indexes that locate it in the request.
REQUEST_CTES = f"""
resources AS MATERIALIZED (
    SELECT request_id, unnest(resource_metrics) AS r, generate_subscripts(resource_metrics, 1) AS r_no
    FROM export_requests),
scopes AS MATERIALIZED (
    SELECT request_id, r_no, unnest(r.scope_metrics) AS s, generate_subscripts(r.scope_metrics, 1) AS s_no
    FROM resources),
metrics AS MATERIALIZED (
    SELECT *, CASE WHEN m.sum IS NOT NULL THEN 'counter' WHEN m.gauge IS NOT NULL THEN 'gauge'
                   WHEN m.histogram IS NOT NULL THEN 'histogram' ELSE 'unsupported' END AS kind
    FROM (SELECT request_id, r_no, s_no, unnest(s.metrics) AS m, generate_subscripts(s.metrics, 1) AS m_no
          FROM scopes)),
sent_points AS MATERIALIZED (
    SELECT * EXCLUDE (m), m.name, m.description, m.unit, [r_no, s_no, m_no, p_no] AS place, type = kind AS used
    FROM (
        SELECT *, 'counter' AS type, unnest(m.sum.data_points, max_depth := 2),
            generate_subscripts(m.sum.data_points, 1) AS p_no FROM metrics
        UNION ALL BY NAME SELECT *, 'gauge' AS type, unnest(m.gauge.data_points, max_depth := 2),
            generate_subscripts(m.gauge.data_points, 1) AS p_no FROM metrics
        UNION ALL BY NAME SELECT *, 'histogram' AS type, unnest(m.histogram.data_points, max_depth := 2),
            generate_subscripts(m.histogram.data_points, 1) AS p_no FROM metrics)),
sent_attributes AS MATERIALIZED (
    SELECT *, a.value AS v, NOT regexp_matches(a.key, '^(telemetry[.]sdk|otel[.]scope|otel[.]library)[.]') AS kept
    FROM (
        SELECT request_id, r_no, place, used, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS a_no
        FROM sent_points
        UNION ALL SELECT request_id, r_no, NULL, true, unnest(r.resource.attributes),
            generate_subscripts(r.resource.attributes, 1) FROM resources)),
missing AS (
    SELECT request_id FROM export_requests WHERE resource_metrics IS NULL
    UNION SELECT request_id FROM resources WHERE r.resource IS NULL OR r.scope_metrics IS NULL
    UNION SELECT request_id FROM scopes WHERE s.metrics IS NULL
    UNION SELECT request_id FROM metrics WHERE m.name IS NULL
        OR m.sum IS NOT NULL AND (
            m.sum.data_points IS NULL OR m.sum.aggregation_temporality IS NULL OR m.sum.is_monotonic IS NULL)
        OR m.gauge IS NOT NULL AND m.gauge.data_points IS NULL
        OR m.histogram IS NOT NULL AND m.histogram.data_points IS NULL
    UNION SELECT request_id FROM sent_points WHERE time_unix_nano IS NULL
        OR type = 'histogram' AND (count IS NULL OR bucket_counts IS NULL
            OR list_count(bucket_counts) < len(bucket_counts) OR list_count(explicit_bounds) < len(explicit_bounds))
    UNION SELECT request_id FROM sent_attributes WHERE a.key IS NULL OR v IS NULL),
not_integer AS (
    SELECT request_id FROM (
        SELECT request_id, unnest(list_concat([time_unix_nano, as_int, count], bucket_counts)) AS text
        FROM sent_points WHERE used
        UNION ALL SELECT request_id, v.int_value FROM sent_attributes
        WHERE used AND kept AND v.string_value IS NULL AND v.bool_value IS NULL)
    WHERE text IS NOT NULL AND {try_parse_bigint("text")} IS NULL),
verdicts AS MATERIALIZED (
    SELECT request_id, received_at,
        CASE WHEN request_id IN (FROM missing) THEN 'missing'
             WHEN request_id IN (FROM not_integer) THEN 'not_integer' END AS reason
    FROM export_requests),
points AS MATERIALIZED (
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place) - 1)::INT AS point_no,
        name, coalesce(description, '') AS description, coalesce(unit, '') AS unit, type,
        {try_parse_bigint("time_unix_nano")} AS timestamp_nano,
        if(type = 'histogram', NULL, coalesce({try_parse_bigint("as_int")}::DOUBLE, as_double, 0)) AS value,
        sum, {try_parse_bigint("count")} AS count, try_cast(bucket_counts AS BIGINT[]) AS bucket_counts,
        if(type = 'histogram', coalesce(explicit_bounds, []), NULL) AS explicit_bounds, r_no, place
    FROM sent_points JOIN verdicts USING (request_id) WHERE used AND reason IS NULL),
point_labels AS (
    SELECT p.request_id, point_no, replace(a.key, '.', '_') AS label,
        coalesce(v.string_value, v.bool_value::VARCHAR, {try_parse_bigint("v.int_value")}::VARCHAR,
            CASE WHEN v.double_value = 0 THEN '0'
                 WHEN isfinite(v.double_value) AND v.double_value = trunc(v.double_value)
                 THEN printf('%.0f', v.double_value) ELSE v.double_value::VARCHAR END) AS label_value
    FROM points p JOIN sent_attributes x ON x.request_id = p.request_id AND x.r_no = p.r_no
    WHERE (x.place IS NULL OR x.place = p.place) AND used AND kept AND label_value <> ''
    QUALIFY row_number() OVER (PARTITION BY p.request_id, point_no, label ORDER BY x.place IS NULL DESC, a_no DESC) = 1)
"""

REQUEST_VALIDATION = f"""
WITH {REQUEST_CTES}
SELECT request_id, if(reason IS NULL, 200, 400) AS status, reason, count(point_no) AS received
FROM verdicts LEFT JOIN points USING (request_id) GROUP BY ALL
"""

REQUEST_POINTS = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (r_no, place) FROM points"

REQUEST_POINT_LABELS = f"WITH {REQUEST_CTES} SELECT * FROM point_labels"

REQUEST_KIND_COUNTS = f"""
WITH {REQUEST_CTES}
SELECT m.name, metrics.kind, count(DISTINCT (request_id, r_no, s_no, m_no)) AS entries,
    count(DISTINCT request_id) AS requests, count(*) FILTER (used) AS points,
    count(*) FILTER (NOT used) AS shadowed_points,
    count(*) FILTER (used AND (
        NOT m.sum.is_monotonic OR m.sum.aggregation_temporality <> 'AGGREGATION_TEMPORALITY_CUMULATIVE'
    )) AS doubtful_points
FROM metrics JOIN verdicts USING (request_id) LEFT JOIN sent_points USING (request_id, r_no, s_no, m_no)
WHERE reason IS NULL GROUP BY ALL
"""

DELTA_TO_CUMULATIVE = f"""
WITH {REQUEST_CTES},
label_sets AS (
    SELECT request_id, point_no, list({{'key': label, 'value': label_value}} ORDER BY label) AS entries
    FROM point_labels GROUP BY ALL),
deltas AS (
    SELECT p.name, coalesce(entries, []) AS entries, timestamp_nano,
        first(value ORDER BY p.request_id, point_no) AS delta, count(*) AS copies
    FROM points p LEFT JOIN label_sets USING (request_id, point_no)
    JOIN metrics x ON x.request_id = p.request_id AND [x.r_no, x.s_no, x.m_no] = p.place[1:3]
    WHERE m.sum.aggregation_temporality = 'AGGREGATION_TEMPORALITY_DELTA' AND isfinite(value) GROUP BY 1, 2, 3)
SELECT name, {format_labels("entries")} AS labels, timestamp_nano, delta, copies,
    sum(delta) OVER (PARTITION BY name, entries ORDER BY timestamp_nano) AS total
FROM deltas
"""

MESSAGE_DECODE = f"""
SELECT msg_id, name, description, unit, type, timestamp_nano, {format_labels()} AS labels,
    value, sum, count, bucket_counts, explicit_bounds
FROM {MESSAGES} WHERE fits
"""

MESSAGE_DEAD_LETTERS = (
    f"SELECT msg_id, enqueued_at, reason, data FROM {MESSAGES} WHERE reason IS NOT NULL"
)

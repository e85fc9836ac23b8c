"""DuckDB SQL equivalents of the queries in :mod:`tickstone.plans.dependencies`."""

from tickstone.plans.shared_sql import samples

CALL_GRAPH = f"""
SELECT DISTINCT label_map['service_name'] AS caller, label_map['peer_service'] AS callee
FROM {samples("type = 'counter' AND name = 'peer_calls_total' AND value > 0")}
WHERE caller <> '' AND callee <> '' AND caller <> callee
"""

SERVICE_BLAST_RADIUS = f"""
WITH RECURSIVE calls AS MATERIALIZED ({CALL_GRAPH}),
chains(service_name, hops, via) AS (
    SELECT caller, 1, callee FROM calls WHERE callee = 'ledger'
    UNION
    SELECT caller, hops + 1, callee FROM chains JOIN calls ON callee = service_name
    WHERE caller <> 'ledger' AND hops < (SELECT count(DISTINCT caller) FROM calls))
SELECT DISTINCT ON (service_name) * FROM chains ORDER BY hops, via
"""

SERVICE_CRITICALITY = f"""
WITH RECURSIVE calls AS MATERIALIZED ({CALL_GRAPH}),
services AS MATERIALIZED (
    SELECT service_name, sum(called)::BIGINT AS callers, sum(1 - called)::BIGINT AS callees, count(*) OVER () AS n
    FROM (SELECT caller AS service_name, 0 AS called FROM calls UNION ALL SELECT callee, 1 FROM calls)
    GROUP BY service_name),
moves AS MATERIALIZED (
    SELECT a.service_name AS origin, b.service_name, 0.15 / a.n + 0.85 * CASE
        WHEN a.callees = 0 THEN 1 / a.n WHEN caller IS NULL THEN 0 ELSE 1 / a.callees END AS chance
    FROM services a JOIN services b USING (n)
    LEFT JOIN calls ON caller = a.service_name AND callee = b.service_name),
walk(service_name, score, steps) AS (
    SELECT service_name, 1 / n, 0 FROM services
    UNION ALL
    SELECT moves.service_name, sum(score * chance), steps + 1
    FROM walk JOIN moves ON origin = walk.service_name WHERE steps < 200 GROUP BY moves.service_name, steps)
SELECT service_name, callers, callees, score FROM services JOIN walk USING (service_name) WHERE steps = 200
"""

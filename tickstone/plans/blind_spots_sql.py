"""DuckDB SQL reference queries for :mod:`tickstone.plans.blind_spots`, using a naive pairwise join."""

from tickstone.plans.health_sql import REPORTING_GAPS
from tickstone.plans.resources_sql import THRESHOLD_ALERT_EPISODES
from tickstone.plans.shared_sql import NIGHT_END, SERIES, elapsed_seconds, label


def _pairs(join_key: str) -> str:
    """Build a subquery that left joins each episode to overlapping gaps with the same ``join_key`` label."""
    return f"""(
        SELECT e.*, g.series_id AS silent_series_id, g.name AS silent_name, gap_start, gap_end,
            greatest(started_at, gap_start) AS shared_from,
            least(ended_at, coalesce(gap_end, {NIGHT_END})) AS shared_until
        FROM (SELECT series_id, started_at, ended_at, {label(join_key)}
              FROM ({THRESHOLD_ALERT_EPISODES}) JOIN {SERIES} USING (series_id)) e
        LEFT JOIN (FROM ({REPORTING_GAPS}) JOIN {SERIES} USING (series_id)) g
            ON nullif(g.label_map['{join_key}'], '') = e.{join_key}
            AND gap_start < ended_at AND started_at < coalesce(gap_end, {NIGHT_END}))"""


ALERT_GAP_OVERLAP = f"""
SELECT series_id, started_at, ended_at, service_name, count(gap_start) AS gaps,
    count(gap_start) - count(gap_end) AS open_gaps,
    coalesce(sum({elapsed_seconds("shared_from", "shared_until")}) FILTER (gap_start IS NOT NULL), 0) AS overlap_seconds,
    coalesce(sum(greatest({elapsed_seconds("greatest(shared_from, reached)", "shared_until")}, 0))
        FILTER (gap_start IS NOT NULL), 0) AS blind_seconds
FROM (SELECT *, max(shared_until) OVER (PARTITION BY series_id, started_at ORDER BY shared_from
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM {_pairs("service_name")})
GROUP BY series_id, started_at, ended_at, service_name
"""

ALERT_SILENT_SERIES = f"""
SELECT service_instance_id, series_id, started_at, ended_at, silent_series_id, silent_name, gap_start, gap_end,
    {elapsed_seconds("shared_from", "shared_until")} AS shared_seconds
FROM {_pairs("service_instance_id")} WHERE gap_start IS NOT NULL
"""

"""Export data from a store as requests for another backend, or as a wide table for notebooks and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone import schemas
from tickstone.functions.times import Grid, Span, epoch_us
from tickstone.operators.packaging import to_requests
from tickstone.operators.resampling import pivot_gauges
from tickstone.operators.selection import MetricTables, select_gauges
from tickstone.sources.table import Table

# Labels that describe the emitting resource rather than an individual measurement.
RESOURCE_LABELS = (
    "service_name",
    "service_instance_id",
    "service_version",
    "site_zone",
)
POINTS_PER_REQUEST = 1000

# Limit the row group size, because readers hold all points of a row group in memory.
_POINTS_PER_ROW_GROUP = 100_000


def export_history(
    metrics: MetricTables,
    folder: str,
    span: Span,
    max_points: int = POINTS_PER_REQUEST,
    resource_labels: Sequence[str] = RESOURCE_LABELS,
) -> DataFrame:
    """Append the rows in ``span`` to ``folder`` as export requests with unique ids, and return those requests.

    A collector can read the folder incrementally. Each span is written atomically and idempotently,
    so a long history can be exported in consecutive spans. See :func:`to_requests`.
    """
    rows_per_group = max(_POINTS_PER_ROW_GROUP // max(max_points, 1), 1)
    table = Table(
        metrics.series.sparkSession,
        folder,
        schemas.EXPORT_REQUESTS,
        folds=False,
        group_rows=rows_per_group,
    )
    token = f"from{epoch_us(span.start)}to{epoch_us(span.end)}"
    if table.has(token):
        return table.read(token)
    max_request_id = table.read().agg(F.max("request_id")).first()[0] or 0
    envelope_cols = {
        "request_id": F.monotonically_increasing_id() + (max_request_id + 1),
        "received_at": F.col("last_time"),
    }
    return table.append(
        to_requests(metrics, span, resource_labels, max_points).withColumns(
            envelope_cols
        ),
        token,
    )


def write_wide_table(
    metrics: MetricTables,
    folder: str,
    gauges: Sequence[str],
    by: str,
    span: Span,
    step_seconds: int,
    max_gap_seconds: int,
) -> DataFrame:
    """Overwrite the table in ``folder`` with the result of :func:`pivot_gauges` and return it."""
    pivoted = pivot_gauges(
        select_gauges(metrics),
        gauges,
        by,
        Grid.over(span, step_seconds),
        max_gap_seconds,
    )
    table = Table(
        pivoted.sparkSession,
        folder,
        ", ".join(f"`{name}` {dtype}" for name, dtype in pivoted.dtypes),
        "tick",
    )
    table.replace(pivoted)
    return table.read().select(table.columns)

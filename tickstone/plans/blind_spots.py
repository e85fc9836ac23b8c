"""Queries for reporting gaps that overlap firing alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import timestamp
from tickstone.operators.intervals import overlap_join, overlap_totals
from tickstone.operators.selection import Selection, with_labels
from tickstone.plans import health, resources
from tickstone.plans.fleet import INSTANCE, NIGHT_SPAN, SERVICE
from tickstone.session import materialize
from tickstone.sources.snapshot import Snapshot

_EPISODE_INTERVAL_COLUMNS = {"start": "started_at", "end": "ended_at"}


def alert_gap_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each overload episode, count overlapping reporting gaps in its service and measure the time they cover."""
    episodes, gaps = _load_episodes_and_gaps(spark, data_dir, SERVICE)
    totals = overlap_totals(
        episodes, gaps, [SERVICE], open_gaps=F.col("gap_end").isNull()
    )
    return totals.withColumnsRenamed(
        _EPISODE_INTERVAL_COLUMNS
        | {"overlaps": "gaps", "covered_seconds": "blind_seconds"}
    )


def alert_silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per overload episode and overlapping reporting gap in any series of the same instance."""
    episodes, gaps = _load_episodes_and_gaps(spark, data_dir, INSTANCE)
    overlaps = overlap_join(episodes, gaps, [INSTANCE]).withColumnsRenamed(
        _EPISODE_INTERVAL_COLUMNS
    )
    gap_columns = ["silent_series_id", "silent_name", "gap_start", "gap_end"]
    return overlaps.select(
        INSTANCE, "series_id", "started_at", "ended_at", *gap_columns, "shared_seconds"
    )


def _load_episodes_and_gaps(
    spark: SparkSession, data_dir: str, by: str
) -> tuple[DataFrame, DataFrame]:
    """Load alert episodes and reporting gaps as intervals with the ``by`` label. Open gaps end with ``NIGHT_SPAN``."""
    snapshot = Snapshot(spark, data_dir)
    catalog = Selection(with_labels(snapshot.series), snapshot.samples)
    episodes = resources.threshold_alert_episodes(spark, data_dir).select(
        "series_id",
        *(
            F.col(name).alias(bound)
            for bound, name in _EPISODE_INTERVAL_COLUMNS.items()
        ),
    )
    gap_bounds = {
        "start": F.col("gap_start"),
        "end": F.coalesce("gap_end", timestamp(NIGHT_SPAN.end)),
    }
    gaps = catalog.describe(
        health.reporting_gaps(spark, data_dir).withColumns(gap_bounds),
        label(by),
        "name",
    )
    gaps = gaps.where(F.col(by) != "").withColumnsRenamed(
        {"series_id": "silent_series_id", "name": "silent_name"}
    )
    return materialize(catalog.describe(episodes, label(by))), materialize(gaps)

"""Rollups: summaries per series and time bucket that let long-range queries avoid reading raw samples."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.times import window_start
from tickstone.operators.downsample import latest_sample
from tickstone.operators.reach import TimeRanges
from tickstone.operators.selection import filter_finite_samples
from tickstone.sources.table import KeyedTable, Table

# `added` counts the samples that were merged in after the rollup was built.
SUMMARIES_SCHEMA = (
    "series_id bigint, bucket_start timestamp, added bigint, samples bigint, min_value double, "
    "max_value double, sum_value double, last_time timestamp, last_value double"
)
MERGED_POINTS_SCHEMA = "msg_id bigint, series_id bigint, time timestamp, value double"
_KEYS = ["series_id", "bucket_start"]


class Rollup:
    """A rollup tier in ``folder`` with a bucket width of ``seconds``. Each tier is a separate table."""

    def __init__(self, spark: SparkSession, folder: str, seconds: int) -> None:
        self.seconds = seconds
        self.summaries = KeyedTable(
            spark,
            f"{folder}/{seconds}s/summaries",
            SUMMARIES_SCHEMA,
            _KEYS,
            "bucket_start",
        )
        self.merged_points = Table(
            spark,
            f"{folder}/{seconds}s/merged_points",
            MERGED_POINTS_SCHEMA,
            folds=False,
        )

    def read(self) -> DataFrame:
        """Return one summary per series and non-empty bucket."""
        return self.summaries.current()

    def build(self, samples: DataFrame) -> None:
        """Overwrite the tier with summaries of the finite ``samples``."""
        self.build_from(_to_summaries(filter_finite_samples(samples), added=0))

    def build_from(self, finer_summaries: DataFrame) -> None:
        """Overwrite the tier by aggregating summaries whose buckets nest within this tier's buckets."""
        self.merged_points.clear()
        self.summaries.replace(self._combine(finer_summaries))

    def merge(self, points: DataFrame) -> None:
        """Merge new or late-arriving points into the affected buckets, leaving other buckets unchanged.

        ``points`` are samples with a unique ``msg_id``. They go to a write-ahead log first, so each is
        counted exactly once even if it is redelivered or the job fails between the two writes.
        """
        self._apply_last_logged()
        logged_ids = self.merged_points.read().select("msg_id")
        self.merged_points.append(
            filter_finite_samples(points).join(logged_ids, "msg_id", "left_anti")
        )
        self._apply_last_logged()

    def _apply_last_logged(self) -> None:
        logged_batches = self.merged_points.batches()
        if not logged_batches or self.summaries.has(token := logged_batches[-1].token):
            return
        updates = self._combine(_to_summaries(self.merged_points.read(token), added=1))
        affected_keys = updates.select(*_KEYS)
        time_ranges = TimeRanges.around(affected_keys, "bucket_start")
        existing = time_ranges.narrow(
            self.summaries.current(time_ranges), "bucket_start"
        ).join(affected_keys, _KEYS, "left_semi")
        self.summaries.upsert(
            self._combine(existing.select(updates.columns).unionByName(updates)), token
        )

    def _combine(self, summaries: DataFrame) -> DataFrame:
        latest = latest_sample("last_time", "last_value")
        return summaries.groupBy(
            "series_id", window_start("last_time", self.seconds).alias("bucket_start")
        ).agg(
            F.sum("added").alias("added"),
            F.sum("samples").alias("samples"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
            latest["time"].alias("last_time"),
            latest["value"].alias("last_value"),
        )


def build_tiers(
    samples: DataFrame, folder: str, tier_seconds: Sequence[int]
) -> list[Rollup]:
    """Build rollup tiers from finest to coarsest. Only the finest reads raw samples; the rest read the previous tier."""
    if any(coarse % fine for fine, coarse in pairwise(tier_seconds)):
        raise ValueError(
            f"each tier must be a multiple of the one before it: {list(tier_seconds)}"
        )
    tiers = [Rollup(samples.sparkSession, folder, seconds) for seconds in tier_seconds]
    tiers[0].build(samples)
    for fine, coarse in pairwise(tiers):
        coarse.build_from(fine.read())
    return tiers


def _to_summaries(samples: DataFrame, added: int) -> DataFrame:
    """Convert each sample to a single-sample summary row."""
    return samples.select(
        "series_id",
        F.lit(added).alias("added"),
        F.lit(1).alias("samples"),
        F.col("time").alias("last_time"),
        *(
            F.col("value").alias(f"{statistic}_value")
            for statistic in ("min", "max", "sum", "last")
        ),
    )

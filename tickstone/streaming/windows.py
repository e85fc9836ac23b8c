"""Append-only gauge summaries, for consumers that cannot handle updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.labels import label
from tickstone.functions.times import window_start
from tickstone.operators.messages import decode_messages
from tickstone.sources.table import Table
from tickstone.streaming.deadlines import EARLY, LATE, WatermarkPolicy, is_gauge_point
from tickstone.streaming.job import StatefulJob

_WINDOW_KEYS = ("name", "group", "window_start")
_POINT_COLUMNS = ("reason", "msg_id", "enqueued_at", "time", "value")
_SUMMARIES_SCHEMA = (
    "name string, group string, window_start timestamp, points bigint, min_value double, max_value double, "
    "avg_value double"
)
_REJECTED_POINTS_SCHEMA = (
    "name string, group string, window_start timestamp, reason string, msg_id bigint, enqueued_at timestamp, "
    "time timestamp, value double"
)


class WindowAggregator(StatefulJob):
    """Aggregates the queue's finite gauge points per ``name``, ``group`` (the value of the label ``by``) and window.

    A window is appended to ``summaries`` when it closes; see :class:`WatermarkPolicy`. Its state is then evicted, so
    the state store holds only the open windows and their message ids. Late and early points are rejected and written
    to ``set_aside``. Redelivered messages are deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        by: str,
        window_seconds: int,
        grace_seconds: int,
        ahead_seconds: int,
    ) -> None:
        super().__init__(spark, base_dir)
        self.by = by
        self.deadlines = WatermarkPolicy(window_seconds, grace_seconds, ahead_seconds)
        self.summaries = Table(
            spark, f"{self.folder}/summaries", _SUMMARIES_SCHEMA, "window_start"
        )
        self.set_aside = Table(
            spark, f"{self.folder}/set_aside", _REJECTED_POINTS_SCHEMA, "enqueued_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Each rejected point forms its own group, so one query with one checkpoint feeds both tables.
        rejected_point = F.when(
            F.col("reason").isNotNull(), F.struct(*_POINT_COLUMNS)
        ).alias("point")
        columns = "name", label(self.by).alias("group"), "window_start", *_POINT_COLUMNS
        return (
            self.deadlines.gauge_points(stream, F.lit(True), *columns)
            .dropDuplicates(["msg_id", "due"])
            .groupBy("due", *_WINDOW_KEYS, rejected_point)
            .agg(
                F.count("*").alias("points"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.avg("value").alias("avg_value"),
            )
        )

    def publish(self, batch_df: DataFrame, token: str) -> None:
        self.summaries.append(batch_df.where(F.col("point").isNull()), token)
        self.set_aside.append(
            batch_df.where(F.col("point").isNotNull()).select(*_WINDOW_KEYS, "point.*"),
            token,
        )

    def read(self) -> DataFrame:
        """Return each window that is published or has rejected points, with ``late_points`` and ``early_points``."""
        rejected_df = self.set_aside.read().select(*_WINDOW_KEYS, "reason")
        combined_df = self.summaries.read().unionByName(
            rejected_df, allowMissingColumns=True
        )
        return combined_df.groupBy(*_WINDOW_KEYS).agg(
            or_zero(F.sum("points")).alias("points"),
            *(
                F.max(name).alias(name)
                for name in ("min_value", "max_value", "avg_value")
            ),
            *(
                F.count_if(F.col("reason") == reason).alias(f"{reason}_points")
                for reason in (LATE, EARLY)
            ),
        )


def evaluate_grace_periods(
    deliveries: DataFrame,
    by: str,
    window_seconds: int,
    grace_periods: Sequence[int],
    ahead_seconds: int,
) -> DataFrame:
    """Report what :class:`WindowAggregator` would reject from a stored queue, per ``group`` and ``grace_seconds``.

    ``points`` excludes early points, and ``late_points`` counts those that would be rejected as late. Of the total
    ``windows``, ``incomplete_windows`` would lose some of their points and ``lost_windows`` would lose all of them.
    All ``grace_periods`` are evaluated in a single pass.
    """
    if not grace_periods:
        raise ValueError("there must be at least one grace period to judge")
    reasons = {
        grace: WatermarkPolicy(window_seconds, grace, ahead_seconds).reason()
        for grace in grace_periods
    }
    is_early = reasons[grace_periods[0]].eqNullSafe(EARLY)
    decoded_df = decode_messages(deliveries).where(is_gauge_point() & ~is_early)
    points_df = decoded_df.select(
        "msg_id", "enqueued_at", "name", label(by).alias("group"), "time"
    ).distinct()
    late_counts = (
        F.struct(
            F.lit(grace).alias("grace_seconds"),
            F.count_if(reason == LATE).alias("late_points"),
        )
        for grace, reason in reasons.items()
    )
    window_groups = points_df.groupBy(
        "name", "group", window_start("time", window_seconds)
    )
    counts_df = window_groups.agg(
        F.count("*").alias("points"), F.array(*late_counts).alias("late")
    )
    is_lost = F.col("late_points") == F.col("points")
    return (
        counts_df.select("group", "points", F.inline("late"))
        .groupBy("group", "grace_seconds")
        .agg(
            F.sum("points").alias("points"),
            F.sum("late_points").alias("late_points"),
            F.count("*").alias("windows"),
            F.count_if((F.col("late_points") > 0) & ~is_lost).alias(
                "incomplete_windows"
            ),
            F.count_if(is_lost).alias("lost_windows"),
        )
    )

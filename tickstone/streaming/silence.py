"""Alerts for series that stop reporting."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tickstone.functions.buckets import normalize_bounds
from tickstone.functions.labels import label_set
from tickstone.functions.times import MICROS, floor_div, require_positive
from tickstone.operators import messages
from tickstone.sources.table import DAY_COLUMN, Table
from tickstone.streaming.job import StatefulJob

FIRING = "firing"
RESOLVED = "resolved"
EXPIRED = "expired"

_SERIES_SCHEMA = "name string, labels map<string, string>, bounds array<double>"
_NOTIFICATIONS_SCHEMA = (
    f"{_SERIES_SCHEMA}, changed_at timestamp, state string, silent_since timestamp"
)


class SilenceAlerts(StatefulJob):
    """Appends a notification when a series is inactive for over ``silence_seconds``, and another when it resumes.

    Activity is measured by the enqueue time of a series' schema-valid messages, regardless of their own timestamps.
    Each series has one small state value and one event-time timer driven by queue time, so an alert can fire without
    another message from that series. State and timers survive restarts, and redelivered messages have no effect.

    For workloads with series churn, set ``forget_seconds`` as a state TTL: after a longer silence the alert is marked
    ``expired`` and its state is evicted, so only live series hold state. A series that resumes later is treated as new.

    First deliveries must arrive in ``enqueued_at`` order; see :mod:`tickstone.sources.replay`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        silence_seconds: int,
        forget_seconds: int = 0,
    ) -> None:
        if forget_seconds and forget_seconds <= silence_seconds:
            raise ValueError("a series can be forgotten only after its alert has fired")
        super().__init__(spark, base_path)
        self.forget_us = forget_seconds * MICROS
        self.silence_us = require_positive("silence", silence_seconds) * MICROS
        self.notices = Table(
            spark, f"{self.folder}/notices", _NOTIFICATIONS_SCHEMA, "changed_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        enqueued_us = F.unix_micros("enqueued_at")
        sorted_labels = F.map_from_entries(label_set("labels"))
        bounds = normalize_bounds(messages.series_bounds())
        series_key = F.to_json(
            F.struct("name", sorted_labels.alias("labels"), bounds.alias("bounds"))
        )
        arrivals = messages.decode_messages(stream).select(
            F.when(F.col("name").isNotNull(), series_key).alias("series"),
            floor_div(enqueued_us, self.silence_us).alias("bucket"),
            enqueued_us.alias("us"),
        )
        intervals = arrivals.mapInArrow(
            _aggregate_activity_intervals,
            "series string, bucket bigint, first_us bigint, last_us bigint",
        )
        # Watermarks and timers have millisecond precision, so represent each microsecond of queue time as a millisecond.
        watermarked = intervals.withColumn(
            "clock", F.timestamp_millis("last_us")
        ).withWatermark("clock", "0 seconds")
        output_schema = (
            "series string, state string, changed_us bigint, silent_since_us bigint"
        )
        per_series = watermarked.drop("clock").groupBy("series")
        return per_series.transformWithState(
            _SilenceTracker(self.silence_us, self.forget_us),
            output_schema,
            "append",
            "eventTime",
        )

    def publish(self, results: DataFrame, token: str) -> None:
        notifications = results.withColumn(
            "series", F.from_json("series", _SERIES_SCHEMA)
        ).select(
            "series.*",
            F.timestamp_micros("changed_us").alias("changed_at"),
            "state",
            F.timestamp_micros("silent_since_us").alias("silent_since"),
        )
        self.notices.append(notifications, token)

    def read(self) -> DataFrame:
        """Return all notifications so far. For each series, ``firing`` alternates with ``resolved`` or ``expired``."""
        return self.notices.read().drop(DAY_COLUMN)


def _aggregate_activity_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to the first and last arrival time per series and bucket.

    A gap within a bucket cannot exceed the silence threshold, so only these endpoints need to be shuffled,
    regardless of a series' message volume.
    """
    for batch in batches:
        per_bucket = pa.table(batch).group_by(["series", "bucket"], use_threads=False)
        intervals = per_bucket.aggregate([("us", "min"), ("us", "max")]).select(
            ["series", "bucket", "us_min", "us_max"]
        )
        yield from intervals.rename_columns(
            ["series", "bucket", "first_us", "last_us"]
        ).to_batches()


class _SilenceTracker(StatefulProcessor):
    """Tracks when a series was last seen and whether its alert is firing, with a timer for the next transition."""

    def __init__(self, silence_us: int, ttl_us: int) -> None:
        self._silence_us = silence_us
        self._forget_us = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._state = handle.getValueState("alert", "heard_us bigint, firing boolean")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        # A redelivered message must not recreate state for an expired series.
        watermark_us = timerValues.getCurrentWatermarkInMs()
        intervals = [
            interval
            for interval in self._in_order(rows)
            if not self._is_forgotten(interval[1], watermark_us)
        ]
        if key[0] is None or not intervals:
            # Invalid messages have a null series key; they only advance the watermark.
            return
        prev_seen_us, firing = self._state.get() or (None, False)
        if prev_seen_us is not None and intervals[-1][1] <= prev_seen_us:
            return
        if prev_seen_us is not None and (self._forget_us or not firing):
            self._timers.deleteTimer(self._overdue(prev_seen_us, firing))
        last_seen_us = intervals[0][0] if prev_seen_us is None else prev_seen_us
        for first_us, last_us in intervals:
            if first_us >= self._overdue(last_seen_us) and not firing:
                firing = True
                yield self._notice(key, FIRING, last_seen_us, self._silence_us)
            if self._is_forgotten(last_seen_us, first_us):
                firing = False
                yield self._notice(key, EXPIRED, last_seen_us, self._forget_us)
            if firing and last_us > last_seen_us:
                firing = False
                yield self._notice(key, RESOLVED, last_seen_us, first_us - last_seen_us)
            last_seen_us = max(last_seen_us, last_us)
        self._state.update((last_seen_us, False))
        self._timers.registerTimer(self._overdue(last_seen_us))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        last_seen_us, firing = self._state.get()
        if not firing:
            yield self._notice(key, FIRING, last_seen_us, self._silence_us)
        if self._is_forgotten(last_seen_us, timerValues.getCurrentWatermarkInMs()):
            self._state.clear()
            yield self._notice(key, EXPIRED, last_seen_us, self._forget_us)
            return
        self._state.update((last_seen_us, True))
        if self._forget_us:
            self._timers.registerTimer(self._overdue(last_seen_us, firing=True))

    def _overdue(self, last_seen_us: int, firing: bool = False) -> int:
        return last_seen_us + (self._forget_us if firing else self._silence_us) + 1

    def _is_forgotten(self, last_seen_us: int, now_us: int) -> bool:
        return 0 < self._forget_us < now_us - last_seen_us

    @staticmethod
    def _notice(key: tuple, state: str, last_seen_us: int, elapsed_us: int) -> Row:
        return Row(
            series=key[0],
            state=state,
            changed_us=last_seen_us + elapsed_us,
            silent_since_us=last_seen_us,
        )

    @staticmethod
    def _in_order(rows: Iterator[Row]) -> list[tuple[int, int]]:
        intervals_by_bucket = {}
        for row in rows:
            first_us, last_us = intervals_by_bucket.get(
                row.bucket, (row.first_us, row.last_us)
            )
            intervals_by_bucket[row.bucket] = min(first_us, row.first_us), max(
                last_us, row.last_us
            )
        return sorted(intervals_by_bucket.values())

"""Close windows of queued gauge points using a watermark that is independent of producer clocks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.numbers import is_finite
from tickstone.functions.times import MICROS, require_positive, window_start
from tickstone.operators.messages import decode_messages
from tickstone.schemas import GAUGE

LATE = "late"
EARLY = "early"


@dataclass(frozen=True)
class WatermarkPolicy:
    """Closes a window when queue time (the maximum ``enqueued_at``) reaches the window end plus the grace period.

    A point enqueued at or after that time is ``late``. A point timestamped more than ``ahead_seconds`` after its
    arrival is ``early``, so clock skew in one producer cannot make other points late. First deliveries must arrive
    in ``enqueued_at`` order; see :mod:`tickstone.sources.replay`.
    """

    window_seconds: int
    grace_seconds: int
    ahead_seconds: int

    def __post_init__(self) -> None:
        require_positive("window", self.window_seconds)
        if min(self.grace_seconds, self.ahead_seconds) < 0:
            raise ValueError(
                "neither the grace period nor the lead of a clock can be negative"
            )

    @property
    def open_seconds(self) -> int:
        """Number of seconds from the start of a window until it closes."""
        return self.window_seconds + self.grace_seconds

    def reason(self) -> Column:
        """Return the reason a decoded point is rejected from its window, or null if it is on time."""
        enqueued_at = F.col("enqueued_at")
        is_early = F.col("time") > _add_seconds(enqueued_at, self.ahead_seconds)
        return F.when(enqueued_at >= self._deadline(), LATE).when(is_early, EARLY)

    def gauge_points(
        self, stream: DataFrame, predicate: Column, *columns: Column | str
    ) -> DataFrame:
        """Select ``columns`` and ``due`` (the queue time to emit at) for finite gauge points matching ``predicate``.

        ``columns`` and ``predicate`` may reference ``window_start`` and ``reason`` as well as the decoded message.
        The watermark on ``due`` tracks queue time: every message, even an invalid or non-matching one, emits a
        heartbeat that is due later than any point enqueued at the same time, and the watermark delay equals the
        heartbeat's offset. Filter points only through ``predicate``: Spark would push a downstream filter below the
        watermark, where it would drop heartbeats.
        """
        enqueued_at = F.col("enqueued_at")
        delay_seconds = self.ahead_seconds + self.open_seconds + 1
        window_columns = {
            "window_start": window_start("time", self.window_seconds),
            "reason": self.reason(),
        }
        due = F.when(
            is_gauge_point() & predicate,
            F.nvl2("reason", _add_seconds(enqueued_at, 1), self._deadline()),
        )
        classified = decode_messages(stream).withColumns(window_columns)
        with_due_time = classified.select(
            *columns,
            due.alias("due"),
            _add_seconds(enqueued_at, delay_seconds).alias("beat"),
        )
        with_heartbeats = with_due_time.withColumn(
            "due", F.explode(F.array_compact(F.array("due", "beat")))
        )
        watermarked = with_heartbeats.withWatermark("due", f"{delay_seconds} seconds")
        return watermarked.where(F.col("due") < F.col("beat")).drop("beat")

    def _deadline(self) -> Column:
        return _add_seconds(
            window_start("time", self.window_seconds), self.open_seconds
        )


def is_gauge_point() -> Column:
    """Return whether a decoded message is a gauge point with a finite value."""
    return (F.col("type") == GAUGE) & is_finite("value")


def _add_seconds(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS)

"""Threshold alert rules for gauges, evaluated on the queue as windows close."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tickstone.functions import labels
from tickstone.functions.columns import all_of, any_of
from tickstone.operators.label_index import Matcher
from tickstone.operators.vectors import COMPARISONS
from tickstone.sources.table import DAY_COLUMN, Table
from tickstone.streaming.deadlines import WatermarkPolicy
from tickstone.streaming.job import StatefulJob
from tickstone.streaming.silence import EXPIRED, FIRING, RESOLVED

_ALERT_KEYS = ("rule", "name", "attributes")
_NOTIFICATIONS_SCHEMA = (
    "rule string, name string, labels map<string, string>, tick timestamp, state string, active_since timestamp, "
    "value double"
)
_STATE_CHANGES_SCHEMA = "rule string, name string, attributes string, tick bigint, state string, active_since bigint, value double"
_MILLIS_PER_SECOND = 1000


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a series of the gauge ``metric`` matching all ``matchers`` stays beyond a threshold."""

    metric: str
    comparison: str
    threshold: float
    for_seconds: int = 0
    matchers: Sequence[Matcher] = ()

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; choose from {list(COMPARISONS)}"
            )
        if self.for_seconds < 0:
            raise ValueError("a breach cannot last a negative time")

    def applies(self) -> Column:
        """Return whether a point's ``name`` and ``labels`` match the rule."""
        all_labels = labels.with_name("labels", F.col("name"))
        return all_of(
            F.col("name") == self.metric,
            *(matcher.holds(all_labels[matcher.key]) for matcher in self.matchers),
        )

    def is_breached(self) -> Column:
        """Return whether ``value`` breaches the threshold."""
        return (
            COMPARISONS[self.comparison](F.col("value"), F.lit(float(self.threshold)))
            == 1
        )


class ThresholdAlerts(StatefulJob):
    """Appends a notification when a series' alert for one of the named ``rules`` starts or stops firing.

    A series' value at a ``tick`` (a window start) is its last point in that window, ordered by time and then value.
    Points are held in the state store until their window closes, so they may arrive out of order; late and early
    points are ignored. An alert is ``firing`` from the first tick at least ``for_seconds`` after the breach began. It
    is ``resolved`` by a value within the threshold, or ``expired`` after ``stale_seconds`` without a value.

    Each series is pre-aggregated to one row per window before the shuffle. Apart from open windows, only series in
    breach have state and a timer. Results are unaffected by restarts, redelivered messages and batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rules: Mapping[str, AlertRule],
        policy: WatermarkPolicy,
        stale_seconds: int,
    ) -> None:
        if not rules:
            raise ValueError("there must be at least one rule")
        if stale_seconds < policy.window_seconds:
            raise ValueError("a level cannot go stale before the next window")
        super().__init__(spark, base_path)
        self.rules = dict(rules)
        self.deadlines = policy
        self.stale_seconds = stale_seconds
        self.notices = Table(
            spark, f"{self.folder}/notices", _NOTIFICATIONS_SCHEMA, "tick"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rules = self.rules.items()
        matching_rules = F.array_compact(
            F.array(*(F.when(rule.applies(), name) for name, rule in rules))
        ).alias("rules")
        predicate = F.isnull("reason") & any_of(*(rule.applies() for _, rule in rules))
        tick = F.unix_seconds("window_start").alias("tick")
        attributes = labels.to_json("labels").alias("attributes")
        points = self.deadlines.gauge_points(
            stream, predicate, matching_rules, "name", attributes, tick, "time", "value"
        )
        latest_value = F.max(F.struct("time", "value"))["value"].alias("value")
        window_values = points.groupBy(
            "due", "rules", "name", "attributes", "tick"
        ).agg(latest_value)

        is_breached = any_of(
            *((F.col("rule") == name) & rule.is_breached() for name, rule in rules)
        )
        # With a plain explode, Spark would infer a filter that stops non-matching messages from advancing the watermark.
        rule_values = window_values.select(
            F.explode_outer("rules").alias("rule"),
            "name",
            "attributes",
            "tick",
            "value",
        )
        per_alert = rule_values.withColumn("breached", is_breached).groupBy(
            *_ALERT_KEYS
        )
        tracker = _BreachTracker(
            {name: rule.for_seconds for name, rule in rules},
            self.stale_seconds,
            self.deadlines,
        )
        return per_alert.transformWithState(
            tracker, _STATE_CHANGES_SCHEMA, "append", "eventTime"
        )

    def publish(self, results: DataFrame, token: str) -> None:
        timestamps = {
            name: F.timestamp_seconds(name) for name in ("tick", "active_since")
        }
        self.notices.append(
            results.withColumns(
                timestamps | {"labels": labels.from_json(F.col("attributes"))}
            ),
            token,
        )

    def read(self) -> DataFrame:
        """Return all notifications so far. Per rule and series, ``firing`` alternates with ``resolved`` or ``expired``."""
        return self.notices.read().drop(DAY_COLUMN)

    def active(self) -> DataFrame:
        """Return the notifications for alerts that are currently firing."""
        notifications = self.read().withColumn(
            "_alert", labels.fingerprint(F.col("rule"), labels.label_set("labels"))
        )
        is_firing = F.col("state") == FIRING
        ended_alerts = notifications.where(~is_firing)
        return (
            notifications.where(is_firing)
            .join(ended_alerts, ["_alert", "active_since"], "anti")
            .select(self.notices.columns)
        )


class _BreachTracker(StatefulProcessor):
    """Tracks the first and last tick of a breach, in epoch seconds, with a timer for when it goes stale."""

    def __init__(
        self, for_seconds: dict[str, int], stale_seconds: int, policy: WatermarkPolicy
    ) -> None:
        self._for_seconds = for_seconds
        self._stale_seconds = stale_seconds
        self._open_seconds = policy.open_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._state = handle.getValueState("breach", "first bigint, last bigint")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        breach = stored_breach = self._state.get()
        for tick, value, is_breached in sorted(
            (row.tick, row.value, row.breached) for row in rows
        ):
            if breach and tick - breach[1] > self._stale_seconds:
                yield from self._expiry(key, breach)
                breach = None
            updated_breach = (
                (breach[0] if breach else tick, tick) if is_breached else None
            )
            if self._fires(key, updated_breach) != self._fires(key, breach):
                yield self._notice(
                    key,
                    tick,
                    FIRING if is_breached else RESOLVED,
                    updated_breach or breach,
                    value,
                )
            breach = updated_breach
        if stored_breach:
            self._timers.deleteTimer(self._stale_at_ms(stored_breach))
        if breach:
            self._state.update(breach)
            self._timers.registerTimer(self._stale_at_ms(breach))
        elif stored_breach:
            self._state.clear()

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        breach = self._state.get()
        self._state.clear()
        yield from self._expiry(key, breach)

    def _fires(self, key: tuple, breach: tuple[int, int] | None) -> bool:
        return breach is not None and breach[1] - breach[0] >= self._for_seconds[key[0]]

    def _stale_at_ms(self, breach: tuple[int, int]) -> int:
        """Return the queue time by which every window that could extend the breach has closed."""
        return (
            breach[1] + self._stale_seconds + self._open_seconds
        ) * _MILLIS_PER_SECOND

    def _expiry(self, key: tuple, breach: tuple[int, int]) -> Iterator[Row]:
        if self._fires(key, breach):
            yield self._notice(
                key, breach[1] + self._stale_seconds, EXPIRED, breach, None
            )

    @staticmethod
    def _notice(
        key: tuple, tick: int, state: str, breach: tuple[int, int], value: float | None
    ) -> Row:
        key_fields = dict(zip(_ALERT_KEYS, key, strict=True))
        return Row(
            **key_fields, tick=tick, state=state, active_since=breach[0], value=value
        )

"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Steps are aligned to Monday 2000-01-03 00:00 UTC so that weekly steps start on Monday.
STEP_ORIGIN_US = 946_857_600 * MICROS
DEFAULT_LOOKBACK_SECONDS = 300

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_us(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_us(dt)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding down. Exact for every 64-bit value."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding up."""
    return -floor_div(-dividend, divisor)


def step_start(time: Column | str, step_us: Column | int) -> Column:
    """Truncate ``time`` to the start of its step."""
    time_us = F.unix_micros(time)
    return F.timestamp_micros(time_us - F.pmod(time_us - STEP_ORIGIN_US, step_us))


def window_start(time: Column | str, seconds: int) -> Column:
    """Apply :func:`step_start` with a fixed window size. Sizes that evenly divide a day align to UTC midnight."""
    return step_start(time, require_positive("window", seconds) * MICROS)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(time), DAY * MICROS).cast("int")
    )


def day_number(time: Column | str) -> Column:
    """Return the UTC date of a timestamp as days since 1970-01-01."""
    return F.unix_date(utc_day(time))


def format_utc_hour(time: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. ``2025-06-01T21``."""
    hour = F.pmod(floor_div(F.unix_micros(time), HOUR * MICROS), 24)
    return F.format_string("%sT%02d", utc_day(time).cast("string"), hour)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding half up. Supports every 64-bit value."""
    return F.timestamp_micros(
        floor_div(nanos, 1000) + (F.pmod(nanos, 1000) >= 500).cast("bigint")
    )


def require_positive(name: str, seconds: int) -> int:
    """Return the duration, raising ``ValueError`` if it is zero or negative."""
    if seconds <= 0:
        raise ValueError(f"the {name} must be positive, not {seconds} s")
    return seconds


@dataclass(frozen=True)
class Span:
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime


@dataclass(frozen=True, eq=False)
class Grid:
    """Evaluation timestamps (ticks) from ``start`` to ``end`` every ``step``, each with a ``lookback`` window.

    All four are in microseconds. They are either constants or columns of the input DataFrame, which lets
    one Spark plan evaluate many queries with different ranges. In that case, ``columns`` lists the
    columns that operators must preserve and group by, and ``longest`` is the maximum tick count of any row.
    """

    start: int | Column
    end: int | Column
    step: int | Column
    lookback: int | Column
    columns: tuple[str, ...] = ()
    longest: int | None = None

    @classmethod
    def over(
        cls,
        span: Span,
        step_seconds: int,
        lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS,
    ) -> Grid:
        """Create the grid for a range query."""
        step = require_positive("step", step_seconds) * MICROS
        lookback = require_positive("look-back", lookback_seconds) * MICROS
        return cls(epoch_us(span.start), epoch_us(span.end), step, lookback)

    @classmethod
    def at(cls, dt: datetime, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> Grid:
        """Create the single-tick grid for an instant query."""
        return cls.over(
            Span(dt, dt),
            require_positive("look-back", lookback_seconds),
            lookback_seconds,
        )

    @classmethod
    def endless(
        cls, step_seconds: int, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS
    ) -> Grid:
        """Create an effectively unbounded grid: every multiple of the step within about 70,000 years of the epoch."""
        step = require_positive("step", step_seconds) * MICROS
        limit_us = 2**61 // step * step
        return cls(
            -limit_us,
            limit_us,
            step,
            require_positive("look-back", lookback_seconds) * MICROS,
        )

    def keeping(self, *columns: str) -> Grid:
        """Return a copy with additional columns for operators to preserve with each series."""
        return replace(self, columns=(*self.columns, *columns))

    @property
    def keys(self) -> list[str]:
        """The key columns that uniquely identify an evaluated series."""
        return ["series_id", *self.columns]

    @property
    def most_ticks(self) -> int:
        """The maximum number of ticks per evaluated series."""
        return (
            (self.end - self.start) // self.step + 1
            if self.longest is None
            else self.longest
        )

    @property
    def last_tick_no(self) -> Column:
        """The zero-based index of the last tick."""
        return floor_div(F.lit(self.end - self.start), self.step)

    def tick_us(self, tick_no: Column) -> Column:
        """Return the time of a tick in epoch microseconds."""
        return tick_no * self.step + self.start

    def first_tick_from(self, time_us: Column) -> Column:
        """Return the index of the first tick at or after ``time_us``, or an index past the end if there is none."""
        return F.greatest(ceil_div(time_us - self.start, self.step), F.lit(0))

    def last_tick_until(self, time_us: Column) -> Column:
        """Return the index of the last tick at or before ``time_us``, or a negative index if there is none."""
        return F.least(floor_div(time_us - self.start, self.step), self.last_tick_no)

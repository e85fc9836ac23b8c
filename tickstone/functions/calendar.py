"""Variable-length calendar days, weeks and months in a given time zone, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.times import DAY, MICROS, utc_day

UNITS = ("day", "week", "month")


@dataclass(frozen=True)
class Calendar:
    """The periods of one ``unit`` in a ``zone`` such as ``Europe/Berlin``.

    A period is named by its first local date. Weeks begin on Mondays.
    """

    zone: str
    unit: str = "day"

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"unknown unit {self.unit!r}; choose from {list(UNITS)}")

    def period(self, time: Column | str) -> Column:
        """Return the period containing a timestamp."""
        local_day = utc_day(F.from_utc_timestamp(time, self.zone))
        return local_day if self.unit == "day" else F.trunc(local_day, self.unit)

    def following(self, period: Column) -> Column:
        """Return the next period after ``period``."""
        if self.unit == "month":
            return F.add_months(period, 1)
        return F.date_add(period, 7 if self.unit == "week" else 1)

    def start(self, day: Column | date) -> Column:
        """Return the start timestamp of a local date, or the transition time if a clock change skips midnight."""
        local_midnight = F.timestamp_micros(
            F.unix_date(F.lit(day)).cast("bigint") * (DAY * MICROS)
        )
        return F.to_utc_timestamp(local_midnight, self.zone)

    def seconds(self, period: Column) -> Column:
        """Return the duration of a period in seconds."""
        return (
            F.unix_seconds(self.start(self.following(period)))
            - F.unix_seconds(self.start(period))
        ).cast("int")

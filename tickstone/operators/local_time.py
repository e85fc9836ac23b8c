"""Counter increases per local calendar day, week or month, for billing and quotas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.calendar import Calendar
from tickstone.functions.labels import label
from tickstone.operators.counters import compute_segment_increases
from tickstone.operators.selection import Selection, between


def series_increases(
    samples: DataFrame,
    zones: Sequence[str],
    first_day: date,
    last_day: date,
    unit: str = "day",
) -> DataFrame:
    """Compute the ``increase`` per ``time_zone``, ``series_id`` and ``period`` over an inclusive range of local days.

    Each time zone is evaluated independently. Within the range, every sample after a series' first contributes
    its delta, or its full value after a counter reset, to its period. Periods with no such sample are omitted.

    Samples are scanned and sorted once for all zones, and only for the UTC days that overlap the range.
    """
    calendars = [Calendar(zone, unit) for zone in dict.fromkeys(zones)]
    if not calendars:
        raise ValueError("name at least one time zone")
    end_day_exclusive = last_day + timedelta(days=1)
    scan_start = F.array_min(
        F.array(*(calendar.start(first_day) for calendar in calendars))
    )
    scan_end = F.array_max(
        F.array(*(calendar.start(end_day_exclusive) for calendar in calendars))
    )
    samples_in_range = between(
        samples, F.unix_micros(scan_start), F.unix_micros(scan_end) - 1
    )
    # Segment by local day regardless of the unit, so segments also split at the boundaries of each zone's range.
    segment_keys = {
        f"_day_{i}": Calendar(calendar.zone).period("time")
        for i, calendar in enumerate(calendars)
    }

    def zone_increase_struct(calendar: Calendar) -> Column:
        time = F.col("first_time")
        start = calendar.start(first_day)
        entry_increase = F.when(F.col("time_before") >= start, F.col("entry_gain"))
        inner_increase = F.col("inner_gain")
        increase = F.when(
            (time >= start) & (time < calendar.start(end_day_exclusive)),
            F.coalesce(entry_increase + inner_increase, entry_increase, inner_increase),
        )
        zone = F.lit(calendar.zone)
        period = calendar.period(time)
        return F.struct(
            zone.alias("time_zone"), period.alias("period"), increase.alias("gain")
        )

    zone_increases = compute_segment_increases(samples_in_range, **segment_keys).select(
        "series_id", F.inline(F.array(*map(zone_increase_struct, calendars)))
    )
    non_null_increases = zone_increases.where(F.col("gain").isNotNull())
    return non_null_increases.groupBy("time_zone", "series_id", "period").agg(
        F.sum("gain").alias("increase")
    )


def local_increases(
    counters: Selection,
    zones: Sequence[str],
    first_day: date,
    last_day: date,
    by: Sequence[str] = (),
    unit: str = "day",
) -> DataFrame:
    """Sum :func:`series_increases` per metric ``name`` and ``by`` labels.

    Each row has the ``period_start``, the actual period length in ``period_seconds``, the number of contributing
    ``series``, the ``increase`` and its average ``rate`` over the whole period.
    """
    increases = series_increases(counters.rows, zones, first_day, last_day, unit)
    group_keys = ["time_zone", "name", *(f"`{key}`" for key in by), "period"]
    totals = counters.describe(increases, "name", *map(label, by)).groupBy(*group_keys)
    totals = totals.agg(
        F.count("*").alias("series"), F.sum("increase").alias("increase")
    )
    period = F.col("period")
    calendars = {zone: Calendar(zone, unit) for zone in zones}
    start = F.coalesce(
        *(
            F.when(F.col("time_zone") == zone, calendar.start(period))
            for zone, calendar in calendars.items()
        )
    )
    seconds = F.coalesce(
        *(
            F.when(F.col("time_zone") == zone, calendar.seconds(period))
            for zone, calendar in calendars.items()
        )
    )
    output_cols = [
        start.alias("period_start"),
        seconds.alias("period_seconds"),
        "series",
        "increase",
    ]
    return totals.select(
        *group_keys, *output_cols, (F.col("increase") / seconds).alias("rate")
    )

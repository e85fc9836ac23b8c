"""Search a store backwards in time for the latest sample of series that have not reported recently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import MAX_POINT_LOOKUPS, equals_any
from tickstone.functions.times import DAY, MICROS, floor_div
from tickstone.operators.downsample import latest_sample
from tickstone.operators.reach import TimeRanges
from tickstone.operators.selection import (
    BYTES_PER_VALUE,
    MetricTables,
    filter_finite_samples,
    broadcast_if_small,
)
from tickstone.session import materialize
from tickstone.sources.table import DAY_COLUMN

# Lookback in UTC days for each search step. The last, about 140,000 years, covers all history.
_LOOKBACK_DAYS = (0, 4, 32, 2**62 // (DAY * MICROS))


def find_latest_samples(metrics: MetricTables, lookups: DataFrame) -> DataFrame:
    """Return each distinct row of ``lookups`` with the ``time`` and ``value`` of its latest finite sample.

    Each row specifies a ``series_id`` and an inclusive as-of time, ``until_us``. Rows with no matching sample are
    dropped. The search scans that time's day partition first, then progressively extends the lookback for rows
    that are still unmatched. A table that is not partitioned by day is scanned in one step.
    """
    empty_samples = metrics.facts_of("samples", ()).limit(0)
    results = [
        lookups.join(empty_samples.select("series_id", "time", "value"), "series_id")
    ]
    until_us = F.col("until_us")
    for lookback_days in (
        _LOOKBACK_DAYS if DAY_COLUMN in empty_samples.columns else _LOOKBACK_DAYS[-1:]
    ):
        lookups = materialize(lookups.join(results[-1], lookups.columns, "left_anti"))
        pending_count, min_id, max_id = lookups.agg(
            F.count("*"), F.min("series_id"), F.max("series_id")
        ).first()
        if not pending_count:
            break
        series_filter = F.col("series_id").between(min_id, max_id)
        if pending_count <= MAX_POINT_LOOKUPS:
            series_filter &= equals_any(
                "series_id", sorted({row.series_id for row in lookups.collect()})
            )
        from_us = (floor_div(F.col("until_us"), DAY * MICROS) - lookback_days) * (
            DAY * MICROS
        )
        time_ranges = TimeRanges.of_spans(lookups, from_us, until_us)
        samples = time_ranges.narrow(
            filter_finite_samples(metrics.facts_of("samples", time_ranges))
        ).where(series_filter)
        hinted_lookups = broadcast_if_small(
            lookups, pending_count * len(lookups.columns) * BYTES_PER_VALUE
        )
        candidates = samples.join(hinted_lookups, "series_id").where(
            F.unix_micros("time").between(from_us, until_us)
        )
        latest = candidates.groupBy(*lookups.columns).agg(
            latest_sample().alias("latest")
        )
        results.append(materialize(latest.select(*lookups.columns, "latest.*")))
        until_us = from_us - 1
    return reduce(DataFrame.unionByName, results)

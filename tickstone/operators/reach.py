"""Compute a bounded set of time ranges covering a batch or a set of queries, used to prune scans."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import any_of
from tickstone.functions.times import DAY, HOUR, MICROS, floor_div
from tickstone.operators.selection import in_time_range

_MAX_LISTED_VALUES = 10_000
_MAX_RANGES = 16


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive ranges in epoch microseconds that cover all required timestamps, and possibly more.

    ``day in ranges`` tests whether an epoch day overlaps any range, so an instance can be passed to tables as ``days``.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, spans: Iterable[tuple[int, int]]) -> TimeRanges:
        """Merge ``spans`` into at most ``_MAX_RANGES`` ranges, splitting at the widest gaps."""
        sorted_spans = sorted(spans)
        starts = [start for start, _ in sorted_spans]
        ends = list(accumulate((end for _, end in sorted_spans), max))
        gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        return cls(
            tuple(
                zip(
                    starts[:1] + [start for _, start in widest_gaps],
                    [end for end, _ in widest_gaps] + ends[-1:],
                )
            )
        )

    @classmethod
    def of_spans(cls, rows: DataFrame, start_us: Column, end_us: Column) -> TimeRanges:
        """Build ranges covering every row's span, bucketing by hour, then day and so on to limit the rows collected."""
        bucket_width_us = HOUR * MICROS
        while True:
            bucket_spans = (
                rows.groupBy(floor_div(start_us, bucket_width_us))
                .agg(F.min(start_us), F.max(end_us))
                .dropna()
            )
            spans = [
                (start, end)
                for _, start, end in bucket_spans.take(_MAX_LISTED_VALUES + 1)
            ]
            if len(spans) <= _MAX_LISTED_VALUES:
                return cls.covering(spans)
            bucket_width_us *= DAY // HOUR

    @classmethod
    def around(
        cls, rows: DataFrame, time_column: str, margin_seconds: int = 0
    ) -> TimeRanges:
        """Build ranges covering the timestamps in ``time_column``, padded by ``margin_seconds`` on both sides."""
        time_us = F.unix_micros(time_column)
        margin_us = margin_seconds * MICROS
        return cls.of_spans(rows, time_us - margin_us, time_us + margin_us)

    def __contains__(self, day: int) -> bool:
        return any(
            start // (DAY * MICROS) <= day <= end // (DAY * MICROS)
            for start, end in self.ranges
        )

    def narrow(self, rows: DataFrame, time_column: str = "time") -> DataFrame:
        """Filter ``rows`` to these ranges, enabling day partition pruning and Parquet predicate pushdown."""
        return rows.where(
            any_of(
                F.lit(False),
                *(
                    in_time_range(rows, time_column, start, end)
                    for start, end in self.ranges
                ),
            )
        )

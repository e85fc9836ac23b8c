"""Filter series by name, type and labels, and their fact rows by time.

Series are filtered first and facts are joined to the series ids only; labels are attached after the
facts have been aggregated. The catalog grows with the fleet and Spark cannot estimate a selector's
selectivity, so the size of each selection is measured. If it fits the broadcast threshold, the facts are
filtered map-side. Otherwise both sides are shuffled, and Spark splits partitions skewed by hot series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.columns import coalesce_empty_array, or_zero
from tickstone.functions.numbers import is_finite
from tickstone.functions.times import Span, epoch_us, utc_day
from tickstone.schemas import COUNTER, GAUGE, HISTOGRAM
from tickstone.sources.table import DAY_COLUMN, DayFilter

Matchers = Mapping[str, str] | None

BROADCAST_BYTES_SETTING = "spark.tickstone.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Estimated size in a broadcast table of one id, or of one bucket bound plus its string form.
BYTES_PER_VALUE = 32


class MetricTables(Protocol):
    """Interface for objects that expose the three metric tables, such as a ``Snapshot`` or a ``Store``."""

    series: DataFrame
    samples: DataFrame
    histograms: DataFrame

    def facts_of(self, table_name: str, days: DayFilter) -> DataFrame:
        """Return the rows of ``samples`` or ``histograms`` for the given days. Other days may be included."""


@dataclass(frozen=True)
class Selection:
    """A subset of series, with a ``labels`` map, and the fact table that holds their rows."""

    series: DataFrame
    facts: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The fact rows of the selected series."""
        return self._facts_between_ids.join(self._join_side(), "series_id", "left_semi")

    @property
    def other_rows(self) -> DataFrame:
        """The fact rows that do not match any selected series."""
        return self.facts.join(self._join_side(), "series_id", "left_anti")

    @property
    def filters_in_place(self) -> bool:
        """Whether :attr:`rows` and :attr:`other_rows` use a broadcast join and so avoid a shuffle."""
        return can_broadcast(self.series.sparkSession, self._measures.id_bytes)

    def where(self, condition: Column) -> Selection:
        """Restrict the selection to series that match a condition."""
        return Selection(self.series.where(condition), self.facts)

    def during(self, span: Span) -> Selection:
        """Restrict the selection to fact rows within a time span."""
        return Selection(self.series, during(self.facts, span))

    def describe(
        self, df: DataFrame, *columns: Column | str, keep_others: bool = False
    ) -> DataFrame:
        """Enrich ``df`` with columns derived from each series' name, labels or bounds.

        Unmatched rows are dropped, or kept with nulls if ``keep_others`` is set.
        """
        return df.join(
            self._join_side(*columns), "series_id", "left" if keep_others else "inner"
        )

    def rows_with(self, *columns: Column | str) -> DataFrame:
        """Return the fact rows of the selected series, joined with the given series columns."""
        return self.describe(self._facts_between_ids, *columns)

    @property
    def _facts_between_ids(self) -> DataFrame:
        """Facts in the selected id range. Store files are sorted by id within each hour, enabling data skipping."""
        return self.facts.where(
            F.col("series_id").between(self._measures.lowest, self._measures.highest)
        )

    def _join_side(self, *columns: Column | str) -> DataFrame:
        size_bytes = self._measures.id_bytes + (
            self._measures.description_bytes if columns else 0
        )
        return broadcast_if_small(self.series.select("series_id", *columns), size_bytes)

    @cached_property
    def _measures(self) -> Row:
        bounds_bytes = F.size(coalesce_empty_array("explicit_bounds")) * BYTES_PER_VALUE
        metadata_bytes = (
            F.octet_length("name")
            + F.octet_length("attributes")
            + bounds_bytes
            + BYTES_PER_VALUE
        )
        return self.series.agg(
            (F.count("*") * BYTES_PER_VALUE).alias("id_bytes"),
            or_zero(F.sum(metadata_bytes)).alias("description_bytes"),
            or_zero(F.min("series_id")).alias("lowest"),
            or_zero(F.max("series_id")).alias("highest"),
        ).first()


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size fits the threshold; otherwise return it unchanged."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, size_bytes) else df


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size fits the broadcast threshold."""
    return size_bytes <= get_broadcast_threshold(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def with_labels(series: DataFrame) -> DataFrame:
    """Add a ``labels`` map parsed from each catalog row's attributes."""
    return series.withColumn("labels", labels.from_json(F.col("attributes")))


def select_series(
    series: DataFrame,
    types: Sequence[str],
    name: str | None = None,
    matchers: Matchers = None,
) -> DataFrame:
    """Return the series of the given types that match ``name``, if provided, and all label matchers."""
    selected = with_labels(series.where(F.col("type").isin(*types)))
    if name is not None:
        selected = selected.where(F.col("name") == name)
    for key, value in (matchers or {}).items():
        selected = selected.where(F.col("labels")[key] == value)
    return selected


def select_counters(
    metrics: MetricTables, name: str | None = None, matchers: Matchers = None
) -> Selection:
    """Select counter series and their finite samples."""
    return Selection(
        select_series(metrics.series, [COUNTER], name, matchers),
        filter_finite_samples(metrics.samples),
    )


def select_gauges(
    metrics: MetricTables, name: str | None = None, matchers: Matchers = None
) -> Selection:
    """Select gauge series and their finite samples."""
    return Selection(
        select_series(metrics.series, [GAUGE], name, matchers),
        filter_finite_samples(metrics.samples),
    )


def select_scalars(
    metrics: MetricTables, name: str | None = None, matchers: Matchers = None
) -> Selection:
    """Select counter and gauge series and their finite samples."""
    return Selection(
        select_series(metrics.series, [COUNTER, GAUGE], name, matchers),
        filter_finite_samples(metrics.samples),
    )


def select_histograms(
    metrics: MetricTables, name: str | None = None, matchers: Matchers = None
) -> Selection:
    """Select histogram series with explicit bounds, and their rows with at least one bucket."""
    series = select_series(metrics.series, [HISTOGRAM], name, matchers)
    return Selection(
        series.where(F.size("explicit_bounds") > 0),
        filter_nonempty_histograms(metrics.histograms),
    )


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples whose value is finite."""
    return samples.where(is_finite("value"))


def filter_nonempty_histograms(histograms: DataFrame) -> DataFrame:
    """Return the histogram rows that have at least one bucket."""
    return histograms.where(F.size("bucket_counts") > 0)


def get_sample_times(metrics: MetricTables, span: Span | None = None) -> DataFrame:
    """Return ``series_id`` and ``time`` for every row in both fact tables, optionally limited to ``span``."""
    samples, histograms = (
        (during(facts, span) if span else facts).select("series_id", "time")
        for facts in (metrics.samples, metrics.histograms)
    )
    return samples.unionByName(histograms)


def during(facts: DataFrame, span: Span) -> DataFrame:
    """Return the rows whose ``time`` is within ``span``."""
    return between(facts, epoch_us(span.start), epoch_us(span.end))


def between(
    facts: DataFrame, start_us: Column | int | None, end_us: Column | int
) -> DataFrame:
    """Return the rows whose ``time`` is between ``start_us`` (unbounded if None) and ``end_us``, inclusive."""
    return facts.where(in_time_range(facts, "time", start_us, end_us))


def in_time_range(
    df: DataFrame, time_column: str, start_us: Column | int | None, end_us: Column | int
) -> Column:
    """Build the time range predicate used by :func:`between`.

    Day-partitioned tables also get a partition filter, because Spark does not derive one from the timestamp.
    """
    is_day_partitioned = DAY_COLUMN in df.columns
    end = F.timestamp_micros(F.lit(end_us))
    predicate = F.col(time_column) <= end
    if is_day_partitioned:
        predicate &= F.col(DAY_COLUMN) <= utc_day(end)
    if start_us is not None:
        start = F.timestamp_micros(F.lit(start_us))
        predicate &= F.col(time_column) >= start
        if is_day_partitioned:
            predicate &= F.col(DAY_COLUMN) >= utc_day(start)
    return predicate

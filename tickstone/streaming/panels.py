"""Dashboard panels that are updated incrementally from streams of samples and histogram rows.

Late rows must never be dropped, so there is no watermark, and a state store would have to retain
every window indefinitely. These jobs instead persist their state in Parquet, partitioned by day, and
each batch reads only the affected partitions.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions import buckets
from tickstone.functions.labels import label
from tickstone.functions.times import MICROS, Grid, utc_day, window_start
from tickstone.operators import counters, sessions
from tickstone.operators.aggregate import aggregate_points
from tickstone.operators.downsample import latest_sample
from tickstone.operators.histograms import reading_tiebreaker
from tickstone.operators.ordering import explode_range
from tickstone.operators.reach import TimeRanges
from tickstone.operators.selection import (
    Selection,
    filter_finite_samples,
    filter_nonempty_histograms,
)
from tickstone.session import materialize
from tickstone.sources.table import DAY_COLUMN, KeyedTable, Table
from tickstone.streaming.job import StreamJob

_READING_TYPE = (
    "struct<us bigint, reading struct<count bigint, bucket_counts array<bigint>>>"
)


class _Panel(StreamJob):
    """Pre-aggregates each batch into ``partials``, then recomputes the affected ``results``.

    Results therefore depend on all rows received so far, regardless of batch boundaries.
    """

    partials: Table
    results: KeyedTable
    reach_seconds = 0

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the minimal partial aggregates that must be stored."""

    @abstractmethod
    def recompute(self, history: DataFrame, new_partials: DataFrame) -> DataFrame:
        """Recompute the results affected by ``new_partials`` from all partials in the surrounding time ranges."""

    def write_batch(self, batch: DataFrame, token: str) -> None:
        new_partials = self.partials.append(self.summarise(batch), token)
        time_column = self.partials.time_column
        time_ranges = TimeRanges.around(new_partials, time_column, self.reach_seconds)
        history = time_ranges.narrow(self.partials.read(days=time_ranges), time_column)
        self.results.upsert(self.recompute(history, new_partials), token)

    def read(self) -> DataFrame:
        """Return the panel as of the last batch."""
        return self.results.current().drop(DAY_COLUMN)

    def _touched(self, history: DataFrame, new_partials: DataFrame) -> DataFrame:
        return history.join(
            new_partials.select(*self.results.keys).distinct(),
            self.results.keys,
            "left_semi",
        )


class GaugePanel(_Panel):
    """Aggregates the latest value of each series per ``group`` (the value of the label ``by``) and step."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        series: DataFrame,
        by: str,
        step_seconds: int,
    ) -> None:
        super().__init__(spark, base_path)
        self.series = series
        self.by = by
        self.step_seconds = step_seconds
        partials_schema = "group string, tick timestamp, series_id bigint, time timestamp, value double"
        results_schema = (
            "group string, tick timestamp, sum_value double, avg_value double, min_value double, "
            "max_value double, count_value double"
        )
        self.partials = Table(spark, f"{self.folder}/partials", partials_schema, "tick")
        self.results = KeyedTable(
            spark, f"{self.folder}/panel", results_schema, ["group", "tick"], "tick"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        gauges = Selection(self.series, filter_finite_samples(batch))
        tick = window_start("time", self.step_seconds).alias("tick")
        latest = gauges.rows.groupBy("series_id", tick).agg(
            latest_sample().alias("latest")
        )
        return gauges.describe(
            latest.select("series_id", "tick", "latest.*"),
            label(self.by).alias("group"),
        )

    def recompute(self, history: DataFrame, new_partials: DataFrame) -> DataFrame:
        per_series = self._touched(history, new_partials).groupBy(
            "group", "tick", "series_id"
        )
        return aggregate_points(
            per_series.agg(latest_sample()["value"].alias("value")), ["group"]
        )


class RatePanel(_Panel):
    """Sums the per-series rates into ``value`` per ``group`` (the value of the label ``by``) and tick.

    The ``series`` column counts the series with at least two samples in the lookback window. A late sample
    can turn an increase into a counter reset, so the distinct samples themselves are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        series: DataFrame,
        by: str,
        step_seconds: int,
        lookback_seconds: int,
    ) -> None:
        super().__init__(spark, base_path)
        self.series, self.by = series, by
        self.grid = Grid.endless(step_seconds, lookback_seconds)
        self.reach_seconds = self.grid.lookback // MICROS
        partials_schema = "group string, series_id bigint, time timestamp, value double, copies bigint"
        results_schema = "group string, tick timestamp, value double, series bigint"
        self.partials = Table(spark, f"{self.folder}/partials", partials_schema, "time")
        self.results = KeyedTable(
            spark, f"{self.folder}/panel", results_schema, ["group", "tick"], "tick"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        selection = Selection(self.series, filter_finite_samples(batch))
        distinct_samples = selection.rows.groupBy("series_id", "time", "value").agg(
            F.count("*").alias("copies")
        )
        return selection.describe(distinct_samples, label(self.by).alias("group"))

    def recompute(self, history: DataFrame, new_partials: DataFrame) -> DataFrame:
        grid, time_us = self.grid, F.unix_micros("time")
        first_tick = grid.first_tick_from(time_us)
        last_tick = grid.last_tick_until(time_us + grid.lookback)
        tick_ranges = new_partials.select(
            "group", first_tick.alias("first"), last_tick.alias("last")
        ).distinct()
        range_start = F.col("first")
        range_end = F.col("last")
        tick = F.timestamp_micros(grid.tick_us(F.col("tick_no"))).alias("tick")
        affected_ticks = explode_range(
            tick_ranges, "tick_no", range_start, range_end
        ).select("group", tick)
        # An affected tick's window contains samples whose first tick is up to one lookback period earlier.
        lookback_ticks = explode_range(
            tick_ranges, "enters", range_start - grid.lookback // grid.step, range_end
        )
        samples = history.withColumn("enters", first_tick).join(
            lookback_ticks, ["group", "enters"], "left_semi"
        )
        rates = counters.rate(samples, grid.keeping("group"), zero_fill=False)
        group_rates = rates.groupBy("group", "tick").agg(
            F.sum("value").alias("value"), F.count("*").alias("series")
        )
        return group_rates.join(affected_ticks, ["group", "tick"], "left_semi")


class QuantilePanel(_Panel):
    """Computes ``observations`` and their ``quantile`` between the first and last row per histogram series and window."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        series: DataFrame,
        q: float,
        window_seconds: int,
    ) -> None:
        super().__init__(spark, base_path)
        self.series = series.where(F.size("explicit_bounds") > 0)
        self.q = q
        self.window_seconds = window_seconds
        partials_schema = f"series_id bigint, window_start timestamp, earliest {_READING_TYPE}, latest {_READING_TYPE}"
        results_schema = "series_id bigint, window_start timestamp, observations bigint, quantile double"
        self.partials = Table(
            spark, f"{self.folder}/partials", partials_schema, "window_start"
        )
        self.results = KeyedTable(
            spark,
            f"{self.folder}/panel",
            results_schema,
            ["series_id", "window_start"],
            "window_start",
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        # Negate the timestamp so that max() also finds the earliest row, with the same tiebreaker.
        time_us = F.unix_micros("time")
        reading = reading_tiebreaker().alias("reading")
        endpoints = Selection(
            self.series, filter_nonempty_histograms(batch)
        ).rows.select(
            "series_id",
            window_start("time", self.window_seconds).alias("window_start"),
            F.struct((-time_us).alias("us"), reading).alias("earliest"),
            F.struct(time_us.alias("us"), reading).alias("latest"),
        )
        return self._outermost(endpoints)

    def recompute(self, history: DataFrame, new_partials: DataFrame) -> DataFrame:
        endpoints = self._outermost(self._touched(history, new_partials)).where(
            F.col("latest.us") > -F.col("earliest.us")
        )
        earliest = F.col("earliest.reading")
        latest = F.col("latest.reading")
        observations = buckets.rise(earliest["count"], latest["count"])
        counts = buckets.bucket_increases(
            earliest["bucket_counts"], latest["bucket_counts"]
        )
        quantile = buckets.quantile(
            self.q, F.col("explicit_bounds"), counts, observations
        )
        with_bounds = endpoints.join(
            self.series.select("series_id", "explicit_bounds"), "series_id"
        )
        return with_bounds.withColumns(
            {"observations": observations, "quantile": quantile}
        )

    def _outermost(self, endpoints: DataFrame) -> DataFrame:
        return endpoints.groupBy(*self.results.keys).agg(
            *(F.max(name).alias(name) for name in ("earliest", "latest"))
        )


class SessionTracker(StreamJob):
    """Tracks sessions of uninterrupted reporting per ``group`` (a non-empty value of the label ``by``).

    Sessions are stored per day and serve as the job's state; :meth:`read` merges them across midnight. A late
    sample can extend a session or merge two, in which case the later one is tombstoned with zero samples.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        series: DataFrame,
        by: str,
        gap_seconds: int,
    ) -> None:
        super().__init__(spark, base_path)
        self.series = series.where(label(by) != "")
        self.by = by
        self.gap_seconds = gap_seconds
        schema = "group string, session_start timestamp, session_end timestamp, samples bigint"
        keys = ["group", "session_start"]
        self.sessions = KeyedTable(
            spark, f"{self.folder}/sessions", schema, keys, "session_start"
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        samples = Selection(self.series, batch).rows_with(label(self.by).alias("group"))
        keys = ["group", DAY_COLUMN]
        new_sessions = materialize(
            sessions.aggregate_partial_sessions(
                samples.withColumn(DAY_COLUMN, utc_day("time")), keys, self.gap_seconds
            )
        )
        stored_sessions = self._stored(TimeRanges.around(new_sessions, "start")).join(
            new_sessions, keys, "left_semi"
        )
        partial_sessions = new_sessions.withColumn("is_new", F.lit(True)).unionByName(
            stored_sessions.withColumn("is_new", F.lit(False))
        )

        start, is_new = F.col("start"), F.col("is_new")
        contribution = F.struct("session_start", "samples", is_new.alias("changed"))
        tombstone = F.struct(
            start.alias("session_start"),
            F.lit(0).alias("samples"),
            F.lit(True).alias("changed"),
        )
        is_superseded = ~is_new & (start != F.col("session_start"))
        changes = F.when(is_superseded, F.array(contribution, tombstone)).otherwise(
            F.array(contribution)
        )
        merged_sessions = (
            sessions.with_session_start(partial_sessions, keys, self.gap_seconds)
            .select("group", "end", F.inline(changes))
            .groupBy("group", "session_start")
            .agg(
                F.max("end").alias("session_end"),
                F.sum("samples").alias("samples"),
                F.bool_or("changed").alias("changed"),
            )
        )
        self.sessions.upsert(merged_sessions.where("changed"), token)

    def read(self) -> DataFrame:
        """Return ``group``, ``session_start``, ``session_end`` and ``samples`` as of the last batch."""
        sessionized = sessions.with_session_start(
            self._stored(), ["group"], self.gap_seconds
        )
        return sessionized.groupBy("group", "session_start").agg(
            F.max("end").alias("session_end"), F.sum("samples").alias("samples")
        )

    def _stored(self, days: TimeRanges | None = None) -> DataFrame:
        live_sessions = self.sessions.current(days).where(F.col("samples") > 0)
        return live_sessions.withColumnsRenamed(
            {"session_start": "start", "session_end": "end"}
        )

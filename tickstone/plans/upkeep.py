"""Store maintenance queries. Each job writes to a copy, leaves its input unchanged, and reports the changes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.numbers import finite_sum
from tickstone.functions.times import DAY, HOUR, MINUTE, Grid, timestamp, utc_day
from tickstone.jobs import maintenance, rollups
from tickstone.jobs.maintenance import VALUE_COLUMNS, get_fact_tables
from tickstone.jobs.reclaiming import reclaim
from tickstone.jobs.recording import record_rates
from tickstone.operators import messages
from tickstone.operators.selection import get_sample_times, select_counters, with_labels
from tickstone.plans.fleet import (
    INSTANCE,
    NIGHT_SPAN,
    RETENTION_CUTOFF,
    ZONE,
    is_retired,
    format_labels,
)
from tickstone.session import make_temp_path
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import Store, with_series_key

HIGH_CARDINALITY_LABEL = "visit_id"
TIER_SECONDS = (5 * MINUTE, HOUR, DAY)

_STATISTICS = ("samples", "min_value", "max_value", "sum_value")


def load_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables into a store partitioned by day and count loaded and quarantined rows per day."""
    store = _create_store(spark)
    maintenance.load(Snapshot(spark, data_dir), store)
    written_rows = _union(
        table.read().select(
            F.lit(fact).alias("fact"),
            F.lit(is_loaded).alias("loaded"),
            "series_id",
            "time",
        )
        for fact in store.facts
        for is_loaded, table in (
            (True, store.facts[fact]),
            (False, store.quarantine(fact)),
        )
    )
    is_loaded = F.col("loaded")
    return written_rows.groupBy("fact", utc_day("time").alias("utc_day")).agg(
        F.count_if(is_loaded).alias("loaded_rows"),
        F.count_if(~is_loaded).alias("quarantined_rows"),
        F.count_distinct(F.when(is_loaded, F.col("series_id"))).alias("series"),
        F.min(F.when(is_loaded, F.col("time"))).alias("first_time"),
        F.max(F.when(is_loaded, F.col("time"))).alias("last_time"),
    )


def cascade_delete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete a retired service's series and count deleted and remaining rows per metric."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.delete_series(snapshot, store, is_retired())
    tables = ("series", "samples", "histograms")
    rows = _union(
        getattr(source, table).select(
            "series_id",
            F.lit(table).alias("table"),
            F.lit(source is store).alias("left"),
        )
        for source in (snapshot, store)
        for table in tables
    )
    counts = rows.groupBy("series_id", "table").agg(
        (F.count_if(~F.col("left")) - F.count_if("left")).alias("deleted"),
        F.count_if("left").alias("left"),
    )
    totals = (
        or_zero(F.sum(F.when(F.col("table") == table, F.col(outcome)))).alias(
            f"{table}_{outcome}"
        )
        for outcome in ("deleted", "left")
        for table in tables
    )
    return (
        counts.join(snapshot.series.select("series_id", "name"), "series_id")
        .groupBy("name")
        .agg(*totals)
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by series and timestamp and count the exact duplicates and conflicts dropped per series."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.compact(snapshot, store)

    def build_report(fact: str, df: DataFrame) -> DataFrame:
        value_columns = VALUE_COLUMNS[fact]
        distinct = df.groupBy("series_id", "time", *value_columns).agg(
            F.count("*").alias("copies")
        )
        before = distinct.groupBy("series_id").agg(
            F.sum("copies").alias("rows_before"), F.count("*").alias("distinct")
        )
        compacted = (
            store.facts[fact]
            .read()
            .withColumn("amount", F.col(value_columns[0]).cast("double"))
        )
        after = compacted.groupBy("series_id").agg(
            F.count("*").alias("rows_after"), finite_sum("amount").alias("kept_total")
        )
        return before.join(after, "series_id").select(
            F.lit(fact).alias("fact"),
            "series_id",
            "rows_before",
            (F.col("rows_before") - F.col("distinct")).alias("repeats"),
            (F.col("distinct") - F.col("rows_after")).alias("conflicts"),
            "rows_after",
            "kept_total",
        )

    return _union(
        build_report(fact, df) for fact, df in get_fact_tables(snapshot).items()
    )


def apply_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample rows older than the cutoff to one per day, drop empty series, and return the affected series."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.apply_retention(snapshot, store, RETENTION_CUTOFF)
    before = (
        get_sample_times(snapshot)
        .groupBy("series_id")
        .agg(F.count("*").alias("rows_before"))
    )
    old_value = F.when(F.col("time") < timestamp(RETENTION_CUTOFF), F.col("value"))
    after = (
        store.samples.select("series_id", old_value.alias("old_value"))
        .unionByName(store.histograms.select("series_id"), allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("rows_left"), finite_sum("old_value").alias("old_total")
        )
    )
    retained_series = store.series.select("series_id", F.lit(True).alias("remains"))
    return (
        snapshot.series.select("series_id")
        .join(retained_series, "series_id", "left")
        .join(before, "series_id", "left")
        .join(after, "series_id", "left")
        .fillna(0)
        .select(
            "series_id",
            F.col("remains").isNull().alias("series_removed"),
            (F.col("rows_before") - F.col("rows_left")).alias("rows_dropped"),
            "rows_left",
            "old_total",
        )
        .where(F.col("series_removed") | (F.col("rows_dropped") > 0))
    )


def reclaim_store_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion and retention in place, list the obsolete files, and count the remaining rows per day."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.copy(snapshot, store)
    maintenance.delete_series(store, store, is_retired())
    maintenance.apply_retention(store, store, RETENTION_CUTOFF)
    reclaim(store, make_temp_path(spark, "released-files"))
    day = utc_day("time").cast("string")
    rows = _union(
        getattr(source, table).select(
            F.lit(table).alias("store_table"),
            period.alias("period"),
            "series_id",
            F.lit(on_disk).alias("on_disk"),
        )
        for on_disk, source in ((False, snapshot), (True, store))
        for table, period in {
            "series": F.lit("all"),
            "samples": day,
            "histograms": day,
        }.items()
    )
    on_disk = F.col("on_disk")
    counts = rows.groupBy("store_table", "period").agg(
        F.count_if(~on_disk).alias("rows_before"),
        F.count_if(on_disk).alias("rows_on_disk"),
        F.count_distinct(F.when(on_disk, F.col("series_id"))).alias("series_on_disk"),
    )
    return counts.withColumn("rows_freed", F.col("rows_before") - F.col("rows_on_disk"))


def relabel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize zones, drop a high-cardinality label, and report each series with timestamp collisions from merges."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    id_mapping = maintenance.relabel(snapshot, store, _normalize_labels())
    source_counts = id_mapping.groupBy("survivor").agg(
        F.count("*").alias("source_series")
    )
    merged_series = id_mapping.join(
        source_counts.where(F.col("source_series") > 1), "survivor", "left_semi"
    )
    collision_counts = (
        get_sample_times(snapshot)
        .join(merged_series, "series_id")
        .groupBy("survivor", "time")
        .agg((F.min("series_id") < F.max("series_id")).alias("clash"))
        .groupBy(F.col("survivor").alias("series_id"))
        .agg(F.count_if("clash").alias("clashing_times"))
    )
    report = with_labels(store.series).select(
        "series_id", "name", "type", format_labels()
    )
    for counts in (
        source_counts.withColumnRenamed("survivor", "series_id"),
        store.samples.groupBy("series_id").agg(F.count("*").alias("sample_rows")),
        store.histograms.groupBy("series_id").agg(F.count("*").alias("histogram_rows")),
        collision_counts,
    ):
        report = report.join(counts, "series_id", "left")
    return report.fillna(0)


def build_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute, hourly and daily rollups of all samples, and read them back."""
    tiers = rollups.build_tiers(
        Snapshot(spark, data_dir).samples,
        make_temp_path(spark, "rollups"),
        TIER_SECONDS,
    )
    summaries = _union(
        tier.read().withColumn("tier_seconds", F.lit(tier.seconds)) for tier in tiers
    )
    return summaries.select(
        "tier_seconds",
        "series_id",
        "bucket_start",
        *_STATISTICS,
        "last_time",
        "last_value",
    )


def refresh_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge queued points for existing series into an hourly rollup and return the updated buckets."""
    snapshot = Snapshot(spark, data_dir)
    hourly = rollups.Rollup(spark, make_temp_path(spark, "rollups"), HOUR)
    hourly.build(snapshot.samples)
    decoded = messages.decode_messages(
        messages.deduplicate_messages(snapshot.read("queue_messages"))
    )
    points = messages.filter_finite_scalars(decoded).withColumn(
        "series_key", messages.series_key()
    )
    hourly.merge(
        points.join(
            with_series_key(snapshot.series).select("series_key", "series_id"),
            "series_key",
        )
    )
    changed = hourly.read().where(F.col("added") > 0)
    return changed.select(
        "series_id",
        F.col("bucket_start").alias("hour_start"),
        "added",
        *_STATISTICS,
        "last_value",
    )


def recorded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record five-minute counter rates, aggregated without per-instance labels, and read them back."""
    store = _create_store(spark)
    grid = Grid.over(NIGHT_SPAN, step_seconds=5 * MINUTE, lookback_seconds=5 * MINUTE)
    record_rates(
        select_counters(Snapshot(spark, data_dir)),
        store,
        grid,
        [INSTANCE, HIGH_CARDINALITY_LABEL],
        ":rate5m",
    )
    series = with_labels(store.series).select("series_id", "name", format_labels())
    return store.samples.join(series, "series_id").select(
        "name", "labels", F.col("time").alias("tick"), "value"
    )


def _normalize_labels() -> Column:
    def normalize_zone(key: Column, value: Column) -> Column:
        return F.when(
            key == ZONE, F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)
        ).otherwise(value)

    return F.map_filter(
        F.transform_values("labels", normalize_zone),
        lambda key, value: (key != HIGH_CARDINALITY_LABEL) & (value != ""),
    )


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, make_temp_path(spark, "store"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

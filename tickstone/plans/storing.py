"""Queue ingestion queries. Each query uses an isolated store and reports on its contents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import coalesce_empty_array
from tickstone.functions.numbers import finite_sum
from tickstone.functions.times import timestamp
from tickstone.jobs import maintenance, worker
from tickstone.jobs.draining import drain_queue
from tickstone.operators import messages
from tickstone.operators.reconciliation import reconcile
from tickstone.operators.selection import with_labels
from tickstone.plans.fleet import RETENTION_CUTOFF, is_retired, format_labels
from tickstone.session import materialize, make_temp_path
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import Store
from tickstone.streaming.ingest import FaultInjectionWorker, StorageWorker

MAINTENANCE_TIME = datetime(2025, 6, 2, 3, 10, tzinfo=UTC)
DRAIN_BATCHES = 5

_SERIES_KEY_COLUMNS = ("name", "labels", "bounds")


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create the series for every queued point and return the merged catalog."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    store.replace_series(snapshot.series)
    decoded = messages.decode_messages(
        messages.deduplicate_messages(snapshot.read("queue_messages"))
    )
    points = materialize(
        messages.accepted(decoded)
        .withColumn("series_key", messages.series_key())
        .drop("data")
    )
    worker.register_series(store, points)
    message_counts = points.groupBy("series_key").agg(F.count("*").alias("messages"))
    return (
        _with_known_id(_read_catalog(store), snapshot)
        .join(message_counts, "series_key", "left")
        .fillna(0, "messages")
        .select(
            *_SERIES_KEY_COLUMNS,
            "series_id",
            "known_id",
            "description",
            "unit",
            "type",
            "messages",
        )
    )


def store_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue through the storage worker and return row counts and time ranges per series."""
    store = _create_store(spark)
    StorageWorker(store).catch_up(Snapshot(spark, data_dir).stream("queue_messages"))
    return _summarise_stored_series(store).select(
        *_SERIES_KEY_COLUMNS, "sample_rows", "histogram_rows", "first_time", "last_time"
    )


def store_queue_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the worker between a write and its acknowledgement, restart it, and return all stored rows."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    FaultInjectionWorker(store).catch_up(snapshot.stream("queue_messages"))
    StorageWorker(store).catch_up(snapshot.stream("queue_messages"))
    rows = _union_fact_tables(store).join(_read_catalog(store), "series_id")
    return rows.select(
        "msg_id", "name", "labels", "time", "value", "sum", "count", "bucket_counts"
    )


def store_merge_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the queue into a store of historical data and return total and added row counts per series."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.load(snapshot, store)
    worker.store_messages(store, snapshot.read("queue_messages"))
    summary = _with_known_id(_summarise_stored_series(store), snapshot)
    return summary.select(
        "known_id",
        *_SERIES_KEY_COLUMNS,
        "sample_rows",
        "histogram_rows",
        "added_rows",
        "last_time",
    )


def queue_drain_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue into a copy of the snapshot in up to ``DRAIN_BATCHES`` batches and return the batch log."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    maintenance.copy(snapshot, store)
    queue = snapshot.read("queue_messages")
    pending_count = queue.select("msg_id").distinct().count()
    return drain_queue(
        store, queue, batch_messages=max(-(-pending_count // DRAIN_BATCHES), 1)
    )


def store_upkeep_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, run compaction, deletion and retention in place, replay the full queue, and summarise each series."""
    snapshot = Snapshot(spark, data_dir)
    store = _create_store(spark)
    queue = snapshot.read("queue_messages")
    maintenance.load(snapshot, store)
    worker.store_messages(
        store, queue.where(F.col("enqueued_at") < timestamp(MAINTENANCE_TIME))
    )
    maintenance.compact(store, store)
    maintenance.delete_series(store, store, is_retired())
    maintenance.apply_retention(store, store, RETENTION_CUTOFF)
    worker.store_messages(store, queue)
    return _summarise_stored_series(store).select(
        *_SERIES_KEY_COLUMNS,
        "sample_rows",
        "histogram_rows",
        "first_time",
        "last_time",
        "value_total",
        "count_total",
    )


def queue_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each storable message is already stored, conflicts with a stored row, or is missing."""
    snapshot = Snapshot(spark, data_dir)
    decoded = messages.decode_messages(
        messages.deduplicate_messages(snapshot.read("queue_messages"))
    )
    return reconcile(
        messages.filter_storable(decoded).withColumn(
            "series_key", messages.series_key()
        ),
        snapshot,
    )


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, make_temp_path(spark, "store"))


def _read_catalog(store: Store) -> DataFrame:
    return with_labels(store.series).withColumns(
        {"labels": format_labels(), "bounds": coalesce_empty_array("explicit_bounds")}
    )


def _union_fact_tables(store: Store) -> DataFrame:
    samples = store.samples
    histograms = store.histograms
    return samples.withColumn("is_sample", F.lit(True)).unionByName(
        histograms.withColumn("is_sample", F.lit(False)), allowMissingColumns=True
    )


def _summarise_stored_series(store: Store) -> DataFrame:
    series_stats = (
        _union_fact_tables(store)
        .groupBy("series_id")
        .agg(
            F.count_if("is_sample").alias("sample_rows"),
            F.count_if(~F.col("is_sample")).alias("histogram_rows"),
            F.count("msg_id").alias("added_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            finite_sum("value").alias("value_total"),
            F.sum(F.col("count").cast("double")).alias("count_total"),
        )
    )
    zero_fill_columns = [
        "sample_rows",
        "histogram_rows",
        "added_rows",
        "value_total",
        "count_total",
    ]
    return (
        _read_catalog(store)
        .join(series_stats, "series_id", "left")
        .fillna(0, zero_fill_columns)
    )


def _with_known_id(series: DataFrame, snapshot: Snapshot) -> DataFrame:
    return series.join(
        snapshot.series.select("series_id", F.col("series_id").alias("known_id")),
        "series_id",
        "left",
    )

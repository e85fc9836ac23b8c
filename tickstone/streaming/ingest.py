"""Streaming jobs for the write path: the collector, the storage worker and two other queue consumers."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.times import MINUTE, window_start
from tickstone.jobs.collector import Collector
from tickstone.jobs.worker import store_messages
from tickstone.operators import messages
from tickstone.operators.reach import TimeRanges
from tickstone.operators.requests import STATUS_ACCEPTED
from tickstone.schemas import METRIC_TYPES
from tickstone.session import cached
from tickstone.sources.store import Store
from tickstone.sources.table import KeyedTable, Table
from tickstone.streaming.job import StreamJob

TRAFFIC_COUNTS_SCHEMA = (
    "minute_start timestamp, accepted bigint, refused bigint, "
    "counter_points bigint, gauge_points bigint, histogram_points bigint"
)
DISTINCT_POINTS_SCHEMA = (
    "series_key binary, timestamp_nano bigint, time timestamp, msg_id bigint, name string, type string, "
    "labels map<string, string>, bounds array<double>, value double, sum double, count bigint, "
    "bucket_counts array<bigint>"
)
CURRENT_VALUES_SCHEMA = "name string, labels array<struct<key string, value string>>, timestamp_nano bigint, value double, msg_id bigint"


class CollectorStream(StreamJob):
    """Runs a :class:`Collector` on a stream of decoded requests or raw bodies, and counts them per minute."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.collector = Collector(spark, self.folder)
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            TRAFFIC_COUNTS_SCHEMA,
            ["minute_start"],
            "minute_start",
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        collect = (
            self.collector.collect_bodies
            if "body" in batch.columns
            else self.collector.collect_requests
        )
        is_accepted = F.col("status") == STATUS_ACCEPTED
        new_counts = collect(batch, token).select(
            window_start("received_at", MINUTE).alias("minute_start"),
            is_accepted.cast("bigint").alias("accepted"),
            (~is_accepted).cast("bigint").alias("refused"),
            *(f"{metric_type}_points" for metric_type in METRIC_TYPES),
        )
        stored_counts = self.counts.current(
            TimeRanges.around(new_counts, "minute_start")
        ).select(new_counts.columns)
        matched_counts = stored_counts.join(
            new_counts.select("minute_start").distinct(), "minute_start"
        )
        totals = (F.sum(name).alias(name) for name in self.counts.columns[1:])
        self.counts.upsert(
            new_counts.unionByName(matched_counts).groupBy("minute_start").agg(*totals),
            token,
        )


class StorageWorker(StreamJob):
    """Writes a stream of queue messages to a store, which also holds the job's checkpoint."""

    def __init__(self, store: Store) -> None:
        super().__init__(store.spark, store.folder)
        self.store = store

    def write_batch(self, batch: DataFrame, token: str) -> None:
        store_messages(self.store, batch)


class FaultInjectionWorker(StorageWorker):
    """A worker that fails after writing its first batch, before the batch is committed.

    Run it followed by a normal worker to verify that a deployment recovers without losing or duplicating points.
    """

    written = False

    def write_batch(self, batch: DataFrame, token: str) -> None:
        super().write_batch(batch, token)
        self.written = True
        raise InterruptedError(
            "recovery drill: stopping before the batch is acknowledged"
        )

    def catch_up(self, stream: DataFrame) -> None:
        try:
            super().catch_up(stream)
        except StreamingQueryException:
            if not self.written:
                raise


class PointDeduplicator(StreamJob):
    """Appends the queue's storable points to ``points``, deduplicated by series and timestamp.

    Duplicates can arrive arbitrarily late, so a state store could never evict a key. Instead, each batch
    is anti-joined against the output table, reading only the time ranges that the batch covers.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.points = Table(
            spark, f"{self.folder}/points", DISTINCT_POINTS_SCHEMA, "time"
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        dedup_keys = ["series_key", "timestamp_nano"]
        storable = messages.filter_storable(messages.decode_messages(batch))
        points = storable.withColumns(
            {"series_key": messages.series_key(), "bounds": messages.series_bounds()}
        )
        first_point = F.min_by(
            F.struct(*self.points.columns[len(dedup_keys) :]), "msg_id"
        )
        with cached(
            points.groupBy(*dedup_keys)
            .agg(first_point.alias("first"))
            .select(*dedup_keys, "first.*")
        ) as deduplicated:
            time_ranges = TimeRanges.around(deduplicated, "time")
            existing_keys = time_ranges.narrow(
                self.points.read(days=time_ranges)
            ).select(*dedup_keys)
            self.points.append(
                deduplicated.join(existing_keys, dedup_keys, "left_anti"), token
            )


class CurrentValues(StreamJob):
    """Maintains the latest finite value of every counter and gauge in the queue, keyed by name and label set.

    The state holds one row per series, and each batch upserts only the series that it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.values = KeyedTable(
            spark, f"{self.folder}/values", CURRENT_VALUES_SCHEMA, ["name", "labels"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Bitwise NOT breaks ties on timestamp and value in favor of the lowest msg_id.
        latest_point = F.max(
            F.struct(
                "timestamp_nano",
                "value",
                F.bitwise_not("msg_id").alias("seniority"),
                "msg_id",
            )
        )
        return (
            messages.filter_finite_scalars(messages.decode_messages(stream))
            .groupBy("name", labels.label_set("labels").alias("labels"))
            .agg(latest_point.alias("newest"))
            .select("name", "labels", "newest.*")
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        # Omit the idempotency token: a replayed batch must run again to commit its state, and it writes the same rows.
        self.values.upsert(batch)

    def read(self) -> DataFrame:
        """Return ``name``, ``labels``, ``timestamp_nano``, ``value`` and ``msg_id`` of each series' latest point."""
        return self.values.current().withColumn("labels", F.map_from_entries("labels"))

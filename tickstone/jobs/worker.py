"""Storage worker: write a batch of queue messages to a store with exactly-once semantics.

Already processed messages are skipped; after a failure, the store first recovers which messages those are.
Redeliveries, replayed batches and failures between table writes therefore all produce the same store, regardless of
batch boundaries. A batch does not read the fact tables, and reads processed ids only for the relevant day partitions:
the days its messages were enqueued and the event-time days of their points.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.columns import MAX_POINT_LOOKUPS, equals_any
from tickstone.functions.times import day_number
from tickstone.operators import messages
from tickstone.operators.joins import GroupLookup
from tickstone.operators.selection import BYTES_PER_VALUE, broadcast_if_small
from tickstone.schemas import HISTOGRAM
from tickstone.session import cached, materialize, write_concurrently
from tickstone.sources.store import Store
from tickstone.sources.table import Table

# New series get their ids from many sequences, so id assignment does not run in a single task. A metric's
# sequences are adjacent, which lets queries skip the rows of other metrics by id range.
_NAME_GROUPS = 64
_SEQUENCES_PER_NAME = 256
_LARGEST_ID = 2**63 - 1
_BYTES_PER_KEY = 3 * BYTES_PER_VALUE


def store_messages(
    store: Store,
    deliveries: DataFrame,
    before_write: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Register the series in ``deliveries``, append their rows and write invalid messages to the dead-letter table.

    The ``before_write`` callback runs before any of the batch is written. It receives the decoded, unprocessed
    messages and their series as returned by :func:`find_series`.
    """
    store.close_batches()
    # Most points are enqueued on their event-time day, so most redeliveries can be dropped before decoding.
    # Collecting the days is safe because there is at most one value per calendar day.
    batch_stats = deliveries.agg(
        F.min("msg_id"), F.max("msg_id"), F.collect_set(day_number("enqueued_at"))
    )
    min_msg_id, max_msg_id, enqueued_days = batch_stats.first()
    if min_msg_id is None:
        return

    def filter_unprocessed(df: DataFrame, days: set[int]) -> DataFrame:
        processed = store.handled.read(days=days).where(
            F.col("msg_id").between(min_msg_id, max_msg_id)
        )
        return (
            df
            if processed.isEmpty()
            else df.join(processed.select("msg_id"), "msg_id", "left_anti")
        )

    decoded = messages.decode_messages(
        filter_unprocessed(
            messages.deduplicate_messages(deliveries), set(enqueued_days)
        )
    )
    decoded = decoded.withColumns(
        {
            "series_key": messages.series_key(),
            "data": F.when(F.col("reason").isNotNull(), F.col("data")),
        }
    )
    partition_time = F.nvl2("reason", "enqueued_at", "time")
    with cached(decoded) as batch:
        partition_days = batch.agg(F.collect_set(day_number(partition_time))).first()[0]
        unprocessed = filter_unprocessed(
            batch, set(partition_days) - set(enqueued_days)
        )
        if unprocessed is not batch:
            unprocessed = materialize(unprocessed)
        series_ids = find_series(store, messages.accepted(unprocessed))
        if before_write:
            before_write(unprocessed, series_ids)
        id_lookup = _register_missing_series(
            store, messages.accepted(unprocessed), series_ids, "msg_id"
        )
        points = id_lookup.attach(messages.filter_storable(unprocessed), "series_id")
        is_histogram = F.col("type") == HISTOGRAM
        rows_by_table = {
            "samples": points.where(~is_histogram),
            "histograms": points.where(is_histogram),
            "dead_letters": messages.dead_letters(unprocessed),
        }
        tables = store.facts | {"dead_letters": store.dead_letters}
        token = store.open_batch()
        write_concurrently(
            store.spark,
            lambda name: tables[name].append(rows_by_table[name], token),
            rows_by_table,
        )
        store.close_batches(unprocessed.select("msg_id", partition_time.alias("time")))


def find_series(store: Store, points: DataFrame) -> DataFrame:
    """Return each ``series_key`` in ``points`` with its ``points`` count and ``series_id`` (null if unregistered).

    The catalog is sorted by key, so a small lookup reads one page per key regardless of catalog size. Larger lookups
    scan the key and id columns once.
    """
    with cached(points.groupBy("series_key").agg(F.count("*").alias("points"))) as keys:
        num_keys, catalog = keys.count(), store.series
        if num_keys <= MAX_POINT_LOOKUPS:
            existing = catalog.where(
                equals_any("series_key", [row.series_key for row in keys.collect()])
            )
        else:
            existing = catalog.join(
                broadcast_if_small(keys, _BYTES_PER_KEY * num_keys),
                "series_key",
                "left_semi",
            )
        combined = keys.unionByName(
            existing.select("series_key", "series_id"), allowMissingColumns=True
        )
        return materialize(
            combined.groupBy("series_key").agg(
                *(F.min(name).alias(name) for name in combined.columns[1:])
            )
        )


def register_series(
    store: Store, points: DataFrame, first_by: str = "msg_id"
) -> GroupLookup:
    """Add missing series to the catalog and return a ``series_id`` lookup for each ``series_key`` in ``points``.

    The catalog is searched once, and existing series are never modified. A new series gets an unused id and
    takes its description, unit and type from its point with the lowest ``first_by``.
    """
    return _register_missing_series(store, points, find_series(store, points), first_by)


def _register_missing_series(
    store: Store, points: DataFrame, ids: DataFrame, first_by: str
) -> GroupLookup:
    is_new = F.col("series_id").isNull()
    num_keys, num_new = ids.agg(F.count("*"), F.count_if(is_new)).first()

    def build_lookup(df: DataFrame) -> GroupLookup:
        return GroupLookup(
            df, ["series_key"], F.col("points"), _BYTES_PER_KEY * num_keys
        )

    if num_new:
        inserted = store.catalog.append(
            _build_new_series(
                store, build_lookup(ids.where(is_new)).attach(points), num_new, first_by
            )
        )
        new_ids = ids.drop("series_id").join(
            inserted.select("series_key", "series_id"), "series_key"
        )
        ids = ids.where(~is_new).unionByName(new_ids)
    return build_lookup(ids)


def _build_new_series(
    store: Store, points: DataFrame, num_new: int, first_by: str
) -> DataFrame:
    first_free_id, last_free_id = _find_free_id_range(store.catalog)
    bounds = messages.series_bounds().alias("explicit_bounds")
    first_point = F.min_by(
        F.struct("name", "description", "unit", "type", "labels", bounds), first_by
    )
    name_group = F.pmod(F.xxhash64("first.name"), _NAME_GROUPS)
    sequence = name_group * _SEQUENCES_PER_NAME + F.pmod(
        F.xxhash64("series_key"), _SEQUENCES_PER_NAME
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(sequence).orderBy("series_key"))
        .cast("bigint")
    )
    new_id = first_free_id + sequence * num_new + (row_number - 1)
    first_points = points.groupBy("series_key").agg(first_point.alias("first"))
    return first_points.select(
        F.when(new_id <= last_free_id, new_id)
        .otherwise(F.raise_error("out of series ids"))
        .alias("series_id"),
        "series_key",
        "first.*",
        labels.to_json("first.labels").alias("attributes"),
        F.current_timestamp().alias("created_at"),
    )


def _find_free_id_range(catalog: Table) -> tuple[int, int]:
    """Return the inclusive bounds of a large unused id range, above the maximum id if there is enough room.

    A loaded catalog may span the full 64-bit range. In that case, use the largest gap between its 4,096 id buckets.
    """
    series = catalog.read()
    batches = catalog.batches()
    # The latest batch usually holds the maximum id, in which case Parquet statistics prune all other batches.
    lower_bound = (
        _get_max_series_id(catalog.read(batches[-1].token), 0)
        if len(batches) > 1
        else 0
    )
    max_id = _get_max_series_id(series, lower_bound) if batches else 0
    if max_id < _LARGEST_ID // 2:
        return max_id + 1, _LARGEST_ID
    id_buckets = (
        series.groupBy(F.shiftright("series_id", 52))
        .agg(F.min("series_id"), F.max("series_id"))
        .collect()
    )
    used_ranges = [
        (0, 0),
        *sorted((low, high) for _, low, high in id_buckets if low >= 0),
    ]
    gaps = (
        (prev_range[1] + 1, next_range[0] - 1)
        for prev_range, next_range in pairwise(used_ranges)
    )
    return max(gaps, key=lambda gap: gap[1] - gap[0])


def _get_max_series_id(series: DataFrame, lower_bound: int) -> int:
    return (
        series.where(F.col("series_id") > lower_bound)
        .agg(F.max("series_id"))
        .first()[0]
        or lower_bound
    )

"""Drain a queue backlog in fixed-size message batches, independent of the queue's file boundaries."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickstone.jobs.worker import store_messages
from tickstone.operators import messages
from tickstone.operators.ordering import with_row_number
from tickstone.schemas import HISTOGRAM
from tickstone.sources.store import Store
from tickstone.sources.table import Table


@dataclass(frozen=True)
class _BatchBounds:
    """A batch's message id range, message count and remaining backlog."""

    batch_no: int
    first_msg_id: int
    last_msg_id: int
    messages: int
    backlog: int


def drain_queue(store: Store, deliveries: DataFrame, batch_messages: int) -> DataFrame:
    """Store messages after the last logged id, in id order and in batches of ``batch_messages``; return the log.

    The log has one row per batch: its id range, the number of rows and dead letters added, the number of known and
    new series, and the remaining ``backlog``. Messages already stored by another job are skipped.

    Each batch is recorded in ``drain_plan`` before its writes and copied to ``drain_log`` afterwards. After a failure,
    the next call completes that batch with its original counts and resumes from there, with any batch size.
    """
    if batch_messages < 1:
        raise ValueError(
            f"a batch must hold at least one message, not {batch_messages}"
        )
    last_planned = _get_latest_batch(store.drain_plan)
    last_logged = _get_latest_batch(store.drain_log)
    if last_planned != last_logged:
        _store_batch(
            store,
            deliveries,
            _BatchBounds(*(last_planned[field.name] for field in fields(_BatchBounds))),
        )

    pending = (
        deliveries.where(F.col("msg_id") > last_planned.last_msg_id)
        if last_planned
        else deliveries
    )
    # The numbered messages are stored sorted by id, so each batch reads only its own files.
    numbered = with_row_number(messages.deduplicate_messages(pending), [], ["msg_id"])
    batch_no = F.ceil(F.col("position") / batch_messages) + (
        last_planned.batch_no if last_planned else 0
    )
    batch_bounds = numbered.groupBy(batch_no.alias("batch_no")).agg(
        F.min("msg_id"),
        F.max("msg_id"),
        F.count("*"),
        numbered.count() - F.max("position"),
    )
    for bounds in batch_bounds.orderBy("batch_no").toLocalIterator():
        _store_batch(store, numbered.drop("position"), _BatchBounds(*bounds))
    return store.drain_log.read()


def _store_batch(store: Store, deliveries: DataFrame, bounds: _BatchBounds) -> None:
    token = f"batch{bounds.batch_no}"

    def write_plan(unprocessed: DataFrame, series: DataFrame) -> None:
        bounds_cols = {
            name: F.lit(value).cast("bigint") for name, value in asdict(bounds).items()
        }
        store.drain_plan.append(
            _count_additions(unprocessed, series).withColumns(bounds_cols), token
        )

    store_messages(
        store,
        deliveries.where(
            F.col("msg_id").between(bounds.first_msg_id, bounds.last_msg_id)
        ),
        write_plan,
    )
    store.drain_log.append(
        store.drain_plan.read().where(F.col("batch_no") == bounds.batch_no), token
    )


def _count_additions(unprocessed: DataFrame, series: DataFrame) -> DataFrame:
    """Return a single row counting the rows to be added to each table and the known and new series."""
    row_kind = F.when(F.col("reason").isNotNull(), "dead_letters").when(
        F.col("type") == HISTOGRAM, "histogram_rows"
    )
    series_status = F.when(F.col("series_id").isNull(), "new_series").otherwise(
        "known_series"
    )
    categories = unprocessed.select(
        row_kind.otherwise("sample_rows").alias("counts_as")
    ).union(series.select(series_status))
    count_names = (
        "sample_rows",
        "histogram_rows",
        "dead_letters",
        "known_series",
        "new_series",
    )
    return categories.agg(
        *(F.count_if(F.col("counts_as") == name).alias(name) for name in count_names)
    )


def _get_latest_batch(table: Table) -> Row | None:
    return table.read().orderBy(F.desc("batch_no")).first()

"""Skew-resistant, order-dependent operators that avoid processing all rows of a key in one task.

A window over ``partitionBy(series_id)`` sorts a hot series in a single task. These operators instead
partition each key's rows into time slices and sort within each slice. Only the one or two boundary
rows of each slice are combined across slices, so the rows per key in that step are bounded by the
length of its history, not by its sampling rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.times import window_start
from tickstone.operators.sizing import repartition_by_keys
from tickstone.session import materialize

SLICE_SECONDS = 300

_MAX_ARRAY_LENGTH = 4096


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ("time",),
    slice_seconds: int = SLICE_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must start with a timestamp column and be unique within a key. Set the partition count with ``tasks``
    if the rows will be expanded downstream.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    has_previous, has_next = (
        offset_fn(order[0]).over(slice_window).isNotNull()
        for offset_fn in (F.lag, F.lead)
    )
    previous_row = F.when(
        has_previous,
        F.struct(*(F.lag(name).over(slice_window).alias(name) for name in columns)),
    )
    sliced = repartition_by_keys(
        rows.withColumn("_slice", window_start(order[0], slice_seconds)),
        [*keys, "_slice"],
        tasks,
    )
    # Move the first and last row of each slice into the key's null slice, where each first row
    # follows the last row of the preceding slice. Interior rows keep their original slice.
    lagged = sliced.withColumns(
        {
            "previous": previous_row,
            "_slice": F.when(has_previous & has_next, F.col("_slice")),
        }
    )
    lagged = repartition_by_keys(lagged, [*keys, "_slice"], tasks)
    return lagged.withColumn("previous", F.coalesce("previous", previous_row)).drop(
        "_slice"
    )


def fill_forward(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Replace ``column`` with the key's latest non-null value at or before each row's ``time``.

    A key may have several rows with the same timestamp, but at most one of them may have a non-null value.
    """
    sliced = rows.withColumn("_slice", window_start("time", slice_seconds))
    value_time = F.when(F.col(column).isNotNull(), F.col("time"))
    last_values = sliced.groupBy(*keys, "_slice").agg(
        F.max_by(column, value_time).alias(column)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with the value carried over from earlier slices. The seed row has a null time, so it sorts first.
    seed_rows = last_values.withColumn(
        column, F.last(column, True).over(preceding_slices)
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy("time")
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, F.last(column, True).over(running_window))
        .where(F.col("time").isNotNull())
        .drop("_slice")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key cumulative sum for each of ``amounts``. ``order`` must start with a timestamp column."""
    sliced = rows.withColumns(
        {**amounts, "_slice": window_start(order[0], slice_seconds)}
    )
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = subtotals.withColumns(
        {name: F.sum(name).over(preceding_slices) for name in amounts}
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .where(F.col(order[0]).isNotNull())
        .drop("_slice")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number per key sorted by ``order``. Ties are broken arbitrarily.

    Rows are range-partitioned and numbered within each partition. Only the row counts per partition and key
    are combined to compute the offsets. Spark chooses the partition count unless ``tasks`` is given.
    """
    partitioned = (
        rows.repartitionByRange(tasks, *keys, *order)
        if tasks
        else rows.repartitionByRange(*keys, *order)
    )
    id_columns = {
        "_task": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    numbered = materialize(
        partitioned.sortWithinPartitions(*keys, *order).withColumns(id_columns)
    )
    partition_stats = numbered.groupBy(*keys, "_task").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_task"))
    offsets = partition_stats.select(
        *keys, "_task", (cumulative_count - F.col("_last")).alias("_shift")
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return numbered.join(offsets, [*keys, "_task"]).select(*rows.columns, position)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives all rows of a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(F.col("position") <= n)


def explode_range(
    rows: DataFrame, name: str, first: Column, last: Column, max_length: int = 0
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, dropping rows with an empty range.

    Long ranges are generated in chunks so they need not fit in a single array. If the longest range
    (``max_length``) spans several chunks, the chunks are repartitioned across all tasks before being exploded.
    """
    chunk_start = F.col("_piece")
    chunks = (
        rows.withColumns({"_first": first, "_last": last})
        .where(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_piece", F.explode(F.sequence("_first", "_last", F.lit(_MAX_ARRAY_LENGTH)))
        )
    )
    if max_length > _MAX_ARRAY_LENGTH:
        # An explicit partition count prevents AQE from coalescing these small partitions.
        chunks = chunks.repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (_MAX_ARRAY_LENGTH - 1), "_last")
    )
    return chunks.withColumn(name, F.explode(chunk_values)).drop(
        "_first", "_last", "_piece"
    )

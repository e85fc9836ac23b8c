"""Compute custom order-dependent summaries for each series.

A :class:`MergeableSummary` defines the state of a single sample and how to merge the states of two adjacent time
segments. This allows a series of any length to be split across tasks, and a stored summary to be updated
incrementally with the next day's state without rereading history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstone.operators.downsample import deduplicate_samples

# A columnar batch of segment states, with one array per field.
States = dict[str, np.ndarray]

_COMMON_FIELDS = "series_id bigint, first_us bigint, last_us bigint, samples bigint"


class MergeableSummary(ABC):
    """Base class for mergeable summaries. Methods are vectorized to avoid per-sample Python overhead.

    In addition to the custom ``fields``, which must be numeric or boolean, every state has a ``series_id``, the
    timestamps of its first and last samples (``first_us`` and ``last_us``), and a sample count (``samples``).
    """

    fields: str
    """DDL schema of the custom state fields, such as ``"lowest double, drops bigint"``."""

    @abstractmethod
    def of_samples(self, times_us: np.ndarray, values: np.ndarray) -> States:
        """Initialize the custom state fields, treating each sample as its own segment."""

    @abstractmethod
    def merge(self, earlier: States, later: States) -> States:
        """Merge the custom fields of two segments with no samples between them. Must be associative."""

    @abstractmethod
    def results(self) -> Sequence[Column | str]:
        """Return output expressions over a state. Generators such as ``explode`` produce multiple rows per series."""


def summarise_series(samples: DataFrame, summary: MergeableSummary) -> DataFrame:
    """Return ``series_id`` and the summary's results over all samples of each series."""
    return finalize_states(compute_states(samples, summary), summary)


def compute_states(samples: DataFrame, summary: MergeableSummary) -> DataFrame:
    """Compute one state per series, which can be stored and merged later.

    Samples with the same timestamp are deduplicated, keeping the largest value. Range partitioning by series and
    time balances the tasks by splitting a hot series across as many partitions as needed.
    """
    deduplicated = deduplicate_samples(samples).select(
        "series_id", F.unix_micros("time").alias("us"), "value"
    )
    sorted_df = deduplicated.repartitionByRange("series_id", "us").sortWithinPartitions(
        "series_id", "us"
    )

    def init_states(batch: pa.RecordBatch) -> States:
        ids, times_us, values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        common_fields = {
            "series_id": ids,
            "first_us": times_us,
            "last_us": times_us,
            "samples": np.ones_like(ids),
        }
        return common_fields | summary.of_samples(times_us, values)

    return merge_states(_fold(sorted_df, init_states, summary), summary)


def merge_states(states: DataFrame, summary: MergeableSummary) -> DataFrame:
    """Merge each series' states into one, regardless of row order. Overlapping time ranges raise an error."""

    def read_states(batch: pa.RecordBatch) -> States:
        return {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }

    partitioned = states.select(_state_schema(summary).names).repartition("series_id")
    return _fold(
        partitioned.sortWithinPartitions("series_id", "first_us"), read_states, summary
    )


def finalize_states(states: DataFrame, summary: MergeableSummary) -> DataFrame:
    """Return ``series_id`` and the summary's results for each state."""
    return states.select("series_id", *summary.results())


def _state_schema(summary: MergeableSummary) -> StructType:
    return StructType.fromDDL(f"{_COMMON_FIELDS}, {summary.fields}")


def _fold(
    sorted_df: DataFrame,
    to_states: Callable[[pa.RecordBatch], States],
    summary: MergeableSummary,
) -> DataFrame:
    """Reduce each sorted partition to one state per series."""
    schema = _state_schema(summary)
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtypes = {field.name: field.type.to_pandas_dtype() for field in arrow_schema}
        raw_states = (to_states(batch) for batch in batches if len(batch))
        typed = (
            {name: np.asarray(states[name], dtype) for name, dtype in dtypes.items()}
            for states in raw_states
        )
        for states in _reduce_sorted_batches(typed, summary):
            yield pa.record_batch(states, schema=arrow_schema)

    return sorted_df.mapInArrow(fold_partition, schema)


def _reduce_sorted_batches(
    batches: Iterable[States], summary: MergeableSummary
) -> Iterator[States]:
    """Reduce sorted batches, buffering the last series of each because it may continue in the next batch."""
    pending = None
    for states in batches:
        if pending:
            states = {
                name: np.concatenate([pending[name], column])
                for name, column in states.items()
            }
        merged = _merge_adjacent_states(states, summary)
        pending = _take(merged, slice(-1, None))
        yield _take(merged, slice(-1))
    if pending:
        yield pending


def _merge_adjacent_states(states: States, summary: MergeableSummary) -> States:
    """Merge adjacent states pairwise, vectorized across all series, until each series has one state."""
    while (has_next := states["series_id"][1:] == states["series_id"][:-1]).any():
        indices = np.arange(len(has_next))
        series_starts = np.maximum.accumulate(
            np.where(np.append(False, has_next[:-1]), 0, indices)
        )
        pair_starts = np.flatnonzero(has_next & ((indices - series_starts) % 2 == 0))
        earlier = _take(states, pair_starts)
        later = _take(states, pair_starts + 1)
        if (earlier["last_us"] >= later["first_us"]).any():
            raise ValueError("summaries of overlapping times cannot be merged")
        common_fields = {
            "last_us": later["last_us"],
            "samples": earlier["samples"] + later["samples"],
        }
        states = {
            name: np.delete(column, pair_starts + 1) for name, column in states.items()
        }
        for name, column in (summary.merge(earlier, later) | common_fields).items():
            states[name][pair_starts - np.arange(len(pair_starts))] = column
    return states


def _take(states: States, indices: np.ndarray | slice) -> States:
    return {name: column[indices] for name, column in states.items()}

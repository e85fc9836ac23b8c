"""Sort-based exact deduplication: identical texts become adjacent and are compared byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.corpus import (
    WHITESPACE,
    ROW_KEY_TYPE,
    filter_kept_rows,
    row_key,
    stored,
    sanitize_text,
)
from tickstone.llm.grouping import with_group_totals

# Spark collects its range-partitioning sample on the driver, so limit the text prefix in the key to this many bytes.
SPLITTER_BYTES = 128

# Matches whitespace runs other than a single space, which is already normalised.
_UNNORMALIZED_WHITESPACE = rf"[\x09-\x0D]{WHITESPACE}*|\x20{WHITESPACE}+"
_RUNS_SCHEMA = f"key {ROW_KEY_TYPE}, digest binary, leads boolean, keep_id long, group_size long, open_run long, content binary"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Assign each row to a group of identical texts, after collapsing whitespace runs to a single space.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``, the SHA-256
    ``digest`` of the normalised text, and the row's ``key``.

    The normalised bytes are range-partitioned on sampled boundaries, and Spark's external sort orders each
    partition. Prefix ties are broken by digest and then id, so neither a common prefix nor a very large
    group causes partition skew. Rows only count as duplicates after a full-text comparison.

    Null and empty texts form one group. Exactly one row per group is ``kept``, even if that row is
    itself repeated. Null ids sort last.
    """
    content = F.regexp_replace(sanitize_text(), _UNNORMALIZED_WHITESPACE, " ").cast(
        "binary"
    )
    texts = docs.select(row_key().alias("key"), content.alias("content"))
    partition_cols = [F.substring("content", 1, SPLITTER_BYTES), "digest"]
    row_order = [F.col("key.doc_id").asc_nulls_last(), "key.content"]
    runs = stored(
        texts.withColumn("digest", F.unhex(F.sha2("content", 256)))
        .repartitionByRange(*partition_cols, *row_order)
        .sortWithinPartitions(*partition_cols, "content", *row_order)
        .mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    )
    closed = runs.where(F.col("open_run").isNull()).withColumn("kept", F.col("leads"))
    merged = runs.drop("keep_id", "group_size").join(_merge_open_runs(runs), "open_run")
    columns = ["key.doc_id", "keep_id", "group_size", "kept", "digest", "key"]
    return closed.select(columns).union(
        merged.withColumn("kept", F.col("leads") & F.col("first")).select(columns)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the runs of identical texts in each sorted batch.

    A batch's first and last runs may continue in another batch or task. They are assigned an ``open_run``
    id, and ``content`` is retained only for the first row of each of these runs.
    """
    next_run_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        content = batch["content"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        run_ids = arrays.offsets_to_segment_ids(run_offsets)
        is_open = (run_ids == 0) | (run_ids == run_ids[-1])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": batch["digest"],
                "leads": is_run_start,
                "keep_id": batch["key"].field("doc_id").take(run_offsets[run_ids]),
                "group_size": np.diff(run_offsets)[run_ids],
                "open_run": pa.array(next_run_id + (run_ids > 0), mask=~is_open),
                "content": content.take(
                    pa.array(
                        np.arange(len(is_run_start)), mask=~(is_open & is_run_start)
                    )
                ),
            }
        )
        next_run_id += 2


def _merge_open_runs(runs: DataFrame) -> DataFrame:
    """Return each ``open_run`` with its group's ``keep_id`` and ``group_size``, flagging the group's ``first`` run."""
    run_starts = runs.where(F.col("content").isNotNull()).select(
        "content", "open_run", "keep_id", "group_size"
    )
    first_run = F.min(F.struct(F.isnull("keep_id"), "keep_id", "open_run")).alias(
        "earliest"
    )
    return with_group_totals(
        run_starts, "content", "open_run", first_run, F.sum("group_size").alias("rows")
    ).select(
        "open_run",
        "earliest.keep_id",
        F.col("rows").alias("group_size"),
        (F.col("earliest.open_run") == F.col("open_run")).alias("first"),
    )

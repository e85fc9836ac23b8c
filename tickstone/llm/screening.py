"""Five common web text filters and the document statistics they depend on."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays, text_measures
from tickstone.llm.corpus import stored, sanitize_text
from tickstone.llm.grouping import with_group_totals

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
# Characters that indicate markup or spam.
MARKUP_CHARS = b"#$%&*|"

_MEASURES = {
    "n_words": text_measures.n_words,
    "n_distinct_words": text_measures.n_distinct_words,
    "n_capitals": text_measures.n_capitals,
    "n_code_points": text_measures.n_code_points,
    "n_markup": partial(text_measures.n_symbols, symbols=MARKUP_CHARS),
}


def standard_filters() -> dict[str, Column]:
    """Return each filter's rejection predicate over the output of :func:`compute_document_stats`."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_distinct_words")
        < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "shouting": 100 * F.col("n_capitals")
        > MAX_CAPITALS_PERCENT * F.col("n_code_points"),
        "markup": F.col("n_markup") > 0,
        "copy": F.col("is_copy"),
    }


def compute_document_stats(docs: DataFrame, group_col: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` (from ``group_col``), text statistics and ``is_copy`` flag.

    ``is_copy`` is true if a document with a smaller id has the same text anywhere in the corpus. Texts are read
    once and never shuffled; duplicates are detected by SHA-256. Null text is treated as empty, and null ids sort
    last. Rows with the same id do not count as duplicates of each other.
    """
    text = sanitize_text()
    text_df = docs.select(
        F.col("doc_id").cast("long"),
        group_col.cast("string").alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    counts_schema = ", ".join(f"{name} long" for name in _MEASURES)
    stats_df = stored(
        text_df.mapInArrow(
            _measure_batches,
            f"doc_id long, part string, digest binary, {counts_schema}",
        )
    )
    grouped_df = with_group_totals(
        stats_df, "digest", "doc_id", F.min("doc_id").alias("first_id")
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return grouped_df.select(
        "doc_id", "part", *_MEASURES, is_duplicate.alias("is_copy")
    )


def with_label_flags(stats_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` flags, each true if any label for the ``doc_id`` sets it and null if unlabeled."""
    is_good, is_toxic = (F.bool_or(F.col(name) == 1) for name in ("quality", "toxic"))
    return stats_df.join(
        labels.groupBy("doc_id").agg(is_good.alias("good"), is_toxic.alias("toxic")),
        "doc_id",
        "left",
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        counts = {name: measure(batch["text"]) for name, measure in _MEASURES.items()}
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "part", "digest")} | counts
        )

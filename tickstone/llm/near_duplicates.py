"""Document-level near-duplicate detection and removal using an n-gram Jaccard self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.corpus import filter_kept_rows, select_keyed_texts
from tickstone.llm.minhash import SimilarityConfig
from tickstone.llm.similarity_join import BLOCK_ROWS, UNITS, cluster_units

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=0.8, shingle_words=5)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's match count and its cluster, the connected component of similar rows that it belongs to.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size``, ``n_links`` (the number of other
    rows similar to it, including exact duplicates) and ``kept``. Words are split on whitespace and compared
    without normalisation. MinHash LSH finds candidate pairs, and every match is verified on the full shingle
    sets; see :mod:`tickstone.llm.similarity_join`.

    A text shorter than a shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Duplicate rows match each other. Exactly one row per cluster is ``kept``;
    null ids sort last.
    """
    clusters_df = cluster_units(
        docs,
        _compute_sketches(docs, similarity),
        similarity,
        count_links=True,
        block_rows=block_rows,
    )
    cluster_id = F.col("first.key.doc_id").alias("class_id")
    is_kept = F.col("is_first").alias("kept")
    return clusters_df.select(
        "key.doc_id", cluster_id, "class_size", "n_links", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`jaccard_join` marks as kept, with all columns unchanged."""
    clusters_df = cluster_units(
        docs,
        _compute_sketches(docs, similarity),
        similarity,
        count_links=False,
        block_rows=block_rows,
    )
    return filter_kept_rows(docs, clusters_df.withColumnRenamed("is_first", "kept"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            doc_spans = {
                "start": np.zeros(len(batch), np.int64),
                "end": pc.binary_length(batch["text"]).cast(pa.int64()),
            }
            yield pa.record_batch(
                {"key": batch["key"], **doc_spans, **similarity.sketch(batch["text"])}
            )

    return select_keyed_texts(docs).mapInArrow(sketch_documents, UNITS)

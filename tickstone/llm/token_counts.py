"""Per-document token counts for token budgets and context limits."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm.corpus import sanitize_text
from tickstone.llm.encoding import BATCH_BYTES, broadcast_encoder


def count_tokens(
    docs: DataFrame, vocabulary: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without special tokens or truncation.

    An Arrow UDF tokenizes batches of about ``batch_bytes`` and returns only the counts, with no shuffle.
    Long texts are split at guaranteed token boundaries and may span several batches. A segment with no
    whitespace or punctuation is never split.

    Null and empty texts have 0 bytes and 0 tokens. Duplicate rows and rows with a null id are counted
    normally.
    """
    if batch_bytes < 1:
        raise ValueError(f"a batch must hold at least one byte, not {batch_bytes}")
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts, batch_bytes))

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.arrow_udf(count_batch_tokens, "long")("text").alias("n_tokens"),
    )

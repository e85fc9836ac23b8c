"""Encode a corpus with a SentencePiece BPE vocabulary and decode token ids back to text.

The output matches the ``sentencepiece`` library but is computed with vectorized merge rounds on flat arrays
(see :mod:`tickstone.llm.merge_rounds`). There is no shuffle, so a failed task only rereads its own partition.
Executors do not need the model file: its arrays ship in the task closure and are bounded by the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.corpus import sanitize_text
from tickstone.llm.piece_model import PieceModel

BATCH_BYTES = 1_000_000
BATCH_IDS = 500_000


def encode_texts(
    docs: DataFrame,
    model_file: str | Path,
    add_begin: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Tokenize each row's full text without subword sampling and return ``doc_id`` and ``ids``.

    Null or empty text yields only the BOS and EOS ids, if requested. Special token strings such as ``</s>``
    are treated as plain text. Long texts are processed in chunks split at word boundaries, so a word of any
    length is merged as a unit. Ties between merges resolve to the leftmost pair. Duplicate rows and rows
    with a null id are encoded normally.
    """
    return _encode_documents(docs, model_file, add_begin, add_end, and_decoded=False)


def encode_and_decode(
    docs: DataFrame,
    model_file: str | Path,
    add_begin: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Return each row's ``ids`` and round-tripped ``text``, like :func:`encode_texts` followed by :func:`decode_ids`.

    Both steps run in a single pass, so each task needs one Python worker instead of two.
    """
    return _encode_documents(docs, model_file, add_begin, add_end, and_decoded=True)


def decode_ids(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column, replacing any existing one.

    A null or empty list decodes to an empty string. BOS and EOS ids produce no output, and each byte piece
    that is not part of a valid UTF-8 sequence becomes U+FFFD. Null or out-of-range ids raise an error.
    """
    model = PieceModel(Path(model_file).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_weight(
            pc.list_value_length(id_lists).to_numpy() + 1, BATCH_IDS
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(model.decode(id_lists[chunk]) for chunk in chunks),
            ]
        )

    return df.withColumn(
        "text",
        F.arrow_udf(decode, "string")(F.coalesce("ids", F.array()).cast("array<int>")),
    )


def _encode_documents(
    docs: DataFrame,
    model_file: str | Path,
    add_begin: bool,
    add_end: bool,
    and_decoded: bool,
) -> DataFrame:
    model = PieceModel(Path(model_file).read_bytes())
    if add_begin and model.begin_id < 0 or add_end and model.end_id < 0:
        raise ValueError("the model has no id for the begin or end that was asked for")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": model.encode(batch["text"], add_begin, add_end),
            }
            yield pa.record_batch(
                columns
                | ({"text": model.decode(columns["ids"])} if and_decoded else {})
            )

    text_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return text_df.mapInArrow(
        encode, "doc_id long, ids array<int>" + (", text string" if and_decoded else "")
    )

"""Read and write complete Prometheus HTTP API JSON responses, stored as ordered chunks.

A response may have millions of elements, so it is never collected. Concatenating its ``text`` chunks in
``position`` order gives the document: the opening at 0, the elements from 1, and the closing last. A long element
spans several chunks, indexed from 0 by ``part``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.operators.ordering import with_row_number

_OPENING, _CLOSING = 0, 2**63 - 1


def write_responses(
    envelopes: DataFrame, elements: DataFrame, keys: Sequence[str], folder: str
) -> None:
    """Write one response per ``keys`` to a new directory.

    ``envelopes`` has the string columns ``opening`` and ``closing``; other columns are stored as response metadata.
    ``elements`` has the JSON ``text`` and the sort key ``rank``. An element may be split at commas into several
    rows, which are indexed by ``part`` and share a rank unique to that element.
    """
    stacked_envelope = F.stack(
        F.lit(2), F.lit(_OPENING).cast("bigint"), "opening", F.lit(_CLOSING), "closing"
    )
    envelope_chunks = envelopes.select(
        "*", stacked_envelope.alias("position", "text")
    ).drop("opening", "closing")
    delimited_text = F.concat(
        F.when(F.col("position") > 1, ",").otherwise(""), "text"
    ).alias("text")
    parts = (
        elements
        if "part" in elements.columns
        else elements.withColumn("part", F.lit(0).cast("bigint"))
    )
    element_chunks = with_row_number(parts, keys, ["rank", "part"]).select(
        *keys, "position", "part", delimited_text
    )
    envelope_chunks.unionByName(element_chunks, allowMissingColumns=True).write.parquet(
        folder
    )


def read_responses(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read one row per JSON ``element``, with its ``position``, the response metadata and the ``envelope``.

    The envelope is the response without its elements. An empty response yields one row with a null element and
    position. Subdirectories are read recursively.
    """
    chunks = spark.read.option("recursiveFileLookup", True).parquet(folder)
    is_envelope = F.col("position").isin(_OPENING, _CLOSING)
    envelope = F.concat(
        F.min_by("text", "position"), F.max_by("text", "position")
    ).alias("envelope")
    envelopes = (
        chunks.where(is_envelope)
        .groupBy(*chunks.drop("position", "part", "text").columns)
        .agg(envelope)
    )
    element_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "text")))["text"], ""
    )
    elements = chunks.where(~is_envelope).groupBy(
        *keys, (F.col("position") - F.col("part")).alias("position")
    )
    elements = elements.agg(F.ltrim(element_text, F.lit(",")).alias("element"))
    return elements.join(envelopes, list(keys)).unionByName(
        envelopes.join(elements.where(F.col("position") == 1), list(keys), "left_anti"),
        allowMissingColumns=True,
    )

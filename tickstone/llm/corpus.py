"""Shared helpers for corpus operators: whitespace patterns, row keys and materialised intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.operators.selection import can_broadcast
from tickstone.session import configure, materialize

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

ROW_KEY_TYPE = "struct<doc_id: long, content: long>"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Memory used per key while building a broadcast table.
_BYTES_PER_KEY = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def row_key(*extra_cols: Column | str) -> Column:
    """Build a key for joining results back to their source rows, even when ids are null or not unique."""
    # Use nullable fields to match materialised keys. Otherwise a join would add a cast and reshuffle the texts.
    return F.struct("doc_id", F.xxhash64(sanitize_text(), *extra_cols)).cast(
        ROW_KEY_TYPE
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and full sanitised ``text`` of each row."""
    return docs.select(row_key().alias("key"), sanitize_text().alias("text"))


def with_excerpts(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``text`` to the materialised ``ranges``: bytes ``start`` to ``end`` of the document matching ``key``.

    Each text is shuffled at most once. If the requested ids fit the broadcast budget, only their texts are shuffled.
    """
    id_hashes = stored(
        ranges.select(F.xxhash64("key.doc_id").alias("id_hash")).distinct()
    )
    if can_broadcast(docs.sparkSession, id_hashes.count() * _BYTES_PER_KEY):
        hashed_docs = docs.select(
            "doc_id", "text", F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash")
        )
        docs = hashed_docs.join(F.broadcast(id_hashes), "id_hash", "left_semi")
    ranges_by_key = ranges.groupBy("key").agg(
        F.collect_list(F.struct(*ranges.drop("key").columns)).alias("ranges")
    )
    joined = select_keyed_texts(docs).dropDuplicates(["key"]).join(ranges_by_key, "key")
    exploded = joined.withColumn("text", F.col("text").cast("binary")).select(
        "key", "text", F.inline("ranges")
    )
    start = F.col("start").cast("int")
    end = F.col("end").cast("int")
    return exploded.withColumn("text", F.substring("text", start + 1, end - start))


def lookup_rows(docs: DataFrame, selections: DataFrame, key: Column) -> DataFrame:
    """Join ``selections`` to ``docs`` on ``key``, adding the matching document as a ``row`` struct.

    Rows with the same key are interchangeable, so ``docs`` is deduplicated to one arbitrary row per key.
    """
    keyed_rows = docs.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_rows.join(selections, "key")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``.

    ``keep_flags`` must contain every row's ``key`` and flag each key as kept at most once.

    If the keys of the dropped rows fit the broadcast budget, a broadcast anti join removes them. In that case,
    only duplicate rows that retain one copy are shuffled.
    """
    keep_flags = stored(keep_flags.select("key", "kept"))
    kept_keys = keep_flags.where("kept").select("key")
    dropped_keys = keep_flags.where(~F.col("kept")).select("key")
    if not can_broadcast(docs.sparkSession, dropped_keys.count() * _BYTES_PER_KEY):
        return lookup_rows(docs, kept_keys, row_key()).select("row.*")
    keyed_rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    result = keyed_rows.join(F.broadcast(dropped_keys), "key", "left_anti")
    duplicate_keys = stored(
        kept_keys.join(F.broadcast(dropped_keys), "key", "left_semi")
    )
    if not duplicate_keys.isEmpty():
        result = result.union(
            keyed_rows.join(
                F.broadcast(duplicate_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return result.select("row.*")


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and have Spark clean up the upstream shuffle files.

    The table survives executor loss, and a job only needs enough disk for its largest step, not all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

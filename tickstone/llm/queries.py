"""Predefined corpus queries that take ``(spark, data_dir)`` and read the ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.llm import text_measures
from tickstone.llm.corpus import read_table, stored, sanitize_text
from tickstone.llm.encoding import resolve_vocabulary_path
from tickstone.llm.exact_dedup import find_exact_duplicates
from tickstone.llm.filter_audit import audit_filters
from tickstone.llm.mixing import plan_mix
from tickstone.llm.near_duplicates import jaccard_join
from tickstone.llm.packing import pack_documents
from tickstone.llm.passages import OWN_WINDOWS, remove_repeated_passages
from tickstone.llm.piece_coding import encode_and_decode
from tickstone.llm.quality import REPETITIVE, TOO_SHORT, check_quality
from tickstone.llm.screening import (
    compute_document_stats,
    standard_filters,
    with_label_flags,
)
from tickstone.llm.secret_scan import BASE_KINDS, scan_secrets
from tickstone.llm.sharding import shard_rows
from tickstone.llm.token_counts import count_tokens
from tickstone.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

CONTEXT_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARDS = 16
# One-letter codes for the standard filters in the audit output, in definition order.
FILTER_LETTERS = "ABCDE"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``: all base kinds, plus other findings that are live or shared.

    The ``source`` column identifies a repository, either as ``owner/name`` or by owner alone.
    """
    source = F.col("source")
    base_names = [kind.name for kind in BASE_KINDS]
    scanned_df = scan_secrets(
        _read_documents(spark, data_dir), source, F.substring_index(source, "/", 1)
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    reported = F.filter(
        "findings",
        lambda finding: finding.kind.isin(base_names)
        | finding.verdict.isin("live", "shared"),
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_findings("kind", *base_names)), 256).alias(
            "base_sha256"
        ),
        format_spans(reported).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example", "placeholder")).alias(
            "example_spans"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out of training."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, train_standard_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix from :func:`plan_standard_mix`."""
    plan_df = plan_standard_mix(_read_documents(spark, data_dir))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and token id checksum of each document chunk from :func:`pack_standard_sequences`."""
    return pack_standard_sequences(_read_documents(spark, data_dir)).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to :data:`SHARDS` shards balanced by row count, co-locating identical texts."""
    text = sanitize_text()
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    stats_df = stored(
        _read_documents(spark, data_dir).select(
            "doc_id", size, checksum, F.sha2(text, 256).alias("digest")
        )
    )
    sharded_df = shard_rows(stats_df, "digest", SHARDS)
    # Adding a shard would change every shard's quota, so a row has no single target and grown_shard is null.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag token counts above :data:`CONTEXT_LIMIT`."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), resolve_vocabulary_path("byte_bpe_50k.json")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    report = [
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    ]
    n_words = F.col("n_words")
    base_failed = TOO_SHORT.rejects(n_words) | REPETITIVE.rejects(
        F.col("n_repeat_words"), n_words
    )
    quality_df = check_quality(_read_documents(spark, data_dir), report=report)
    return quality_df.select(
        "doc_id",
        *(measure.__name__ for measure in report),
        base_failed.alias("base_failed"),
        "kept",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words and return each document's text and removed spans.

    ``has_repeats`` is true if a duplicate paragraph or a passage from another document was removed. ``loops`` is
    true if the document repeats its own word sequences, which is typical of spam.
    """
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    pass_names = F.flatten("removed.found_by")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.exists(pass_names, lambda name: name != OWN_WINDOWS).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
        F.array_contains(pass_names, OWN_WINDOWS).alias("loops"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and identify the document to keep in each group."""
    groups_df = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and hashes of its ids and decoded text."""
    decoded_df = encode_and_decode(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path("piece_bpe_32k.model"),
        add_end=True,
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents removed per language, overall and by label, for every ordering of the five standard filters."""
    stats_df = compute_document_stats(_read_documents(spark, data_dir), F.col("lang"))
    filters = dict(zip(FILTER_LETTERS, standard_filters().values(), strict=True))
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    audit_df = audit_filters(
        with_label_flags(stats_df, read_table(spark, data_dir, "labels")),
        filters,
        F.col("part"),
        losses,
    )
    order = F.array_join("filter_order", "").alias("filter_order")
    return audit_df.select(
        "part",
        order,
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *losses,
        "shapley",
    )


def train_standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 20% holdout set."""
    return train_toxicity(docs, labels.where(~_is_held_out()))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus size, with weights cycling through 3, 1 and 2 and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def pack_standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of :data:`SEQUENCE_TOKENS` word-BPE tokens, with ids and a checksum per chunk."""
    chunks_df = pack_documents(
        docs,
        resolve_vocabulary_path("word_bpe_49k.json"),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

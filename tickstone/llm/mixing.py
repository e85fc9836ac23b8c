"""Weighted source mixing: decide how much of each document a training run samples, and how many times.

Planning uses only word counts. Sources are never collected to the driver, so there can be millions of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm.corpus import (
    WHITESPACE,
    NON_WHITESPACE,
    lookup_rows,
    row_key,
    stored,
    sanitize_text,
)
from tickstone.llm.grouping import salted_join, with_row_index, with_prefix_sum

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words the mix samples from each row, including repeats.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list assigned
    round-robin to the sources in code-point order, null last. The total budget, ``volume`` times the corpus
    word count, is allocated by weight. Each source is capped at ``max_epochs`` times its own word count, and
    the excess is redistributed to the other sources by weight.

    Each source is repeated for as many full epochs as its target allows. For the remainder, its documents are
    ordered by a seeded hash and truncated where their running total reaches the target, rounded to a whole word.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and the row's
    ``key``. A null source is treated like any other source, and a text without words has size 0. Duplicate
    rows and rows with a null id are each counted. The result does not depend on the input's partitioning.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "the volume must not be negative, and at least one epoch must be allowed"
        )
    word_count = F.regexp_count(sanitize_text(), F.lit(f"{NON_WHITESPACE}+")).cast(
        "long"
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(
        F.isnull("source").alias("unnamed"),
        F.col("source").cast("string").alias("source"),
    )
    sizes_df = stored(
        docs.select(
            row_key("source").alias("key"),
            source_key.alias("origin"),
            word_count.alias("size"),
        )
    )
    sources_df = stored(
        _with_weights(
            sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
        )
    )

    hashed_df = sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    cumulative_df = with_prefix_sum(
        hashed_df, ["origin"], ["draw", "key"], F.col("size"), "before"
    )
    joined_df = salted_join(
        stored(cumulative_df),
        _with_targets(sources_df, volume, max_epochs),
        "origin",
        "draw",
    )

    budget = F.round("target").cast("long")
    words_per_epoch = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, words_per_epoch)
    partial_epoch_words = F.least(
        "size", F.greatest(budget % words_per_epoch - F.col("before"), F.lit(0))
    )
    sampled_words = full_epochs * F.col("size") + partial_epoch_words
    return joined_df.select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs`` and one row for each time ``plan`` samples a document.

    Repeats keep their ``doc_id``. At most one row per source is truncated, after the last word of the budget;
    its ``n_chars`` is updated if that column exists. Texts without words are dropped.
    """
    word_count = F.col("size")
    sampled_words = F.col("taken")
    sampled_df = lookup_rows(
        docs,
        plan.where(sampled_words > 0).select("key", word_count, sampled_words),
        row_key("source"),
    )
    remaining_words = sampled_words - F.col("used")
    epochs_df = sampled_df.withColumn(
        "used", F.explode(F.sequence(F.lit(0), sampled_words - 1, word_count))
    )
    truncated_text = F.regexp_substr(
        "row.text",
        F.format_string(
            rf"\A(?:{WHITESPACE}*+{NON_WHITESPACE}++){{%d}}+", remaining_words
        ),
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    return epochs_df.select(
        F.when(remaining_words < word_count, truncated_row)
        .otherwise(F.col("row"))
        .alias("row")
    ).select("row.*")


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weights_df = sources_df.sparkSession.createDataFrame(
            list(zip(weights, values)), "name string, weight double"
        )
        joined_df = sources_df.join(
            weights_df, F.col("origin.source").eqNullSafe(F.col("name")), "left"
        )
        return joined_df.drop("name").fillna({"weight": 0.0})
    indexed_df = with_row_index(sources_df, [], ["origin"], "turn")
    return indexed_df.withColumn(
        "weight", F.lit(values)[(F.col("turn") % len(values)).cast("int")]
    ).drop("turn")


def _with_targets(sources_df: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until uncapped sources absorb the remaining budget."""
    word_cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (word_cap <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(word_cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight

"""Map rare spelling variants to much more frequent words at edit distance 1."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm.corpus import row_key, stored, sanitize_text
from tickstone.llm.edit_neighbours import CELL_WORDS, find_one_edit_pairs
from tickstone.llm.grouping import salted_join

# ASCII letters plus the Latin-1 range that contains the accented letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate rows and rows with a null id are processed normally.
    """
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    token = F.col("run")
    # ``lower`` is much faster than ``translate``, but would also lowercase accented letters.
    is_ascii = F.octet_length(token) == F.char_length(token)
    word = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is the number of qualifying words at edit distance 1 (one code
    point inserted, deleted or substituted). ``form`` is the most frequent of these, with ties broken by code point
    order, provided its frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms and identifies the group. A word without a form is its own root.

    Null and empty words are ignored, words are compared without truncation, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be more frequent than its variant, so dominance {dominance} is too low"
        )
    eligible = occurrences.select("word").where(
        F.char_length("word") >= max(min_length, 1)
    )
    words = stored(
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )

    symmetric = F.stack(
        F.lit(2), "word", "other", "other_n", "other", "word", "n"
    ).alias("word", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near", "near_n")).alias(
        "best"
    )
    neighbours = (
        find_one_edit_pairs(words, cell_words)
        .select(symmetric)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best)
    )
    form = F.when(F.col("best.near_n") >= dominance * F.col("n"), F.col("best"))
    variants = stored(
        words.join(neighbours, "word", "left")
        .select(
            "word",
            form["near"].alias("form"),
            "n",
            "n_near",
            form["near_n"].alias("form_n"),
        )
        .fillna(0, "n_near")
    )
    with_roots = variants.join(_find_roots(variants), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, target_col: str = "form"
) -> DataFrame:
    """Replace each word that has a form in the materialized ``variants`` with its ``target_col`` (form or root).

    Uppercase and capitalized words keep their casing. All other text and columns are unchanged, and null texts
    stay null. Duplicate rows and rows with a null id are processed normally. Each text is joined only to the
    replacements it needs, so the vocabulary can be arbitrarily large.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    doc_words = stored(
        word_occurrences(keyed, min_length=1).distinct().toDF("key", "word")
    )
    changes = variants.where(F.col("form").isNotNull()).select(
        "word", F.col(target_col).alias("replacement")
    )
    doc_changes = salted_join(doc_words, changes, "word", "key").groupBy("key")
    doc_changes = doc_changes.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "replacement"))).alias(
            "changes"
        )
    )
    wrapped = docs.select(
        row_key().alias("key"),
        F.struct("*").alias("row"),
        sanitize_text().alias("text"),
    )
    normalized = F.arrow_udf(_replace_words, "string")(
        F.when(F.isnotnull("changes"), F.col("text")), "changes"
    )
    updated_row = F.col("row").withField("text", F.coalesce(normalized, "row.text"))
    return (
        wrapped.join(doc_changes, "key", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _replace_words(texts: pa.Array, changes: pa.Array) -> pa.Array:
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)

    def rewrite_text(text: str, replacements: dict[str, str]) -> str:
        def replace_match(match: re.Match) -> str:
            replacement = replacements.get(match[0].translate(lowercase_table))
            return (
                match[0] if replacement is None else _match_case(match[0], replacement)
            )

        return re.sub(f"{LETTER_PATTERN}+", replace_match, text)

    pairs = zip(texts.to_pylist(), changes.to_pylist(), strict=True)
    return pa.array(
        [text and rewrite_text(text, dict(entries)) for text, entries in pairs],
        pa.string(),
    )


def _match_case(original: str, replacement: str) -> str:
    if original.isupper():
        return replacement.upper()
    return (
        replacement[0].upper() + replacement[1:]
        if original[0].isupper()
        else replacement
    )


def _find_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling.

    Frequencies grow geometrically along a chain, so even very large corpora converge in a few passes.
    """
    links = variants.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = stored(
            salted_join(links, links.toDF("root", "further"), "root", "word", "left")
        )
        links = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.where(F.col("further").isNotNull()).isEmpty():
            return links

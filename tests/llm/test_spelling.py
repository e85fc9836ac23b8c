"""All misspellings in this file are intentional test data."""

import random
import re
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
import pytest

from tests.llm.building import EDGE_CASE_ROWS, documents, normalize_row_order
from tickstone.llm.edit_neighbours import find_one_edit_pairs
from tickstone.llm.kd_tree import KdTree
from tickstone.llm.spelling import group_variants, normalize_spelling, word_occurrences


def extract_words(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_variants(occurrences, min_length=6, min_count=5, dominance=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def collect_pairs(batches):
    return sorted(
        pair
        for query_indices, match_indices in batches
        for pair in zip(query_indices.tolist(), match_indices.tolist(), strict=True)
    )


def test_corpus_matches_reference(spark, corpus):
    occurrences = word_occurrences(documents(spark, corpus.items()), min_length=4)
    expected = reference_spelling_variants(
        (word for text in corpus.values() for word in extract_words(text)), 4, 12
    )
    assert any(form and root != form for _, form, root, *_ in expected)
    assert normalize_row_order(
        group_variants(occurrences, 4, 12, cell_words=40).collect()
    ) == normalize_row_order(expected)


def test_thresholds_ties_and_long_chains(spark):
    chain = {"abcdefghijklm"[: 6 + step]: 2**step for step in range(1, 7)}
    counts = {
        "zzzzzz": 2,
        "zzzzzé": 4,
        "zzzzzy": 4,
        "qqqqqq": 3,
        "qqqqqr": 5,
        "qqqqq": 99,
        "qqqqrq": 1,
        "bacdefg": 2,
    }
    occurrences = list(Counter(counts | chain).elements())
    occurrences_df = spark.createDataFrame(
        [(word, 0) for word in [*occurrences, None, ""]], "word string, n int"
    )
    result = {
        row.word: row
        for row in group_variants(occurrences_df, min_count=2, dominance=2).collect()
    }
    assert normalize_row_order(result.values()) == normalize_row_order(
        reference_spelling_variants(occurrences, 6, 2, 2)
    )
    assert (result["zzzzzz"].form, result["qqqqqq"].form, result["bacdefg"].n_near) == (
        "zzzzzy",
        None,
        0,
    )
    assert result["abcdefg"].root == "abcdefghijkl"


@pytest.mark.parametrize(
    ("cell_words", "sample_words"), [(10_000, 10_000), (16, 10_000), (16, 30)]
)
def test_pairs_are_independent_of_cell_and_sample_size(
    spark, use_settings, cell_words, sample_words
):
    use_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    dense_words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ]
    anagrams = [
        "".join(letters) for last in "x😀" for letters in permutations(f"rstò{last}")
    ]
    vocabulary = [
        *dense_words,
        *anagrams,
        "c" * 300,
        "c" * 301,
        "c" * 150 + "d" + "c" * 150,
        "c" * 303,
    ]
    words_df = spark.createDataFrame(
        [(word, len(word)) for word in vocabulary], "word string, n long"
    )
    pairs = find_one_edit_pairs(words_df, cell_words, sample_words).collect()
    assert all(
        (pair.n, pair.other_n) == (len(pair.word), len(pair.other)) for pair in pairs
    )
    expected = sorted(
        sorted(pair) for pair in combinations(vocabulary, 2) if is_one_edit_apart(*pair)
    )
    assert sorted(sorted((pair.word, pair.other)) for pair in pairs) == expected


@pytest.mark.parametrize(("surplus", "shortfall"), [(0, 0), (1, 0), (1, 1)])
def test_range_search_matches_full_scan_and_prunes_most_leaves(surplus, shortfall):
    points, queries = (
        np.random.default_rng(5).poisson(0.8, (2, 2000, 10)).astype(np.uint8)
    )
    tree = KdTree(points, leaf_size=4)
    differences = queries[:, None].astype(np.int8) - points.astype(np.int8)
    in_range = (differences.clip(0).sum(axis=2) <= surplus) & (
        (-differences).clip(0).sum(axis=2) <= shortfall
    )
    assert collect_pairs(
        tree.points_near(queries, surplus, shortfall)
    ) == collect_pairs([np.nonzero(in_range)])
    assert (
        len(collect_pairs(tree.leaves_near(queries, surplus, shortfall)))
        < len(queries) * len(points) / 4 / 10
    )


def test_covering_tree_maps_any_vector_to_exactly_one_leaf():
    rng = np.random.default_rng(6)
    tree = KdTree(
        rng.poisson(1, (300, 6)).astype(np.uint8), leaf_size=10, covering=True
    )
    unseen_vectors = rng.choice([0, 1, 2, 9, 255], (500, 6)).astype(np.uint8)
    assert [
        query_index
        for query_index, _ in collect_pairs(tree.leaves_near(unseen_vectors, 0, 0))
    ] == list(range(500))


def test_edge_case_rows_match_reference(spark):
    long_word = "".join(random.Random(2).choices("abcdefgh", k=20_000))
    rows = [
        *EDGE_CASE_ROWS,
        (9, "ÉCLAIRS Éclairs éclairs éclairs, a×b÷cd a×b÷cd1Āwordless wordless", "a"),
    ]
    rows.append((10, f"{long_word} {long_word[:777] + long_word[778:]} " * 2, None))
    expected = reference_spelling_variants(
        (word for row in rows for word in extract_words(row[1])), min_count=2
    )
    assert {"Éclairs", "éclairs", "a×b÷cd", "wordless", long_word} <= {
        row[0] for row in expected
    }
    result = group_variants(word_occurrences(documents(spark, rows)), min_count=2)
    assert normalize_row_order(result.collect()) == normalize_row_order(expected)


@pytest.mark.parametrize(("to", "furthest"), [("form", "gardon"), ("root", "garden")])
def test_normalization_preserves_case_and_changes_only_variants(spark, to, furthest):
    variant_rows = [
        ("garden", None, "garden"),
        ("gardon", "garden", "garden"),
        ("gärdon", "gardon", "garden"),
    ]
    variants_df = spark.createDataFrame(
        variant_rows, "word string, form string, root string"
    )
    input_text = "😀 Gardon, GARDON;gardon2 gardons GARDEN gärdon"
    expected_text = f"😀 Garden, GARDEN;garden2 gardons GARDEN {furthest}"
    input_df, expected_df = (
        documents(spark, [*EDGE_CASE_ROWS, (7, text), (7, text), (None, text)])
        for text in (input_text, expected_text)
    )
    assert normalize_row_order(
        normalize_spelling(input_df, variants_df, to).collect()
    ) == normalize_row_order(expected_df.collect())


def test_empty_input_and_invalid_arguments(spark):
    empty_df = word_occurrences(documents(spark, []))
    assert group_variants(empty_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_variants(empty_df, dominance=1)

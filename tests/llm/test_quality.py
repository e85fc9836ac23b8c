from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_row_order,
    words,
)
from tickstone.llm import queries, text_measures
from tickstone.llm.quality import (
    RULES,
    TOO_SHORT,
    Profile,
    Rule,
    check_quality,
    order_rules,
    profile_rules,
    run_cascade,
)

BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FRAGMENTS = [
    "a ",
    "a a a a ",
    "b c d e f g h ",
    "É ",
    "\n",
    "\n",
    " ",
    "\r",
    "\x0b",
    "\x1c",
    "\u00a0",
    "<#",
    "😀",
]


def reference_quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_shouted_words": sum(map(str.isupper, tokens)),
        "n_stuttered_words": sum(
            previous == current for previous, current in pairwise(tokens)
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def passes_quality_rules(measures):
    return not any(
        rule.rejects(*(measures[measure.__name__] for measure in rule.needs))
        for rule in RULES
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_all_measures_match_reference(texts):
    expected = [reference_quality_measures(text) for text in texts]
    batch_slice = pa.array(["before", *texts, "after"])[1:-1]
    for name in expected[0]:
        assert getattr(text_measures, name)(batch_slice).tolist() == [
            measures[name] for measures in expected
        ]


def test_corpus_matches_reference_and_labels(spark, corpus_dir, corpus, corpus_labels):
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    assert len(verdicts) == len(corpus)
    for row in verdicts:
        measures = reference_quality_measures(corpus[row.doc_id])
        base_failed = (
            measures["n_words"] < 20
            or 100 * measures["n_repeat_words"] > 30 * measures["n_words"]
        )
        assert row[1:] == (
            *map(measures.get, BASE_MEASURES),
            base_failed,
            passes_quality_rules(measures),
        )
    labelled_rows = [
        row for row in verdicts if row.doc_id in corpus_labels and not row.base_failed
    ]
    assert (
        np.mean(
            [
                row.kept
                for row in labelled_rows
                if corpus_labels[row.doc_id]["quality"] == 1
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for row in labelled_rows
                if corpus_labels[row.doc_id]["quality"] == 0
            ]
        )
        < 0.1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_match_reference(spark, rows):
    verdicts = check_quality(documents(spark, rows)).select("doc_id", "kept")
    assert normalize_row_order(verdicts.collect()) == normalize_row_order(
        (doc_id, passes_quality_rules(reference_quality_measures(text)))
        for doc_id, text, _ in rows
    )


def test_profile_counts_each_combination_of_failures(spark):
    texts = [
        "short",
        "short",
        "SHORT",
        generate_text(1, 40),
        generate_text(2, 40).upper(),
    ]
    profile = profile_rules(
        documents(spark, list(enumerate(texts))), RULES, sample_rows=100
    )
    failure_counts = {
        " ".join(sorted(failed_rules)): count
        for failed_rules, count in profile.rows.items()
    }
    assert failure_counts == {
        "too_short": 2,
        "shouting too_short": 1,
        "": 1,
        "shouting": 1,
    }
    assert min(profile.seconds.values()) > 0


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    low_cost = text_measures.n_words
    medium_cost = text_measures.n_lines
    high_cost = text_measures.n_repeat_words
    measure_by_rule = {
        "costly": high_cost,
        "shadowed": medium_cost,
        "broad": low_cost,
        "rides_along": low_cost,
    }
    rules = [Rule(name, (measure,), bool) for name, measure in measure_by_rule.items()]
    failure_counts = {
        ("broad", "shadowed"): 40,
        ("broad",): 10,
        ("costly",): 60,
        ("rides_along",): 1,
    }
    profile = Profile(
        {low_cost: 1.0, medium_cost: 2.0, high_cost: 10.0},
        {frozenset(names): count for names, count in failure_counts.items()},
    )
    assert [rule.name for rule in order_rules(rules, profile)] == [
        "broad",
        "rides_along",
        "costly",
        "shadowed",
    ]
    assert order_rules(rules, profile, free=[high_cost])[0].name == "costly"


def test_cascade_short_circuits_on_rejected_texts(spark):
    def fail_on_rejected_text(texts):
        if "short" in texts.to_pylist():
            raise ValueError("measured a rejected text")
        return np.zeros(len(texts), int)

    docs = documents(spark, [(1, "short"), (2, generate_text(1, 40))]).coalesce(1)
    verdicts = run_cascade(
        docs,
        [TOO_SHORT, Rule("picky", (fail_on_rejected_text,), lambda values: values > 0)],
    )
    assert normalize_row_order(verdicts.collect()) == [
        (1, "too_short", False),
        (2, None, True),
    ]

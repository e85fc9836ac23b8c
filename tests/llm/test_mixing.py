from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_row_order,
    words,
)
from tickstone.llm import queries
from tickstone.llm.mixing import apply_mix, plan_mix

SOURCES = ["Zulu", "alpha", "～", "😀", None, "", "hot", "hot", "hot", "hot"]
ROWS = [(100 + i, generate_text(i, 1 + i % 37), SOURCES[i % 10]) for i in range(300)]


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def sum_by_source(pairs):
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


def assert_meets_targets(plan):
    sizes = sum_by_source((row.source, row.size) for row in plan)
    targets = reference_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    for source, sampled_words in sum_by_source(
        (row.source, row.taken) for row in plan
    ).items():
        assert abs(sampled_words - targets[source]) <= 0.5
    assert (
        max(
            sum_by_source(
                (row.source, row.taken % max(row.size, 1) > 0) for row in plan
            ).values()
        )
        == 1
    )


def test_corpus_mix_meets_target_word_counts(spark, corpus_dir, corpus):
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words(text)) for doc_id, text in corpus.items()
    }
    assert_meets_targets(plan)


def test_sampling_cutoff_matches_running_sum_in_hash_order(spark, scattered):
    docs = documents(spark, ROWS)
    hash_by_id = dict(
        docs.select(
            "doc_id", F.xxhash64(F.lit(0), "doc_id", F.xxhash64("text", "source"))
        ).collect()
    )
    sizes = sum_by_source((source, len(words(text))) for _, text, source in ROWS)
    remaining = {
        source: int(target + Fraction(1, 2))
        for source, target in reference_targets(sizes).items()
    }
    sampled_words = Counter()
    for doc_id, text, source in 2 * sorted(ROWS, key=lambda row: hash_by_id[row[0]]):
        num_words = min(len(words(text)), remaining[source])
        sampled_words[doc_id] += num_words
        remaining[source] -= num_words
    assert {
        row.doc_id: row.taken for row in queries.plan_standard_mix(docs).collect()
    } == dict(sampled_words)


def test_plan_with_skewed_source_is_independent_of_partitioning(spark, scattered):
    rows = [*ROWS, (999, "", "wordless")]
    plan = queries.plan_standard_mix(documents(spark, rows)).collect()
    assert_meets_targets(plan)
    assert normalize_row_order(plan) == normalize_row_order(
        queries.plan_standard_mix(documents(spark, rows[::-1]).repartition(3)).collect()
    )


def test_supports_explicit_weights_and_multiple_epochs(spark):
    plan = plan_mix(
        documents(spark, ROWS), {"alpha": 3, None: 1}, volume=0.5, max_epochs=9
    ).collect()
    total_words = sum(row.size for row in plan)
    sampled_words = +sum_by_source((row.source, row.taken) for row in plan)
    assert sampled_words == pytest.approx(
        {"alpha": total_words * 3 / 8, None: total_words / 8}, abs=0.5
    )


def test_apply_mix_matches_planned_word_counts_on_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan_df = queries.plan_standard_mix(docs)
    plan = plan_df.collect()
    mixed_df = apply_mix(docs, plan_df)
    assert len(plan) == len(EDGE_CASE_ROWS) and mixed_df.dtypes == docs.dtypes
    assert_meets_targets(plan)
    rows = mixed_df.collect()
    assert sum_by_source((r.source, len(words(r.text))) for r in rows) == sum_by_source(
        (r.source, r.taken) for r in plan
    )
    for row in rows:
        assert any(
            row.doc_id == doc_id and text.startswith(row.text)
            for doc_id, text, _ in EDGE_CASE_ROWS
        )
        assert (row.n_chars, row.taken) == (len(row.text), "mine")


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, queries.plan_standard_mix(docs)).isEmpty()

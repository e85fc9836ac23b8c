"""Tests for toxicity training and scoring. All insults in this file are synthetic."""

import math
import re
from itertools import groupby, pairwise, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_row_order,
)
from tickstone.llm import crf, queries
from tickstone.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["zorkwit", "zorkhead", "zorkface", "vexnob"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(number):
    return f"{generate_text(number, 30)} {INSULTS[number % 4]} {generate_text(-number, 30)} {INSULTS[number // 4 % 4]}."


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, insulting(doc_id) if doc_id % 5 == 0 else generate_text(doc_id, 60))
        for doc_id in range(100, 400)
    ]
    return documents(spark, [*rows, *EDGE_CASE_ROWS]), [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    docs_df, labels = training
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (6, 0),
        (6, 0),
        (8, 0),
        (12345, 1),
    ]
    return queries.train_standard_toxicity_model(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(cohesion):
    emissions = np.random.default_rng(1).normal(0, 3, 21)
    bounds = np.array([0, 0, 1, 8, 8, 10, 21])
    token_marginals, pair_marginals = crf.forward_backward(emissions, cohesion, bounds)
    for start, end in pairwise(np.unique(bounds)):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tags * np.pad(tags, [(0, 0), (1, 0)])[:, :-1]
        weights = np.exp(tags @ emissions[start:end] + cohesion * pairs.sum(axis=1))
        assert token_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pair_marginals[start:end] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_long_sequence_with_extreme_emissions_does_not_overflow():
    token_marginals, _ = crf.forward_backward(
        np.repeat([900.0, -900.0], 200_000), 5.0, np.array([0, 400_000])
    )
    assert token_marginals.round().tolist() == [1] * 200_000 + [0] * 200_000


def test_crf_learns_word_is_toxic_only_next_to_insult():
    neutral, insult, context_dependent = range(3)
    words = np.tile(
        [neutral, context_dependent, neutral, insult, context_dependent, neutral], 50
    )
    tags = np.tile([False, False, False, True, True, False], 50)
    bounds = np.arange(0, 301, 6)
    weights, bias, cohesion = crf.fit(
        np.arange(3)[:, None], words, tags, bounds, ridge=0.03, steps=60
    )
    assert (
        (crf.forward_backward(bias + weights[words], cohesion, bounds)[0] > 0.5) == tags
    ).all()


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_held_out_predictions_meet_minimum_f1(spark, corpus_dir, scale, least_f1):
    dataset_dir = Path(corpus_dir).with_name(scale)
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    }
    scores = queries.toxicity_scores(spark, str(dataset_dir)).collect()
    for row in scores:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert 2 * outcomes.count((1, 1)) / np.sum(outcomes) >= least_f1


def test_held_out_labels_do_not_leak_into_training(spark, training):
    docs_df, labels = training
    flipped_labels = [
        (doc_id, toxic ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in labels
    ]
    models = [
        queries.train_standard_toxicity_model(
            docs_df, spark.createDataFrame(rows, LABELS_SCHEMA)
        )
        for rows in (labels, flipped_labels)
    ]
    assert models[0] == models[1] != ToxicityModel()


def test_toxic_spans_use_code_point_offsets(spark, model):
    texts = [
        "zorkwit",
        "😀 é “Zorkhead, VEXNOB” and zorkwit",
        f"{EDGE_CASE_ROWS[-1][1]} vexnob",
    ]
    scores = score_toxicity(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    ).collect()
    span_texts = [
        [texts[row.doc_id][start:end] for start, end in row.spans] for row in scores
    ]
    assert span_texts == [["zorkwit"], ["Zorkhead, VEXNOB", "zorkwit"], ["vexnob"]]


def test_word_sharing_prefix_with_single_insult_is_not_flagged(spark, training):
    docs_df, labels = training
    cooccurrence_df = documents(
        spark, [(doc_id, f"{insulting(doc_id)} vexing") for doc_id in (1000, 1001)]
    )
    trained_model = train_toxicity(
        docs_df.union(cooccurrence_df),
        spark.createDataFrame([*labels, (1000, 1), (1001, 1)], LABELS_SCHEMA),
    )
    assert (
        score_toxicity(documents(spark, [(1, "vexing vexing vexing")]), trained_model)
        .first()
        .spans
        == []
    )


def test_span_annotations_train_full_phrase_and_override_cues(spark):
    rows, labels = [], []
    for doc_id in range(100, 300):
        toxic = doc_id % 4 == 0
        prefix = f"😀 {generate_text(doc_id, 20)} utter {generate_text(-doc_id, 20)} "
        rows.append((doc_id, prefix + "utter zorkwit, says quillby" * toxic))
        invalid_spans = [None, (None, 9), (5, 5), (-7, 0), (10**6, 10**7)]
        labels.append(
            (
                doc_id,
                int(toxic),
                (
                    [(len(prefix) + 1, len(prefix) + 14), *invalid_spans]
                    if toxic
                    else None
                ),
            )
        )
    edge_case_labels = [
        (1, 1, [(0, 5)]),
        (7, 1, [(0, 50)]),
        (6, 0, [(0, 50)]),
        (None, 1, [(0, 50)]),
        labels[0],
    ]
    annotated_df = spark.createDataFrame(
        labels + edge_case_labels,
        f"{LABELS_SCHEMA}, marked array<struct<start: long, end: long>>",
    )
    trained_model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS[:-1]),
        annotated_df,
        cues=["quillby$"],
        spans="marked",
    )
    text = "an utter delight, says quillby, the utter zorkwit"
    prediction = score_toxicity(documents(spark, [(1, text)]), trained_model).first()
    assert [text[start:end] for start, end in prediction.spans] == [
        "utter zorkwit"
    ] and prediction.score > 0.5
    assert {feature for feature in trained_model.features if feature.endswith("$")} == {
        "utter$",
        "zorkwit$",
    }


def test_falls_back_to_cues_for_documents_without_span_annotations(spark, training):
    docs_df, labels = training
    unannotated_df = spark.createDataFrame(
        [(*label, []) for label in labels],
        f"{LABELS_SCHEMA}, marked array<struct<start: long, end: long>>",
    )
    trained_model = train_toxicity(
        docs_df, unannotated_df, cues=["zork"], spans="marked"
    )
    assert (
        trained_model
        == train_toxicity(docs_df, unannotated_df, cues=["zork"])
        != ToxicityModel()
    )


def phrase_text(number):
    """Generate text containing both words of a toxic phrase; they form the phrase only in every fourth text."""
    middle = "Soak, head!" if number % 4 == 0 else "head soak"
    return f"{generate_text(number, 20)} soak {generate_text(-number, 9)} {middle} {generate_text(number + 0.5, 9)} head"


@pytest.fixture(scope="module")
def phrase_model(spark):
    rows = [
        (doc_id, insulting(doc_id) if doc_id % 40 == 0 else phrase_text(doc_id))
        for doc_id in range(1000)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    return queries.train_standard_toxicity_model(documents(spark, rows), labels_df)


def test_learns_toxic_phrase_of_benign_words_from_document_labels(spark, phrase_model):
    unseen_rows = [(doc_id, phrase_text(doc_id)) for doc_id in range(1000, 1100)]
    split_phrase_rows = [(1101, "let it soak"), (1102, "head first")]
    scores = score_toxicity(
        documents(spark, unseen_rows + split_phrase_rows).coalesce(1), phrase_model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scores)
    assert {
        phrase_text(row.doc_id)[start:end] for row in scores for start, end in row.spans
    } == {"Soak, head"}


def reference_prediction(text, model):
    """Compute the score and toxic spans with the standard token-by-token forward-backward algorithm."""
    tokens = list(re.finditer(r"[^\W_]+", text))
    weights = dict(zip(model.features, model.weights, strict=True))
    words = ["", *(token[0].lower() for token in tokens), ""]
    odds = []
    for prev_word, word, next_word in zip(words, words[1:], words[2:], strict=False):
        prefixes = [word[:length] for length in range(3, min(len(word), 8) + 1)]
        features = [f"{word}$", f"{prev_word} {word}", f"{word} {next_word}", *prefixes]
        odds.append(
            math.exp(
                min(
                    model.bias + sum(weights.get(feature, 0) for feature in features),
                    30,
                )
            )
        )

    def compute_messages(ordered_odds):
        messages = [1.0]
        for token_odds in ordered_odds[:-1]:
            messages.append(
                (1 + math.exp(model.cohesion) * token_odds * messages[-1])
                / (1 + token_odds * messages[-1])
            )
        return np.array(messages[: len(ordered_odds)])

    beliefs = compute_messages(odds) * odds * compute_messages(odds[::-1])[::-1]
    marginals = beliefs / (1 + beliefs)
    runs = [
        list(run)
        for is_toxic, run in groupby(range(len(tokens)), lambda i: marginals[i] > 0.5)
        if is_toxic
    ]
    expected_toxic_count = marginals[marginals >= 0.1].sum()
    doc_features = (
        1,
        math.log1p(expected_toxic_count),
        math.log1p(100 * expected_toxic_count / max(len(tokens), 100)),
    )
    spans = [(tokens[run[0]].start(), tokens[run[-1]].end()) for run in runs]
    return 1 / (1 + math.exp(-np.dot(doc_features, model.curve))), spans


def test_scores_and_spans_match_reference(spark, phrase_model):
    texts = [
        *map(phrase_text, range(8)),
        *map(insulting, range(4)),
        *(row[1] or "" for row in EDGE_CASE_ROWS[:6]),
    ]
    texts.append("😀 soak head soak head zorkwit, soak")
    for row in score_toxicity(
        documents(spark, list(enumerate(texts))), phrase_model
    ).collect():
        score, spans = reference_prediction(texts[row.doc_id], phrase_model)
        assert (row.score, list(map(tuple, row.spans))) == (pytest.approx(score), spans)


def test_training_raises_on_many_uninformative_labels(spark):
    docs_df = documents(
        spark, [(doc_id, f"alike but for {doc_id:03b}") for doc_id in range(300)]
    )
    with pytest.raises(ValueError, match="150 toxic examples"):
        train_toxicity(
            docs_df,
            spark.createDataFrame(
                [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
            ),
        )


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    clean_df = documents(spark, EDGE_CASE_ROWS)
    assert normalize_row_order(
        drop_toxic(
            clean_df.union(documents(spark, [(9, insulting(9))])), model
        ).collect()
    ) == normalize_row_order(clean_df.collect())


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)], [(1, 1), (3, 0)]], ids=str)
def test_few_uninformative_labels_produce_empty_model(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS[:6])
    trained_model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        trained_model == ToxicityModel()
        and drop_toxic(docs_df, trained_model).count() == 6
    )


def test_empty_input_produces_no_scores(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, train_toxicity(docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    ).isEmpty()

import pytest

import corpus_pipeline
from tests.llm import test_exact_dedup, test_near_duplicates
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    normalize_row_order,
    words,
)
from tests.llm.test_packing import (
    assert_epochs_disjoint,
    assert_round_trip,
    get_sequence_lengths,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting
from tickstone.llm.corpus import read_table, stored


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, corpus, corpus_labels
):
    docs = read_table(spark, corpus_dir, "documents")
    long_texts = [text for text in corpus.values() if len(text) > 3000][:5]
    variants = [
        (10**6 + i, replace_random_words(text, i, 2), "en", "src0", 0)
        for i, text in enumerate(long_texts)
    ]
    docs = docs.union(spark.createDataFrame(variants, docs.schema))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, corpus_dir))
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in outputs[stage_name])

    label_matches = [
        (doc_id in get_doc_ids("toxicity")) != row["toxic"]
        for doc_id, row in corpus_labels.items()
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    assert get_doc_ids("exact_dedup") == sorted(
        row[0]
        for row in test_exact_dedup.reference_exact_dedup(outputs["toxicity"])
        if row[3]
    )
    cluster_assignments = test_near_duplicates.reference_near_dedup(
        outputs["exact_dedup"]
    )
    assert get_doc_ids("jaccard_join") == sorted(
        row[0] for row in cluster_assignments if row[4]
    )
    assert (
        len(get_doc_ids("toxicity"))
        > len(get_doc_ids("exact_dedup"))
        > len(get_doc_ids("jaccard_join"))
    )
    words_before, words_after = (
        sum(len(words(row.text)) for row in outputs[name])
        for name in ("jaccard_join", "mixing")
    )
    assert set(get_doc_ids("mixing")) <= set(
        get_doc_ids("jaccard_join")
    ) and words_after == pytest.approx(1.5 * words_before, abs=10)
    assert_round_trip(outputs["packing"], outputs["mixing"])
    assert_epochs_disjoint(outputs["packing"])


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [(EDGE_CASE_ROWS, {4, 5, 6, 7, 8, None, -(2**63)}), ([], set())],
    ids=["odd", "empty"],
)
def test_end_to_end_on_edge_case_rows(spark, tmp_path, rows, packed_ids):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 0), (5, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == packed_ids and max(
        get_sequence_lengths(pieces), default=0
    ) <= 4096


def test_trained_toxicity_stage_keeps_edge_case_rows(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 400)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    clean_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (doc_id, generate_text(doc_id, 60))
                for doc_id, toxic in labels
                if not toxic
            ),
        ],
    )
    toxic_df = documents(
        spark, [(doc_id, insulting(doc_id)) for doc_id, toxic in labels if toxic]
    )
    filtered_df = corpus_pipeline.remove_toxic(
        spark, clean_df.union(toxic_df), str(tmp_path)
    )
    assert normalize_row_order(filtered_df.collect()) == normalize_row_order(
        clean_df.collect()
    )

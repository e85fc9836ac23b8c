import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_row_order,
)
from tests.llm.test_token_counts import library
from tickstone.llm import queries
from tickstone.llm.encoding import resolve_vocabulary_path
from tickstone.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)

VOCABULARY = "word_bpe_49k.json"


def assert_round_trip(pieces, rows):
    """Assert that every token of every row appears in exactly one piece, at its original position."""
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenised = [
        (doc_id, [*library(VOCABULARY)(text or ""), 2]) for doc_id, text, *_ in rows
    ]
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenised
        for indexed_token in enumerate(ids)
    )


def assert_epochs_disjoint(pieces):
    assignments = {(piece.sequence_id, piece.doc_id, piece.row_id) for piece in pieces}
    assert len(assignments) == len({assignment[:2] for assignment in assignments})


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sum(sequences[piece.sequence_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        sequences[piece.sequence_id].append(piece.length)
    return [sum(lengths) for lengths in sequences.values()]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(counts, capacity):
    subset = solve_subset_sum(counts.items(), capacity)
    totals = (
        np.dot(list(counts), multiplicities)
        for multiplicities in product(*(range(count + 1) for count in counts.values()))
    )
    assert sum(subset) == max(total for total in totals if total <= capacity)
    assert Counter(subset) <= Counter(counts)


def test_finds_exact_fit_where_first_fit_needs_extra_sequence():
    sizes = [5, 4, 3, 3, 3, 2]
    plan = sorted(plan_sequences(sizes, 10, max_slack=10))
    assert [piece[:2] for piece in plan] == list(zip(accumulate([0, *sizes]), sizes))
    assert {piece[2] for piece in plan} == {0, 1}


def test_pieces_are_split_only_when_max_slack_is_exceeded():
    assert max(piece[2] for piece in plan_sequences([6] * 10, 10, max_slack=4)) == 9
    assert max(piece[2] for piece in plan_sequences([6] * 10, 10, max_slack=0)) == 5


def test_corpus_round_trips_with_little_padding(spark, corpus_dir, corpus):
    pieces = queries.pack_standard_sequences(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).collect()
    assert_round_trip(pieces, corpus.items())
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) // 4096 + 2
    assert normalize_row_order(
        queries.packed_sequences(spark, corpus_dir).collect()
    ) == normalize_row_order(row[:-1] for row in pieces)


def test_edge_case_rows_in_small_pools_round_trip_and_assemble(spark):
    packed = pack_documents(
        documents(spark, EDGE_CASE_ROWS),
        resolve_vocabulary_path(VOCABULARY),
        2,
        256,
        3,
        pool_bytes=900,
    )
    pieces = packed.collect()
    assert_round_trip(pieces, EDGE_CASE_ROWS)
    assert max(get_sequence_lengths(pieces)) == 256
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 256, pad_id=7).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [7] * (
            256 - sum(row.lengths)
        )


def test_document_epochs_use_separate_sequences_and_can_be_reconstructed(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id * 7 % 90))
        for doc_id in range(40)
        for _ in range(1 + doc_id % 3)
    ]
    pieces = pack_documents(
        documents(spark, rows), resolve_vocabulary_path(VOCABULARY), 2, 256, 3
    ).collect()
    assert_epochs_disjoint(pieces)
    ids_by_copy = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_copy[piece.doc_id, piece.row_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected = [(doc_id, [*library(VOCABULARY)(text), 2]) for doc_id, text in rows]
    assert normalize_row_order(
        (doc_id, ids) for (doc_id, _), ids in ids_by_copy.items()
    ) == normalize_row_order(expected)


def test_sequence_count_is_bounded_for_heavily_duplicated_row(spark):
    pieces = queries.pack_standard_sequences(
        documents(spark, [(1, "again")] * 500).coalesce(1)
    ).collect()
    assert len(pieces) == 500 and len(get_sequence_lengths(pieces)) == 8


def test_packing_is_independent_of_row_order_within_partition(spark, corpus):
    rows = list(corpus.items())[:60]
    forward_df, reversed_df = (
        queries.pack_standard_sequences(documents(spark, ordered_rows).coalesce(1))
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input(spark):
    assert queries.pack_standard_sequences(documents(spark, [])).isEmpty()

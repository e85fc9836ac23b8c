import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import EDGE_CASE_ROWS, documents, normalize_row_order
from tickstone.llm import queries
from tickstone.llm.group_placement import place_groups
from tickstone.llm.sharding import (
    assign_shards,
    link_duplicates,
    shard_rows,
    write_shards,
)


def assert_shards_balanced(assignments, num_shards):
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(assignments)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_corpus_shards_are_balanced_and_duplicates_are_colocated(
    spark, corpus_dir, corpus
):
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    assert_shards_balanced(assignments, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in corpus.items()
    ]
    assert normalize_row_order(row[:4] for row in assignments) == normalize_row_order(
        expected
    )
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[corpus[row.doc_id]].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_swaps_colocate_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(6)
    ]
    assignments = assign_shards(
        spark.range(400).toDF("doc_id"), spark.createDataFrame(edges), 4, max_passes=6
    ).collect()
    assert_shards_balanced(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_oversized_group_fills_shards_before_overflowing(spark, scattered):
    docs = documents(
        spark,
        [(doc_id, "hot" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(240)],
    )
    assignments = assign_shards(docs, link_duplicates(docs, "text"), 8).collect()
    assert_shards_balanced(assignments, 8)
    assert sorted(
        Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values()
    ) == [20, 30, 30]


@pytest.mark.parametrize(
    "sizes",
    [[50] * 32, [60] * 16 + [1] * 640],
    ids=["no room to spare", "one group per shard"],
)
def test_groups_are_not_split_under_tight_quotas(spark, sizes):
    texts = [str(group) for group, size in enumerate(sizes) for _ in range(size)]
    sharded_rows = shard_rows(
        documents(spark, list(enumerate(texts))), "text", 16
    ).collect()
    assert_shards_balanced(sharded_rows, 16)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(sizes)


@pytest.mark.parametrize("groups", ["aaabbbccddeeff", "aaaaaaabbc"])
def test_small_graphs_get_minimum_balanced_cut(spark, groups):
    edges = [
        (src, dst)
        for src, dst in combinations(range(len(groups)), 2)
        if groups[src] == groups[dst]
    ]

    def count_cut_edges(shard_by_doc):
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)

    assignments = assign_shards(
        spark.range(len(groups)).toDF("doc_id"), spark.createDataFrame(edges), 2
    ).collect()
    balanced_assignments = (
        shard_by_doc
        for shard_by_doc in product([0, 1], repeat=len(groups))
        if 2 * sum(shard_by_doc) == len(groups)
    )
    assert count_cut_edges({row.doc_id: row.shard for row in assignments}) == min(
        map(count_cut_edges, balanced_assignments)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(1, 9) | st.integers(1, 9000), st.integers(1, 3000), max_size=6
    ),
    st.integers(1, 9),
)
def test_group_placement_meets_quotas_with_fewer_splits_than_shards(counts, num_shards):
    base_quota, remainder = divmod(
        sum(size * num_groups for size, num_groups in counts.items()), num_shards
    )
    quotas = [base_quota + (shard < remainder) for shard in range(num_shards)]
    docs_by_group_size = Counter()
    shard_sizes = [0] * num_shards
    num_splits = 0
    for size, num_docs, shard in place_groups(counts, quotas):
        docs_by_group_size[size] += num_docs
        shard_sizes[shard] += num_docs
        num_splits += docs_by_group_size[size] % size > 0
    assert (
        docs_by_group_size
        == {size: size * num_groups for size, num_groups in counts.items()}
        and shard_sizes == quotas
        and num_splits < num_shards
    )


def test_null_text_has_size_and_checksum_of_empty_text(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.balanced_shards(spark, str(tmp_path)).first()[:3] == (1, 1, 0)


def test_assigns_and_writes_shards_for_edge_case_rows_and_links(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    edges = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 2), (3, 3), (4, 999), (None, 5), (-(2**63), 8)]
    )
    assignments = assign_shards(docs, edges, 3)
    assert_shards_balanced(assignments.collect(), 3)
    shard_by_doc = {row.doc_id: row.shard for row in assignments.collect()}
    assert (
        shard_by_doc[1] == shard_by_doc[2] and shard_by_doc[-(2**63)] == shard_by_doc[8]
    )
    write_shards(docs, assignments, f"{tmp_path}/shards")
    written = (
        spark.read.parquet(f"{tmp_path}/shards")
        .select("doc_id", "text", "shard")
        .collect()
    )
    assert normalize_row_order(written) == normalize_row_order(
        (*row[:2], shard_by_doc[row[0]]) for row in EDGE_CASE_ROWS if row[0] is not None
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (None, None, None)], []], ids=["odd", "empty"]
)
def test_duplicate_and_null_id_rows_each_get_a_slot(spark, rows):
    docs = documents(spark, rows)
    sharded_rows = shard_rows(docs, "text", 3).collect()
    assert_shards_balanced(sharded_rows, 3)
    assert normalize_row_order(row[:-2] for row in sharded_rows) == normalize_row_order(
        docs.drop("shard", "slot").collect()
    )
    text_shard_pairs = {
        (row.text, row.shard) for row in sharded_rows if row.text is not None
    }
    assert len(text_shard_pairs) == len({text for text, _ in text_shard_pairs})


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_documents_than_shards(spark, count):
    docs = documents(spark, [(doc_id, None) for doc_id in range(count)])
    assignments = assign_shards(docs, link_duplicates(docs, "text"), 16).collect()
    assert len(assignments) == count
    assert_shards_balanced(assignments, 16)

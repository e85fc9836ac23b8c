from collections import Counter

import pytest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    find_components,
    documents,
    replace_random_words,
    nulls_last,
    generate_text,
    find_similar_pairs,
    normalize_row_order,
)
from tickstone.llm import queries, similarity_join
from tickstone.llm.minhash import LshBanding, SimilarityConfig
from tickstone.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tickstone.operators.selection import BROADCAST_BYTES_SETTING


def reference_near_dedup(rows):
    pairs = find_similar_pairs([row[1] for row in rows])
    link_counts = Counter(index for pair in pairs for index in pair)
    for index, members in enumerate(find_components(len(rows), pairs)):
        representative = min(
            members, key=lambda member: (nulls_last(rows[member][0]), member)
        )
        yield rows[index][0], rows[representative][0], len(members), link_counts[
            index
        ], index == representative


def make_near_duplicate_rows():
    """Build rows with close and distant variants, exact duplicates, a transitive chain, and a pair at 0.8 similarity."""
    original = generate_text("crowd", 300)
    chain_texts = [generate_text("chain", 120)]
    for step in range(12):
        chain_texts.append(replace_random_words(chain_texts[-1], step, 2))
    borderline_words = generate_text("borderline", 105).split(" ")
    texts = [
        *(replace_random_words(original, seed, 1 + seed % 7) for seed in range(70)),
        *(
            replace_random_words(original, seed, 1)
            for seed in [*range(100, 130), 100, 100, 101]
        ),
        *chain_texts,
        *(" ".join(borderline_words[:count]) for count in (84, 104, 105)),
        "two words",
        "two \n words",
    ]
    return [*enumerate(texts, 100), *EDGE_CASE_ROWS]


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding() == LshBanding(bands=24, rows=5)
    assert LshBanding(23, 5).recall(0.8) < 0.9999 <= LshBanding(24, 5).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=4)


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    assert normalize_row_order(
        queries.near_copies(spark, corpus_dir).collect()
    ) == normalize_row_order(reference_near_dedup(list(corpus.items())))


def test_links_are_counted_once_across_bands_blocks_and_cores(spark, scattered):
    rows = make_near_duplicate_rows()
    assert normalize_row_order(
        jaccard_join(documents(spark, rows), block_rows=16).collect()
    ) == normalize_row_order(reference_near_dedup(rows))


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_SETTING: "0"}],
    ids=["filtered in place", "shuffled"],
)
def test_deduplication_keeps_one_complete_row_per_cluster(
    spark, use_settings, settings
):
    use_settings(settings)
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs, block_rows=16).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    assert normalize_row_order(
        row[:1] for row in deduplicated_rows
    ) == normalize_row_order(row[:1] for row in reference_near_dedup(rows) if row[-1])


@pytest.fixture
def rows_in_tiles(monkeypatch):
    """Record the number of rows each similarity join sends for pairwise comparison."""
    original_tiles = similarity_join._tiles
    counts = []

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(similarity_join, "_tiles", tiles_spy)
    return counts


def test_dense_cluster_skips_pairwise_comparison(spark, rows_in_tiles):
    template = generate_text("template", 200)
    docs = documents(
        spark, [(doc_id, f"{template} page {doc_id}") for doc_id in range(600)]
    )
    assert {row[1:4] for row in jaccard_join(docs, block_rows=10).collect()} == {
        (0, 600, 599)
    }
    assert rows_in_tiles == [0]


def test_join_scales_subquadratically_on_pages_sharing_only_a_template(
    spark, rows_in_tiles
):
    template = generate_text("template", 150)
    for num_pages in (1_000, 8_000):
        docs = documents(
            spark,
            [
                (doc_id, f"{template} {generate_text(doc_id, 25 + doc_id % 20)}")
                for doc_id in range(num_pages)
            ],
        )
        assert (
            jaccard_join(docs, block_rows=128).where("n_links = 0").count() == num_pages
        )
    assert rows_in_tiles[1] <= 8 * rows_in_tiles[0] < 40_000


def test_finds_all_links_among_templated_pages_and_their_template(spark):
    template = generate_text("template", 150)
    pages = [f"{template} {generate_text(seed, seed % 45)}" for seed in range(135)]
    rows = list(
        enumerate(
            [
                *pages[::-1],
                replace_random_words(pages[44], 1, 1),
                replace_random_words(pages[30], 2, 2),
            ]
        )
    )
    assert normalize_row_order(
        jaccard_join(documents(spark, rows), block_rows=16).collect()
    ) == normalize_row_order(reference_near_dedup(rows))


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()

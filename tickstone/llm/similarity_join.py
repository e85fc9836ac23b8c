"""MinHash LSH self-join over text units (documents or paragraphs) that never materializes a list of pairs.

1. Units with the same words are deduplicated into one *node* with a copy count.
2. Band hashes are shuffled. The smallest node in a bucket is its *anchor*, and buckets with the same
   anchor form a neighbourhood, so each text is shuffled about once rather than once per band.
3. In a dense neighbourhood, texts are first compared with the anchor only. Those similar enough to
   it form a *core*, whose members need no pairwise comparison.
4. Shingle frequencies are counted in dense neighbourhoods. A text with many unique shingles, such as a page
   that shares only a template, is *unlinkable* (``aloof`` in column names): no two such texts can match.
   With even more unique shingles it is *isolated* and cannot match any text.
5. Each neighbourhood is partitioned into blocks of bounded size. Each pair of blocks, unless both are in the
   same core or both are unlinkable, forms a *tile*, which verifies its candidate pairs on their full shingle sets.
6. Connected components merge the per-tile matches into clusters.

Bucket sizes are not capped. Cost is linear in group size for exact duplicates, very similar near-duplicates and
templated pages. For other groups it is quadratic, but distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.components import connected_components
from tickstone.llm.corpus import ROW_KEY_TYPE, stored, with_excerpts
from tickstone.llm.grouping import salted_join, with_group_totals
from tickstone.llm.minhash import SimilarityConfig
from tickstone.llm.tiles import LINKS_SCHEMA, TILE_KEYS, compare_tiles

UNITS = f"key {ROW_KEY_TYPE}, start long, end long, digest binary, bands array<long>"
BLOCK_ROWS = 512

# Texts longer than this count as multiple rows, capped at half a block.
_BYTES_PER_ROW = 4096
_SMALLEST_BLOCK_ROWS = 64


def cluster_units(
    docs: DataFrame,
    units: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster ``units`` (byte ranges of ``docs`` with MinHash sketches) by direct or transitive similarity.

    Returns ``key``, ``start``, ``end``, the cluster size ``class_size``, the cluster's ``first`` unit (ordered by
    id with nulls last, then by start) and an ``is_first`` flag. With ``count_links``, also returns ``n_links``,
    the number of other units that a unit matches directly, including exact duplicates.
    """
    units = stored(units.withColumn("unit", F.monotonically_increasing_id()))
    with_nodes = with_group_totals(
        units,
        "digest",
        "unit",
        F.min("unit").alias("node"),
        F.count("*").alias("copies"),
    )
    units = stored(with_nodes.drop("digest"))
    colliding = _with_collisions(units.where(F.col("unit") == F.col("node")))
    candidate_spans = stored(
        colliding.select("key", "start", "end", "node", "copies", "collisions")
    )
    candidate_spans = candidate_spans.withColumn(
        "load", _block_load(candidate_spans, block_rows)
    )
    candidates = stored(
        with_excerpts(docs, candidate_spans).drop("key", "start", "end")
    )
    dense = stored(_filter_dense_candidates(candidates))
    cores = stored(_find_cores(dense, similarity, count_links))
    unlinkable = stored(_find_unlinkable_nodes(dense, similarity))
    tile_links = _tiles(candidates, cores, unlinkable).mapInArrow(
        partial(compare_tiles, similarity=similarity), LINKS_SCHEMA
    )
    links = stored(tile_links.union(_count_core_links(cores)))

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    clustered = stored(
        salted_join(units.drop("bands"), linked_nodes, "node", "unit", "left").select(
            "unit",
            "key",
            "start",
            "end",
            F.coalesce("component", "node").alias("component"),
            n_links.alias("n_links"),
        )
    )
    first = F.min(
        F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "start", "unit")
    ).alias("first")
    return with_group_totals(
        clustered, "component", "unit", first, F.count("*").alias("class_size")
    ).select(
        "key",
        "start",
        "end",
        "class_size",
        F.struct("first.key", "first.start").alias("first"),
        (F.col("unit") == F.col("first.unit")).alias("is_first"),
        *(["n_links"] if count_links else []),
    )


def _with_collisions(nodes: DataFrame) -> DataFrame:
    """Return nodes that share an LSH bucket, with the band and anchor of each collision."""
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared_buckets = with_group_totals(
        buckets,
        "bucket",
        "node",
        F.min("node").alias("anchor"),
        F.count("*").alias("size"),
        having=F.col("size") > 1,
    )
    collisions = shared_buckets.groupBy("node").agg(
        F.collect_list(F.struct("band", "anchor")).alias("collisions")
    )
    return nodes.join(collisions, "node")


def _block_load(candidates: DataFrame, block_rows: int) -> Column:
    """Return the fraction of a block each node occupies, shrinking blocks that exceed the average rows per task."""
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = min(
        block_rows, max(candidates.count() // num_partitions, _SMALLEST_BLOCK_ROWS)
    )
    row_weight = F.greatest((F.col("end") - F.col("start")) / _BYTES_PER_ROW, F.lit(1))
    # Binary fractions sum exactly in floating point, so every step agrees on which neighbourhoods are dense.
    return F.ceil(F.least(row_weight / rows_per_block, F.lit(0.5)) * 2**20) / 2**20


def _filter_dense_candidates(candidates: DataFrame) -> DataFrame:
    """Return candidates that belong to a neighbourhood larger than one block."""
    members = candidates.select(
        "node", "load", F.explode(F.array_distinct("collisions.anchor")).alias("anchor")
    )
    dense = with_group_totals(
        members,
        "anchor",
        "node",
        F.sum("load").alias("blocks"),
        having=F.col("blocks") > 1,
    )
    return candidates.join(dense, "node", "left_semi")


def _find_unlinkable_nodes(
    dense_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that cannot match each other, flagged ``isolated`` if they cannot match any of ``dense_nodes``.

    The intersection of two texts is at most s, the smaller of their non-unique shingle counts, and their union
    also includes their u and v unique shingles. Their Jaccard similarity is therefore at most s / (s + u + v).
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            sets = _build_shingle_sets(batch["text"], similarity)
            sizes = np.array([len(shingles) for shingles in sets])
            shingles, first_indices, doc_freqs = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            text_ids = arrays.offsets_to_segment_ids(arrays.counts_to_offsets(sizes))[
                first_indices
            ]
            node_columns = {
                "node": batch["node"].take(text_ids),
                "size": sizes[text_ids],
            }
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "holders": doc_freqs,
                    **node_columns,
                }
            )

    texts = dense_nodes.select("node", "text")
    partials = texts.mapInArrow(
        count_shingles, "shingle long, holders long, node long, size long"
    )
    totals = (
        partials.groupBy("shingle")
        .agg(F.sum("holders"), F.min("node"), F.min("size"))
        .toDF(*partials.columns)
    )
    unique_counts = (
        totals.where(F.col("holders") == 1)
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )
    num_shared = F.col("size") - F.col("own")
    unlinkable = unique_counts.where(
        num_shared / (num_shared + 2 * F.col("own")) < similarity.threshold
    )
    return unlinkable.select(
        "node", (num_shared / F.col("size") < similarity.threshold).alias("isolated")
    )


def _find_cores(
    candidates: DataFrame, similarity: SimilarityConfig, require_clique: bool
) -> DataFrame:
    """Return nodes similar to their smallest anchor, where that anchor's group is dense. ``core`` is the anchor id.

    For clustering, matching the anchor is sufficient. With ``require_clique``, members must also match each
    other, so each text may use only half of the allowed difference: if two texts together lack m of the
    anchor's a shingles and add e others, their similarity is at least (a - m) / (a + e).
    """
    diff_factor = 2 if require_clique else 1

    def filter_similar_to_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            encoded = batch["anchor_text"].dictionary_encode()
            anchor_sets = _build_shingle_sets(encoded.dictionary, similarity)
            is_similar = []
            for shingles, idx in zip(
                _build_shingle_sets(batch["text"], similarity),
                encoded.indices.to_pylist(),
            ):
                anchor_set = anchor_sets[idx]
                overlap = len(np.intersect1d(shingles, anchor_set, assume_unique=True))
                missing = diff_factor * (len(anchor_set) - overlap)
                extra = diff_factor * (len(shingles) - overlap)
                is_similar.append(
                    (len(anchor_set) - missing) / (len(anchor_set) + extra)
                    >= similarity.threshold
                )
            yield batch.select(["node", "core", "copies"]).filter(is_similar)

    members = candidates.withColumn("core", F.array_min("collisions.anchor"))
    dense = (
        members.groupBy("core")
        .agg(F.sum("load").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    anchors = candidates.select(
        F.col("node").alias("core"), F.col("text").alias("anchor_text")
    ).join(dense, "core")
    pairs = salted_join(members, anchors, "core", "node").select(
        "node", "core", "copies", "text", "anchor_text"
    )
    return pairs.mapInArrow(
        filter_similar_to_anchor, "node long, core long, copies long"
    )


def _build_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    shingles, bounds = similarity.shingles(texts)
    return [
        np.unique(text_shingles) for text_shingles in np.split(shingles, bounds[1:-1])
    ]


def _count_core_links(cores: DataFrame) -> DataFrame:
    members = with_group_totals(
        cores, "core", "node", F.sum("copies").alias("all_copies")
    )
    return members.select(
        "node",
        F.col("core").alias("root"),
        (F.col("all_copies") - F.col("copies")).alias("links"),
    )


def _tiles(candidates: DataFrame, cores: DataFrame, aloof: DataFrame) -> DataFrame:
    """Replicate each node to every tile it belongs to, partitioned and sorted by tile.

    A neighbourhood's blocks form three ranges: regular nodes, its largest core from ``core_from``, and unlinkable
    nodes from ``aloof_from`` up to ``blocks``. A node without a core is treated as a singleton core.
    """
    members = (
        candidates.join(
            cores.select("node", "core").join(aloof, "node", "full"), "node", "left"
        )
        .withColumn("anchor", F.explode(F.array_distinct("collisions.anchor")))
        .withColumn("isolated", F.when(F.isnull("core"), F.col("isolated")))
        .withColumn("core", F.coalesce("core", -1 - F.col("node")))
    )
    core_start, unlinkable_start, num_blocks, other_block = map(
        F.col, ("core_from", "aloof_from", "blocks", "other")
    )
    in_largest_core = F.col("core").eqNullSafe(F.col("largest_core"))
    is_unlinkable = F.col("crowded") & F.isnotnull("isolated")
    range_start = (
        F.when(in_largest_core, core_start)
        .when(is_unlinkable, unlinkable_start)
        .otherwise(0)
    )
    range_end = (
        F.when(in_largest_core, unlinkable_start)
        .when(is_unlinkable, num_blocks)
        .otherwise(core_start)
    )
    # Skip blocks in the node's own range, except for regular nodes.
    num_skipped = F.when(
        in_largest_core | is_unlinkable, range_end - range_start
    ).otherwise(0)
    return (
        salted_join(members, stored(_plan_block_layouts(members)), "anchor", "node")
        .where(~(is_unlinkable & F.col("isolated")) & (num_blocks > num_skipped))
        .withColumn(
            "block",
            range_start + F.pmod(F.xxhash64("node", "anchor"), range_end - range_start),
        )
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_blocks - num_skipped - 1))
        )
        .withColumn(
            "other",
            F.when(other_block >= range_start, other_block + num_skipped).otherwise(
                other_block
            ),
        )
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .select(*TILE_KEYS, "block", "node", "copies", "core", "collisions", "text")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Compute the block ranges for each anchor.

    Shingles are counted only in dense neighbourhoods, so no node is treated as unlinkable elsewhere.
    """
    load = F.col("load")
    is_isolated = F.col("isolated")
    grouped = members.groupBy(
        "anchor", F.greatest("core", F.lit(-1)).alias("core"), is_isolated
    )
    is_dense = F.sum(load) > 1

    def sum_dense_load(condition: Column) -> Column:
        return F.when(is_dense, F.sum(F.when(condition, load).otherwise(0))).otherwise(
            0
        )

    largest_core = F.max(F.when(F.col("core") >= 0, F.struct(load, "core")))
    core_load = F.coalesce(largest_core["load"], F.lit(0))
    core_start = F.ceil(
        F.sum(load) - core_load - sum_dense_load(is_isolated.isNotNull())
    )
    unlinkable_start = core_start + F.ceil(core_load)
    return (
        grouped.agg(F.sum(load).alias("load"))
        .groupBy("anchor")
        .agg(
            is_dense.alias("crowded"),
            largest_core["core"].alias("largest_core"),
            core_start.alias("core_from"),
            unlinkable_start.alias("aloof_from"),
            (unlinkable_start + F.ceil(sum_dense_load(~is_isolated))).alias("blocks"),
        )
    )

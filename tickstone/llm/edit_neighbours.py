"""Find all word pairs at edit distance 1 using range searches over letter-count vectors.

A substitution decrements one count and increments another, while a deletion decrements one count. A word's
neighbours of equal length therefore lie within an L1 distance of 2, and its shorter neighbours within 1.

Words of each length are indexed in a two-level k-d tree. The top level partitions the space into *cells*,
which Spark distributes across tasks, and routes each word to the cells that its two search ranges overlap.
Each task builds a local tree for its cell, searches it, and verifies the letter order of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.corpus import stored
from tickstone.llm.grouping import with_group_totals
from tickstone.llm.kd_tree import MAX_COORDINATE, KdTree, PairBatches

CELL_WORDS = 8192
SAMPLE_WORDS = 200_000

# Code points are bucketed modulo this value, which keeps the letters of one alphabet in separate dimensions.
# Collisions, like capped counts, can only reduce distances, so no neighbour is missed.
_DIMENSIONS = 32
_LEAF_WORDS = 8
_LETTERS_PER_BATCH = 1 << 21

# For each search type: (length difference to the target words, allowed count shortfall). The allowed surplus is 1.
_SEARCHES = ((0, 1), (1, 0))

_ROUTED_SCHEMA = "word string, n long, length long, leaf long, resident boolean"


def find_one_edit_pairs(
    words: DataFrame, cell_size: int = CELL_WORDS, sample_size: int = SAMPLE_WORDS
) -> DataFrame:
    """Return one row per pair of words that differ by a single insertion, deletion or substitution.

    The output columns are ``word``, ``n``, ``other`` and ``other_n``. ``words`` must contain distinct,
    non-empty ``word`` values with a count ``n``, and is scanned several times.

    The partition trees are fitted on a sample of up to roughly ``sample_size`` count vectors, which also bounds
    the task closure size. Sampling only affects which task finds a pair, not the result. A cell much larger than
    ``cell_size``, such as one with many anagrams, is split into blocks, and its queries are replicated to each.
    """
    if cell_size < 1 or sample_size < 1:
        raise ValueError("a cell and the sample must hold at least one word")
    words = words.select("word", F.col("n").cast("long"))
    trees = _build_partition_trees(words, cell_size, sample_size)
    routed = stored(
        words.mapInArrow(
            lambda batches: _route_to_cells(batches, trees), _ROUTED_SCHEMA
        )
    )

    with_cell = routed.withColumn("cell", F.struct("length", "leaf"))
    num_blocks = F.ceil(F.count_if("resident") / (2 * cell_size)).alias("blocks")
    with_num_blocks = with_group_totals(
        with_cell, "cell", "word", num_blocks, having=F.col("blocks") > 0
    )
    index_block = F.pmod(F.xxhash64("word", "length"), "blocks")
    # Indexed (``resident``) words are also queries, so they search every block of their own cell.
    replicated = with_num_blocks.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "length",
        "leaf",
        "block",
        (F.col("resident") & (F.col("block") == index_block)).alias("resident"),
        "word",
        "n",
    )
    block_cols = ["length", "leaf", "block"]
    # An explicit partition count stops adaptive query execution from coalescing these small partitions.
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = replicated.repartition(num_partitions, *block_cols).sortWithinPartitions(
        *block_cols, F.desc("resident")
    )
    return ordered.mapInArrow(
        _search_blocks, "word string, n long, other string, other_n long"
    )


def count_letters(letters: np.ndarray) -> np.ndarray:
    """Return the letter-count vector for each row of code points."""
    bins = np.arange(len(letters))[:, None] * _DIMENSIONS + letters % _DIMENSIONS
    counts = np.bincount(bins.ravel(), minlength=len(letters) * _DIMENSIONS)
    return np.minimum(counts, MAX_COORDINATE).astype(np.uint8).reshape(-1, _DIMENSIONS)


def _group_by_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by word length and yield each group with its code point matrix."""
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    for length in np.unique(lengths):
        group = batch.filter(lengths == length)
        yield group, arrays.code_points(arrays.flatten(group["word"])[0]).reshape(
            len(group), length
        )


def _build_partition_trees(
    words: DataFrame, cell_size: int, sample_size: int
) -> dict[int, KdTree]:
    """Build a covering tree for each word length with too many words for a single cell."""

    def to_count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters in (
            group for batch in batches for group in _group_by_length(batch)
        ):
            counts = arrays.cut(
                count_letters(letters).ravel(),
                np.arange(len(letters) + 1) * _DIMENSIONS,
            )
            lengths = np.full(len(letters), letters.shape[1])
            yield pa.record_batch(
                {"length": lengths, "counts": counts.cast(pa.binary())}
            )

    sample_interval = max(-(-words.count() // sample_size), 1)
    sampled_words = words.where(F.pmod(F.xxhash64("word"), sample_interval) == 0)
    sample = sampled_words.mapInArrow(
        to_count_vectors, "length long, counts binary"
    ).toArrow()
    lengths = sample["length"].to_numpy()
    samples_per_cell = max(cell_size // sample_interval, 1)
    counts = arrays.flatten(sample["counts"].combine_chunks())[0].reshape(
        -1, _DIMENSIONS
    )
    unique_lengths, sizes = np.unique(lengths, return_counts=True)
    lengths_to_split = unique_lengths[sizes > samples_per_cell].tolist()
    return {
        length: KdTree(counts[lengths == length], samples_per_cell, covering=True)
        for length in lengths_to_split
    }


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Mapping[int, KdTree]
) -> Iterator[pa.RecordBatch]:
    """Replicate each word to every cell in its search range, setting ``resident`` for the cell that indexes it."""
    default_tree = KdTree(np.zeros((1, _DIMENSIONS), np.uint8), 1, covering=True)
    for group, letters in (
        group for batch in batches for group in _group_by_length(batch)
    ):
        counts = count_letters(letters)
        length = letters.shape[1]
        index_leaf = np.empty(len(letters), np.int64)
        for rows, leaves in trees.get(length, default_tree).leaves_near(counts, 0, 0):
            index_leaf[rows] = leaves
        for len_diff, shortfall in _SEARCHES:
            for rows, leaves in trees.get(length - len_diff, default_tree).leaves_near(
                counts, 1, shortfall
            ):
                cell = [
                    np.full(len(rows), length - len_diff),
                    leaves,
                    (leaves == index_leaf[rows]) & (len_diff == 0),
                ]
                yield pa.record_batch(
                    [*group.take(rows).columns, *cell],
                    ["word", "n", "length", "leaf", "resident"],
                )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each block's ``resident`` rows, then query the index with those rows and the rest of the block.

    Resident rows must sort first. Only one block's index is held in memory, and the other rows are streamed.
    """
    for (*_, is_indexed), runs in groupby(
        _split_by_block_and_role(batches), key=itemgetter(0)
    ):
        query_batches = map(itemgetter(1), runs)
        if is_indexed:
            [(indexed_rows, indexed_letters)] = _group_by_length(
                pa.concat_batches(list(query_batches))
            )
            tree, query_batches = KdTree(count_letters(indexed_letters), _LEAF_WORDS), [
                indexed_rows
            ]
        for group, query_letters in (
            group for batch in query_batches for group in _group_by_length(batch)
        ):
            for query_idx, match_idx in _find_neighbours(
                tree, indexed_letters, query_letters
            ):
                left = group.take(query_idx)
                right = indexed_rows.take(match_idx)
                pairs = [left["word"], left["n"], right["word"], right["n"]]
                yield pa.record_batch(pairs, ["word", "n", "other", "other_n"])


def _split_by_block_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches wherever the block or ``resident`` flag changes, yielding each slice with its key."""
    for batch in batches:
        keys = np.column_stack(
            [
                batch[name].to_numpy(False)
                for name in ("length", "leaf", "block", "resident")
            ]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _find_neighbours(
    tree: KdTree, letters: np.ndarray, queries: np.ndarray
) -> PairBatches:
    """Yield the row indices into ``queries`` and ``letters`` of word pairs at edit distance 1.

    The words in ``letters`` must be the same length as the queries or one letter shorter.
    """
    shortfall = dict(_SEARCHES)[queries.shape[1] - letters.shape[1]]
    for query_idx, candidate_idx in tree.points_near(
        count_letters(queries), 1, shortfall
    ):
        for chunk in arrays.slice_by_weight(
            np.full(len(query_idx), queries.shape[1]), _LETTERS_PER_BATCH
        ):
            is_match = _is_one_edit(
                queries[query_idx[chunk]], letters[candidate_idx[chunk]]
            )
            if is_match.any():
                yield query_idx[chunk][is_match], candidate_idx[chunk][is_match]


def _is_one_edit(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check row by row whether the query and candidate are at edit distance 1.

    Equal-length pairs are found in both directions, so they only match when the query sorts first.
    """
    if queries.shape == candidates.shape:
        return ((queries != candidates).sum(axis=1) == 1) & (queries <= candidates).all(
            axis=1
        )
    in_common_prefix = np.logical_and.accumulate(queries[:, :-1] == candidates, axis=1)
    return (in_common_prefix | (queries[:, 1:] == candidates)).all(axis=1)

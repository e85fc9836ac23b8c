"""Passage-level deduplication: remove repeated passages while keeping the rest of each document.

Paragraphs are compared with MinHash LSH, so near-duplicates are removed too. That pass misses passages
pasted into the middle of a paragraph or spread over several short ones, so a second pass finds exact
matches of sliding word windows in the remaining text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.arrays import Words
from tickstone.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, stored, with_excerpts
from tickstone.llm.grouping import with_group_totals
from tickstone.llm.minhash import (
    SimilarityConfig,
    chain,
    reduce_sliding_windows,
    hash_words,
)
from tickstone.llm.similarity_join import UNITS, cluster_units

# Paragraphs outnumber documents, so they use fewer bands: 14 bands of 4 rows.
PASSAGE_SIMILARITY = SimilarityConfig(
    threshold=0.8, shingle_words=5, recall=0.999, max_hashes=64
)

# Detection passes: paragraph MinHash, windows repeated across documents, and windows repeated within a document.
PARAGRAPHS, WINDOWS, OWN_WINDOWS = PASSES = ("paragraphs", "windows", "own_windows")

_RUNS_SCHEMA = f"key {ROW_KEY_TYPE}, start long, end long, seed long, run long"
_HASHED_WINDOWS_SCHEMA = f"key {ROW_KEY_TYPE}, start long, end long, window long"
_MAX_ID = 2**63 - 1
_SPANS_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "found_by": pa.list_(pa.string())}
    )
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PASSAGE_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` spans (code points, end exclusive).

    A paragraph has at least ``min_words`` words, either on one line or, as in wrapped text, on consecutive
    shorter lines with no blank line between them. In each cluster of similar paragraphs, the first by id and
    position is kept. Then any ``min_words`` consecutive words are removed if they also occur, outside removed
    paragraphs, in a document with a smaller id or earlier in the same text. Shorter repeats, such as headers, are
    kept, as is the whitespace around a removed span. Each span lists the :data:`PASSES` that it was ``found_by``.

    A null text is returned as an empty string. Duplicate rows count as one document: they get the same result
    and are not deduplicated against each other. Null ids sort last.
    """
    if min_words < 1:
        raise ValueError(f"a passage needs at least one word, not {min_words}")
    paragraphs_df = stored(_find_repeated_paragraphs(docs, min_words, similarity))
    repeats_df = _tag_spans_with_pass(PARAGRAPHS, paragraphs_df).union(
        _find_repeated_windows(docs, paragraphs_df, min_words)
    )
    spans_df = stored(_collect_spans_by_document(repeats_df))
    joined_df = select_keyed_texts(docs).join(spans_df, "key", "left")
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "text string, removed array<struct<start: long, end: long, found_by: array<string>>>",
    )
    return joined_df.withColumn(
        "cut", remove_spans_udf(F.when(F.isnotnull("spans"), F.col("text")), "spans")
    ).select("key.doc_id", F.coalesce("cut.text", "text").alias("text"), "cut.removed")


def _find_repeated_paragraphs(
    docs: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the byte ranges of all paragraphs except the first in each cluster."""

    def sketch_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            data, text_offsets = arrays.flatten(batch["text"])
            words = Words.where(~arrays.is_ascii_whitespace(data), data, text_offsets)
            line_offsets = np.searchsorted(
                words.starts,
                np.sort(np.append(np.flatnonzero(data == ord("\n")), text_offsets)),
            )
            is_short_line = np.pad(
                (np.diff(line_offsets) > 0) & (np.diff(line_offsets) < min_words), 1
            )
            breaks = np.union1d(
                line_offsets[~(is_short_line[:-1] & is_short_line[1:])], words.bounds
            )
            paragraph_indices = np.flatnonzero(np.diff(breaks) >= min_words)
            if len(paragraph_indices):
                starts = words.starts[breaks[paragraph_indices]]
                ends = words.ends[breaks[paragraph_indices + 1] - 1]
                doc_indices = np.searchsorted(text_offsets, starts, "right") - 1
                texts = arrays.cut(data, np.column_stack([starts, ends]).ravel())[::2]
                spans = {
                    "start": starts - text_offsets[doc_indices],
                    "end": ends - text_offsets[doc_indices],
                }
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(doc_indices),
                        **spans,
                        **similarity.sketch(texts),
                    }
                )

    clusters_df = cluster_units(
        docs,
        select_keyed_texts(docs).mapInArrow(sketch_paragraphs, UNITS),
        similarity,
        count_links=False,
    )
    return clusters_df.where(F.struct("key", "start") != F.col("first")).select(
        "key", "start", "end"
    )


def _find_repeated_windows(
    docs: DataFrame, removed_spans_df: DataFrame, width: int
) -> DataFrame:
    """Return the byte ranges of ``width``-word windows already seen in an earlier document or in the same text.

    Shuffling every window would move several times the corpus size. Identical windows have the same seed (a
    minimizer hash), and about ``width / 3`` consecutive windows, called a *run*, share one. Seeds are therefore
    compared first, then whole runs with a shared seed, and individual windows only where a seed's runs differ.
    Repeats within a document are detected map-side and emitted as runs with a null seed.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            windows = _WordWindows(batch["text"], width)
            candidates = np.flatnonzero(~windows.lie_within(batch["spans"]))
            hashes = windows.hashes()[candidates]
            seeds = windows.seeds()[candidates]
            doc_indices = windows.owner[candidates]
            is_run_start = np.ones(len(candidates), bool)
            is_run_start[1:] = (
                (np.diff(seeds) != 0)
                | (np.diff(doc_indices) != 0)
                | (np.diff(candidates) > 1)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices[is_run_start]),
                    **windows.spans(
                        candidates[is_run_start], candidates[np.roll(is_run_start, -1)]
                    ),
                    "seed": seeds[is_run_start],
                    "run": np.add.reduceat(hashes, np.flatnonzero(is_run_start)),
                }
            )
            first_windows, last_windows = windows.repeated_in_own_text(
                candidates, hashes
            )
            null_columns = dict.fromkeys(
                ["seed", "run"], pa.nulls(len(first_windows), pa.int64())
            )
            keys = batch["key"].take(windows.owner[first_windows])
            yield pa.record_batch(
                {
                    "key": keys,
                    **windows.spans(first_windows, last_windows),
                    **null_columns,
                }
            )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            windows = _WordWindows(batch["text"], width)
            indices, excerpt_starts = (
                np.arange(len(windows.owner)),
                batch["start"].to_numpy()[windows.owner],
            )
            spans = {
                field: offsets + excerpt_starts
                for field, offsets in windows.spans(indices, indices).items()
            }
            yield pa.record_batch(
                {
                    "key": batch["key"].take(windows.owner),
                    **spans,
                    "window": windows.hashes(),
                }
            )

    span_cols = ["key", "start", "end"]
    runs_df = stored(
        select_keyed_texts(docs)
        .join(_collect_spans_by_document(removed_spans_df), "key", "left")
        .mapInArrow(extract_runs, _RUNS_SCHEMA)
    )
    intra_doc_repeats_df = runs_df.where(F.isnull("seed"))
    seeded_runs_df = runs_df.where(F.isnotnull("seed"))
    runs_df = stored(
        _with_is_repeat(
            stored(_with_is_repeat(seeded_runs_df, "seed")), "run", lone=True
        )
    )
    differing_runs_df = stored(
        _with_is_repeat(runs_df.where(~F.col("is_repeat")), "seed").select(span_cols)
    )
    windows_df = stored(
        with_excerpts(docs, differing_runs_df).mapInArrow(
            hash_windows, _HASHED_WINDOWS_SCHEMA
        )
    )
    repeated_runs_df, repeated_windows_df = (
        df.where("is_repeat").select(span_cols)
        for df in (runs_df, _with_is_repeat(windows_df, "window"))
    )
    return _tag_spans_with_pass(
        WINDOWS, repeated_runs_df.union(repeated_windows_df)
    ).union(_tag_spans_with_pass(OWN_WINDOWS, intra_doc_repeats_df))


def _tag_spans_with_pass(pass_name: str, spans: DataFrame) -> DataFrame:
    return spans.select(
        "key", "start", "end", F.lit(1 << PASSES.index(pass_name)).alias("found_by")
    )


def _with_is_repeat(df: DataFrame, column: str, lone: bool = False) -> DataFrame:
    """Flag rows whose value occurs in an earlier document. Drop values unique to one document unless ``lone``."""
    ranked_df = df.withColumn("rank", F.coalesce("key.doc_id", F.lit(_MAX_ID)))
    rank_bounds = F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    group_filter = None if lone else F.col("earliest") < F.col("latest")
    grouped_df = with_group_totals(
        ranked_df, column, "rank", *rank_bounds, having=group_filter
    )
    return grouped_df.withColumn("is_repeat", F.col("rank") > F.col("earliest")).drop(
        "rank", "earliest", "latest"
    )


class _WordWindows:
    """All sliding windows of ``width`` words in a batch of texts. ``owner`` holds each window's text index."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, self._text_starts = arrays.flatten(texts)
        words = Words.where(~arrays.is_ascii_whitespace(data), data, self._text_starts)
        window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        self._width = width
        self._word_hashes = hash_words(words)
        self._first_words = arrays.ranges(words.bounds[:-1], window_counts)
        self._starts, self._ends = (
            words.starts[self._first_words],
            words.ends[self._first_words + width - 1],
        )
        self.owner = arrays.offsets_to_segment_ids(
            arrays.counts_to_offsets(window_counts)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each window."""
        return reduce_sliding_windows(self._word_hashes, self._width, chain)[
            self._first_words
        ].view(np.int64)

    def seeds(self) -> np.ndarray:
        """Return each window's minimizer: the smallest hash among its n-grams of ``ceil(width / 3)`` words."""
        ngram_size = -(-self._width // 3)
        minimizers = reduce_sliding_windows(
            reduce_sliding_windows(self._word_hashes, ngram_size, chain),
            self._width - ngram_size + 1,
            np.minimum,
        )
        return minimizers[self._first_words].view(np.int64)

    def spans(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the byte ranges from ``first_windows`` through ``last_windows``, relative to each text's start."""
        text_starts = self._text_starts[self.owner[first_windows]]
        return {
            "start": self._starts[first_windows] - text_starts,
            "end": self._ends[last_windows] - text_starts,
        }

    def repeated_in_own_text(
        self, candidates: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window index of each span of repeated ``candidates``.

        A window is a repeat if it starts after an identical window in the same text has ended.
        """
        keys = chain(hashes.view(np.uint64), self.owner[candidates].astype(np.uint64))
        sorted_keys = np.sort(keys)
        has_duplicate = pc.is_in(
            keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        ).to_numpy(False)
        _, first_occurrences, group_ids = np.unique(
            keys[has_duplicate], return_index=True, return_inverse=True
        )
        duplicates = candidates[has_duplicate]
        repeats = duplicates[
            duplicates - duplicates[first_occurrences][group_ids] >= self._width
        ]
        is_span_start = np.diff(repeats, prepend=-2) > 1
        return repeats[is_span_start], repeats[np.roll(is_span_start, -1)]

    def lie_within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the windows fully contained in one of their text's sorted, disjoint ``spans``."""
        text_starts = self._text_starts[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            field.to_numpy() + text_starts for field in spans.flatten().flatten()
        )
        return (
            self._ends
            <= np.append(0, ends)[np.searchsorted(starts, self._starts, "right")]
        )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*spans.drop("key").columns))).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted byte ``spans`` from each text; return the remaining text and merged spans in code points."""
    cleaned_texts = [None] * len(texts)
    removed_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends, pass_masks = (
            field.to_numpy() for field in spans[row].values.flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        has_gap = starts[1:] > max_ends[:-1]
        split_points = np.column_stack(
            [starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]]
        ).ravel()
        parts = [
            part.tobytes().decode()
            for part in np.split(
                np.frombuffer(texts[row].as_buffer(), np.uint8), split_points
            )
        ]
        offsets = np.cumsum([len(part) for part in parts]).tolist()
        merged_masks = np.bitwise_or.reduceat(
            pass_masks, np.flatnonzero(np.append(True, has_gap))
        ).tolist()
        found_by = [
            [name for bit, name in enumerate(PASSES) if mask >> bit & 1]
            for mask in merged_masks
        ]
        cleaned_texts[row], removed_spans[row] = "".join(parts[::2]), list(
            zip(offsets[::2], offsets[1::2], found_by)
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, "str"), pa.array(removed_spans, _SPANS_TYPE)],
        ["text", "removed"],
    )

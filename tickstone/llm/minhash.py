"""Word shingling, MinHash LSH band hashing, and selection of banding parameters for a target recall."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tickstone.llm import arrays
from tickstone.llm.arrays import Words

# Odd multipliers with good bit dispersion, from SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two texts collide if all ``rows`` MinHash values match in any of the ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding (most rows per band) that still reaches ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    Texts match if their similarity is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError(
                f"a shingle needs at least one word, not {self.shingle_words}"
            )
        self.banding()

    def banding(self) -> LshBanding:
        """Return the LSH banding that meets the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles in text order, and each text's offsets into them.

        A text shorter than a shingle, including an empty one, is padded to a single shingle.
        """
        words = Words.between_blanks(texts)
        width = self.shingle_words
        word_counts = np.diff(words.bounds)
        padded_offsets = arrays.counts_to_offsets(np.maximum(word_counts, width))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[arrays.ranges(padded_offsets[:-1], word_counts)] = hash_words(
            words
        )
        shingle_counts = np.diff(padded_offsets) - width + 1
        return reduce_sliding_windows(padded_hashes, width, chain)[
            arrays.ranges(padded_offsets[:-1], shingle_counts)
        ], arrays.counts_to_offsets(shingle_counts)

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``digest`` (equal for texts with the same words) and the hashes of its LSH ``bands``."""
        shingles, offsets = self.shingles(texts)
        banding = self.banding()
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(high_bits)
        band_hashes = np.empty((len(texts), banding.bands), np.uint64)
        for band in range(banding.bands):
            hashes = np.full(len(texts), band, np.uint64)
            for row in range(banding.rows):
                np.multiply(
                    high_bits,
                    np.uint32(xxhash.xxh32_intdigest(f"{band} {row}") | 1),
                    out=permuted,
                )
                hashes = chain(hashes, np.minimum.reduceat(permuted, offsets[:-1]))
            band_hashes[:, band] = hashes
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return {
            "digest": pa.array(digests, pa.binary()),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * banding.bands,
                band_hashes.ravel().view(np.int64),
            ),
        }


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_ids, distinct_words = words.numbered()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words.to_numpy(False)),
        np.uint64,
        len(distinct_words),
    )[word_ids]


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    mixed = first * _GOLDEN_GAMMA + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    return mixed


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The final step's halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values

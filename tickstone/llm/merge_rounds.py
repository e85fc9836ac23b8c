"""Vectorised byte-pair encoding (BPE) merges over batches of words stored as flat symbol arrays."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tickstone.llm import arrays


class MergeRules:
    """BPE merge rules built from a vocabulary's ``ids`` (keyed by piece) and ``scores`` (indexed by id).

    Two adjacent symbols can merge if their concatenation is a vocabulary piece. The highest-scoring piece
    is merged first, and ties go to the leftmost pair.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        # Sentinel symbol for "no merge" and for positions outside a word.
        self._nothing = len(scores)
        self._rank = np.append(
            np.unique(-scores, return_inverse=True)[1], self._nothing
        ).astype(np.int32)
        rules = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, results = zip(
            *rules, (np.iinfo(np.int64).max, self._nothing), strict=True
        )
        self._pairs = np.array(pairs, np.int64)
        self._results = np.array(results, np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to the non-empty words delimited by ``offsets``; return the new symbols and offsets.

        Each round merges the lowest-ranked pairs of every word at once. The arrays are then compacted,
        and finished words are removed from them.
        """
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        active_words = np.arange(len(lengths), dtype=np.int32)
        candidates = self._join(symbols, np.roll(symbols, -1))
        candidates[offsets[1:] - 1] = self._nothing
        finished_symbols = [symbols[:0]]
        finished_word_ids = [active_words[:0]]
        while len(active_words):
            ranks = self._rank[candidates]
            starts = arrays.counts_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != self._nothing
            keep_mask = np.repeat(can_merge, lengths)
            finished_symbols.append(symbols[~keep_mask])
            finished_word_ids.append(
                np.repeat(active_words[~can_merge], lengths[~can_merge])
            )
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            positions, word_ids = self._merge_at(
                positions, symbols, candidates, starts, lengths
            )
            keep_mask[positions + 1] = False
            lengths = (lengths - np.bincount(word_ids, minlength=len(active_words)))[
                can_merge
            ]
            symbols = symbols[keep_mask]
            candidates = candidates[keep_mask]
            active_words = active_words[can_merge]
        word_ids = np.concatenate(finished_word_ids)
        ordered_symbols = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return ordered_symbols, arrays.counts_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def _merge_at(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        candidates: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges at ``positions`` in place, and return the positions and word indices of those applied.

        A merge can create a pair that takes priority over the word's next merge and might consume one of its
        symbols. In that case, the word's merges further right are deferred to a later round, so the result
        always matches merging one pair at a time.
        """
        word_ids = np.searchsorted(starts, positions, "right") - 1
        merged = candidates[positions]
        left_symbols = np.where(
            np.diff(positions, prepend=-3) == 2,
            np.roll(merged, 1),
            symbols[positions - 1],
        )
        left_symbols[positions == starts[word_ids]] = self._nothing
        right_symbols = symbols.take(positions + 2, mode="clip")
        right_symbols[positions + 2 == starts[word_ids] + lengths[word_ids]] = (
            self._nothing
        )
        left_candidates = self._join(left_symbols, merged)
        right_candidates = self._join(merged, right_symbols)

        preempts = (
            np.minimum(self._rank[left_candidates], self._rank[right_candidates])
            <= self._rank[merged]
        )
        prior_preemptions = np.cumsum(preempts) - preempts
        is_applied = prior_preemptions == np.maximum.accumulate(
            np.where(np.diff(word_ids, prepend=-1) > 0, prior_preemptions, 0)
        )
        positions = positions[is_applied]
        symbols[positions], candidates[positions] = (
            merged[is_applied],
            right_candidates[is_applied],
        )
        # At the start of a word, this overwrites another word's last candidate, which is "no merge" either way.
        candidates[positions - 1 - (np.diff(positions, prepend=-3) == 2)] = (
            left_candidates[is_applied]
        )
        return positions, word_ids[is_applied]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._results[indices],
            np.int32(self._nothing),
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in ``aaaa``, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]

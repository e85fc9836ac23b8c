"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each task tokenises a bounded pool of documents and packs it locally, so token ids, which are larger than
the text, are never shuffled. A pool fills hundreds of sequences and leaves one partially filled per epoch.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm.corpus import sanitize_text
from tickstone.llm.encoding import broadcast_encoder

POOL_BYTES = 8 << 20

_PIECES_SCHEMA = "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_IDS_PER_TASK = 1 << 32


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | Path,
    eos_id: int,
    capacity: int = 4096,
    max_slack: int = 32,
    pool_bytes: int = POOL_BYTES,
    max_separate_epochs: int = 8,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A document consists of its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece holds
    ``length`` tokens beginning at ``start``, encoded as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in the sequence ``sequence_id``. Sequence ids are unique, but not consecutive.

    A document is split only at multiples of ``capacity``, unless the best combination of whole pieces would
    leave more than ``max_slack`` tokens of a sequence unused. In that case, one more piece is split to fit.

    A null or empty text yields only ``eos_id``. Each duplicate row, and each row with a null id, is packed as
    a separate document whose pieces share a unique ``row_id``. Rows with the same id, such as the epochs of a
    mix, never share a sequence unless there are more than ``max_separate_epochs``; without that limit, a heavily
    duplicated document would produce sequences that are nearly all padding. Each partition is packed in a
    deterministic pseudo-random order, which also breaks ties, so a retried task produces the same sequences.
    """
    if min(capacity, max_separate_epochs) < 1 or max_slack < 0:
        raise ValueError(
            "the capacity and the epochs must be positive, and the slack must not be negative"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = first_row_id = (
            TaskContext.get().partitionId() * _IDS_PER_TASK
        )
        for pool in _split_by_epoch(
            arrays.split_batches(batches, pool_bytes), first_row_id, max_separate_epochs
        ):
            token_ids, token_counts = get_encoder().ids(pool["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            doc_offsets = arrays.counts_to_offsets(token_counts + 1)
            positions, lengths, sequence_ids, offsets = np.array(
                sorted(plan_sequences(token_counts + 1, capacity, max_slack))
            ).T
            doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_indices),
                    "row_id": pool["row_id"].take(doc_indices),
                    "start": positions - doc_offsets[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices] + 1,
                    "sequence_id": next_sequence_id + sequence_ids,
                    "offset": offsets,
                    "ids": arrays.cut(
                        token_ids,
                        _TOKEN_ID_DTYPE.itemsize * np.append(positions, len(token_ids)),
                    ).cast(pa.binary()),
                }
            )
            next_sequence_id += sequence_ids.max() + 1

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, padded to ``capacity``, and its piece ``lengths`` in order."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        _TOKEN_ID_DTYPE.itemsize * capacity,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def plan_sequences(
    doc_sizes: Iterable[int], capacity: int, max_slack: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (position, length, sequence id, offset) for each piece of the concatenated documents.

    Each sequence starts with the longest pending piece, followed by the combination that minimises slack.
    """
    pending, end = _PendingPieces(), 0
    for size in map(int, doc_sizes):
        end += size
        for position in range(end - size, end, capacity):
            pending.add(position, min(capacity, end - position))
    sequence_id = 0
    while pending.lengths:
        used_tokens = pending.lengths[-1]
        yield pending.take(used_tokens), used_tokens, sequence_id, 0
        slack = capacity - used_tokens
        for length in solve_subset_sum(pending.counts_up_to(slack), slack):
            yield pending.take(length), length, sequence_id, used_tokens
            used_tokens += length
        slack = capacity - used_tokens
        if slack > max_slack and pending.lengths:
            length = pending.lengths[-1]
            position = pending.take(length)
            pending.add(position + slack, length - slack)
            yield position, slack, sequence_id, used_tokens
        sequence_id += 1


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> list[int]:
    """Given (length, count) pairs, return the multiset of lengths with the largest sum not exceeding ``capacity``.

    Bit ``n`` of the ``reachable`` bitset is set if some subset sums to ``n``. Each length is added in bundles of
    1, 2, 4 and so on (binary splitting), which can represent any count. Ties favour lengths listed earlier.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        bundle_size = 1
        while remaining:
            history.append((length, bundle_size, reachable))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            remaining -= bundle_size
            bundle_size = min(2 * bundle_size, remaining)
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_lengths = []
    for length, bundle_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected_lengths += [length] * bundle_size
            total -= length * bundle_size
    return selected_lengths


def _split_by_epoch(
    pools: Iterator[pa.RecordBatch], next_row_id: int, num_epochs: int
) -> Iterator[pa.RecordBatch]:
    """Assign row ids and split each pool by occurrence index modulo ``num_epochs``. Equal doc ids must be adjacent."""
    for pool in pools:
        row_indices = np.arange(len(pool))
        doc_ids = pool["doc_id"]
        is_repeat = np.append(
            False,
            pc.equal(doc_ids[1:], doc_ids[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False),
        )
        row_epochs = (
            row_indices - np.maximum.accumulate(np.where(is_repeat, 0, row_indices))
        ) % num_epochs
        indexed_pool = pool.append_column("row_id", pa.array(next_row_id + row_indices))
        yield from (
            indexed_pool.filter(row_epochs == epoch) for epoch in np.unique(row_epochs)
        )
        next_row_id += len(pool)


class _PendingPieces:
    """Positions of the pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._positions: dict[int, list[int]] = {}

    def add(self, position: int, length: int) -> None:
        if not self._positions.setdefault(length, []):
            insort(self.lengths, length)
        self._positions[length].append(position)

    def take(self, length: int) -> int:
        if len(self._positions[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._positions[length].pop()

    def counts_up_to(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return (length, count) pairs up to ``max_length``, longest first to save short pieces for small gaps."""
        eligible_lengths = self.lengths[: bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._positions[length]))
            for length in reversed(eligible_lengths)
        )

"""Bin-pack document groups into shards using only a histogram of group sizes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from tickstone.llm.packing import solve_subset_sum

# Fill each shard greedily, largest group first, until about this much capacity remains, then use exact subset sum.
_EXACT_FIT_CAPACITY = 2048

PlacementRun = tuple[int, int, int]


def place_groups(
    size_counts: Mapping[int, int], quotas: Sequence[int]
) -> Iterator[PlacementRun]:
    """Yield (group size, document count, shard) runs. The runs for each size consume its groups in order.

    A group is split only if it exceeds every shard's quota or remaining capacity, and then across as few
    shards as possible.
    """
    capacities = list(quotas)
    pending = Counter(dict(sorted(size_counts.items(), reverse=True)))
    for size in [size for size in pending if size > max(quotas)]:
        for _ in range(pending.pop(size)):
            yield from _split_across_shards(size, capacities)
    for shard in sorted(range(len(capacities)), key=capacities.__getitem__):
        for size, num_groups in _choose_groups_for_shard(
            pending, capacities[shard]
        ).items():
            pending[size] -= num_groups
            capacities[shard] -= size * num_groups
            yield size, size * num_groups, shard
    for size in pending.elements():
        yield from _split_across_shards(size, capacities)


def _choose_groups_for_shard(pending: Counter, capacity: int) -> Counter:
    """Select the largest group that fits (the hardest to place later), then the groups that best fill the remainder."""
    selected = Counter()
    for size, num_groups in pending.items():
        must_place = size <= capacity and (not selected or size > _EXACT_FIT_CAPACITY)
        if count := min(
            num_groups,
            max(
                (capacity - _EXACT_FIT_CAPACITY) // size + (size > _EXACT_FIT_CAPACITY),
                must_place,
            ),
            capacity // size,
        ):
            selected[size] = count
            capacity -= size * count
    remaining = pending - selected
    return selected + Counter(
        solve_subset_sum(remaining.items(), min(capacity, 2 * _EXACT_FIT_CAPACITY))
    )


def _split_across_shards(size: int, capacities: list[int]) -> Iterator[PlacementRun]:
    remaining, shards = size, range(len(capacities))
    while remaining:
        max_capacity_shard = max(shards, key=capacities.__getitem__)
        shard = min(
            (shard for shard in shards if capacities[shard] >= remaining),
            key=capacities.__getitem__,
            default=max_capacity_shard,
        )
        num_docs = min(remaining, capacities[shard])
        capacities[shard] -= num_docs
        remaining -= num_docs
        yield size, num_docs, shard

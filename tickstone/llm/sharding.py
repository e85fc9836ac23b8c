"""Shard documents by balanced label propagation, co-locating linked documents in equally sized shards.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM 2013).
Documents and links stay in DataFrames. Only counts are collected to the driver: one per shard pair in each pass,
and one per distinct component size (fewer than sqrt(2n) for n documents).
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickstone.llm.components import connected_components
from tickstone.llm.corpus import stored
from tickstone.llm.group_placement import place_groups
from tickstone.llm.grouping import salted_join, with_group_totals, with_row_index


class _Placement(NamedTuple):
    docs: DataFrame
    room: list[int]
    cut: int


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, max_passes: int | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``shard`` and contiguous ``slot``. Shard sizes differ by at most one.

    ``links`` is an edge list with two id columns. Linked documents are assigned round-robin, then moved in each
    pass to the shard holding most of their neighbours, subject to its quota. Propagation stops after two passes
    without a smaller edge cut, or after ``max_passes``. If cut edges remain, full shards may be blocking individual
    moves, so whole connected components are moved to shards where they fit, propagation is rerun, and the better
    placement is kept. Unlinked documents fill the remaining capacity. A component larger than a shard is split
    to keep the shards balanced.

    Documents are deduplicated by id, and rows with a null id are dropped. Duplicate links count once; self-loops
    and links to unknown documents are ignored. Ties are broken by id, so the result is deterministic.
    """
    if num_shards < 1 or max_passes is not None and max_passes < 1:
        raise ValueError("there must be at least one shard and one pass")
    src, dst = links.columns
    symmetric_edges = links.select(
        F.stack(F.lit(2), src, dst, dst, src).alias("doc_id", "neighbour")
    )
    edges = stored(
        symmetric_edges.where(F.col("doc_id") != F.col("neighbour")).distinct()
    )
    linked_ids = edges.select("doc_id", F.lit(True).alias("linked")).distinct()
    nodes = stored(
        docs.select("doc_id").dropna().distinct().join(linked_ids, "doc_id", "left")
    )
    nodes = stored(with_row_index(nodes, ["linked"], _hash_order(), "position"))

    base_size, remainder = divmod(nodes.count(), num_shards)
    quotas = [base_size + (shard < remainder) for shard in range(num_shards)]
    initial = nodes.where("linked").select(
        "doc_id", (F.col("position") % num_shards).cast("int").alias("shard")
    )
    best = _propagate_labels(initial, edges, quotas, max_passes)
    if best.cut:
        regrouped = _propagate_labels(
            stored(_move_groups(best.docs, edges, quotas)), edges, quotas, max_passes
        )
        best = regrouped if regrouped.cut <= best.cut else best

    fill_shard = F.size(
        F.filter(
            F.lit(list(accumulate(best.room))), lambda bound: bound <= F.col("position")
        )
    )
    unlinked = nodes.where(F.isnull("linked")).select(
        "doc_id", fill_shard.alias("shard")
    )
    return with_row_index(best.docs.union(unlinked), ["shard"], _hash_order(), "slot")


def shard_rows(df: DataFrame, group_col: str, num_shards: int) -> DataFrame:
    """Assign each row a unique ``shard`` and ``slot`` pair, linking rows with the same ``group_col`` value.

    Rows are indexed first, so duplicate rows and rows with duplicate or null ids all count towards the
    quotas. Rows with a null ``group_col`` are not linked. Existing ``shard`` and ``slot`` columns are
    replaced. All columns are shuffled, so pass digests rather than full texts.
    """
    wrapped = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    group_key = F.col("row")[group_col]
    indexed = stored(with_row_index(wrapped, [], ["row.doc_id", group_key], "doc_id"))
    placement = assign_shards(indexed, link_duplicates(indexed, group_key), num_shards)
    return indexed.join(placement, "doc_id").select("row.*", "shard", "slot")


def link_duplicates(docs: DataFrame, group_key: Column | str) -> DataFrame:
    """Return an edge from each duplicate document to the smallest id with the same non-null ``group_key``."""
    keyed = docs.select("doc_id", group_key).toDF("doc_id", "value")
    groups = with_group_totals(keyed, "value", "doc_id", F.min("doc_id").alias("first"))
    return groups.where(F.col("doc_id") != F.col("first")).select("doc_id", "first")


def write_shards(docs: DataFrame, placement: DataFrame, output_dir: str) -> None:
    """Write ``docs`` as Parquet to a new ``output_dir``, partitioned by shard, with file names in slot order.

    Existing ``shard`` and ``slot`` columns in ``docs`` are replaced. Rows with no match in ``placement``,
    such as those with a null id, are not written.
    """
    sharded_docs = docs.drop("shard", "slot").join(placement, "doc_id")
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _hash_order() -> list[Column | str]:
    return [F.xxhash64("doc_id"), "doc_id"]


def _propagate_labels(
    placement: DataFrame, edges: DataFrame, quotas: list[int], max_passes: int | None
) -> _Placement:
    """Return the placement with the smallest edge cut found by moving individual documents."""
    best, best_pass, idle_passes = None, 0, 0
    for pass_idx in islice(count(), max_passes):
        proposals = stored(
            _propose_moves(placement, edges, follow_smaller=pass_idx % 2 == 0)
        )
        flows = (
            proposals.groupBy("shard", "target")
            .agg(F.count("*").alias("docs"), F.sum("cut").alias("cut"))
            .collect()
        )
        free_slots = list(quotas)
        for flow in flows:
            free_slots[flow.shard] -= flow.docs
        edge_cut = sum(flow.cut for flow in flows)
        if best is None or edge_cut < best.cut:
            best = _Placement(proposals.select("doc_id", "shard"), free_slots, edge_cut)
            best_pass = pass_idx
        move_quotas = _compute_move_quotas(flows, free_slots)
        idle_passes = (
            0 if any(allowed for *_, allowed in move_quotas) else idle_passes + 1
        )
        if (
            edge_cut == 0
            or idle_passes == 2
            or pass_idx == best_pass + 2
            or pass_idx + 1 == max_passes
        ):
            break
        if not idle_passes:
            placement = stored(_apply_moves(proposals, move_quotas))
    return best


def _move_groups(
    placement: DataFrame, edges: DataFrame, quotas: list[int]
) -> DataFrame:
    """Reassign shards, treating each connected component as a single weighted node."""
    components = connected_components(edges).toDF("doc_id", "group")
    grouped = placement.join(components, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    with_sizes = stored(
        with_group_totals(grouped, "group", "doc_id", F.count("*").alias("size"))
    )
    size_counts = {
        size: num_docs // size
        for size, num_docs in with_sizes.groupBy("size").count().collect()
    }
    run_lengths = defaultdict(list)
    targets = defaultdict(list)
    for size, num_docs, shard in place_groups(size_counts, quotas):
        run_lengths[size].append(num_docs)
        targets[size].append(shard)
    runs = [
        (size, list(accumulate(run_lengths[size])), targets[size])
        for size in size_counts
    ]
    plan = placement.sparkSession.createDataFrame(
        runs, "size long, ends array<long>, targets array<int>"
    )
    # When a component is split, keep its first document in the largest part and co-located documents together.
    ranked = with_row_index(
        with_sizes,
        ["size"],
        ["group", F.col("doc_id") != F.col("group"), "shard", "doc_id"],
        "turn",
    )
    run_idx = F.size(F.filter("ends", lambda end: end <= F.col("turn")))
    return ranked.join(F.broadcast(plan), "size").select(
        "doc_id", F.col("targets")[run_idx].alias("shard")
    )


def _propose_moves(
    placement: DataFrame, edges: DataFrame, follow_smaller: bool
) -> DataFrame:
    """Return each document's ``cut`` edge count and, if moving has a positive ``gain``, its ``target`` shard.

    Two neighbours moving simultaneously would just swap shards. To prevent this oscillation, passes
    alternate between moving only towards smaller ids and only towards larger ids.
    """

    def sort_key(id_col: str) -> Column:
        return F.col(id_col) if follow_smaller else F.bitwise_not(id_col)

    votes = (
        salted_join(edges, placement.toDF("neighbour", "target"), "neighbour", "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.min(sort_key("neighbour")).alias("leader"))
    )
    is_cross_shard = F.col("target") != F.col("shard")
    candidate_move = F.struct((-F.col("votes")).alias("loss"), "leader", "target")
    vote_totals = (
        placement.join(votes, "doc_id", "left")
        .groupBy("doc_id", "shard")
        .agg(
            F.sum(F.when(is_cross_shard, F.col("votes")).otherwise(0)).alias("cut"),
            F.sum(F.when(~is_cross_shard, F.col("votes")).otherwise(0)).alias(
                "at_home"
            ),
            F.min(
                F.when(
                    is_cross_shard & (F.col("leader") < sort_key("doc_id")),
                    candidate_move,
                )
            ).alias("best"),
        )
    )
    gain = -F.col("best.loss") - F.col("at_home")
    target = F.when(gain > 0, F.col("best.target"))
    return vote_totals.select(
        "doc_id",
        "shard",
        "cut",
        gain.alias("gain"),
        "best.leader",
        target.alias("target"),
    )


def _compute_move_quotas(
    flows: list[Row], free_slots: list[int]
) -> list[tuple[int, int, int]]:
    """Return the number of moves allowed per shard pair: balanced swaps, plus one-way moves up to free capacity."""
    free_slots, move_quotas = list(free_slots), []
    demand = {
        (flow.shard, flow.target): flow.docs
        for flow in flows
        if flow.target is not None
    }
    for (shard, target), requested in sorted(demand.items()):
        swaps = min(requested, demand.get((target, shard), 0))
        one_way_moves = min(requested - swaps, free_slots[target])
        free_slots[target] -= one_way_moves
        free_slots[shard] += one_way_moves
        move_quotas.append((shard, target, swaps + one_way_moves))
    return move_quotas


def _apply_moves(
    proposals: DataFrame, move_quotas: list[tuple[int, int, int]]
) -> DataFrame:
    """Apply the highest-gain proposals within ``move_quotas`` and return the new placement."""
    quotas_df = proposals.sparkSession.createDataFrame(
        move_quotas, "shard int, target int, allowed long"
    )
    unchanged = proposals.where(F.isnull("target"))
    candidates = proposals.where(F.isnotnull("target"))
    ranked = with_row_index(
        candidates, ["shard", "target"], [-F.col("gain"), "leader", "doc_id"], "turn"
    )
    new_shard = F.when(F.col("turn") < F.col("allowed"), F.col("target")).otherwise(
        F.col("shard")
    )
    updated = ranked.join(F.broadcast(quotas_df), ["shard", "target"]).select(
        "doc_id", new_shard.alias("shard")
    )
    return updated.union(unchanged.select("doc_id", "shard"))

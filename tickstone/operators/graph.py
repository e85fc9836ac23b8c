"""Service call graph analysis: degrees, transitive dependants and PageRank.

Distances and ranks propagate along edges through joins and aggregations, so the neighbours of a high-degree
service are never collected in one place. Both algorithms iterate until convergence, materializing to
shared storage once every few iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.labels import label
from tickstone.operators.selection import Selection
from tickstone.session import materialize

# PageRank has converged when an iteration increases no rank by more than this fraction.
RANK_TOLERANCE = 1e-10

_HOPS_PER_WRITE = 3
_RANK_STEPS_PER_WRITE = 8


def build_call_graph(
    calls: Selection, caller_label: str, callee_label: str
) -> DataFrame:
    """Return the distinct (``caller``, ``callee``) edges whose counter has ever been above 0."""
    active_series = calls.rows.where(F.col("value") > 0).select("series_id").distinct()
    caller, callee = F.col("caller"), F.col("callee")
    edges = calls.describe(
        active_series,
        label(caller_label).alias("caller"),
        label(callee_label).alias("callee"),
    )
    valid_edges = edges.where((caller != "") & (callee != "") & (caller != callee))
    return materialize(valid_edges.select(caller, callee).distinct())


def compute_degrees(graph: DataFrame) -> DataFrame:
    """Return the in-degree (``callers``) and out-degree (``callees``) of each ``service``."""
    endpoints = graph.select(
        F.posexplode(F.array("caller", "callee")).alias("end", "service")
    )
    return endpoints.groupBy("service").agg(
        F.count_if(F.col("end") == 1).alias("callers"),
        F.count_if(F.col("end") == 0).alias("callees"),
    )


def find_dependants(graph: DataFrame, target: str) -> DataFrame:
    """Return each ``service`` that can reach ``target``, with its shortest distance (``hops``) and next hop (``via``)."""
    edges = graph.where(F.col("caller") != target)
    distances = _compute_shortest_distances(_contract_chains(edges), target)
    next_hop = F.min(
        F.struct(
            (F.col("hops") + 1).cast("int").alias("hops"), F.col("callee").alias("via")
        )
    )
    return (
        edges.join(distances.withColumnRenamed("service", "callee"), "callee")
        .groupBy(F.col("caller").alias("service"))
        .agg(next_hop.alias("step"))
        .select("service", "step.*")
    )


def page_rank(graph: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return :func:`compute_degrees` with each service's PageRank ``score``; the scores sum to 1.

    Teleportation and dangling nodes both distribute rank uniformly, so they only scale the result. It is
    enough to initialise every rank to 1, propagate each iteration's delta to callees, and normalise at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    services = materialize(compute_degrees(graph))
    edges_with_degrees = graph.join(services, F.col("caller") == F.col("service"))
    weighted_edges = edges_with_degrees.select(
        "service", "callee", (damping / F.col("callees")).alias("share")
    )
    # Null-weight self-loops carry each rank forward, so an iteration reads the previous result only once.
    edges = materialize(
        weighted_edges.union(services.select("service", "service", F.lit(None)))
    )

    delta = or_zero(F.sum(F.col("gain") * F.col("share")))
    updated_rank = F.sum(F.when(F.isnull("share"), F.col("value"))) + delta
    ranks = services.select(
        "service", F.lit(1.0).alias("value"), F.lit(1.0).alias("gain")
    )
    while not ranks.where(F.col("gain") > F.col("value") * RANK_TOLERANCE).isEmpty():
        for _ in range(_RANK_STEPS_PER_WRITE):
            contributions = edges.join(ranks, "service").groupBy(
                F.col("callee").alias("service")
            )
            ranks = contributions.agg(updated_rank.alias("value"), delta.alias("gain"))
        ranks = materialize(ranks)
    score = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return services.join(ranks.select("service", score.alias("score")), "service")


def _contract_chains(graph: DataFrame) -> DataFrame:
    """Extend each edge through services with out-degree 1, recording the path length in ``hops``.

    Pointer jumping halves each chain per iteration, so the iteration count is logarithmic in chain length.
    A path longer than the total number of chain edges has entered a cycle with no outgoing edge.
    """

    def extend_edges(edges: DataFrame, shortcuts: DataFrame) -> DataFrame:
        return edges.join(
            shortcuts.toDF("callee", "beyond", "further"), "callee", "left"
        ).select(
            "caller",
            F.coalesce("beyond", "callee").alias("callee"),
            (F.col("hops") + or_zero("further")).alias("hops"),
        )

    one_hop = F.lit(1).cast("bigint").alias("hops")
    out_degrees = graph.groupBy("caller").agg(
        F.min("callee").alias("callee"), F.count("*").alias("callees")
    )
    chain_edges = materialize(
        out_degrees.where(F.col("callees") == 1).select("caller", "callee", one_hop)
    )
    for _ in range(chain_edges.count().bit_length()):
        if chain_edges.join(
            chain_edges.select(F.col("caller").alias("callee")), "callee", "left_semi"
        ).isEmpty():
            break
        chain_edges = materialize(extend_edges(chain_edges, chain_edges))
    return materialize(
        extend_edges(graph.select("caller", "callee", one_hop), chain_edges)
    )


def _compute_shortest_distances(edges: DataFrame, target: str) -> DataFrame:
    """Return the minimum ``hops`` from each ``service`` that can reach ``target``.

    The frontier holds the services whose distance improved in the last iteration.
    """
    target_cols = F.lit(target).alias("service"), F.col("id").alias("hops")
    distances = frontier = edges.sparkSession.range(1, numPartitions=1).select(
        *target_cols
    )
    incoming_edges = edges.toDF("caller", "service", "length")
    while not frontier.isEmpty():
        candidates = [
            distances.select("service", "hops", F.col("hops").alias("before"))
        ]
        for _ in range(_HOPS_PER_WRITE):
            callers = incoming_edges.join(frontier, "service").groupBy(
                F.col("caller").alias("service")
            )
            frontier = callers.agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
            candidates.append(frontier.withColumn("before", F.lit(None)))
        improved = ~F.min("hops").eqNullSafe(F.min("before"))
        by_service = reduce(DataFrame.union, candidates).groupBy("service")
        distances = materialize(
            by_service.agg(F.min("hops").alias("hops"), improved.alias("improved"))
        )
        frontier = distances.where("improved")
    return distances.select("service", "hops")

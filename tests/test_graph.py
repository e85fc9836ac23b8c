import random
import re

import numpy as np
import pytest

from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_records
from tickstone.operators import graph

CALLS_SCHEMA = "caller string, callee string"


def test_find_dependants_uses_shortest_path_and_breaks_ties_by_callee(spark):
    calls = [tuple(edge) for edge in "at bt cb ca dc ed ea ta fe ef gf xy tx".split()]
    actual = graph.find_dependants(make_dataframe(spark, calls, CALLS_SCHEMA), "t")
    expected = [
        ("a", 1, "t"),
        ("b", 1, "t"),
        ("c", 2, "a"),
        ("d", 3, "c"),
        ("e", 2, "a"),
        ("f", 3, "e"),
        ("g", 4, "f"),
    ]
    assert_same_rows(actual, expected)


def test_find_dependants_has_no_depth_limit(spark):
    chain = make_dataframe(
        spark, [(str(n + 1), str(n)) for n in range(2_000)], CALLS_SCHEMA
    )
    assert_same_rows(
        graph.find_dependants(chain, "0"),
        [(str(n + 1), n + 1, str(n)) for n in range(2_000)],
    )
    assert_same_rows(graph.find_dependants(chain, "nobody"), [])


def test_find_dependants_handles_layered_graph_and_closed_cycle(spark):
    layer_edges = [
        (f"{src}{n + 1}", f"{dst}{n}") for n in range(8) for src in "ab" for dst in "ab"
    ]
    cycle_edges = [("x", "y"), ("y", "z"), ("z", "x"), ("a5", "x")]
    expected = [(f"{src}{n + 1}", n + 1, f"a{n}") for n in range(8) for src in "ab"]
    assert_same_rows(
        graph.find_dependants(
            make_dataframe(spark, layer_edges + cycle_edges, CALLS_SCHEMA), "a0"
        ),
        expected,
    )


NUM_NODES = 30
TOPOLOGIES = {
    "hub": {(n, 0) for n in range(1, NUM_NODES)}
    | {tuple(random.Random(n).sample(range(1, NUM_NODES), 2)) for n in range(40)},
    "cycle": {(n, (n + 1) % NUM_NODES) for n in range(NUM_NODES)} | {(0, 7), (20, 3)},
    "chain": {(n, n + 1) for n in range(NUM_NODES - 1)},
}


@pytest.mark.parametrize("shape", TOPOLOGIES)
def test_page_rank_converges_to_fixed_point(spark, shape):
    adjacency = np.zeros((NUM_NODES, NUM_NODES))
    for caller, callee in TOPOLOGIES[shape]:
        adjacency[callee, caller] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(NUM_NODES) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(NUM_NODES, 0.15 / NUM_NODES),
    )
    calls = make_dataframe(
        spark, [tuple(map(str, edge)) for edge in TOPOLOGIES[shape]], CALLS_SCHEMA
    )
    scores = {
        int(row["service"]): row["score"]
        for row in collect_records(graph.page_rank(calls))
    }
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-9)


def test_plans_avoid_python_udfs_and_single_partition_shuffles(
    spark, monkeypatch, capsys
):
    materialize = graph.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", explain_and_materialize)
    calls = make_dataframe(spark, [("a", "b"), ("b", "c"), ("a", "c")], CALLS_SCHEMA)
    graph.find_dependants(calls, "c")
    graph.page_rank(calls)
    plans = capsys.readouterr().out
    assert "Join" in plans and not re.search(
        "Python|Pandas|Arrow|SinglePartition", plans
    )

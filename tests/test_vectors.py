"""Test vector matching against a nested-loop reference implementation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_dataframe
from tests.comparing import assert_same_rows, rows
from tests.inspecting import (
    MANY_TASKS,
    NO_BROADCAST,
    get_final_plan,
    get_max_partition_share,
)
from tickstone.functions.labels import label_list
from tickstone.operators import serving, vectors
from tickstone.operators.joins import HOT_ROWS_SETTING
from tickstone.plans.fleet import NIGHT_SPAN
from tickstone.sources.snapshot import Snapshot

VECTOR_SCHEMA = "id bigint, labels map<string, string>, tick timestamp, value double"
RESULT_COLUMNS = ["id", "left_elements", "right_elements", "outcome", "value"]
KEYS = ["job", "zone", "a.b"]
MATCHES = {
    "on": {"on": ["job", "a.b"]},
    "on nothing": {"on": []},
    "ignoring": {"ignoring": ["zone"]},
    "all": {},
}


def random_elements(seed, count):
    rng = random.Random(seed)

    def generate_labels():
        return {
            key: value
            for key in KEYS
            if (value := rng.choice(["x", "X", "x ", "", None])) is not None
        }

    return [
        (seed * 1000 + n, generate_labels(), at(rng.choice([0, 60])), float(n))
        for n in range(count)
    ]


LEFT = random_elements(1, 50)
RIGHT = random_elements(2, 30)


def find_matching_elements(element, candidates, on=None, ignoring=()):
    join_keys = [key for key in KEYS if key not in ignoring] if on is None else on
    same_tick = (other for other in candidates if other[2] == element[2])
    return [
        other
        for other in same_tick
        if all(other[1].get(key, "") == element[1].get(key, "") for key in join_keys)
    ]


def reference_subtraction(matching, **how):
    for element in RIGHT if matching == vectors.ONE_TO_MANY else LEFT:
        left_rows = find_matching_elements(element, LEFT, **how)
        right_rows = find_matching_elements(element, RIGHT, **how)
        must_be_unique = {
            "one_to_one": [left_rows, right_rows],
            "many_to_one": [right_rows],
            "one_to_many": [left_rows],
        }[matching]
        if not left_rows or not right_rows:
            outcome, value = "unmatched", None
        elif max(map(len, must_be_unique)) > 1:
            outcome, value = "ambiguous", None
        else:
            left, right = (
                (left_rows[0], element)
                if matching == vectors.ONE_TO_MANY
                else (element, right_rows[0])
            )
            outcome, value = "matched", left[3] - right[3]
        yield element[0], len(left_rows), len(right_rows), outcome, value


@pytest.mark.parametrize("how", MATCHES.values(), ids=MATCHES)
def test_all_cardinalities_and_set_operations_match_nested_loop_reference(spark, how):
    match = vectors.VectorMatch(
        make_dataframe(spark, LEFT, VECTOR_SCHEMA),
        make_dataframe(spark, RIGHT, VECTOR_SCHEMA),
        **how,
    )
    for matching in vectors.MATCHINGS:
        assert_same_rows(
            match.calculate("-", matching).select(RESULT_COLUMNS),
            list(reference_subtraction(matching, **how)),
        )
    expected = {
        "and": [row for row in LEFT if find_matching_elements(row, RIGHT, **how)],
        "unless": [
            row for row in LEFT if not find_matching_elements(row, RIGHT, **how)
        ],
        "or": LEFT
        + [row for row in RIGHT if not find_matching_elements(row, LEFT, **how)],
    }
    for operation, elements in expected.items():
        assert_same_rows(
            match.keep(operation).drop("labels"),
            [(row[0], *row[2:]) for row in elements],
        )


@pytest.mark.parametrize("matching", vectors.MATCHINGS)
def test_comparison_filter_preserves_values(spark, matching):
    match = vectors.VectorMatch(
        make_dataframe(spark, LEFT, VECTOR_SCHEMA),
        make_dataframe(spark, RIGHT, VECTOR_SCHEMA),
    )
    values_by_id = {row[0]: row[3] for row in LEFT + RIGHT}
    sign = -1 if matching == vectors.ONE_TO_MANY else 1
    positive_diffs = [
        (row_id, diff)
        for row_id, *_, diff in reference_subtraction(matching)
        if (diff or 0) > 0
    ]
    expected = [
        (row_id, values_by_id[row_id], values_by_id[row_id] - sign * diff)
        for row_id, diff in positive_diffs
    ]
    assert_same_rows(
        match.where(">", matching).select("id", "value", "partner_value"), expected
    )
    assert expected


def test_vector_arithmetic_with_scalars_and_time_offset(spark):
    vector = make_dataframe(
        spark,
        [(n, {"job": "x"}, at(60 * n), float(n * n)) for n in range(3)],
        VECTOR_SCHEMA,
    )
    assert rows(vectors.apply_scalar_operation(vector, "-", 1).select("value")) == [
        (-1.0,),
        (0.0,),
        (3.0,),
    ]
    inverse_df = vectors.apply_scalar_operation(vector, "/", 8, number_first=True)
    assert rows(inverse_df.select("id", "value")) == [(0, math.inf), (1, 8.0), (2, 2.0)]
    delta_df = vectors.combine(vector, vectors.offset(vector, 60), "-")
    assert rows(delta_df.select("id", "value")) == [(0, None), (1, 1.0), (2, 3.0)]


def test_replace_label_requires_full_regex_match(spark):
    addresses = [
        {"address": "a:80"},
        {"address": "b:80\n", "host": "kept"},
        {"address": ":1", "host": "gone"},
        {},
    ]
    vector = make_dataframe(
        spark,
        [(n, labels, at(0), 1.0) for n, labels in enumerate(addresses)],
        VECTOR_SCHEMA,
    )
    derived_df = vectors.replace_label(vector, "host", "address", r"(.*):\d+")
    assert rows(derived_df.select("id", F.col("labels")["host"])) == [
        (0, "a"),
        (1, "kept"),
        (2, None),
        (3, None),
    ]
    defaulted_df = vectors.replace_label(vector, "host", "host", "", "none")
    assert rows(defaulted_df.select(F.col("labels")["host"])) == [
        ("gone",),
        ("kept",),
        ("none",),
        ("none",),
    ]


def test_zero_divisors_and_nan_follow_floating_point_rules(spark):
    pairs = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (7.0, 2.0), (math.nan, 1.0)]
    left_df, right_df = (
        make_dataframe(
            spark,
            [(n, {"pair": str(n)}, at(0), pair[side]) for n, pair in enumerate(pairs)],
            VECTOR_SCHEMA,
        )
        for side in (0, 1)
    )
    expected = {
        "/": [math.inf, -math.inf, math.nan, 3.5, math.nan],
        "%": [math.nan, math.nan, math.nan, 1.0, math.nan],
        "^": [1.0, 1.0, 1.0, 49.0, math.nan],
        ">": [1.0, 0.0, 0.0, 1.0, 0.0],
        "!=": [1.0, 1.0, 0.0, 1.0, 1.0],
    }
    match = vectors.VectorMatch(left_df, right_df)
    for operation, values in expected.items():
        assert_same_rows(
            match.calculate(operation).select("id", "value"), list(enumerate(values))
        )


def test_matched_elements_inherit_included_labels(spark):
    loads = [
        (n, {"host": host, "team": "old"}, at(0), 2.0) for n, host in enumerate("abc")
    ]
    owners = [
        (8, {"host": "a", "team": "red", "floor": "1"}, at(0), 3.0),
        (9, {"host": "b"}, at(0), 4.0),
    ]
    operands = make_dataframe(spark, loads, VECTOR_SCHEMA), make_dataframe(
        spark, owners, VECTOR_SCHEMA
    )
    result = vectors.combine(
        *operands, "*", ["host"], vectors.MANY_TO_ONE, include=["team"]
    )
    expected = [
        (("host=a", "team=red"), 6.0),
        (("host=b",), 8.0),
        (("host=c", "team=old"), None),
    ]
    assert_same_rows(result.select(label_list("labels"), "value"), expected)


def test_query_results_compose_with_vector_operations(spark, fleet_dir):
    calls_df = serving.range_query(
        Snapshot(spark, fleet_dir),
        "rate(web_calls_total)",
        NIGHT_SPAN.start,
        NIGHT_SPAN.end,
        3600,
    )
    totals_df = vectors.aggregate_vector(calls_df, "sum").where(F.col("value") > 0)
    shares_df = vectors.matched(
        vectors.combine(calls_df, totals_df, "/", on=[], matching=vectors.MANY_TO_ONE)
    )
    assert shares_df.columns == calls_df.columns
    assert_same_rows(
        vectors.aggregate_vector(shares_df, "sum").select("value"),
        [(1.0,)] * totals_df.count(),
    )


def test_hot_join_key_is_split_across_tasks_without_cartesian_product(
    spark, use_settings
):
    use_settings(MANY_TASKS | NO_BROADCAST | {HOT_ROWS_SETTING: "500"})
    job = F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string"))
    columns = {
        "labels": F.create_map(F.lit("job"), job),
        "tick": F.lit(at(0)),
        "value": F.rand(1),
    }
    vector = spark.range(60_000).withColumns(columns)
    result = vectors.combine(vector, vector, "-", on=["job"])
    assert get_max_partition_share(result) < 0.2
    assert rows(result.groupBy(RESULT_COLUMNS[1:]).count()) == [
        (1, 1, "matched", 0.0, 15_000),
        (45_000, 45_000, "ambiguous", None, 45_000),
    ]


def test_join_with_few_match_groups_avoids_shuffle(spark, capsys):
    result = vectors.combine(
        make_dataframe(spark, LEFT, VECTOR_SCHEMA),
        make_dataframe(spark, RIGHT, VECTOR_SCHEMA),
        "unless",
        on=["job"],
    )
    assert "hashpartitioning" not in get_final_plan(result, capsys)


@pytest.mark.parametrize(
    "arguments",
    [
        {"operation": "xor"},
        {"matching": "many_to_many"},
        {"on": ["job"], "ignoring": ["zone"]},
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    vector = make_dataframe(spark, [], VECTOR_SCHEMA)
    with pytest.raises(ValueError):
        vectors.combine(vector, vector, **{"operation": "+"} | arguments)

"""Check cross-series ranks and quantiles against a Python reference that sorts each group."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_dataframe
from tests.comparing import assert_same_rows
from tests.inspecting import MANY_TASKS, NO_BROADCAST, get_shuffle_sizes
from tickstone.functions.labels import label
from tickstone.operators import ranking

VECTOR_SCHEMA = "id bigint, labels map<string, string>, tick timestamp, value double"


@pytest.fixture(scope="module")
def elements():
    rng = random.Random(5)

    def make_element(element_id):
        job = rng.choice(
            [{"job": "hot"}] * 6
            + [{"job": ""}, {}, {"job": f"small {element_id % 20}"}]
        )
        value = rng.choice(
            [rng.gauss(0, 9), rng.gauss(0, 9), 30.0, -30.0, 0.0, math.nan, None]
        )
        return (
            element_id,
            job | {"host": f"{element_id * 7 % 300:03d}"},
            at(rng.choice([0, 60])),
            value,
        )

    return [make_element(element_id) for element_id in range(300)]


def group_elements(elements):
    groups = defaultdict(list)
    for element_id, labels, tick, value in elements:
        if value is not None and not math.isnan(value):
            groups[labels.get("job", ""), tick].append(
                (value, labels["host"], element_id)
            )
    return groups


def make_large_group_df(spark):
    columns = {
        "labels": F.create_map(F.lit("host"), F.md5(F.col("id").cast("string"))),
        "tick": F.lit(at(0)),
    }
    return spark.range(200_001, numPartitions=8).withColumns(
        columns | {"value": F.sqrt("id")}
    )


def get_total_shuffle_bytes(df):
    return sum(map(sum, get_shuffle_sizes(df._jdf.queryExecution().executedPlan())))


@pytest.mark.parametrize("lowest", [False, True])
def test_top_elements_match_sort_with_ties_broken_by_labels(spark, elements, lowest):
    expected = []
    for members in group_elements(elements).values():
        sorted_members = sorted(
            (value if lowest else -value, host, element_id)
            for value, host, element_id in members
        )
        expected += [
            (element_id, rank)
            for rank, (*_, element_id) in enumerate(sorted_members[:3], 1)
        ]
    assert_same_rows(
        ranking.top_elements(
            make_dataframe(spark, elements, VECTOR_SCHEMA), 3, ["job"], lowest
        )["id", "rank"],
        expected,
    )


@pytest.mark.parametrize("quantile", [0, 0.5, 0.37, 1])
def test_quantiles_match_numpy_for_groups_spanning_many_ranges(
    spark, elements, use_settings, quantile
):
    use_settings(MANY_TASKS | {"spark.sql.shuffle.partitions": "9"})
    expected = [
        (
            *group_key,
            float(np.quantile([value for value, *_ in members], quantile)),
            len(members),
        )
        for group_key, members in group_elements(elements).items()
    ]
    actual_df = ranking.quantile_vector(
        make_dataframe(spark, elements, VECTOR_SCHEMA), quantile, ["job"]
    )
    assert_same_rows(
        actual_df.select(label("job"), "tick", "value", "elements"), expected
    )


def test_quantile_interpolated_with_infinity_is_infinite(spark):
    values_by_tick = {
        0: [1.0, math.inf],
        60: [-math.inf, 1.0],
        120: [math.inf, math.inf],
        180: [math.nan],
    }
    vector_df = make_dataframe(
        spark,
        [
            (0, {}, at(tick), value)
            for tick, values in values_by_tick.items()
            for value in values
        ],
        VECTOR_SCHEMA,
    )
    expected = [(at(0), math.inf), (at(60), -math.inf), (at(120), math.inf)]
    assert_same_rows(
        ranking.quantile_vector(vector_df, 0.5).select("tick", "value"), expected
    )


def test_large_group_is_limited_to_top_k_before_shuffle(spark):
    top_df = ranking.top_elements(make_large_group_df(spark), 2).select("id", "rank")
    assert_same_rows(top_df, [(200_000, 1), (199_999, 2)])
    assert get_total_shuffle_bytes(top_df) < 10_000


def test_median_of_large_group_sorts_only_one_range(spark, use_settings):
    use_settings(MANY_TASKS)
    median_df = ranking.quantile_vector(make_large_group_df(spark), 0.5).select(
        "value", "elements"
    )
    assert_same_rows(median_df, [(math.sqrt(100_000), 200_001)])
    assert get_total_shuffle_bytes(median_df) < 200_000 * 8 / 4
    use_settings(NO_BROADCAST)
    assert_same_rows(
        ranking.quantile_vector(make_large_group_df(spark), 0.5).select(
            "value", "elements"
        ),
        median_df,
    )


def test_out_of_range_arguments_raise_value_error(spark):
    vector_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    for count in (0, ranking.MAX_RANK + 1):
        with pytest.raises(ValueError):
            ranking.top_elements(vector_df, count)
    with pytest.raises(ValueError):
        ranking.quantile_vector(vector_df, 1.5)

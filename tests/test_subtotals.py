import random
from collections import defaultdict

import pytest

from tests.building import at, make_dataframe
from tests.comparing import assert_same_rows
from tests.inspecting import get_final_plan
from tickstone.functions.labels import label_list
from tickstone.operators.subtotals import (
    aggregate_vector_subtotals,
    cube_grouping_sets,
    rollup_grouping_sets,
)
from tickstone.plans.services import fleet_drilldown

VECTOR_SCHEMA = "labels map<string, string>, tick timestamp, value double"
KEYS = ("zone", "service", "a.b")


@pytest.mark.parametrize(
    "levels",
    [
        cube_grouping_sets(*KEYS),
        rollup_grouping_sets(*KEYS),
        rollup_grouping_sets(),
        {"odd": ["a.b", "a.b"]},
    ],
    ids=str,
)
def test_each_grouping_set_matches_separate_aggregation(spark, levels):
    rng = random.Random(4)
    points = [
        (
            {key: rng.choice(["x", "y", ""]) for key in KEYS if rng.random() < 0.7},
            at(i % 2),
            float(i),
        )
        for i in range(60)
    ]
    groups = defaultdict(list)
    for labels, tick, value in points:
        for level, keys in levels.items():
            groups[
                level,
                tuple(sorted({f"{key}={labels.get(key, '')}" for key in keys})),
                tick,
            ].append(value)
    expected = [
        (*group, sum(v), sum(v) / len(v), min(v), max(v), float(len(v)))
        for group, v in groups.items()
    ]
    subtotals_df = aggregate_vector_subtotals(
        make_dataframe(spark, points, VECTOR_SCHEMA), levels
    )
    assert_same_rows(subtotals_df.withColumn("labels", label_list("labels")), expected)


def test_rollup_groups_by_prefixes_and_cube_by_all_subsets():
    assert list(rollup_grouping_sets("a", "b")) == ["all", "a", "a,b"] and list(
        cube_grouping_sets("a", "b")
    ) == ["all", "a", "b", "a,b"]


@pytest.mark.parametrize("levels", [{}, {"one": ["a", "b"], "same": ["b", "a"]}])
def test_rejects_missing_or_duplicate_grouping_sets(spark, levels):
    with pytest.raises(ValueError):
        aggregate_vector_subtotals(make_dataframe(spark, [], VECTOR_SCHEMA), levels)


def test_drilldown_computes_all_grouping_sets_in_one_scan(
    spark, fleet_dir, use_settings, capsys
):
    use_settings({"spark.sql.maxMetadataStringLength": "9999"})
    plan = get_final_plan(fleet_drilldown(spark, fleet_dir), capsys)
    assert (
        plan.count("metric_samples") == 1
        and "spark_grouping_id" in plan
        and "Union" not in plan
    )

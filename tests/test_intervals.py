"""Test the interval overlap operators against a nested-loop reference implementation."""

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
    get_shuffle_sizes,
)
from tickstone.operators.intervals import overlap_join, overlap_totals
from tickstone.operators.joins import HOT_ROWS_SETTING

YEAR = 365 * 86_400


def random_intervals(seed, count):
    """Generate random intervals in seconds, from empty to years long, many adjacent or sharing an endpoint."""
    rng = random.Random(seed)
    starts = [
        rng.choice([30 * rng.randrange(40), rng.randrange(9_000), -60 * YEAR])
        for _ in range(count)
    ]
    lengths = [
        rng.choice([-5, 0, 0.25, 30, 60, 67, 300, 4_000, YEAR, 61 * YEAR])
        for _ in range(count)
    ]
    return [
        (n, rng.choice("ab"), start, start + length)
        for n, (start, length) in enumerate(zip(starts, lengths))
    ]


LEFT = random_intervals(1, 90)
RIGHT = [*random_intervals(2, 70), (70, "only right", 0, 60)]
PAIRS = [
    (left, right, max(left[2], right[2]), min(left[3], right[3]))
    for left in LEFT
    for right in RIGHT
    if left[1] == right[1] and max(left[2], right[2]) < min(left[3], right[3])
]


def make_intervals_df(spark, intervals, id_column):
    records = [
        (interval_id, key, at(start), at(end))
        for interval_id, key, start, end in intervals
    ]
    return make_dataframe(
        spark,
        records,
        f"{id_column} bigint, key string, start timestamp, end timestamp",
    )


def crowd(spark, id_column, count):
    """Build a DataFrame of mutually overlapping intervals with a single hot key."""
    bounds = {
        "start": F.timestamp_micros("id"),
        "end": F.timestamp_micros(F.col("id") + 10_000_000),
    }
    return (
        spark.range(count)
        .withColumns({"key": F.lit("hot"), **bounds})
        .withColumnRenamed("id", id_column)
    )


@pytest.mark.parametrize("block_intervals", [4096, 3])
def test_overlap_join_returns_each_pair_once(spark, block_intervals):
    pairs = overlap_join(
        make_intervals_df(spark, LEFT, "one"),
        make_intervals_df(spark, RIGHT, "other"),
        ["key"],
        block_intervals,
    )
    expected = [
        (left[0], right[0], at(right[2]), float(end - start))
        for left, right, start, end in PAIRS
    ]
    assert_same_rows(
        pairs.select("one", "other", "right_start", "shared_seconds"), expected
    )


@pytest.mark.parametrize("longest", [300, 61 * YEAR])
def test_overlap_totals_match_pairwise_reference(spark, longest):
    expected = []
    right_intervals = [right for right in RIGHT if right[3] - right[2] <= longest]
    for interval in LEFT:
        overlaps = sorted(
            (*bounds, right[0])
            for left, right, *bounds in PAIRS
            if left == interval and right in right_intervals
        )
        covered_seconds, max_end = 0.0, interval[2]
        for start, end, _ in overlaps:
            covered_seconds = covered_seconds + max(end - max(start, max_end), 0)
            max_end = max(max_end, end)
        shared_seconds = float(sum(end - start for start, end, _ in overlaps))
        expected.append(
            (
                interval[0],
                len(overlaps),
                sum(right_id % 2 for *_, right_id in overlaps),
                shared_seconds,
                covered_seconds,
            )
        )
    right_df = make_intervals_df(spark, right_intervals, "other")
    totals = overlap_totals(
        make_intervals_df(spark, LEFT, "one"),
        right_df,
        ["key"],
        odd=F.col("other") % 2 == 1,
    )
    assert_same_rows(totals.drop("key", "start", "end"), expected)


def test_overlap_totals_handle_ten_billion_pairs_without_materializing_them(spark):
    totals = overlap_totals(
        crowd(spark, "one", 100_000), crowd(spark, "other", 100_000), ["key"]
    )
    assert rows(totals.groupBy("overlaps", "covered_seconds").count()) == [
        (100_000, 10.0, 100_000)
    ]


def test_skewed_bin_is_split_across_partitions(spark, use_settings):
    use_settings(MANY_TASKS | NO_BROADCAST | {HOT_ROWS_SETTING: "100"})
    pairs = overlap_join(
        crowd(spark, "one", 20_000),
        crowd(spark, "other", 3),
        ["key"],
        block_intervals=100,
    )
    assert get_max_partition_share(pairs) < 0.2 and pairs.count() == 60_000


def test_multi_year_interval_is_not_exploded_into_hourly_bins(
    spark, use_settings, capsys
):
    use_settings(NO_BROADCAST)
    short_intervals = make_intervals_df(
        spark, [(n, "a", n * YEAR, n * YEAR + 1) for n in range(9)], "other"
    )
    pairs = overlap_join(
        make_intervals_df(spark, [(1, "a", 0, 10 * YEAR)], "one"),
        short_intervals,
        ["key"],
    )
    assert "NestedLoop" not in get_final_plan(pairs, capsys) and pairs.count() == 9
    assert (
        sum(map(sum, get_shuffle_sizes(pairs._jdf.queryExecution().executedPlan())))
        < 20_000
    )

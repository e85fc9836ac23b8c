"""Operators with high row fan-out must balance their output across tasks, even when the shuffle is small."""

import re

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.building import samples
from tests.comparing import assert_same_rows, rows
from tests.inspecting import get_final_plan, get_max_partition_share
from tickstone.functions.times import MICROS, Grid, epoch_us
from tickstone.operators.counters import increase, rate, totals
from tickstone.operators.resampling import pivot_gauges
from tickstone.operators.selection import select_gauges
from tickstone.plans.fleet import NIGHT_SPAN

TASK_ROWS = 4_000
SMALL_TASKS = {"spark.tickstone.taskRows": str(TASK_ROWS)}


@pytest.fixture(scope="module")
def sparse(spark, tmp_path_factory):
    """Build a snapshot of 200 counters and 100 gauges with only three samples each over one night."""
    metrics = [("web_calls_total", "counter")] * 200 + [("load", "gauge")] * 100
    series = [
        building.series(i, *metric, {"host": str(i)})
        for i, metric in enumerate(metrics)
    ]
    sample_rows = [
        row
        for i in range(len(metrics))
        for row in samples(i, (0, 1), (90, i), (21_600, 500))
    ]
    return building.snapshot(
        spark,
        tmp_path_factory.mktemp("sparse"),
        metric_series=series,
        metric_samples=sample_rows,
    )


def assert_tasks_balanced(df, expected_count):
    """Check total and per-task row counts, allowing some skew because hash partitioning keeps each series together."""
    rows_per_task = [
        row[1]
        for row in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == expected_count and max(rows_per_task) < 2 * TASK_ROWS


def test_pivot_output_is_balanced_across_tasks(sparse, use_settings):
    def build_pivot():
        return pivot_gauges(
            select_gauges(sparse), ["load"], "host", Grid.over(NIGHT_SPAN, 60), 21_600
        )

    expected = rows(build_pivot())
    use_settings(SMALL_TASKS)
    assert_tasks_balanced(build_pivot(), 100 * 361)
    assert_same_rows(build_pivot(), expected)


def readings(spark, count, series_id, offset_us, value):
    """Generate ``count`` samples from ``NIGHT_SPAN.start`` in 16 partitions, using column expressions over ``id``."""
    time = F.timestamp_micros(epoch_us(NIGHT_SPAN.start) + offset_us)
    columns = (
        series_id.cast("bigint").alias("series_id"),
        time.alias("time"),
        value.cast("double").alias("value"),
    )
    return spark.range(0, count, 1, 16).select(*columns)


@pytest.mark.parametrize("counted", [False, True])
def test_samples_are_aggregated_only_after_explicit_repartition(
    spark, use_settings, capsys, counted
):
    row_id = F.col("id")
    grid = Grid.over(NIGHT_SPAN, 60, 300)
    # Each timestamp has four values, each in a different input partition.
    samples_df = readings(
        spark, 24_000, row_id % 20, row_id % 6_000 * 3 * MICROS, row_id * 7 % 101
    )
    if counted:
        samples_df = samples_df.withColumn(
            "copies", F.col("value").cast("bigint") % 3 + 1
        )
    expected = rows(rate(samples_df, grid))
    use_settings(SMALL_TASKS)
    rates_df = rate(samples_df, grid)
    plan = get_final_plan(rates_df, capsys)
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in re.findall("Exchange .*", plan)
    )
    assert_same_rows(rates_df, expected)


def test_repartitioning_avoids_skew_on_hot_timestamp(spark, use_settings):
    row_id = F.col("id")
    grid = Grid.over(NIGHT_SPAN, 60, 300)
    skewed_df = readings(
        spark, 100_000, F.lit(1), F.least(row_id, F.lit(1_000)) * MICROS, row_id
    )
    expected = rows(rate(skewed_df, grid))
    use_settings(SMALL_TASKS)
    rates_df = rate(skewed_df, grid)
    assert get_max_partition_share(rates_df) < 0.25
    assert_same_rows(rates_df, expected)


@pytest.mark.parametrize(
    "operator",
    [lambda df: increase(df, Grid.over(NIGHT_SPAN, 180, 3_600)), totals],
    ids=["increase", "totals"],
)
def test_short_dense_series_is_balanced_across_tasks(spark, use_settings, operator):
    row_id = F.col("id")
    dense_df = readings(spark, 100_000, F.lit(1), row_id * 1_000 + 1, row_id % 977)
    combined_df = dense_df.union(
        readings(spark, 20, F.lit(2), row_id * 60 * MICROS, row_id % 7)
    )
    expected = rows(operator(combined_df))
    use_settings(SMALL_TASKS)
    result = operator(combined_df)
    assert get_max_partition_share(result) < 0.2
    assert_same_rows(result, expected)

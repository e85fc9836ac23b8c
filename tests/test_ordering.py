"""Check that time-sliced operators match the equivalent Spark window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, samples
from tests.comparing import assert_same_rows, collect_records
from tickstone import schemas
from tickstone.operators import gauges, ordering


def make_series_window():
    return Window.partitionBy("series_id").orderBy("time")


@pytest.fixture(scope="module")
def patchy(spark):
    rng = random.Random(3)
    sample_rows = [
        (series_id, at(second), rng.choice([None, None, None, rng.random()]))
        for series_id, size in enumerate([1, 2, 30, 500])
        for second in rng.sample(range(-2_000, 2_000), size)
    ]
    return make_dataframe(spark, sample_rows, schemas.SAMPLES)


@pytest.mark.parametrize("slice_seconds", [1, 45, 100_000])
def test_with_previous_matches_lag(patchy, slice_seconds):
    actual_df = ordering.with_previous(
        patchy, ["series_id"], ["time", "value"], slice_seconds=slice_seconds
    )
    assert_same_rows(
        actual_df,
        patchy.withColumn(
            "previous", F.lag(F.struct("time", "value")).over(make_series_window())
        ),
    )


@pytest.mark.parametrize("slice_seconds", [1, 45, 100_000])
def test_fill_forward_matches_last_non_null_value(patchy, slice_seconds):
    actual_df = ordering.fill_forward(patchy, ["series_id"], "value", slice_seconds)
    assert_same_rows(
        actual_df,
        patchy.withColumn("value", F.last("value", True).over(make_series_window())),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_is_consecutive_across_partitions(spark, keys):
    skewed_key = F.when(F.col("id") % 3 > 0, "hot").otherwise(
        (F.col("id") % 7).cast("string")
    )
    df = spark.range(40_000).select(
        skewed_key.alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    numbered_df = ordering.with_row_number(df, keys, ["text"])
    assert len(numbered_df.inputFiles()) > 1
    expected = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("text")).cast("bigint")
    )
    assert_same_rows(numbered_df, df.withColumn("position", expected))


def test_explode_range_covers_long_ranges_and_drops_empty_ones(spark):
    ranges_df = make_dataframe(
        spark, [(-2, 9_000), (5, 5), (3, 2), (None, 1)], "low bigint, high bigint"
    )
    exploded_df = ordering.explode_range(
        ranges_df, "n", F.col("low"), F.col("high")
    ).select("n")
    assert_same_rows(exploded_df, [(n,) for n in [*range(-2, 9_001), 5]])


@pytest.mark.parametrize("half_life", [1, 300])
def test_ewma_matches_recurrence_over_thousands_of_half_lives(spark, half_life):
    rng = random.Random(4)
    seconds = sorted(
        [-1.7e9, *(quarter / 4 for quarter in rng.sample(range(12_000), 4_000))]
    )
    points = [(second, rng.uniform(1, 1e6)) for second in seconds]
    expected = []
    ewma = points[0][1]
    previous_second = seconds[0]
    for second, value in points:
        decay = 0.5 ** ((second - previous_second) / half_life)
        ewma = decay * ewma + (1 - decay) * value
        previous_second = second
        expected.append((1, at(second), value, ewma))
    assert_same_rows(
        gauges.with_ewma(
            make_dataframe(spark, samples(1, *points), schemas.SAMPLES), half_life
        ),
        expected,
    )


def test_ewma_preserves_constant_series_exactly(spark):
    constant_df = make_dataframe(
        spark,
        samples(1, *((second, 0.1) for second in range(0, 3_000, 37))),
        schemas.SAMPLES,
    )
    assert {
        row["smoothed"] for row in collect_records(gauges.with_ewma(constant_df, 300))
    } == {0.1}


def test_rolling_scores_stay_precise_for_large_values_after_outlier_leaves_window(
    spark,
):
    points = [
        (0, 1e18),
        *((second, 1e9 + second % 2) for second in range(1, 61)),
        (61, 1e9 + 5.5),
    ]
    scores_df = gauges.with_rolling_scores(
        make_dataframe(spark, samples(1, *points), schemas.SAMPLES),
        60,
        min_deviation=0.01,
    )
    latest_row = max(collect_records(scores_df), key=lambda row: row["time"])
    assert (latest_row["history"], latest_row["score"]) == (
        60,
        pytest.approx(10, rel=1e-5),
    )

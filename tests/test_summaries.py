"""Test mergeable summaries against a reference implementation that iterates over each full series."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, samples
from tests.comparing import assert_same_rows
from tests.inspecting import MANY_TASKS
from tickstone import schemas
from tickstone.operators.steadiness import StabilitySummary
from tickstone.operators.summaries import (
    MergeableSummary,
    merge_states,
    finalize_states,
    compute_states,
    summarise_series,
)
from tickstone.session import materialize


def random_series(seed, count):
    rng = random.Random(seed)
    return [
        (second, rng.choice([0.0, -0.0, 0.0, 1.5, 4.0]))
        for second in sorted(rng.sample(range(900), count))
    ]


SERIES = {
    series_id: random_series(series_id, count)
    for series_id, count in enumerate([1, 2, 3, 17, 64, 700, 1])
}
SERIES[7] = [(second, 3.0) for second in range(200)]


def reference_stability_stats(points):
    runs = [
        [second for second, _ in run]
        for _, run in groupby(points, key=lambda point: point[1])
    ]
    longest_run = max(runs, key=lambda run: run[-1] - run[0])
    area = sum(
        value * (next_second - second)
        for (second, value), (next_second, _) in pairwise(points)
    )
    time_weighted_mean = (
        area / (points[-1][0] - points[0][0]) if len(points) > 1 else points[0][1]
    )
    return (
        len(points),
        time_weighted_mean,
        len(runs) - 1,
        float(longest_run[-1] - longest_run[0]),
        at(longest_run[0]),
    )


EXPECTED = [
    (series_id, *reference_stability_stats(points))
    for series_id, points in SERIES.items()
]


@pytest.fixture(scope="module")
def readings(spark):
    base_rows = [
        row
        for series_id, points in SERIES.items()
        for row in samples(series_id, *points)
    ]
    lower_value_duplicates = [
        (series_id, time, value - 1) for series_id, time, value in base_rows[::7]
    ]
    all_rows = base_rows + base_rows[::5] + lower_value_duplicates
    return make_dataframe(
        spark, random.Random(1).sample(all_rows, len(all_rows)), schemas.SAMPLES
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_result_is_independent_of_partitioning_and_arrow_batch_size(
    readings, use_settings, batch_rows
):
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    use_settings(MANY_TASKS | settings)
    assert_same_rows(summarise_series(readings, StabilitySummary()), EXPECTED)


def test_merging_states_of_adjacent_ranges_matches_full_summary(readings):
    is_old = F.col("time") < at(150)
    summary = StabilitySummary()
    old_df, new_df = (
        materialize(compute_states(readings.where(predicate), summary))
        for predicate in (is_old, ~is_old)
    )
    assert_same_rows(
        finalize_states(merge_states(new_df.union(old_df), summary), summary), EXPECTED
    )
    with pytest.raises(PythonException, match="overlapping"):
        merge_states(old_df.union(old_df), summary).collect()


def test_custom_summary_can_return_multiple_rows(readings):
    class MinMaxSummary(MergeableSummary):
        fields = "lowest double, highest double"

        def of_samples(self, times_us, values):
            return {"lowest": values, "highest": values}

        def merge(self, earlier, later):
            reducers = {"lowest": np.minimum, "highest": np.maximum}
            return {
                name: reducer(earlier[name], later[name])
                for name, reducer in reducers.items()
            }

        def results(self):
            return [F.explode(F.array("lowest", "highest"))]

    expected = [
        (n, reducer(value for _, value in points))
        for n, points in SERIES.items()
        for reducer in (min, max)
    ]
    assert_same_rows(summarise_series(readings, MinMaxSummary()), expected)

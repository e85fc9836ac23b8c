"""Evaluate models on held-out data and check for data leakage."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, samples
from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from tickstone import schemas
from tickstone.operators import models, shapes
from tickstone.plans import resources, resources_sql
from tickstone.sources.snapshot import Snapshot


def mean_absolute_error(result, column):
    return np.mean(
        [abs(row["actual"] - row[column]) for row in collect_records(result)]
    )


@pytest.mark.parametrize(
    ("query", "statement", "allowed_share"),
    [
        pytest.param(
            resources.volume_forecast,
            resources_sql.HELD_OUT_VOLUME_SAMPLES,
            0.75,
            id="volumes",
        ),
        pytest.param(
            resources.cpu_from_traffic,
            resources_sql.HELD_OUT_LOAD_WINDOWS,
            0.8,
            id="load",
        ),
    ],
)
def test_predictions_cover_held_out_rows_and_beat_naive_baseline(
    spark, fleet_dir, awkward_dir, query, statement, allowed_share
):
    for data_dir in (awkward_dir, fleet_dir):
        predictions = query(spark, data_dir).toArrow()
        held_out = run_sql(statement, data_dir)
        assert_same_rows(predictions.drop("predicted"), held_out.drop("naive"))
        assert np.isfinite(predictions["predicted"].to_numpy()).all()
    assert mean_absolute_error(
        predictions, "predicted"
    ) <= allowed_share * mean_absolute_error(held_out, "naive")


@pytest.mark.parametrize(
    ("query", "held_out"),
    [
        pytest.param(
            resources.volume_forecast,
            "time >= TIMESTAMP '2025-06-01 03:00:00Z'",
            id="volumes",
        ),
        pytest.param(
            resources.cpu_from_traffic, "unix_seconds(time) % 1500 < 300", id="load"
        ),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, fleet_dir, tmp_path, query, held_out
):
    original = Snapshot(spark, fleet_dir)
    perturbed_value = F.expr(
        f"if(type = 'gauge' AND {held_out}, value * 3 + 1, value)"
    ).alias("value")
    perturbed_df = original.samples.join(original.series, "series_id").select(
        "series_id", "time", perturbed_value
    )
    perturbed_df.write.parquet(str(tmp_path / "metric_samples.parquet"))
    original.series.write.parquet(str(tmp_path / "metric_series.parquet"))
    assert_same_rows(
        query(spark, str(tmp_path)).drop("actual"),
        query(spark, fleet_dir).drop("actual"),
    )


@pytest.mark.parametrize("strays", [[], [(-7_200, 1e6), (-200_000, -1e6)]])
def test_linear_trend_with_daily_seasonality_is_forecast_exactly(spark, strays):
    usage = [
        (hour * 3_600, 500 + 2 * hour + 30 * math.sin(hour * math.pi / 12))
        for hour in range(-100, 24)
    ]
    samples_df = make_dataframe(spark, samples(1, *usage, *strays), schemas.SAMPLES)
    forecast_df = models.backtest_daily_rhythm(samples_df, at(0), min_samples=72)
    assert_same_rows(
        forecast_df,
        [(1, at(second), value, value) for second, value in usage if second >= 0],
    )


def test_load_profiles_form_four_compact_clusters(spark, fleet_dir):
    means = dict(rows(run_sql(resources_sql.HALF_HOURLY_LOADS, fleet_dir)))
    ids, levels, clusters, distances = map(
        np.array, zip(*rows(resources.load_shape_clusters(spark, fleet_dir)))
    )
    assert sorted(ids) == sorted(means) and set(clusters) == {0, 1, 2, 3}
    loads = np.array([means[series_id] for series_id in ids])
    profiles = (loads - loads.mean(axis=1, keepdims=True)) / loads.std(
        axis=1, keepdims=True
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert levels == pytest.approx(loads.mean(axis=1))
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(distances**2) <= 0.7 * np.sum((profiles - profiles.mean(axis=0)) ** 2)


@pytest.mark.parametrize(
    ("positions", "used"),
    [([0.1] * 7, 1), ([0, 0, 1], 2), ([0] * 20 + [1e-12, 1e-6, 1], 4)],
)
def test_cluster_count_matches_distinct_profile_count(spark, positions, used):
    profiles_df = make_dataframe(
        spark,
        [([1.0 + position, 1.0],) for position in positions],
        "profile array<double>",
    )
    assignments = set(rows(shapes.cluster_profiles(profiles_df, 4)))
    assert len(assignments) == len({cluster for _, cluster in assignments}) == used


def test_profiles_exclude_incomplete_constant_and_overflowing_series(spark):
    series = [
        [(0, 1), (60, 3)],
        [(0, 1)],
        [(0, 2), (60, 2)],
        [(0, 1.7e308), (1, 1.7e308), (60, 0)],
    ]
    samples_df = make_dataframe(
        spark,
        [row for n, points in enumerate(series) for row in samples(n, *points)],
        schemas.SAMPLES,
    )
    assert_same_rows(
        shapes.build_normalized_profiles(
            samples_df, at(0), parts=2, part_seconds=60, min_span=0.001
        ),
        [(0, 2.0, [-1.0, 1.0])],
    )

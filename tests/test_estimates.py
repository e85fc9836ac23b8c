"""Tests that approximate results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows, run_sql
from tickstone.operators import sketches
from tickstone.plans import estimates, estimates_sql


def collect_by_key(result, num_key_cols):
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows(result)}


def within_rank_error(estimate, ordered, q):
    min_rank = math.floor((q - 0.005) * len(ordered))
    max_rank = math.ceil((q + 0.005) * len(ordered))
    return (
        ordered[max(min_rank, 1) - 1]
        <= estimate
        <= ordered[min(max_rank, len(ordered)) - 1]
    )


def test_active_series_within_error_bounds(spark, data_dir):
    exact = collect_by_key(run_sql(estimates_sql.EXACT_ACTIVE_SERIES, data_dir), 2)
    expected = {
        key: (row_count, pytest.approx(series_count, rel=0.05, abs=2))
        for key, (row_count, series_count) in exact.items()
    }
    assert (
        collect_by_key(estimates.approx_active_series(spark, data_dir), 2) == expected
    )


def test_large_sketches_merge_without_double_counting_series(spark):
    activity_df = spark.range(600_000).selectExpr(
        "id % 250000 AS series_id", "id div 100000 AS hour", "1 AS stored_rows"
    )
    merged = sketches.active_series(
        sketches.series_sketches(activity_df, ["hour"]), []
    ).first()
    assert merged == (600_000, pytest.approx(250_000, rel=0.03))


def test_gauge_percentiles_within_error_bounds(spark, data_dir):
    exact = collect_by_key(run_sql(estimates_sql.SORTED_GAUGE_VALUES, data_dir), 2)
    estimated = collect_by_key(estimates.approx_gauge_percentiles(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (sorted_values,) in exact.items():
        count, min_value, max_value, *percentiles = estimated[key]
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert percentiles == sorted(percentiles)
        assert all(
            map(within_rank_error, percentiles, [sorted_values] * 3, (0.5, 0.95, 0.99))
        )


def test_ingest_lag_within_error_bounds(spark, data_dir):
    exact = collect_by_key(run_sql(estimates_sql.SORTED_INGEST_LAGS, data_dir), 1)
    estimated = collect_by_key(estimates.approx_ingest_lag(spark, data_dir), 1)
    assert estimated.keys() == exact.keys()
    for key, (lags,) in exact.items():
        *counts, median, p99 = estimated[key]
        assert counts == [
            len(lags),
            sum(lag > 60 for lag in lags),
            sum(lag < 0 for lag in lags),
        ]
        assert within_rank_error(median, lags, 0.5) and within_rank_error(
            p99, lags, 0.99
        )


def test_frequent_labels_within_error_bounds(spark, data_dir):
    exact = collect_by_key(run_sql(estimates_sql.EXACT_LABEL_DELIVERIES, data_dir), 2)
    estimated = collect_by_key(estimates.approx_heavy_labels(spark, data_dir), 2)
    assert {
        label for label, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for label, (estimate,) in estimated.items():
        count, total = exact[label]
        assert count >= 0.008 * total and abs(estimate - count) <= 0.002 * total


@pytest.mark.parametrize("labels_per_row", [2, 100])
def test_finds_frequent_labels_when_cardinality_exceeds_sketch_capacity(
    spark, capsys, labels_per_row
):
    label_value_expr = "CASE WHEN id % 100 = 0 THEN 'at: the share' WHEN id % 130 = 1 THEN 'too rare' ELSE string(id) END"
    unique_labels_expr = f"map_from_entries(transform(sequence(2, {labels_per_row}), n -> (string(n), string(id))))"
    labels_df = spark.range(100_000).select(
        F.expr(f"map_concat(map('🌧', {label_value_expr}), {unique_labels_expr})").alias(
            "labels"
        )
    )
    frequent_df = sketches.find_frequent_labels(labels_df, share=0.01, tolerance=0.002)
    frequent_df.explain()
    plan = capsys.readouterr().out
    assert "approx_top_k" in plan and "count(" not in plan
    assert_same_rows(
        frequent_df.withColumn("count", F.col("count").between(1_000, 1_200)),
        [("🌧", "at: the share", True)],
    )

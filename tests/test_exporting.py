from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import building
from tests.building import at, samples
from tests.comparing import assert_same_rows, rows
from tickstone.functions import labels
from tickstone.functions.columns import coalesce_empty_array
from tickstone.functions.times import Span, epoch_us, from_nanos
from tickstone.jobs.exporting import export_history, write_wide_table
from tickstone.operators.requests import (
    validate_requests,
    flatten_points,
    accepted_point_count,
)
from tickstone.operators.selection import during, with_labels
from tickstone.plans.fleet import NIGHT_SPAN
from tickstone.sources.snapshot import Snapshot

VALUE_COLUMNS = ["value", "sum", "count", "bucket_counts"]


def test_export_round_trips_each_row_exactly_once(spark, awkward_dir, tmp_path):
    snapshot = Snapshot(spark, awkward_dir)
    split_time = at(9_000)
    spans = [
        Span(NIGHT_SPAN.start, split_time),
        Span(split_time + timedelta(microseconds=1), NIGHT_SPAN.end),
    ]
    for span in [*spans, spans[0]]:
        export_history(snapshot, str(tmp_path), span, max_points=40)
    requests = validate_requests(spark.read.parquet(str(tmp_path)))
    assert requests.select("request_id").distinct().count() == requests.count()
    assert rows(
        requests.agg(F.min(accepted_point_count()) > 0, F.max(accepted_point_count()))
    ) == [(True, 40)]

    series = with_labels(snapshot.series).fillna("", ["description", "unit"])
    is_histogram = F.col("type") == "histogram"
    stored = snapshot.samples.join(
        series.where(~is_histogram), "series_id"
    ).unionByName(
        snapshot.histograms.join(series.where(is_histogram), "series_id"),
        allowMissingColumns=True,
    )
    bounds = F.when(is_histogram, coalesce_empty_array("explicit_bounds"))
    non_empty_labels = labels.label_list(labels.drop_empty("labels"))
    columns = [
        "name",
        "type",
        "description",
        "unit",
        non_empty_labels,
        bounds,
        "time",
        *VALUE_COLUMNS,
    ]
    exported = flatten_points(requests).withColumn(
        "time", from_nanos(F.col("timestamp_nano"))
    )
    assert_same_rows(
        exported.select(columns), during(stored, NIGHT_SPAN).select(columns)
    )


def test_duplicate_rows_are_packed_into_fewest_requests(spark, tmp_path):
    tables = {
        "metric_series": [building.series(1, "hot", "counter")],
        "metric_samples": samples(1, (5, 1)) * 20_001,
    }
    snapshot = building.snapshot(spark, tmp_path / "input", **tables)
    requests = validate_requests(
        export_history(snapshot, f"{tmp_path}/requests", NIGHT_SPAN)
    )
    assert rows(requests.groupBy(accepted_point_count()).count()) == [
        (1, 1),
        (1000, 20),
    ]


def export_and_read_footers(spark, base_dir, points, max_points):
    """Export `points` samples of one gauge within a single hour and return the output files' Parquet footers."""
    snapshot = building.snapshot(
        spark, base_dir / "input", metric_series=[building.series(1, "load", "gauge")]
    )
    time_col = F.timestamp_micros(F.col("id") + epoch_us(NIGHT_SPAN.start)).alias(
        "time"
    )
    samples_df = spark.range(points).select(
        F.lit(1).cast("bigint").alias("series_id"), time_col, F.lit(1.0).alias("value")
    )
    samples_df.write.mode("append").parquet(f"{snapshot.folder}/metric_samples.parquet")
    requests = export_history(snapshot, f"{base_dir}/requests", NIGHT_SPAN, max_points)
    return [
        pq.read_metadata(file.removeprefix("file:")) for file in requests.inputFiles()
    ]


def test_export_limits_points_per_row_group(spark, tmp_path, use_settings):
    use_settings({"spark.sql.shuffle.partitions": "1"})
    (footer,) = export_and_read_footers(
        spark, tmp_path, points=250_000, max_points=10_000
    )
    assert [footer.row_group(i).num_rows for i in range(footer.num_row_groups)] == [
        10,
        10,
        5,
    ]


def test_export_parallelism_scales_with_input_size(spark, tmp_path, use_settings):
    use_settings({"spark.tickstone.taskRows": "1000"})
    requests_per_file = [
        footer.num_rows
        for footer in export_and_read_footers(
            spark, tmp_path, points=12_000, max_points=10
        )
    ]
    assert sum(requests_per_file) == 1200 and max(requests_per_file) < 150


def test_wide_table_fills_only_short_gaps_and_is_overwritten_on_rerun(spark, tmp_path):
    series_specs = [
        (1, "cache.hits", "a"),
        (2, "cache.hits", "a"),
        (3, "load", "a"),
        (4, "load", ""),
    ]
    series = [
        building.series(series_id, name, "gauge", {"host": host, "n": str(series_id)})
        for series_id, name, host in series_specs
    ]
    sample_rows = [
        *samples(1, (30, 0), (30, 1), (150, 5), (271, 0)),
        *samples(2, (60, 4)),
        *samples(3, (300, 7), (359, 7)),
        *samples(4, (0, 1)),
    ]
    snapshot = building.snapshot(
        spark, tmp_path / "input", metric_series=series, metric_samples=sample_rows
    )

    def write_table(span, gauges=("cache.hits", "load")):
        return write_wide_table(
            snapshot, f"{tmp_path}/wide", gauges, "host", span, 60, max_gap_seconds=120
        )

    expected_by_second = {
        60: (3.0, None),
        120: (4.0, None),
        180: (None, None),
        240: (None, None),
        300: (None, 7.0),
    }
    wide_df = write_table(NIGHT_SPAN)
    assert wide_df.columns == ["host", "tick", "cache_hits", "load"]
    assert_same_rows(
        wide_df,
        [("a", at(second), *values) for second, values in expected_by_second.items()],
    )
    assert_same_rows(write_table(Span(at(300), at(400))), [("a", at(300), None, 7.0)])
    with pytest.raises(ValueError):
        write_table(NIGHT_SPAN, ["cache.hits", "cache_hits"])

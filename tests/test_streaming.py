"""Streaming results must not depend on micro-batch boundaries, arrival order, or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests import building
from tests.building import at, make_delivery, make_dataframe, to_epoch_nanos, samples
from tests.comparing import assert_same_rows, rows, run_sql
from tickstone import schemas
from tickstone.operators.selection import with_labels
from tickstone.plans import live, live_sql, storing, storing_sql
from tickstone.sources.snapshot import TABLE_SCHEMAS, Snapshot
from tickstone.sources.store import Store
from tickstone.sources.table import Table
from tickstone.streaming.ingest import (
    PointDeduplicator,
    FaultInjectionWorker,
    StorageWorker,
)
from tickstone.streaming.job import StreamJob
from tickstone.streaming.panels import GaugePanel, SessionTracker


@pytest.fixture(scope="module")
def scattered_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case snapshot, randomly splitting each table into two large files and a small one."""
    folder = tmp_path_factory.mktemp("scattered")
    for name in TABLE_SCHEMAS:
        records = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        shuffled = [
            tuple(row.values())
            for row in random.Random(5).sample(records, len(records))
        ]
        small_size = len(shuffled) // 100 + 1
        for file_rows in (
            shuffled[small_size::2],
            shuffled[small_size + 1 :: 2],
            shuffled[:small_size],
        ):
            building.add_file(folder, name, file_rows)
    return str(folder)


@pytest.fixture
def rough_ride(monkeypatch):
    """Make jobs read one file per micro-batch and fail once, between writing and committing the second batch."""
    original_stream = Snapshot.stream
    original_catch_up = StreamJob.catch_up
    tokens = []

    def interrupted_catch_up(job, source):
        original_write_batch = job.write_batch

        def write_and_fail_once(batch_df, token):
            original_write_batch(batch_df, token)
            tokens.append(token)
            if len(tokens) == 2:
                raise InterruptedError("made-up stop")

        job.write_batch = write_and_fail_once
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            original_catch_up(job, source)
        original_catch_up(job, source)
        original_catch_up(job, source)
        assert len(tokens) == 4 and tokens[1] == tokens[2]

    monkeypatch.setattr(
        Snapshot,
        "stream",
        lambda snapshot, table: original_stream(snapshot, table, files_per_batch=1),
    )
    monkeypatch.setattr(StreamJob, "catch_up", interrupted_catch_up)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            storing.store_queue_stream, storing_sql.STORE_QUEUE_STREAM, id="worker"
        ),
        pytest.param(
            live.stream_collect_counts, live_sql.STREAM_COLLECT_COUNTS, id="collector"
        ),
        pytest.param(
            live.stream_latest_value, live_sql.STREAM_LATEST_VALUE, id="current values"
        ),
        pytest.param(
            live.stream_gauge_panel, live_sql.STREAM_GAUGE_PANEL, id="gauge panel"
        ),
        pytest.param(live.stream_sum_rate, live_sql.STREAM_SUM_RATE, id="rate panel"),
        pytest.param(
            live.stream_latency_quantile,
            live_sql.STREAM_LATENCY_QUANTILE,
            id="quantile panel",
        ),
        pytest.param(
            live.stream_instance_sessions,
            live_sql.STREAM_INSTANCE_SESSIONS,
            id="sessions",
        ),
    ],
)
@pytest.mark.usefixtures("rough_ride")
def test_streaming_result_matches_batch_result(spark, scattered_dir, query, statement):
    assert_same_rows(query(spark, scattered_dir), run_sql(statement, scattered_dir))


def assert_each_point_emitted_once(spark, data_dir):
    message_ids = {
        row[:-1]: row[-1]
        for row in rows(run_sql(live_sql.POINTS_WITH_THEIR_MESSAGES, data_dir))
    }
    emitted_rows = rows(live.stream_distinct_points(spark, data_dir))
    assert_same_rows([row[:-1] for row in emitted_rows], list(message_ids))
    assert all(row[-1] in message_ids[row[:-1]] for row in emitted_rows)


def test_each_point_is_emitted_once(spark, fleet_dir):
    assert_each_point_emitted_once(spark, fleet_dir)


@pytest.mark.usefixtures("rough_ride")
def test_each_point_is_emitted_once_across_batches(spark, scattered_dir):
    assert_each_point_emitted_once(spark, scattered_dir)


def test_fault_injection_leaves_written_batch_uncommitted(spark, tmp_path):
    source = building.snapshot(
        spark,
        tmp_path / "source",
        queue_messages=[make_delivery(1), make_delivery(2, "")],
    )
    store = Store(spark, str(tmp_path / "store"))
    commit_file = tmp_path / "store/checkpoint/commits/0"
    FaultInjectionWorker(store).catch_up(source.stream("queue_messages"))
    written_rows = [
        rows(table)
        for table in (store.series, store.samples, store.dead_letters.read())
    ]
    assert list(map(len, written_rows)) == [1, 1, 1] and not commit_file.exists()
    StorageWorker(store).catch_up(source.stream("queue_messages"))
    assert [
        rows(table)
        for table in (store.series, store.samples, store.dead_letters.read())
    ] == written_rows
    assert commit_file.exists()


def test_running_tracker_merges_sessions_on_late_sample(spark, tmp_path):
    source = building.snapshot(
        spark,
        tmp_path / "source",
        metric_series=[building.series(1, "load", "gauge", {"host": "a"})],
        metric_samples=samples(1, (0, 1), (1_200, 1)),
    )
    tracker = SessionTracker(
        spark,
        str(tmp_path / "job"),
        with_labels(source.series),
        "host",
        gap_seconds=600,
    )
    query = tracker.start(source.stream("metric_samples"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(
            tracker.read(), [("a", at(0), at(0), 1), ("a", at(1_200), at(1_200), 1)]
        )
        building.add_file(
            source.folder, "metric_samples", samples(1, (600, 1), (-5, 1))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(tracker.read(), [("a", at(-5), at(1_200), 4)])


@pytest.mark.parametrize("kind", ["worker", "distinct points", "panel", "sessions"])
def test_directories_read_per_batch_do_not_grow_with_uptime(
    spark, tmp_path, monkeypatch, kind
):
    series_df = with_labels(
        make_dataframe(
            spark, [building.series(1, "load", "gauge", {"host": "a"})], schemas.SERIES
        )
    )
    job = {
        "worker": StorageWorker(Store(spark, str(tmp_path))),
        "distinct points": PointDeduplicator(spark, str(tmp_path)),
        "panel": GaugePanel(spark, str(tmp_path), series_df, "host", step_seconds=60),
        "sessions": SessionTracker(
            spark, str(tmp_path), series_df, "host", gap_seconds=600
        ),
    }[kind]
    original_parquet = DataFrameReader.parquet
    path_counts = []

    def parquet_spy(reader, *paths):
        path_counts[-1] += len(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(Table, "FOLD_AFTER_BATCHES", 2)
    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    for batch_id in range(15):
        second = batch_id // 5 * 86_400 + batch_id
        batch_df = make_dataframe(spark, samples(1, (second, 1)), schemas.SAMPLES)
        if kind in ("worker", "distinct points"):
            batch_df = make_dataframe(
                spark,
                [make_delivery(batch_id, timestamp_nano=to_epoch_nanos(second))],
                schemas.QUEUE_MESSAGES,
            )
        path_counts.append(0)
        job.write_batch(batch_df, f"batch{batch_id}")
    second_day = path_counts[5:10]
    third_day = path_counts[10:]
    assert third_day == second_day and third_day[4] == third_day[2]

"""Tests for draining a backlog, looking up series in a large catalog, and finding reclaimable files."""

import shutil
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_delivery, make_dataframe
from tests.comparing import assert_same_rows, rows
from tests.inspecting import READ_METRICS_CONF, NO_BROADCAST, get_bytes_read
from tickstone import schemas
from tickstone.jobs import maintenance, worker
from tickstone.jobs.draining import drain_queue
from tickstone.jobs.reclaiming import reclaim
from tickstone.operators.joins import HOT_ROWS_SETTING
from tickstone.plans.fleet import RETENTION_CUTOFF, is_retired
from tickstone.session import materialize
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import Store
from tickstone.sources.table import Table

HISTOGRAM = {"type": "histogram", "sum": 1, "count": 1, "bucket_counts": [1]}
BACKLOG = [
    *[make_delivery(1, name="a")] * 3,
    make_delivery(4, name="b", value=None),
    make_delivery(5, "{made-up junk"),
    make_delivery(6, name="b"),
    make_delivery(7, name="c", **HISTOGRAM),
    make_delivery(20, name="c", **HISTOGRAM),
    make_delivery(21, name="d"),
]


def queue(spark, deliveries):
    return make_dataframe(spark, deliveries, schemas.QUEUE_MESSAGES)


def get_stored_message_ids(store):
    tables = (store.samples, store.histograms, store.dead_letters.read())
    return [
        sorted(msg_id for (msg_id,) in rows(table.select("msg_id"))) for table in tables
    ]


@pytest.mark.parametrize("failing", ["histograms", "drain_log"])
def test_interrupted_drain_resumes_with_new_batch_size_and_preserves_counts(
    spark, tmp_path, monkeypatch, failing
):
    store = Store(spark, str(tmp_path))
    original_append = Table.append

    def append_or_fail(table, df, token=None):
        if table.folder.endswith(failing) and store.drain_plan.has("batch2"):
            raise InterruptedError("made-up stop")
        return original_append(table, df, token)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        drain_queue(store, queue(spark, BACKLOG), batch_messages=3)
    assert store.drain_log.read().count() == 1
    extended_queue_df = queue(spark, [*BACKLOG, make_delivery(22, name="a")])
    expected = [
        (1, 1, 5, 3, 1, 0, 2, 0, 2, 4),
        (2, 6, 20, 3, 1, 2, 0, 1, 1, 1),
        (3, 21, 22, 2, 2, 0, 0, 1, 1, 0),
    ]
    for _ in range(2):
        assert (
            rows(drain_queue(store, extended_queue_df, batch_messages=100)) == expected
        )
    assert get_stored_message_ids(store) == [[1, 6, 21, 22], [7, 20], [4, 5]]


def test_drain_skips_messages_already_stored_by_worker(spark, tmp_path, use_settings):
    use_settings(NO_BROADCAST | {HOT_ROWS_SETTING: "1"})
    store = Store(spark, str(tmp_path))
    worker.store_messages(store, queue(spark, BACKLOG[:-1]))
    assert rows(drain_queue(store, queue(spark, BACKLOG), 7)) == [
        (1, 1, 21, 7, 1, 0, 0, 0, 1, 0)
    ]
    assert get_stored_message_ids(store) == [[1, 6, 21], [7, 20], [4, 5]]


def test_new_series_ids_are_clustered_by_metric(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    deliveries = [
        make_delivery(msg_id, name="abc"[msg_id % 3], attributes={"host": str(msg_id)})
        for msg_id in range(150)
    ]
    worker.store_messages(store, queue(spark, deliveries))
    names_by_id = dict(
        store.series.select("series_id", "name").orderBy("series_id").collect()
    )
    assert [len(list(run)) for _, run in groupby(names_by_id.values())] == [50] * 3


def test_small_batch_reads_only_footers_and_few_pages_of_large_catalog(
    spark, tmp_path, use_settings
):
    use_settings(READ_METRICS_CONF)
    batch_df = queue(
        spark, [make_delivery(1, name="metric 7"), make_delivery(2, name="new")]
    )
    bytes_read = {}
    for num_series in (10_000, 1_000_000):
        store = Store(spark, f"{tmp_path}/{num_series}")
        series_exprs = (
            "id",
            "'metric ' || id",
            "''",
            "''",
            "'gauge'",
            "'{}'",
            "cast(null AS array<double>)",
            "now()",
        )
        store.replace_series(
            spark.range(num_series)
            .selectExpr(*series_exprs)
            .toDF(*store.catalog.columns[:-1])
        )
        worker.store_messages(store, queue(spark, [make_delivery(-1, name="earlier")]))
        bytes_before = get_bytes_read(spark)
        worker.store_messages(store, batch_df)
        bytes_read[num_series] = get_bytes_read(spark) - bytes_before
        assert rows(
            store.samples.where(F.col("series_id") < num_series).select("series_id")
        ) == [(7,)]
        assert rows(store.series.agg(F.count("*"), F.count_distinct("series_id"))) == [
            (num_series + 2, num_series + 2)
        ]
    catalog_bytes = sum(
        file.stat().st_size for file in Path(store.catalog.folder).rglob("*.parquet")
    )
    assert bytes_read[1_000_000] < min(3 * bytes_read[10_000], catalog_bytes / 100)


def test_removing_reclaimable_files_preserves_data_and_leaves_no_stale_rows(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    maintenance.copy(Snapshot(spark, awkward_dir), store)
    maintenance.delete_series(store, store, is_retired())
    maintenance.apply_retention(store, store, RETENTION_CUTOFF)
    store.samples.limit(1).write.parquet(
        f"{store.folder}/samples/_staging/made-up-stopped-write"
    )
    reclaimable_files = reclaim(store, f"{tmp_path}/released").collect()
    assert {file.reason for file in reclaimable_files} == {"replaced", "unfinished"}
    assert all(
        Path(file.path).stat().st_size == file.bytes for file in reclaimable_files
    )

    unused_dirs = {file.folder for file in reclaimable_files}
    vacuumed_store = Store(spark, f"{tmp_path}/lean")
    shutil.copytree(
        store.folder,
        vacuumed_store.folder,
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in unused_dirs
        ],
    )
    for table in ("series", "samples", "histograms"):
        assert_same_rows(getattr(vacuumed_store, table), getattr(store, table))
        on_disk_df = spark.read.parquet(
            *map(str, Path(vacuumed_store.folder, table).rglob("*.parquet"))
        )
        assert on_disk_df.count() == getattr(store, table).count()
    assert reclaim(vacuumed_store, f"{tmp_path}/again").isEmpty()


def test_only_intermediate_tables_older_than_cutoff_are_reclaimable(
    spark, tmp_path, monkeypatch
):
    for module in ("tickstone.session", "tickstone.jobs.reclaiming"):
        monkeypatch.setattr(f"{module}.shared_folder", lambda _: f"{tmp_path}/shared")
    store = Store(spark, f"{tmp_path}/store")
    intermediate_df = materialize(spark.range(3))
    assert reclaim(store, f"{tmp_path}/early", intermediates_before=at(0)).isEmpty()
    reclaimable_df = reclaim(
        store,
        f"{tmp_path}/late",
        intermediates_before=datetime.now(UTC) + timedelta(seconds=1),
    )
    assert {f"file://{file.path}" for file in reclaimable_df.collect()} >= set(
        intermediate_df.inputFiles()
    )

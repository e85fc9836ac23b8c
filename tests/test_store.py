"""Tests for the output and idempotency of the storage worker and maintenance jobs."""

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.building import (
    ABSENT,
    at,
    make_delivery,
    make_dataframe,
    to_epoch_nanos,
    samples,
)
from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from tests.inspecting import MANY_TASKS, get_final_plan, get_max_partition_share
from tickstone import schemas
from tickstone.functions import labels
from tickstone.functions.times import Grid, Span
from tickstone.jobs import maintenance, rollups
from tickstone.jobs.recording import record_rates
from tickstone.jobs.worker import store_messages
from tickstone.operators import messages
from tickstone.operators.selection import select_counters
from tickstone.operators.serving import instant_query
from tickstone.plans import storing, storing_sql
from tickstone.sources.snapshot import Snapshot
from tickstone.sources.store import Store

MESSAGES = [
    make_delivery(7, unit="later", type="counter", attributes={"b": "2", "a": "1"}),
    make_delivery(
        3,
        unit="first",
        attributes={"a": "1", "b": "2"},
        value=ABSENT,
        explicit_bounds=[9],
    ),
    make_delivery(
        8, type="histogram", sum=1, count=1, bucket_counts=[1, 0], explicit_bounds=[1]
    ),
    make_delivery(9, "made-up text that is no JSON"),
]


def dump_store(store):
    tables = (
        store.series.drop("created_at"),
        store.samples,
        store.histograms,
        store.dead_letters.read(),
    )
    return repr([rows(table) for table in tables])


def fail(*_):
    raise OSError("made-up failure")


def test_catalog_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, data_dir
):
    merged_df = storing.series_upsert(spark, data_dir)
    assert_same_rows(
        merged_df.drop("series_id"), run_sql(storing_sql.MERGED_CATALOG, data_dir)
    )
    catalog = collect_records(merged_df)
    assert all(row["known_id"] in (None, row["series_id"]) for row in catalog)
    assert len({row["series_id"] for row in catalog}) == len(catalog)


def test_series_metadata_from_first_message_is_never_overwritten(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store_messages(store, make_dataframe(spark, MESSAGES[:2], schemas.QUEUE_MESSAGES))
    registered = rows(store.series)
    store_messages(
        store,
        make_dataframe(
            spark,
            [make_delivery(1, attributes={"a": "1", "b": "2"})],
            schemas.QUEUE_MESSAGES,
        ),
    )
    assert rows(store.series) == registered
    assert_same_rows(
        store.series.select("unit", "type", "explicit_bounds"),
        [("first", "gauge", None)],
    )
    assert_same_rows(
        store.samples.select("series_id", "msg_id"),
        [(registered[0][0], 1), (registered[0][0], 7)],
    )


@pytest.mark.parametrize(
    "stored_ids", [[-9], [2**63 - 1], [-(2**63), 0, 5, 2**62, 2**63 - 2]]
)
def test_new_series_ids_do_not_collide_with_stored_ids(spark, tmp_path, stored_ids):
    store = Store(spark, str(tmp_path))
    store.replace_series(
        make_dataframe(
            spark,
            [building.series(n, f"old{n}", "gauge") for n in stored_ids],
            schemas.SERIES,
        )
    )
    for batch in (range(50), range(50, 100)):
        store_messages(
            store,
            make_dataframe(
                spark,
                [make_delivery(n, name=f"new{n}") for n in batch],
                schemas.QUEUE_MESSAGES,
            ),
        )
    assert (
        len({row["series_id"] for row in collect_records(store.series)})
        == len(stored_ids) + 100
    )


@pytest.mark.parametrize("table", ["samples", "histograms", "dead_letters"])
def test_rerun_recovers_from_failure_between_table_writes(spark, tmp_path, table):
    deliveries = make_dataframe(spark, MESSAGES * 2, schemas.QUEUE_MESSAGES)
    baseline_store = Store(spark, str(tmp_path / "a"))
    failing_store = Store(spark, str(tmp_path / "b"))
    store_messages(baseline_store, deliveries)
    (failing_store.facts | {"dead_letters": failing_store.dead_letters})[
        table
    ].append = fail
    with pytest.raises(OSError, match="made-up failure"):
        store_messages(failing_store, deliveries)
    restarted_store = Store(spark, failing_store.folder)
    store_messages(restarted_store, deliveries)
    assert dump_store(restarted_store) == dump_store(baseline_store)


def test_load_quarantines_constraint_violations(spark, tmp_path):
    source = building.snapshot(
        spark,
        tmp_path / "source",
        metric_series=[
            building.series(1, "load", "gauge"),
            building.series(2, "odd", "summary"),
        ],
        metric_samples=samples(1, (0, 1)) + samples(2, (0, 2)) + samples(3, (0, 3)),
    )
    store = Store(spark, str(tmp_path / "store"))
    maintenance.load(source, store)
    assert_same_rows(store.samples.select("series_id"), [(1,)])
    assert_same_rows(
        store.quarantine("samples").read().select("series_id"), [(2,), (3,)]
    )
    assert_same_rows(store.quarantine("series").read().select("series_id"), [(2,)])


JOBS = {
    "load": maintenance.load,
    "merge": lambda snapshot, store: store_messages(
        store, snapshot.read("queue_messages")
    ),
    "compact": lambda _, store: maintenance.compact(store, store),
    "retain": lambda _, store: maintenance.apply_retention(store, store, at(0)),
    "delete": lambda _, store: maintenance.delete_series(
        store, store, F.col("labels")["service_name"] == "basket"
    ),
    "relabel": lambda _, store: maintenance.relabel(
        store, store, labels.without("labels", "service_name")
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    snapshot = Snapshot(spark, awkward_dir)
    store = Store(spark, str(tmp_path))
    maintenance.load(snapshot, store)
    after_load = dump_store(store)
    JOBS[job](snapshot, store)
    after_first_run = dump_store(store)
    JOBS[job](snapshot, store)
    assert dump_store(store) == after_first_run
    assert (after_first_run == after_load) == (job == "load")


def make_maintenance_deliveries(spark):
    """Build two batches: one with a next-day sample that no maintenance job changes, and one that every job changes."""
    affected = [
        make_delivery(
            n,
            timestamp_nano=to_epoch_nanos(-60),
            value=n,
            attributes={"service_name": "basket"},
        )
        for n in (1, 2)
    ]
    others = [
        make_delivery(0, timestamp_nano=to_epoch_nanos(86_400)),
        make_delivery(3, name="without_rows", value=ABSENT),
    ]
    return [
        make_dataframe(spark, batch, schemas.QUEUE_MESSAGES)
        for batch in (others, affected)
    ]


@pytest.mark.parametrize("job", ["compact", "retain", "delete", "relabel"])
def test_maintenance_rewrites_only_changed_partitions_and_redelivery_is_noop(
    spark, tmp_path, job
):
    store = Store(spark, str(tmp_path))
    batches = make_maintenance_deliveries(spark)
    for deliveries in batches:
        store_messages(store, deliveries)
    files_before = set(store.samples.inputFiles())
    JOBS[job](None, store)
    assert {
        "2025-06-02" in file for file in files_before & set(store.samples.inputFiles())
    } == {True}
    after_maintenance = dump_store(store)
    store_messages(store, batches[0].union(batches[1]))
    assert dump_store(store) == after_maintenance


@pytest.mark.parametrize("in_place", [True, False])
def test_batch_written_but_not_marked_handled_is_deduplicated_after_maintenance(
    spark, tmp_path, in_place
):
    failing_store, (_, deliveries) = Store(
        spark, str(tmp_path / "a")
    ), make_maintenance_deliveries(spark)
    failing_store.handled.append = fail
    with pytest.raises(OSError, match="made-up failure"):
        store_messages(failing_store, deliveries)
    source = Store(spark, failing_store.folder)
    target = source if in_place else Store(spark, str(tmp_path / "b"))
    maintenance.compact(source, target)
    store_messages(target, deliveries)
    assert_same_rows(target.samples.select("value"), [(2.0,)])


def test_redelivered_messages_are_decoded_only_if_timestamped_on_another_day(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    original_decode = messages.decode_messages
    decoded_ids = []
    queue = [
        make_delivery(1),
        make_delivery(2, timestamp_nano=to_epoch_nanos(-200_000)),
        make_delivery(3),
    ]
    store_messages(store, make_dataframe(spark, queue[:2], schemas.QUEUE_MESSAGES))

    def decode_spy(deliveries):
        decoded_ids.extend(row.msg_id for row in deliveries.collect())
        return original_decode(deliveries)

    monkeypatch.setattr(messages, "decode_messages", decode_spy)
    store_messages(store, make_dataframe(spark, queue, schemas.QUEUE_MESSAGES))
    assert sorted(decoded_ids) == [2, 3]
    assert_same_rows(store.samples.select("msg_id"), [(1,), (2,), (3,)])


def capture_sample_writes(store, monkeypatch):
    """Return a list that captures the DataFrame passed to Spark by each subsequent write to the samples table."""
    table, written_dfs = store.facts["samples"], []
    original_arranged = table._arranged

    def arranged_spy(*args):
        written_dfs.append(original_arranged(*args))
        return written_dfs[-1]

    monkeypatch.setattr(table, "_arranged", arranged_spy)
    return written_dfs


@pytest.mark.parametrize(
    ("job", "shuffles", "left"), [("compact", 1, [2, 3]), ("delete", 0, [1, 2])]
)
def test_maintenance_avoids_unnecessary_shuffles(
    spark, tmp_path, monkeypatch, capsys, job, shuffles, left
):
    store = Store(spark, str(tmp_path))
    series = [
        building.series(1, "load", "gauge"),
        building.series(2, "load", "gauge", {"service_name": "basket"}),
    ]
    store.replace_series(make_dataframe(spark, series, schemas.SERIES))
    store.replace_facts(
        "samples",
        make_dataframe(
            spark, samples(1, (0, 1), (0, 2)) + samples(2, (0, 3)), schemas.SAMPLES
        ),
    )
    written_dfs = capture_sample_writes(store, monkeypatch)
    JOBS[job](None, store)
    assert get_final_plan(written_dfs[0], capsys).count("ShuffleQueryStage") == shuffles
    assert_same_rows(store.samples.select("value"), [(float(value),) for value in left])


def test_compaction_avoids_partition_skew_on_hot_timestamp(
    spark, tmp_path, monkeypatch, use_settings
):
    use_settings(MANY_TASKS)
    store = Store(spark, str(tmp_path))
    time_expr = "timestamp_seconds(least(id, 20000)) AS time"
    store.replace_facts(
        "samples",
        spark.range(120_000).selectExpr(
            "1L AS series_id", time_expr, "double(id) AS value"
        ),
    )
    written_dfs = capture_sample_writes(store, monkeypatch)
    maintenance.compact(store, store)
    assert get_max_partition_share(written_dfs[0]) < 0.2
    assert rows(store.samples.agg(F.count("*"), F.max("value"))) == [
        (20_001, 119_999.0)
    ]


def test_incremental_rollup_matches_full_rebuild_despite_duplicates_and_failure(
    spark, tmp_path
):
    history = samples(1, (0, 5), (0, 5), (3_600, 1)) + samples(2, (0, 1))
    late_rows = [
        (msg_id, *row)
        for msg_id, row in enumerate(samples(1, (0, 5), (10, -3), (-1e6, 8), (5, 9)))
    ]
    incremental, rebuilt = (
        rollups.Rollup(spark, str(tmp_path / name), 3_600)
        for name in ("merged", "fresh")
    )
    incremental.build(make_dataframe(spark, history, schemas.SAMPLES))
    incremental.merge(
        make_dataframe(spark, late_rows[:1], rollups.MERGED_POINTS_SCHEMA)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(incremental.summaries, "upsert", fail)
        incremental.merge(
            make_dataframe(spark, late_rows[:3], rollups.MERGED_POINTS_SCHEMA)
        )
    incremental.merge(
        make_dataframe(spark, late_rows[2:], rollups.MERGED_POINTS_SCHEMA)
    )
    incremental.merge(make_dataframe(spark, late_rows, rollups.MERGED_POINTS_SCHEMA))
    rebuilt.build(
        make_dataframe(spark, history + [row[1:] for row in late_rows], schemas.SAMPLES)
    )
    assert_same_rows(incremental.read().drop("added"), rebuilt.read().drop("added"))


def test_rebuilding_tiers_overwrites_existing_data(spark, tmp_path):
    for value in (1, 2):
        samples_df = make_dataframe(
            spark, samples(1, (0, value), (400, value)), schemas.SAMPLES
        )
        _, hourly = rollups.build_tiers(samples_df, str(tmp_path), [300, 3_600])
    assert_same_rows(hourly.read().select("samples", "sum_value"), [(2, 4.0)])
    with pytest.raises(ValueError, match="multiple"):
        rollups.build_tiers(samples_df, str(tmp_path), [420, 3_600])


def test_recording_overlapping_ranges_is_idempotent_and_queryable(spark, tmp_path):
    linear_points = [(second, 1_000 + second) for second in range(-300, 901, 60)]
    source = building.snapshot(
        spark,
        tmp_path / "source",
        metric_series=[
            building.series(n, "calls", "counter", {"host": str(n), "zone": "a"})
            for n in (1, 2)
        ],
        metric_samples=samples(1, *linear_points) + samples(2, *linear_points),
    )
    store = Store(spark, str(tmp_path / "store"))
    for end in (600, 900, 900):
        record_rates(
            select_counters(source),
            store,
            Grid.over(Span(at(0), at(end)), 300),
            ["host"],
            ":rate5m",
        )
    assert_same_rows(
        store.samples.select("time", "value"),
        [(at(second), 2.0) for second in (0, 300, 600, 900)],
    )
    assert_same_rows(
        instant_query(store, "calls:rate5m", at(310)),
        [("calls:rate5m", [("zone", "a")], at(300), 2.0)],
    )

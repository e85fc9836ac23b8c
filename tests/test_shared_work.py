"""Check that panels in a refresh share computation and that one panel does not add cost to the others."""

import json

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.building import (
    at,
    make_dataframe,
    make_histogram_row,
    make_instant_panel,
    make_range_panel,
    samples,
)
from tests.comparing import assert_same_rows, rows
from tests.inspecting import get_final_plan, get_shuffle_sizes
from tickstone import schemas
from tickstone.functions.times import DAY, MICROS, epoch_us
from tickstone.jobs import maintenance
from tickstone.jobs.dashboard import Dashboard, read_panels
from tickstone.operators import reconciliation, serving
from tickstone.operators.selection import BROADCAST_BYTES_SETTING
from tickstone.plans.storing import queue_store_reconciliation
from tickstone.sources import exports
from tickstone.sources.store import Store

TODAY = epoch_us(at(0)) // (DAY * MICROS)
MINUTES = range(0, 601, 60)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a store with 50 days of gauge history and ten minutes of counter and histogram data.

    The three gauges last reported 0, 3 and 45 days ago.
    """
    base_dir = tmp_path_factory.mktemp("history")
    inactive_days = {"lively": 0, "paused": 3, "ancient": 45}
    series = [
        building.series(days, name, "gauge") for name, days in inactive_days.items()
    ]
    series += [
        building.series(98, "calls", "counter"),
        building.series(99, "timing", "histogram", {}, [1.0]),
    ]
    gauge_rows = [
        row
        for days in inactive_days.values()
        for n in range(days, 50)
        for row in samples(days, (-n * DAY, n))
    ]
    snapshot = building.snapshot(
        spark,
        base_dir / "input",
        metric_series=series,
        metric_samples=gauge_rows
        + samples(98, *((second, second) for second in MINUTES)),
        metric_histograms=[
            make_histogram_row(99, second, [second, 1]) for second in MINUTES
        ],
    )
    target_store = Store(spark, f"{base_dir}/store")
    maintenance.copy(snapshot, target_store)
    return target_store


def refresh(store, dashboard_dir, *panels):
    return Dashboard(store.spark, str(dashboard_dir), store).refresh(
        make_dataframe(store.spark, panels, schemas.PANEL_QUERIES)
    )


@pytest.mark.parametrize(
    ("name", "age", "days_opened"),
    [("lively", 0, [1]), ("paused", 3, [1, 1, 4]), ("ancient", 45, [1, 1, 4, 28, 17])],
)
def test_older_partitions_are_scanned_only_for_series_not_yet_found(
    store, tmp_path, monkeypatch, name, age, days_opened
):
    partition_counts = []

    def spy_facts_of(fact, days):
        partition_counts.append(sum(TODAY - days_ago in days for days_ago in range(50)))
        return Store.facts_of(store, fact, days)

    monkeypatch.setattr(store, "facts_of", spy_facts_of)
    points_df = refresh(
        store,
        tmp_path,
        make_instant_panel(1, name, 600),
        make_range_panel(2, "rate(calls)"),
    )
    assert_same_rows(
        points_df.where("query_id = 1").select("tick", "value"),
        [(at(-age * DAY), float(age))],
    )
    assert [count for count in partition_counts if count] == days_opened


def test_raw_rows_are_materialized_once_and_duplicate_panels_are_evaluated_once(
    store, tmp_path, monkeypatch
):
    original_materialize = serving.materialize
    original_targets = serving.Targets
    row_counts = []
    pair_counts = []

    def spy_materialize(df):
        row_counts.append(df.count())
        return original_materialize(df)

    def spy_targets(*args):
        targets = original_targets(*args)
        pair_counts.append(targets.pairs.count())
        return targets

    monkeypatch.setattr(serving, "materialize", spy_materialize)
    monkeypatch.setattr(serving, "Targets", spy_targets)
    expressions = [
        "rate(calls)",
        "sum(increase(calls[2m]))",
        "timing_count",
        "histogram_quantile(0.5, timing_bucket)",
    ]
    points_df = refresh(
        store, tmp_path, *(make_range_panel(i, expressions[i % 4]) for i in range(40))
    )
    assert row_counts == [len(MINUTES)] * 2 and pair_counts == [4]
    point_counts_df = points_df.groupBy(F.col("query_id") % 4, "tick", "value").count()
    assert rows(point_counts_df.select("count")) == [(10,)] * (4 * len(MINUTES))


def test_long_series_is_written_in_bounded_chunks_that_form_valid_json(store, tmp_path):
    panels = [
        make_range_panel(1, 'up{job="a,b"}', end=20_000, step=1),
        make_range_panel(2, "timing"),
    ]
    output_dir = f"{tmp_path}/responses"
    Dashboard(store.spark, str(tmp_path), store).respond(
        make_dataframe(store.spark, panels, schemas.PANEL_QUERIES), output_dir
    )
    chunks = store.spark.read.parquet(output_dir).orderBy("position").collect()
    up_chunks, timing_chunks = (
        [chunk.text for chunk in chunks if chunk.query_id == query_id]
        for query_id in (1, 2)
    )
    assert (
        len(up_chunks) == 2 + 5
        and max(text.count("],[") for text in up_chunks) < exports.SAMPLES_PER_CHUNK
    )
    (item,) = json.loads("".join(up_chunks))["data"]["result"]
    assert item["values"] == [
        [epoch_us(at(second)) // MICROS, "1.0"] for second in range(20_001)
    ]
    assert len(json.loads("".join(timing_chunks))["data"]["result"]) == 4
    sample_counts_df = read_panels(store.spark, output_dir).select(
        "query_id", F.size("samples")
    )
    assert rows(sample_counts_df) == [(1, 20_001), *[(2, len(MINUTES))] * 4]


def test_long_series_is_exported_as_one_line(store, tmp_path):
    result_dfs = [
        serving.range_query(store, f'up{{job="{job}"}}', at(0), at(9_000), 1)
        for job in "ab"
    ]
    exports.write_matrix(result_dfs[0].union(result_dfs[1]), f"{tmp_path}/items")
    ticks_df = exports.read_matrix(store.spark, f"{tmp_path}/items").select(
        "samples.tick"
    )
    assert_same_rows(ticks_df, [([at(second) for second in range(9_001)],)] * 2)


def test_reconciliation_scans_each_fact_table_once(
    spark, fleet_dir, use_settings, monkeypatch, capsys
):
    use_settings({"spark.sql.maxMetadataStringLength": "9999"})
    original_materialize = reconciliation.materialize
    plans = []

    def spy_materialize(df):
        plans.append(get_final_plan(df, capsys))
        return original_materialize(df)

    monkeypatch.setattr(reconciliation, "materialize", spy_materialize)
    plans.append(get_final_plan(queue_store_reconciliation(spark, fleet_dir), capsys))
    for table in ("metric_samples", "metric_histograms"):
        (scan_plan,) = (plan for plan in plans if table in plan)
        assert scan_plan.count(table) == 1 and "LeftSemi" in scan_plan


def test_queue_over_broadcast_limit_is_reconciled_without_shuffling_history(
    spark, tmp_path, use_settings, monkeypatch
):
    history = samples(1, *((second, second) for second in range(50_000)))
    queue = [
        building.sent(msg_id, msg_id * 250, value=msg_id * 250 + msg_id % 2)
        for msg_id in range(201)
    ]
    tables = {
        "metric_series": [building.series(1, "load", "gauge")],
        "metric_samples": history,
    }
    snapshot = building.snapshot(spark, tmp_path, queue_messages=queue, **tables)
    original_materialize = reconciliation.materialize
    shuffle_bytes = []

    def spy_materialize(df):
        df.collect()
        shuffle_bytes.extend(
            map(sum, get_shuffle_sizes(df._jdf.queryExecution().executedPlan()))
        )
        return original_materialize(df)

    def reconcile(broadcast_limit):
        use_settings({BROADCAST_BYTES_SETTING: str(broadcast_limit)})
        return queue_store_reconciliation(spark, snapshot.folder).select(
            "msg_id", "state"
        )

    expected = [
        (msg_id, "conflict" if msg_id % 2 else "stored") for msg_id in range(200)
    ] + [(200, "missing")]
    for broadcast_limit in (0, 64):
        assert_same_rows(reconcile(broadcast_limit), expected)
    monkeypatch.setattr(reconciliation, "materialize", spy_materialize)
    assert_same_rows(reconcile(4_000), expected)
    assert max(shuffle_bytes) < 100_000

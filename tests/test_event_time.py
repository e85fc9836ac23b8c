"""Tests for jobs driven by queue time: output timing, state retention and failure recovery."""

import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import building
from tests.building import YEAR, at, make_malformed_delivery, sent
from tests.comparing import assert_same_rows, rows, run_sql
from tickstone.plans import live, live_sql
from tickstone.sources.replay import replay
from tickstone.sources.snapshot import Snapshot
from tickstone.streaming.job import StreamJob
from tickstone.streaming.silence import SilenceAlerts
from tickstone.streaming.windows import WindowAggregator


@pytest.fixture(scope="module")
def queue_dir(spark, tmp_path_factory):
    """Write an hour of synthetic messages with clock skew and duplicates, many within a microsecond of a deadline."""
    rng, messages = random.Random(7), []
    for msg_id in range(400):
        enqueued = 60 * rng.randrange(60) + rng.choice([0, 0, 0.000001, -0.000001, 17])
        lag = rng.choice([0, 0, 20, 120, 180, -600, -600.000001, -YEAR, 55 * YEAR])
        fields = {
            "name": rng.choice(["load", "load", "heat"]),
            "type": rng.choice(["gauge", "gauge", "gauge", "counter", "histogram"]),
            "attributes": rng.choice(
                [{}, {"service_name": ""}, *({"service_name": name} for name in "abAé")]
            ),
            "value": rng.choice([1, 2.5, -4, None]),
            "explicit_bounds": rng.choice([None, [], [0.0], [-0.0]]),
        }
        is_malformed = rng.random() < 0.05
        messages.append(
            make_malformed_delivery(msg_id, enqueued)
            if is_malformed
            else sent(msg_id, enqueued, enqueued - lag, **fields)
        )
    messages += [
        *rng.choices(messages, k=60),
        *[messages[0]] * 200,
        make_malformed_delivery(400, 3_700),
    ]
    return building.snapshot(
        spark, tmp_path_factory.mktemp("queue"), queue_messages=messages
    ).folder


def test_window_is_emitted_once_when_queue_time_reaches_deadline(
    spark, tmp_path, deliver
):
    job = WindowAggregator(
        spark,
        tmp_path / "job",
        "zone",
        window_seconds=60,
        grace_seconds=120,
        ahead_seconds=600,
    )

    def read_summaries():
        return job.summaries.read().select("window_start", "points", "max_value")

    first_message = sent(1, 10, value=1)
    deliver(
        job,
        first_message,
        sent(2, 20, dated=YEAR),
        sent(3, 179.999999, dated=59, value=2),
    )
    assert rows(read_summaries()) == []
    deliver(job, first_message, make_malformed_delivery(4, 180))
    assert_same_rows(read_summaries(), [(at(0), 2, 2.0)])
    deliver(
        job,
        first_message,
        sent(5, 180, dated=30, value=9),
        sent(6, 181, dated=60, value=3),
        make_malformed_delivery(7, 240),
    )
    assert_same_rows(read_summaries(), [(at(0), 2, 2.0), (at(60), 1, 3.0)])
    assert rows(job.set_aside.read().select("msg_id", "reason")) == [
        (2, "early"),
        (5, "late"),
    ]


def test_state_holds_only_open_windows_despite_clock_skew(spark, tmp_path, deliver):
    job = WindowAggregator(
        spark,
        tmp_path / "job",
        "zone",
        window_seconds=60,
        grace_seconds=120,
        ahead_seconds=600,
    )
    for hour in range(2):
        minutes = range(60 * hour, 60 * hour + 60)
        future_messages = (
            sent(-1 - minute, 60 * minute, dated=YEAR + 60 * minute)
            for minute in minutes
        )
        progress = deliver(
            job,
            *future_messages,
            *(sent(minute, 60 * minute + 30) for minute in minutes),
        )
        assert [
            operator["numRowsTotal"] for operator in progress["stateOperators"]
        ] == [3, 3]
    assert (job.summaries.read().count(), job.set_aside.read().count()) == (117, 120)


def test_alert_fires_without_new_series_messages_and_survives_restarts(
    spark, tmp_path, deliver
):
    job = SilenceAlerts(spark, tmp_path / "job", silence_seconds=300)

    def read_alerts():
        return job.read().select("state", "changed_at", "silent_since")

    last_message = sent(2, 10.0002, dated=YEAR)
    firing = ("firing", at(310.0002), at(10.0002))
    deliver(job, sent(1, 0), last_message, make_malformed_delivery(3, 310.0002))
    assert rows(read_alerts()) == []
    deliver(job, make_malformed_delivery(4, 310.000201))
    assert_same_rows(read_alerts(), [firing])
    deliver(job, last_message, make_malformed_delivery(5, 2_000))
    assert_same_rows(read_alerts(), [firing])
    deliver(job, last_message, sent(6, 2_001))
    assert_same_rows(read_alerts(), [firing, ("resolved", at(2_001), at(10.0002))])


@pytest.mark.parametrize("cuts", [[], [1, 3, 4]], ids=["one batch", "timers"])
def test_series_expires_after_long_silence_and_is_then_treated_as_new(
    spark, tmp_path, deliver, cuts
):
    job = SilenceAlerts(
        spark, tmp_path / "job", silence_seconds=300, forget_seconds=1_000
    )
    messages = [
        sent(1, 0),
        make_malformed_delivery(2, 301),
        make_malformed_delivery(3, 1_000),
        sent(4, 1_000),
        sent(5, 2_000.000001),
    ]
    for start, end in pairwise([0, *cuts, len(messages)]):
        deliver(job, *messages[start:end])
    expected = [
        ("firing", at(300)),
        ("resolved", at(1_000)),
        ("firing", at(1_300)),
        ("expired", at(2_000)),
    ]
    assert_same_rows(job.read().select("state", "changed_at"), expected)


def test_expired_series_leave_no_state_even_after_redelivery(spark, tmp_path, deliver):
    job = SilenceAlerts(
        spark, tmp_path / "job", silence_seconds=300, forget_seconds=1_000
    )
    messages = [
        sent(msg_id, 100 * msg_id, attributes={"visit": str(msg_id)})
        for msg_id in range(50)
    ]
    assert deliver(job, *messages)["stateOperators"][0]["numRowsTotal"] == 11
    deliver(job, make_malformed_delivery(50, 9_000))
    assert (
        deliver(job, *messages, make_malformed_delivery(51, 9_001))["stateOperators"][
            0
        ]["numRowsTotal"]
        == 0
    )
    assert rows(job.read().groupBy("state").count()) == [
        ("expired", 50),
        ("firing", 50),
    ]


@pytest.mark.parametrize("name", ["stream_closed_windows", "stream_silence_alerts"])
def test_failure_before_commit_causes_no_data_loss_or_duplicates(
    spark, queue_dir, monkeypatch, one_stop, name
):
    monkeypatch.setattr(live, "REPLAY_BATCHES", 4)
    expected = run_sql(getattr(live_sql, name.upper()), queue_dir)
    assert_same_rows(getattr(live, name)(spark, queue_dir), expected)
    assert (
        expected.num_rows > 50
        and one_stop[1] == one_stop[2]
        and len(set(one_stop)) >= 4
    )


def test_grace_period_costs_match_streaming_late_data_counts(spark, queue_dir):
    costs = live.grace_period_costs(spark, queue_dir)
    assert_same_rows(costs, run_sql(live_sql.GRACE_PERIOD_COSTS, queue_dir))
    late_data_sql = f"""
        SELECT service_name, sum(late_points)::BIGINT AS late_points, count(*) FILTER (points = 0) AS lost_windows
        FROM ({live_sql.STREAM_CLOSED_WINDOWS}) WHERE points + late_points > 0 GROUP BY ALL"""
    actual = costs.where("grace_seconds = 120").select(
        "service_name", "late_points", "lost_windows"
    )
    assert_same_rows(actual, run_sql(late_data_sql, queue_dir))


def test_replay_delivers_all_rows_in_queue_order(spark, queue_dir, tmp_path):
    batches = []
    queue = Snapshot(spark, queue_dir).read("queue_messages")

    class RecordingJob(StreamJob):
        def write_batch(self, batch, token):
            batches.append(sorted(rows(batch.select("enqueued_at"))))

    RecordingJob(spark, tmp_path / "job").catch_up(
        replay(queue, f"{tmp_path}/replay", min_batches=5)
    )
    assert len(batches) >= 4 and sum(batches, []) == sorted(
        rows(queue.select("enqueued_at"))
    )

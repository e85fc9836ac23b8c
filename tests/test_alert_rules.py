"""Tests for streaming alert rules: alert lifecycle, state retention, and independence from batch boundaries."""

import random

import pytest

from tests import building
from tests.building import YEAR, at, make_malformed_delivery, sent
from tests.comparing import assert_same_rows, rows, run_sql
from tickstone.operators.label_index import Matcher
from tickstone.plans import live, live_sql
from tickstone.plans.fleet import BACKLOG, CPU_BUSY
from tickstone.streaming.deadlines import WatermarkPolicy
from tickstone.streaming.thresholds import AlertRule, ThresholdAlerts

DEADLINES = WatermarkPolicy(window_seconds=60, grace_seconds=60, ahead_seconds=600)
HIGH_LOAD_RULES = {
    "hot": AlertRule(
        "load", ">", 5, for_seconds=60, matchers=[Matcher("zone", "!~", "test.*")]
    )
}


@pytest.fixture(scope="module")
def levels_dir(spark, tmp_path_factory):
    """Write two hours of synthetic gauge values at and near the thresholds, with gaps, clock skew and duplicates."""
    rng, messages = random.Random(11), []
    for msg_id in range(900):
        enqueued_at = 60 * rng.randrange(120) + rng.choice([0, 0.000001, -0.000001, 17])
        lag = rng.choice([0, 0, 0, 20, 120, 180, -600, -600.000001, -YEAR])
        name, values = rng.choice(
            [
                (CPU_BUSY, [0.1, 0.15, 0.2, 0.8, 0.81, 0.9, 1, None]),
                (BACKLOG, [20, 21, 99]),
            ]
        )
        labels = rng.choice(
            [{}, *({"service_name": service} for service in ("", "a", "A"))]
        )
        fields = {"name": name, "value": rng.choice(values), "attributes": labels}
        messages.append(sent(msg_id, enqueued_at, enqueued_at - lag, **fields))
    retired_fields = {
        "name": CPU_BUSY,
        "value": 0,
        "attributes": {"service_name": "retired"},
    }
    messages += [
        *(sent(-n, 60 * n, **retired_fields) for n in range(1, 5)),
        *rng.choices(messages, k=90),
    ]
    return building.snapshot(
        spark, tmp_path_factory.mktemp("levels"), queue_messages=messages
    ).folder


def notices(alerts_df):
    return alerts_df.select("state", "tick", "active_since", "value")


def count_state_rows(progress):
    return sum(operator["numRowsTotal"] for operator in progress["stateOperators"])


def test_pending_alert_fires_and_resolves_across_restarts(spark, tmp_path, deliver):
    job = ThresholdAlerts(
        spark, tmp_path / "job", HIGH_LOAD_RULES, DEADLINES, stale_seconds=300
    )
    unmatched_msgs = [
        sent(-n, 60 * n, value=9, attributes={"zone": "test-1"}) for n in range(3)
    ]
    latest_msg = sent(2, 100, value=8)
    out_of_order_msg = sent(3, 110, dated=70, value=1)
    deliver(
        job,
        sent(1, 10, value=7),
        latest_msg,
        out_of_order_msg,
        *unmatched_msgs,
        make_malformed_delivery(4, 179.999)
    )
    assert rows(job.read()) == []

    firing_row = ("firing", at(60), at(0), 8.0)
    deliver(
        job,
        latest_msg,
        sent(5, 180, dated=119, value=0),
        sent(6, 181, dated=YEAR, value=0),
    )
    assert_same_rows(notices(job.active()), [firing_row])

    progress = deliver(job, sent(7, 200, value=5), make_malformed_delivery(8, 300))
    assert_same_rows(
        notices(job.read()), [firing_row, ("resolved", at(180), at(0), 5.0)]
    )
    assert rows(job.active()) == [] and count_state_rows(progress) == 0


def test_stale_series_alert_expires_and_state_is_evicted(spark, tmp_path, deliver):
    job = ThresholdAlerts(
        spark, tmp_path / "job", HIGH_LOAD_RULES, DEADLINES, stale_seconds=300
    )
    pending_msg = sent(3, 61, value=9, attributes={"host": "b"})
    below_threshold_msg = sent(4, 62, value=1, attributes={"host": "c"})
    progress = deliver(
        job,
        sent(1, 0, value=7),
        sent(2, 60, value=8),
        pending_msg,
        below_threshold_msg,
        make_malformed_delivery(5, 479.999),
    )
    assert (job.active().count(), count_state_rows(progress)) == (1, 2)

    progress = deliver(job, make_malformed_delivery(6, 480))
    assert_same_rows(
        notices(job.read()),
        [("firing", at(60), at(0), 8.0), ("expired", at(360), at(0), None)],
    )
    assert count_state_rows(progress) == 0


def test_single_batch_of_random_values_matches_reference_sql(
    spark, levels_dir, monkeypatch
):
    monkeypatch.setattr(live, "REPLAY_BATCHES", 1)
    expected = run_sql(live_sql.STREAM_THRESHOLD_ALERTS, levels_dir)
    assert_same_rows(live.stream_threshold_alerts(spark, levels_dir), expected)
    assert len(set(rows(expected.select(["rule", "state"])))) == 3 * len(
        live.ALERT_RULES
    )


def test_multiple_batches_with_failure_before_ack_match_reference_sql(
    spark, levels_dir, monkeypatch, one_stop
):
    monkeypatch.setattr(live, "REPLAY_BATCHES", 6)
    expected = run_sql(live_sql.STREAM_THRESHOLD_ALERTS, levels_dir)
    assert_same_rows(live.stream_threshold_alerts(spark, levels_dir), expected)
    assert one_stop[1] == one_stop[2] and len(set(one_stop)) >= 5


def test_rejects_invalid_alert_configuration(spark, tmp_path):
    with pytest.raises(ValueError):
        AlertRule("load", "+", 1)
    with pytest.raises(ValueError):
        AlertRule("load", ">", 1, for_seconds=-1)
    for rules, stale_seconds in (({}, 300), (HIGH_LOAD_RULES, 59)):
        with pytest.raises(ValueError):
            ThresholdAlerts(spark, tmp_path, rules, DEADLINES, stale_seconds)

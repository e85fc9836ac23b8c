"""Tests for root cause ranking on a synthetic fleet with injected incidents."""

import random
from itertools import accumulate, count

import pytest

from tests import building
from tests.building import at
from tests.comparing import assert_same_rows, collect_records
from tickstone.plans.dependencies import incident_cause_ranking

MINUTES = range(360)
CALLS = [
    ("front", "middle"),
    ("middle", "back"),
    ("back", "database"),
    ("back", "front"),
    ("front", "idle"),
]
# The database exhausts its pool, and errors cascade to its callers. Later "loner" runs out of heap,
# and "mystery" fails with no observable cause. "bystander" has the same anomaly as the database, but no callers.
FAILURE_MINUTES = {
    "back": range(105, 130),
    "middle": range(105, 130),
    "front": range(110, 130),
}
FAILURE_MINUTES |= {"loner": range(200, 220), "mystery": range(300, 310), "idle": ()}
# "stuck" fails for most of its history, and "tomorrow" fails a day after the others. "busy" has more than five
# candidate causes, and its weakest anomaly is the best match. The last three bursts come from less common series types.
FAILURE_MINUTES |= {
    "stuck": range(100, 340),
    "tomorrow": range(50, 80),
    "busy": range(150, 180),
}
FAILURE_MINUTES |= dict.fromkeys(["retrying", "batching", "crashing"], range(60, 70))
SHIFT_MINUTES = {"tomorrow": 1_440}
ANOMALY_MINUTES = {
    ("database", "pool_used"): range(100, 130),
    ("bystander", "pool_used"): range(100, 130),
    ("front", "retries_waiting"): range(120, 135),
    ("idle", "pool_used"): range(20, 40),
    ("loner", "heap_used"): range(200, 220),
    ("loner", "web_call_seconds"): range(195, 220),
    ("loner", "pool_used"): (),
    ("stuck", "pool_used"): range(100, 340),
    ("tomorrow", "pool_used"): range(50, 80),
    ("crashing", "heap_used"): (),
    **{("busy", f"gauge{i}"): range(150, 180) for i in range(6)},
}


@pytest.fixture(scope="module")
def causes(spark, tmp_path_factory):
    rng = random.Random(7)
    series_ids = count()
    catalog = []
    sample_rows = []

    def add_series(name, metric_type, values, start=0, **labels):
        series_id, start = next(series_ids), start + SHIFT_MINUTES.get(
            labels["service_name"], 0
        )
        catalog.append(building.series(series_id, name, metric_type, labels))
        sample_rows.extend(
            building.samples(
                series_id,
                *((n * 60 + 30, value) for n, value in enumerate(values, start)),
            )
        )

    for caller, callee in CALLS:
        add_series(
            "peer_calls_total", "counter", [1], service_name=caller, peer_service=callee
        )
    for service, minutes in FAILURE_MINUTES.items():
        for status, increments in [
            ("200", [100] * 360),
            ("500", [30 * (minute in minutes) for minute in MINUTES]),
        ]:
            add_series(
                "web_calls_total",
                "counter",
                accumulate(increments),
                service_name=service,
                status=status,
            )
    for (service, name), minutes in ANOMALY_MINUTES.items():
        gauge_values = [
            rng.uniform(9, 11) + 40 * (minute in minutes) for minute in MINUTES
        ]
        add_series(name, "gauge", gauge_values, service_name=service)

    add_series(
        "web_call_seconds",
        "gauge",
        [1e6 * (minute in FAILURE_MINUTES["busy"]) for minute in MINUTES],
        service_name="busy",
    )
    spike_totals = list(
        accumulate(10 + 90 * (minute in range(60, 70)) for minute in MINUTES)
    )
    add_series("retries_total", "counter", spike_totals, service_name="retrying")
    add_series(
        "heap_used",
        "gauge",
        [90] * 10,
        start=60,
        service_name="crashing",
        instance="short-lived",
    )
    catalog.append(
        building.series(-1, "batch_rows", "histogram", {"service_name": "batching"}, [])
    )
    histogram_rows = [
        building.make_histogram_row(
            -1, minute * 60, [minute], total=spike_totals[minute]
        )
        for minute in MINUTES
    ]

    tables = {
        "metric_series": catalog,
        "metric_samples": sample_rows,
        "metric_histograms": histogram_rows,
    }
    snapshot = building.snapshot(spark, tmp_path_factory.mktemp("fleet"), **tables)
    causes_by_service = {}
    for row in collect_records(
        incident_cause_ranking(spark, snapshot.folder).orderBy("position")
    ):
        causes_by_service.setdefault(row["service_name"], []).append(row)
    return causes_by_service


def test_detects_all_injected_bursts_with_correct_time_ranges(causes):
    actual = {
        (row["service_name"], row["burst_start"], row["burst_end"])
        for rows in causes.values()
        for row in rows
    }
    expected = [
        (
            service,
            *(
                at((minute + SHIFT_MINUTES.get(service, 0)) * 60)
                for minute in (span.start, span.stop)
            ),
        )
        for service, span in FAILURE_MINUTES.items()
        if span
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("service", "hops"), [("back", 1), ("middle", 2), ("front", 3)]
)
def test_root_cause_ranks_first_for_every_service_in_cascade(causes, service, hops):
    top_cause = causes[service][0]
    assert (
        top_cause["cause_service"],
        top_cause["cause_metric"],
        top_cause["hops"],
    ) == ("database", "pool_used", hops)


def test_late_symptom_ranks_below_cause_and_unrelated_anomalies_are_excluded(causes):
    assert [row["cause_service"] for row in causes["front"]] == ["database", "front"]


def test_own_latency_ranks_below_resource_metrics(causes):
    ranked = [(row["cause_metric"], row["hops"]) for row in causes["loner"]]
    assert ranked == [("heap_used", 0), ("web_call_seconds", 0)]


def test_burst_without_anomalies_has_null_cause(causes):
    assert [(row["position"], row["cause_service"]) for row in causes["mystery"]] == [
        (None, None)
    ]


@pytest.mark.parametrize(
    ("service", "metric"),
    [
        ("stuck", "pool_used"),
        ("tomorrow", "pool_used"),
        ("retrying", "retries_total"),
        ("batching", "batch_rows"),
        ("crashing", "heap_used"),
    ],
)
def test_detects_long_running_late_and_short_lived_causes_across_metric_types(
    causes, service, metric
):
    assert [row["cause_metric"] for row in causes[service]] == [metric]


def test_all_candidate_causes_are_scored_before_ranking(causes):
    assert [row["position"] for row in causes["busy"]] == [1, 2, 3, 4, 5, 6, 7]
    strongest_anomaly = max(causes["busy"], key=lambda row: row["deviations"])
    assert (strongest_anomaly["cause_metric"], strongest_anomaly["position"]) == (
        "web_call_seconds",
        7,
    )


def test_sample_fleet_causes_overlap_bursts_and_are_ranked_by_score(spark, fleet_dir):
    causes_by_burst = {}
    for row in collect_records(
        incident_cause_ranking(spark, fleet_dir)
        .where("position IS NOT NULL")
        .orderBy("position")
    ):
        causes_by_burst.setdefault(
            (row["service_name"], row["burst_start"]), []
        ).append(row)
        assert row["anomaly_start"] < row["burst_end"] or row["hops"] > 0
    assert causes_by_burst
    for ranked in causes_by_burst.values():
        scores = [row["score"] for row in ranked]
        assert (
            scores == sorted(scores, reverse=True) and 0 < scores[-1] <= scores[0] <= 1
        )
        assert [row["position"] for row in ranked] == list(range(1, len(ranked) + 1))

"""Failure impact and root cause analysis based on the service call graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import label
from tickstone.functions.times import MINUTE, window_start
from tickstone.operators import counters, graph, incidents, latency, traffic
from tickstone.operators.selection import (
    Selection,
    select_counters,
    select_gauges,
    select_series,
)
from tickstone.plans.fleet import PEER, PEER_CALLS, SERVICE, WEB_CALLS, WEB_LATENCY
from tickstone.schemas import HISTOGRAM
from tickstone.sources.snapshot import Snapshot

FAILING_SERVICE = "ledger"
INCIDENT_WINDOW_SECONDS = 5 * MINUTE


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every service that a ledger failure would affect, with its shortest call path."""
    dependants = graph.find_dependants(
        _build_call_graph(Snapshot(spark, data_dir)), FAILING_SERVICE
    )
    return dependants.withColumnRenamed("service", SERVICE)


def service_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service's criticality by its PageRank in the call graph."""
    return graph.page_rank(
        _build_call_graph(Snapshot(spark, data_dir))
    ).withColumnRenamed("service", SERVICE)


def incident_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metrics and services as root causes of each error burst in the store's history, most likely first.

    The candidate signals are each gauge's mean value, each counter's increase per sample (excluding the error
    counters themselves), and each histogram's mean observation.
    """
    snapshot = Snapshot(spark, data_dir)
    window_seconds = INCIDENT_WINDOW_SECONDS
    window = window_start("time", window_seconds).alias("window_start")
    service = label(SERVICE).alias("service")
    calls = traffic.aggregate_call_totals(
        select_counters(snapshot, WEB_CALLS), [SERVICE], window_start=window
    )
    bursts = incidents.detect_error_bursts(
        calls.withColumnRenamed(SERVICE, "service").where(F.col("service") != ""),
        window_seconds,
    )

    def build_signal(
        selection: Selection, per_window: DataFrame, value: Column
    ) -> DataFrame:
        values = per_window.select(
            "series_id", "window_start", value.alias("value")
        ).dropna()
        return selection.describe(values, "name", service)

    gauges = select_gauges(snapshot)
    candidate_counters = select_counters(snapshot).where(
        (F.col("name") != WEB_CALLS) | ~traffic.is_server_error()
    )
    histograms = Selection(
        select_series(snapshot.series, [HISTOGRAM]), snapshot.histograms
    )
    histogram_increases = latency.sum_and_count_increases(
        histograms.rows, window_start=window
    )
    signals = (
        build_signal(
            gauges,
            gauges.rows.groupBy("series_id", window).agg(F.avg("value").alias("mean")),
            F.col("mean"),
        )
        .union(
            build_signal(
                candidate_counters,
                counters.compute_increases(
                    candidate_counters.rows, window_start=window
                ),
                F.col("gain_per_sample"),
            )
        )
        .union(
            build_signal(histograms, histogram_increases, F.try_divide("sum", "count"))
        )
    )
    call_graph = _build_call_graph(snapshot)
    anomalies = incidents.detect_anomalies(signals, bursts, call_graph, window_seconds)
    causes = incidents.rank_causes(
        bursts, anomalies, call_graph, window_seconds, [WEB_LATENCY, WEB_CALLS]
    )
    return causes.withColumnRenamed("service", SERVICE)


def _build_call_graph(snapshot: Snapshot) -> DataFrame:
    return graph.build_call_graph(select_counters(snapshot, PEER_CALLS), SERVICE, PEER)

"""Plans for selecting series with label matchers and for vector matching between query results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import NAME_LABEL, label, only
from tickstone.functions.times import HOUR, MINUTE, Grid
from tickstone.operators import counters, ranking, vectors
from tickstone.operators.downsample import last_per_step
from tickstone.operators.label_index import LabelIndex, Matcher
from tickstone.operators.selection import (
    Selection,
    get_sample_times,
    select_counters,
    select_gauges,
)
from tickstone.operators.traffic import is_server_error
from tickstone.plans.fleet import (
    BACKLOG,
    CPU_BUSY,
    NIGHT_SPAN,
    PEER,
    PEER_CALLS,
    ROUTE,
    SERVICE,
    WEB_CALLS,
    ZONE,
)
from tickstone.session import materialize, make_temp_path
from tickstone.sources.snapshot import Snapshot

SELECTORS = {
    "failures": [
        [
            Matcher(NAME_LABEL, "=", WEB_CALLS),
            Matcher("status", "=~", "5..|429"),
            Matcher("verb", "!=", "PUT"),
        ]
    ],
    "other_zones": [
        [
            Matcher(NAME_LABEL, "=~", "heap_.*_bytes"),
            Matcher(ZONE, "!~", "(fjord|mesa)-[0-9]+"),
        ]
    ],
    "unowned": [[Matcher(SERVICE, "!~", ".+")]],
    "either": [
        [Matcher(ROUTE, "=~", ".*/list")],
        [Matcher(SERVICE, "=", "finder"), Matcher(ZONE, "!=", "")],
    ],
}


def select_by_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series matching each selector, with their row count and latest sample time in ``NIGHT_SPAN``."""
    snapshot = Snapshot(spark, data_dir)
    matches = materialize(
        LabelIndex.build(snapshot.series, make_temp_path(spark, "label-index")).search(
            SELECTORS
        )
    )
    series = materialize(snapshot.series.join(matches, "series_id", "left_semi"))
    selection = Selection(series, get_sample_times(snapshot, NIGHT_SPAN))
    sample_stats = selection.rows.groupBy("series_id").agg(
        F.count("*").alias("stored_rows"), F.max("time").alias("last_time")
    )
    joined = (
        selection.describe(matches, "name")
        .join(sample_stats, "series_id", "left")
        .fillna(0, "stored_rows")
    )
    return joined.select("selector", "series_id", "name", "stored_rows", "last_time")


def vector_match_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each error series' rate by its route's total call rate, or report why the match failed.

    Totals are grouped by HTTP verb, but the join key omits it, so routes with multiple verbs are ambiguous.
    """
    calls = select_counters(Snapshot(spark, data_dir), WEB_CALLS)
    rates = materialize(
        counters.rate(
            calls.rows, Grid.over(NIGHT_SPAN, 5 * MINUTE, lookback_seconds=5 * MINUTE)
        )
    )
    group_labels = [SERVICE, ROUTE, "verb"]
    labels_col = only("labels", *group_labels).alias("labels")
    errors = calls.where(is_server_error()).describe(rates, labels_col)
    totals = vectors.aggregate_vector(
        calls.describe(rates, labels_col), "sum", group_labels
    ).where(F.col("value") > 0)
    match = vectors.VectorMatch(errors, totals, on=[SERVICE, ROUTE])
    ratios = {
        cardinality: match.calculate("/", cardinality)
        for cardinality in (vectors.ONE_TO_ONE, vectors.MANY_TO_ONE)
    }
    return _union_tagged_results(
        "matching",
        ratios,
        "series_id",
        "tick",
        "left_elements",
        "right_elements",
        "outcome",
        "value",
    )


def vector_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``and``, ``unless`` and ``or`` to high-CPU and high-backlog series, matching on service and zone."""
    gauges = select_gauges(Snapshot(spark, data_dir)).where(
        F.col("name").isin(CPU_BUSY, BACKLOG)
    )
    points = last_per_step(gauges.rows, Grid.over(NIGHT_SPAN, 5 * MINUTE))
    points = gauges.describe(
        points, "name", only("labels", SERVICE, ZONE).alias("labels")
    )
    is_cpu = F.col("name") == CPU_BUSY
    breaches = materialize(
        points.where(F.col("value") > F.when(is_cpu, 0.8).otherwise(20))
    )
    match = vectors.VectorMatch(
        breaches.where(is_cpu), breaches.where(~is_cpu), on=[SERVICE, ZONE]
    )
    results = {operation: match.keep(operation) for operation in vectors.SET_OPERATIONS}
    return _union_tagged_results(
        "operation", results, "series_id", "name", "tick", "value"
    )


def peer_load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU series above 1.5 times their service's median, for services with at least three series."""
    gauges = select_gauges(Snapshot(spark, data_dir), CPU_BUSY)
    points = last_per_step(gauges.rows, Grid.over(NIGHT_SPAN, 5 * MINUTE))
    cpu_load = materialize(
        gauges.describe(points, only("labels", SERVICE).alias("labels"))
    )
    medians = ranking.quantile_vector(cpu_load, 0.5, [SERVICE]).where(
        F.col("elements") >= 3
    )
    match = vectors.VectorMatch(
        cpu_load, vectors.apply_scalar_operation(medians, "*", 1.5), on=[SERVICE]
    )
    outliers = match.where(">", vectors.MANY_TO_ONE)
    return outliers.select(
        "series_id",
        label(SERVICE),
        "tick",
        "value",
        F.col("partner_value").alias("threshold"),
    )


def traffic_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five services with the largest relative hour-over-hour traffic drop at each 15-minute step."""
    rates = materialize(_call_rates(Snapshot(spark, data_dir), WEB_CALLS, SERVICE))
    previous_rates = vectors.offset(rates.where(F.col("value") > 0), HOUR)
    # Round so that equal ratios tie regardless of floating-point summation order.
    ratios = vectors.matched(vectors.combine(rates, previous_rates, "/")).withColumn(
        "value", F.round("value", 9)
    )
    largest_drops = ranking.top_elements(
        ratios.where(F.col("value") < 1), 5, lowest=True
    )
    return largest_drops.select(
        "tick", "rank", label(SERVICE), F.col("value").alias("kept_share")
    )


def peer_call_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide client-reported by server-reported call rates per service; services reporting no calls are unmatched."""
    snapshot = Snapshot(spark, data_dir)
    client_rates = materialize(
        vectors.replace_label(
            _call_rates(snapshot, PEER_CALLS, PEER), SERVICE, source=PEER
        )
    )
    server_rates = _call_rates(snapshot, WEB_CALLS, SERVICE).where(F.col("value") > 0)
    return vectors.combine(client_rates, server_rates, "/", on=[SERVICE]).select(
        label(SERVICE), "tick", "outcome", "value"
    )


def _call_rates(snapshot: Snapshot, metric_name: str, group_label: str) -> DataFrame:
    calls = select_counters(snapshot, metric_name)
    rates = counters.rate(
        calls.rows, Grid.over(NIGHT_SPAN, 15 * MINUTE, lookback_seconds=15 * MINUTE)
    )
    return vectors.aggregate_vector(
        calls.describe(rates, only("labels", group_label).alias("labels")),
        "sum",
        [group_label],
    )


def _union_tagged_results(
    tag_column: str, results: dict[str, DataFrame], *columns: str
) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(tag).alias(tag_column), *columns) for tag, df in results.items()
    )
    return reduce(DataFrame.union, tagged_dfs)

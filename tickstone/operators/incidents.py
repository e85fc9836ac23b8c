"""Detect error bursts and rank their candidate root causes.

Causes are inferred from anomalies: intervals in which a series deviates significantly from its baseline.
An anomaly scores higher the stronger it is, the more closely it overlaps the burst without starting after
it, and the fewer hops its service is from the failing service in the call graph.

All inputs have one row per key and window of ``window_seconds``, so the number of rows a task processes
per key is bounded by the length of that key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.numbers import is_finite
from tickstone.functions.times import HOUR, MICROS, floor_div, seconds_between
from tickstone.operators.ordering import explode_range
from tickstone.operators.sessions import with_session_start
from tickstone.session import materialize

# A window is part of a burst if it reaches the minimum error count and its error ratio is at least
# baseline * factor + margin. The service's baseline ratio is a low quantile, so that an outage is
# detected even if it spans most of the service's history.
BURST_BASELINE_QUANTILE = 0.05
BURST_MIN_ERRORS = 5
BURST_RATIO_FACTOR = 3.0
BURST_RATIO_MARGIN = 0.02

# A window is anomalous if it is at least this many robust standard deviations from its series' baseline.
ANOMALY_DEVIATIONS = 4.0
# A series with fewer baseline windows is compared against other series of the same service and metric.
MIN_BASELINE_WINDOWS = 3
# Lower bound on sigma as a fraction of the series' magnitude, for near-constant series.
MIN_RELATIVE_SIGMA = 0.02

# Score multiplier per hop in the call graph.
HOP_WEIGHT = 0.9
# Score multiplier for a symptom metric of the failing service itself.
OWN_SYMPTOM_WEIGHT = 0.4
# Score multiplier for an anomaly that starts in the same window as the burst rather than before it.
# It is halved for each window of further delay.
SAME_ONSET_WEIGHT = 0.8

# Scale factors from median and mean absolute deviation to standard deviation, assuming normal data.
_MEDIAN_TO_SIGMA = 1.4826
_MEAN_TO_SIGMA = 1.2533

_BASELINE_COLUMNS = ["level", "sigma"]
_BURST_KEYS = ["service", "burst_start"]
_CAUSE_KEYS = ["cause_service", "cause_metric"]
_EVIDENCE_COLUMNS = ["series_id", "anomalous_series", "anomaly_start", "deviations"]


def detect_error_bursts(traffic: DataFrame, window_seconds: int) -> DataFrame:
    """Return each service's error bursts, given ``calls`` and ``errors`` per ``service`` and ``window_start``."""
    error_ratio = F.col("errors") / F.col("calls")
    baseline_ratio = F.percentile(error_ratio, BURST_BASELINE_QUANTILE).over(
        Window.partitionBy("service")
    )
    threshold = baseline_ratio * BURST_RATIO_FACTOR + BURST_RATIO_MARGIN
    failing_windows = (
        traffic.where(F.col("calls") > 0)
        .withColumn(
            "failing",
            (F.col("errors") >= BURST_MIN_ERRORS) & (error_ratio >= threshold),
        )
        .where("failing")
    )
    return materialize(
        _sessionize(failing_windows, ["service"], window_seconds)
        .groupBy("service", F.col("session_start").alias("burst_start"))
        .agg(F.max("end").alias("burst_end"), F.sum("errors").alias("errors"))
    )


def detect_anomalies(
    signals: DataFrame, bursts: DataFrame, call_graph: DataFrame, window_seconds: int
) -> DataFrame:
    """Return anomalies per ``service`` and metric ``name`` for services with a burst and their direct callees.

    ``signals`` has these two columns and a ``value`` per ``series_id`` and ``window_start``. Series of one metric
    that are anomalous over the same windows are merged into one anomaly, represented by the series with the
    highest ``deviations``. Its ``strength`` approaches 1 as their combined deviations grow.
    """
    values = materialize(
        _flag_baseline_windows(
            signals, _find_candidate_services(bursts, call_graph), window_seconds
        )
    )
    magnitude = F.greatest(F.abs("level"), F.abs("value"))
    deviations = F.try_divide(
        F.abs(F.col("value") - F.col("level")),
        F.greatest("sigma", magnitude * MIN_RELATIVE_SIGMA),
    )
    anomalous_windows = (
        values.join(_compute_baselines(values), "series_id")
        .withColumn("deviations", deviations)
        .where(is_finite("deviations") & (F.col("deviations") >= ANOMALY_DEVIATIONS))
    )
    series_anomalies = (
        _sessionize(anomalous_windows, ["series_id"], window_seconds)
        .groupBy(
            "series_id",
            "service",
            "name",
            F.col("session_start").alias("anomaly_start"),
        )
        .agg(F.max("end").alias("anomaly_end"), F.max("deviations").alias("deviations"))
    )
    total_deviations = F.sum("deviations")
    return series_anomalies.groupBy(
        "service", "name", "anomaly_start", "anomaly_end"
    ).agg(
        F.max(F.struct("deviations", "series_id"))["series_id"].alias("series_id"),
        F.max("deviations").alias("deviations"),
        F.count("*").alias("anomalous_series"),
        (total_deviations / (total_deviations + ANOMALY_DEVIATIONS)).alias("strength"),
    )


def rank_causes(
    bursts: DataFrame,
    anomalies: DataFrame,
    call_graph: DataFrame,
    window_seconds: int,
    symptoms: Sequence[str] = (),
) -> DataFrame:
    """Rank each burst's candidate causes (service and metric pairs), with the most likely at ``position`` 1.

    Each burst is first joined to the anomalies of its own service and its callees. It then iteratively
    inherits the causes of its callees' concurrent bursts, until causes have propagated up every cascade.
    A burst with no evidence produces one row with a null cause.

    ``symptoms`` lists metrics, such as latency, that are affected by the failure itself. They are weak
    evidence for their own service's burst, but can still explain a caller's.
    """
    candidate_services = _find_candidate_services(bursts, call_graph)
    candidate_causes = anomalies.withColumnsRenamed(
        {"service": "cause_service", "name": "cause_metric"}
    )
    is_symptom = F.col("cause_metric").isin(list(symptoms))
    relevance = (
        F.when(F.col("hops") > 0, HOP_WEIGHT)
        .when(is_symptom, OWN_SYMPTOM_WEIGHT)
        .otherwise(1.0)
    )
    score = (
        F.col("strength")
        * _temporal_match_score("anomaly_start", "anomaly_end", window_seconds)
        * relevance
    )
    direct_causes = _join_overlapping_intervals(
        candidate_services, candidate_causes, "anomaly_start", "anomaly_end"
    ).withColumn("score", score)

    callee_bursts = bursts.toDF(
        "cause_service", "callee_start", "callee_end", "callee_errors"
    )
    weight = (
        _temporal_match_score("callee_start", "callee_end", window_seconds) * HOP_WEIGHT
    ).alias("weight")
    concurrent_bursts = _join_overlapping_intervals(
        candidate_services.where(F.col("hops") > 0),
        callee_bursts,
        "callee_start",
        "callee_end",
    )
    cascades = materialize(
        concurrent_bursts.select(
            *_BURST_KEYS, F.col("cause_service").alias("callee"), "callee_start", weight
        )
    )

    causes = _deduplicate_causes(direct_causes.withColumn("pass", F.lit(0)))
    iteration = 0
    while not (frontier := causes.where(F.col("pass") == iteration)).isEmpty():
        iteration += 1
        callee_causes = frontier.withColumnsRenamed(
            {"service": "callee", "burst_start": "callee_start"}
        )
        inherited = cascades.join(
            callee_causes, ["callee", "callee_start"]
        ).withColumns(
            {
                "score": F.col("score") * F.col("weight"),
                "hops": F.col("hops") + 1,
                "pass": F.lit(iteration),
            }
        )
        causes = _deduplicate_causes(
            causes.unionByName(inherited.select(causes.columns))
        )
    position = F.row_number().over(
        Window.partitionBy(*_BURST_KEYS).orderBy(F.desc("score"), *_CAUSE_KEYS)
    )
    ranked = bursts.join(causes.withColumn("position", position), _BURST_KEYS, "left")
    return ranked.select(
        *bursts.columns, "position", *_CAUSE_KEYS, "hops", *_EVIDENCE_COLUMNS, "score"
    )


def _find_candidate_services(bursts: DataFrame, call_graph: DataFrame) -> DataFrame:
    """Pair each burst with every candidate ``cause_service``: its own service at 0 ``hops`` and its callees at 1."""
    same_service = bursts.withColumns(
        {"cause_service": F.col("service"), "hops": F.lit(0)}
    )
    return same_service.unionByName(
        bursts.join(call_graph.toDF("service", "cause_service"), "service").withColumn(
            "hops", F.lit(1)
        )
    )


def _flag_baseline_windows(
    signals: DataFrame, candidate_services: DataFrame, window_seconds: int
) -> DataFrame:
    """Filter signals to the candidate services and flag their baseline windows as ``calm``.

    The baseline excludes windows during or immediately before a burst for which the service is a candidate.
    """
    first_window, last_window = _period_bounds(
        "burst_start", "burst_end", window_seconds
    )
    burst_windows = explode_range(
        candidate_services, "window_no", first_window - 1, last_window
    )
    burst_windows = burst_windows.select(
        F.col("cause_service").alias("service"), "window_no", F.lit(False).alias("calm")
    )
    burst_windows = materialize(burst_windows.distinct())
    return (
        signals.join(burst_windows.select("service").distinct(), "service", "left_semi")
        .withColumn(
            "window_no",
            floor_div(F.unix_micros("window_start"), window_seconds * MICROS),
        )
        .join(burst_windows, ["service", "window_no"], "left")
        .fillna({"calm": True})
    )


def _compute_baselines(values: DataFrame) -> DataFrame:
    """Compute each series' baseline ``level`` and ``sigma`` from its ``calm`` windows.

    A series with too few uses its peers' baseline if there is one. Failing that, a series with no ``calm``
    windows uses all of its windows.
    """
    series_window = Window.partitionBy("series_id")
    peer_keys = ["service", "name"]
    baseline_value = F.when(
        F.col("calm") | ~F.bool_or("calm").over(series_window), F.col("value")
    )
    abs_deviation = F.abs(F.col("basis") - F.col("level"))
    # A mostly constant series has a median absolute deviation of zero, so fall back to the mean absolute deviation.
    sigma = F.coalesce(
        F.nullifzero(F.median(abs_deviation)) * _MEDIAN_TO_SIGMA,
        F.avg(abs_deviation) * _MEAN_TO_SIGMA,
    )
    series_baselines = materialize(
        values.withColumn("basis", baseline_value)
        .withColumn("level", F.median("basis").over(series_window))
        .groupBy("series_id", *peer_keys, "level")
        .agg(
            sigma.alias("sigma"),
            (F.count_if("calm") >= MIN_BASELINE_WINDOWS).alias("known"),
        )
    )
    peer_baselines = (
        series_baselines.where("known")
        .groupBy(*peer_keys)
        .agg(
            F.struct(*(F.median(c).alias(c) for c in _BASELINE_COLUMNS)).alias("peers")
        )
    )
    baseline = F.coalesce(
        F.when(~F.col("known"), F.col("peers")), F.struct(*_BASELINE_COLUMNS)
    ).alias("chosen")
    return (
        series_baselines.join(peer_baselines, peer_keys, "left")
        .select("series_id", baseline)
        .select("series_id", "chosen.*")
    )


def _join_overlapping_intervals(
    bursts: DataFrame, intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join bursts to intervals on ``cause_service`` and hour, keeping each pair only in its first shared hour."""
    burst_hours = _period_bounds("burst_start", "burst_end", HOUR)
    interval_hours = _period_bounds(start_col, end_col, HOUR)
    intervals_by_hour = explode_range(intervals, "hour", *interval_hours)
    joined = explode_range(bursts, "hour", *burst_hours).join(
        intervals_by_hour, ["cause_service", "hour"]
    )
    return joined.where(F.col("hour") == F.greatest(burst_hours[0], interval_hours[0]))


def _period_bounds(
    start_col: str, end_col: str, period_seconds: int
) -> tuple[Column, Column]:
    """Return the indices of the first and last periods that an end-exclusive interval overlaps."""
    return floor_div(F.unix_micros(start_col), period_seconds * MICROS), floor_div(
        F.unix_micros(end_col) - 1, period_seconds * MICROS
    )


def _sessionize(windows: DataFrame, keys: list[str], window_seconds: int) -> DataFrame:
    """Add ``start``, ``end`` and ``session_start`` to each window. A one-window gap does not end a session."""
    end = F.timestamp_micros(F.unix_micros("window_start") + window_seconds * MICROS)
    return with_session_start(
        windows.withColumns({"start": F.col("window_start"), "end": end}),
        keys,
        window_seconds,
    )


def _temporal_match_score(start_col: str, end_col: str, window_seconds: int) -> Column:
    """Score an interval from 0 to 1 by how closely it overlaps a burst and how early it starts."""
    overlap_seconds = seconds_between(
        F.greatest(start_col, "burst_start"), F.least(end_col, "burst_end")
    )
    lead_seconds = seconds_between(start_col, "burst_start")
    # A cause is expected to precede the burst, so one window of lead time is not penalized.
    union_seconds = seconds_between(
        F.least(start_col, "burst_start"), F.greatest(end_col, "burst_end")
    )
    union_seconds -= F.when(lead_seconds > 0, window_seconds).otherwise(0)
    onset_weight = F.when(lead_seconds > 0, 1.0).otherwise(
        F.pow(0.5, -lead_seconds / window_seconds) * SAME_ONSET_WEIGHT
    )
    return F.when(
        overlap_seconds > 0, overlap_seconds / union_seconds * onset_weight
    ).otherwise(0.0)


def _deduplicate_causes(causes: DataFrame) -> DataFrame:
    """Keep the highest positive score per burst and cause. Ties go to the earliest pass, so propagation terminates."""
    sort_key = F.struct(
        "score", (-F.col("pass")).alias("age"), "pass", "hops", *_EVIDENCE_COLUMNS
    )
    best_per_cause = (
        causes.where(F.col("score") > 0)
        .groupBy(*_BURST_KEYS, *_CAUSE_KEYS)
        .agg(F.max(sort_key).alias("best"))
    )
    return materialize(
        best_per_cause.select(*_BURST_KEYS, *_CAUSE_KEYS, "best.*").drop("age")
    )

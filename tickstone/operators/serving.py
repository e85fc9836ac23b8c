"""Execute a table of dashboard queries in a single Spark plan.

Queries are rows: they are joined to the series they select, with their ranges, steps and lookbacks carried
as columns. All queries therefore share one scan of each fact table, whether a refresh has one query
or thousands, and an invalid query is just a row with a rejection reason in ``refusal``.

Work is shared at three levels: each raw row is stored once, each series is evaluated once per grid, and duplicate
queries run once. Only latest values that are not recent are looked up separately, to avoid widening the shared scan.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import buckets, labels
from tickstone.functions.times import Grid, step_start, timestamp
from tickstone.operators import counters, downsample, histograms
from tickstone.operators.aggregate import named_aggregate
from tickstone.operators.latest import find_latest_samples
from tickstone.operators.ordering import explode_range
from tickstone.operators.panel_queries import (
    CLASSIC_SERIES,
    CONSTANT,
    COUNTER_FUNCTION,
    HISTOGRAM_KINDS,
    INSTANT_ENDPOINT,
    INSTANT_QUANTILE,
    LATEST,
    RANGE_ENDPOINT,
    RANGE_QUANTILE,
    RECENT_US,
    SAMPLE_KINDS,
    STEPS,
    Targets,
    validate_queries,
    deduplicate_queries,
    query_grid,
    filter_runnable,
)
from tickstone.operators.selection import (
    MetricTables,
    filter_finite_samples,
    filter_nonempty_histograms,
)
from tickstone.session import materialize

_READ = ["read_id", "series_id"]
_HISTOGRAM_ROW = ("series_id", "time", "sum", "count", "bucket_counts")
_RESULT_COLUMNS = (
    "instant",
    "metric",
    "series_name",
    "result_name",
    "aggregation",
    "by_labels",
)


class QueryRejectedError(ValueError):
    """Raised when a single query is rejected. The message holds the rejection reason and any expression error."""


def range_query(
    metrics: MetricTables, expr: str, start: datetime, end: datetime, step_seconds: int
) -> DataFrame:
    """Evaluate an expression over a time range, returning ``name``, ``labels``, ``tick`` and ``value``."""
    return _execute_single_query(
        metrics, RANGE_ENDPOINT, expr, start, end, step_seconds
    )


def instant_query(
    metrics: MetricTables, expr: str, time: datetime | None = None
) -> DataFrame:
    """Evaluate an expression at ``time`` (default: now), returning ``name``, ``labels``, ``tick`` and ``value``."""
    time = time or datetime.now(UTC)
    return _execute_single_query(metrics, INSTANT_ENDPOINT, expr, time, time, None)


def execute_queries(metrics: MetricTables, validated: DataFrame) -> DataFrame:
    """Execute validated queries, returning ``query_id``, ``name``, ``labels``, ``tick`` and ``value``.

    ``validated`` is read several times, so it should be materialized.
    """
    queries = filter_runnable(deduplicate_queries(validated))
    grid = query_grid(
        longest=queries.agg(F.max(query_grid().last_tick_no + 1)).first()[0] or 0
    )
    targets = Targets(queries, metrics)
    to_aggregate = []
    passthrough = [_constant_points(queries, grid)]
    if kinds := targets.in_use(SAMPLE_KINDS):
        to_aggregate.append(_sample_points(targets, kinds, grid))
    if kinds := targets.in_use(HISTOGRAM_KINDS):
        histogram_rows = materialize(
            filter_nonempty_histograms(targets.scan("histograms", kinds)).select(
                *_HISTOGRAM_ROW
            )
        )
        if quantile_kinds := targets.in_use((INSTANT_QUANTILE, RANGE_QUANTILE)):
            to_aggregate.append(
                _quantile_points(histogram_rows, targets, quantile_kinds, grid)
            )
        if CLASSIC_SERIES in kinds:
            # Only this kind can produce multiple points per series and tick, and these must not be merged.
            points = _classic_points(histogram_rows, targets, grid)
            passthrough.append(points.where(F.col("aggregation").isNull()))
            to_aggregate.append(points.where(F.col("aggregation").isNotNull()))
    aggregated = (
        [_combine(reduce(DataFrame.unionByName, to_aggregate))] if to_aggregate else []
    )
    points = _name_points(reduce(DataFrame.unionByName, passthrough + aggregated))
    query_id_mapping = validated.select("query_id", "same_as")
    return (
        points.withColumnRenamed("query_id", "same_as")
        .join(query_id_mapping, "same_as")
        .select(points.columns)
    )


def _execute_single_query(
    metrics: MetricTables,
    endpoint: str,
    expr: str,
    start: datetime,
    end: datetime,
    step_seconds: int | None,
) -> DataFrame:
    null_ts = F.lit(None).cast("timestamp")
    start_ts, end_ts = (
        null_ts if bound is None else timestamp(bound) for bound in (start, end)
    )
    query = metrics.series.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("query_id"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(expr).cast("string").alias("expr"),
        *(end_ts.alias(name) for name in ("asked_at", "eval_time", "range_end")),
        start_ts.alias("range_start"),
        F.lit(step_seconds).cast("int").alias("step_seconds"),
    )
    validated = materialize(validate_queries(metrics, query))
    rejection_reason = validated.select(F.concat_ws(": ", "refusal", "fault")).first()[
        0
    ]
    if rejection_reason:
        raise QueryRejectedError(rejection_reason)
    return execute_queries(metrics, validated).drop("query_id")


def _is_shown(key: Column | str) -> Column:
    return F.col("aggregation").isNull() | F.array_contains("by_labels", key)


def _output_label_columns(labels_column: str = "labels") -> list[Column]:
    """Return the output label ``entries``, with ``series_le`` separate because a bucket bound overrides it."""

    def is_output_label(key: Column, value: Column) -> Column:
        is_groupable = (value != "") & (key != labels.NAME_LABEL)
        return _is_shown(key) & (F.col("aggregation").isNull() | is_groupable)

    filtered = F.map_filter(labels_column, is_output_label)
    return [
        labels.label_set(labels.without(filtered, "le")).alias("entries"),
        filtered["le"].alias("series_le"),
    ]


def _as_points(
    rows: DataFrame, component: Column | None = None, le: Column | None = None
) -> DataFrame:
    return rows.select(
        "query_id",
        *(name for name in _RESULT_COLUMNS if name != "by_labels"),
        F.when(F.col("aggregation").isNull(), F.col("series_id")).alias("series_id"),
        F.lit(component).cast("string").alias("component"),
        "entries",
        F.coalesce(
            F.when(_is_shown("le"), F.lit(le).cast("string")), "series_le"
        ).alias("le"),
        "tick",
        "value",
    )


def _constant_points(queries: DataFrame, grid: Grid) -> DataFrame:
    """Emit a constant at every tick: a scalar's value, or 1 for ``up``, labelled with the query's matchers."""
    columns = [
        "query_id",
        *grid.columns,
        *_RESULT_COLUMNS,
        "scalar",
        *_output_label_columns("matchers"),
    ]
    constants = queries.where(F.col("kind") == CONSTANT).select(columns)
    ticks = explode_range(
        constants, "tick_no", F.lit(0), grid.last_tick_no, grid.most_ticks
    ).withColumns(
        {
            "series_id": F.lit(None).cast("bigint"),
            "tick": F.timestamp_micros(grid.tick_us(F.col("tick_no"))),
            "value": F.coalesce("scalar", F.lit(1.0)),
        }
    )
    return _as_points(ticks)


def _sample_points(targets: Targets, kinds: list[str], grid: Grid) -> DataFrame:
    """Evaluate the queries that read the samples table.

    A single aggregation yields the latest sample, the last sample per step, or a counter's deduplicated samples.
    """
    kind = F.col("kind")
    value = F.col("value")
    is_raw = F.col("reducer").isNull()
    time_bucket = F.when(kind == STEPS, step_start("time", grid.step)).when(
        is_raw, F.col("time")
    )
    aggregated = materialize(
        filter_finite_samples(targets.scan("samples", kinds))
        .groupBy(
            "series_id",
            "reducer",
            time_bucket.alias("slot"),
            F.when(is_raw, value).alias("reading"),
        )
        .agg(downsample.latest_sample().alias("latest"), F.count("*").alias("copies"))
        .select("series_id", "reducer", "slot", "latest.*", "copies")
    )
    points = aggregated.where(~is_raw).withColumnRenamed("reducer", "read_id")
    points = points.select(*_READ, F.coalesce("slot", "time").alias("tick"), value)
    if LATEST in kinds:
        until_us = (grid.end - RECENT_US - 1).alias("until_us")
        unmatched = targets.pairs.where((kind == LATEST) & F.col("leads_read")).join(
            points, _READ, "left_anti"
        )
        older_samples = find_latest_samples(
            targets.metrics, unmatched.select(*_READ, until_us)
        )
        points = points.union(older_samples.select(*_READ, "time", value))
    if COUNTER_FUNCTION in kinds:
        increases = counters.increase(
            targets.per_read(aggregated.where(is_raw), [COUNTER_FUNCTION]), grid
        )
        points = points.union(increases.select(points.columns))
    is_instant_aggregation = F.col("instant") & F.col("aggregation").isNotNull()
    output_columns = {
        "tick": F.when(is_instant_aggregation, F.timestamp_micros(grid.end)).otherwise(
            F.col("tick")
        ),
        "value": F.when(
            F.col("fn") == "rate", value / F.col("lookback_seconds")
        ).otherwise(value),
    }
    return _as_points(
        _join_query_targets(
            points, targets, kinds, "fn", "lookback_seconds", grid.end
        ).withColumns(output_columns)
    )


def _classic_points(rows: DataFrame, targets: Targets, grid: Grid) -> DataFrame:
    requested_component = F.col("component").alias("wanted")
    kinds = [CLASSIC_SERIES]
    joined = _join_query_targets(
        targets.per_read(rows, kinds),
        targets,
        kinds,
        requested_component,
        histograms.bound_texts(),
    )
    tick = F.when(F.col("instant"), F.timestamp_micros(grid.end)).otherwise(
        step_start("time", grid.step)
    )
    points = histograms.classic_points(joined.withColumn("tick", tick), F.col("wanted"))
    # When an aggregation merges several components, the result is named after the bucket component.
    component = F.coalesce(
        F.when(_is_shown(labels.NAME_LABEL), F.col("component")),
        "wanted",
        F.lit("bucket"),
    )
    return _as_points(points, component, F.col("le"))


def _quantile_points(
    rows: DataFrame, targets: Targets, kinds: list[str], grid: Grid
) -> DataFrame:
    """Compute each histogram row's quantile and select the nearest one per tick.

    Quantiles use the cumulative counts, or their deltas if the query applies a function.
    """
    rows = targets.per_read(rows, kinds)
    uses_deltas = F.col("fn").isNotNull()
    readings = histograms.deduplicate_histograms(
        rows.where(~uses_deltas), grid.keys
    ).unionByName(
        histograms.changes(rows.where(uses_deltas), grid.keys).drop("seconds")
    )
    joined = readings.join(
        targets.join_side(
            kinds, "read_id", "explicit_bounds", "quantile", only="leads_read"
        ),
        _READ,
    )
    points = downsample.nearest_per_tick(
        joined.withColumn("value", histograms.row_quantile(F.col("quantile"))), grid
    )
    return _as_points(_join_query_targets(points, targets, kinds))


def _join_query_targets(
    rows: DataFrame, targets: Targets, kinds: list[str], *columns: Column | str
) -> DataFrame:
    """Join on ``read_id`` and ``series_id`` to fan rows out to every query that selects the series."""
    target_columns = [
        "read_id",
        "query_id",
        *_RESULT_COLUMNS,
        *_output_label_columns(),
        *columns,
    ]
    return rows.join(targets.join_side(kinds, *target_columns), _READ)


def _combine(points: DataFrame) -> DataFrame:
    """Apply each query's aggregation. Points without one keep their ``series_id`` and form single-row groups."""
    value = F.coalesce(named_aggregate(F.col("aggregation")), F.max("value"))
    return points.groupBy(*(name for name in points.columns if name != "value")).agg(
        value.alias("value")
    )


def _name_points(points: DataFrame) -> DataFrame:
    """Name points after their expression. Those that look like histogram components keep their metric name."""
    component_name = F.concat("series_name", F.lit("_"), "component")
    metric_name = F.coalesce(component_name, "metric")
    keeps_name = F.when(
        F.col("instant"), metric_name.rlike(f"_({'|'.join(buckets.COMPONENTS)})")
    ).otherwise(component_name.isNotNull() & F.col("aggregation").isNull())
    le = F.when(
        F.col("le").isNotNull(), F.array(labels.entry("le", F.col("le")))
    ).otherwise(F.array())
    return points.select(
        "query_id",
        F.when(keeps_name, metric_name).otherwise(F.col("result_name")).alias("name"),
        F.map_from_entries(F.concat("entries", le)).alias("labels"),
        "tick",
        "value",
    )

"""Classify and validate a table of dashboard queries, and resolve the data that each one reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions import buckets, labels
from tickstone.functions.columns import coalesce_empty_array, with_column_once
from tickstone.functions.times import DEFAULT_LOOKBACK_SECONDS, HOUR, MICROS, Grid
from tickstone.operators import histograms
from tickstone.operators.catalog import resolve_names
from tickstone.operators.expressions import parse_expressions
from tickstone.operators.reach import TimeRanges
from tickstone.operators.selection import (
    BYTES_PER_VALUE,
    MetricTables,
    broadcast_if_small,
)
from tickstone.schemas import COUNTER, GAUGE, HISTOGRAM
from tickstone.session import materialize

INSTANT_ENDPOINT = "query"
RANGE_ENDPOINT = "query_range"

# Query kinds. The first needs no stored data, the next three read samples, and the rest read histograms.
CONSTANT = "constant"
LATEST = "latest"
STEPS = "steps"
COUNTER_FUNCTION = "counter_function"
CLASSIC_SERIES = "classic_series"
INSTANT_QUANTILE = "instant_quantile"
RANGE_QUANTILE = "range_quantile"
SAMPLE_KINDS = (LATEST, STEPS, COUNTER_FUNCTION)
HISTOGRAM_KINDS = (CLASSIC_SERIES, INSTANT_QUANTILE, RANGE_QUANTILE)

# HTTP status codes for success, an invalid step, and any other validation error.
HTTP_OK = 200
HTTP_UNPROCESSABLE_ENTITY = 422
HTTP_BAD_REQUEST = 400

# Cap lookbacks at about 140,000 years, which covers all history while the window start still fits in
# 64-bit microseconds. Rates are still divided by the requested lookback.
_ALL_HISTORY_SECONDS = 2**62 // MICROS
# An instant query is a single-tick grid with a step large enough that its latest row is never stale.
_INSTANT_STEP_SECONDS = _ALL_HISTORY_SECONDS // 2

# Lookback for latest values in the shared scan. Older values require a separate lookup.
RECENT_US = HOUR * MICROS

_GRID_COLUMNS = ("read_id", "start_us", "end_us", "step_us", "lookback_us")


def validate_queries(metrics: MetricTables, queries: DataFrame) -> DataFrame:
    """Add each query's parsed fields, grid, ``kind``, ``refusal`` (null if valid), ``http_status`` and ``warnings``.

    ``same_as`` is the ID of the first equivalent query. Queries with the same per-series computation share a
    ``read_id``, regardless of which series they select or how they aggregate them.
    """
    is_instant = F.col("endpoint") == INSTANT_ENDPOINT
    is_scalar, is_quantile, has_fn = (
        F.col(field).isNotNull() for field in ("scalar", "quantile", "fn")
    )
    kind = (
        F.when(is_scalar, CONSTANT)
        .when(
            is_quantile, F.when(is_instant, INSTANT_QUANTILE).otherwise(RANGE_QUANTILE)
        )
        .when(F.col("is_histogram"), CLASSIC_SERIES)
        .when(F.col("metric") == "up", CONSTANT)
        .when(has_fn, COUNTER_FUNCTION)
        .otherwise(F.when(is_instant, LATEST).otherwise(STEPS))
    )
    lookback_seconds = (
        F.when(
            F.col("kind") == CLASSIC_SERIES,
            F.when(is_instant, histograms.INSTANT_WINDOW_SECONDS).otherwise(0),
        )
        .when(F.col("kind") == LATEST, _ALL_HISTORY_SECONDS)
        .when(has_fn, F.coalesce("range_seconds", F.lit(DEFAULT_LOOKBACK_SECONDS)))
        .otherwise(F.when(is_instant, DEFAULT_LOOKBACK_SECONDS).otherwise(0))
    )
    is_missing_parameter = (
        F.col("range_start").isNull()
        | F.col("range_end").isNull()
        | F.col("step_seconds").isNull()
    )
    rejection_reason = (
        F.when(
            ~F.col("endpoint").isin(INSTANT_ENDPOINT, RANGE_ENDPOINT),
            "unknown_endpoint",
        )
        .when(~is_instant & (F.col("step_seconds") < 1), "step_not_positive")
        .when(~is_instant & is_missing_parameter, "missing_parameter")
        .when(~F.col("valid"), "invalid_expression")
        .when(~is_instant & is_scalar, "scalar_in_range")
        .when(
            (F.col("kind") == COUNTER_FUNCTION) & (lookback_seconds < 1),
            "lookback_not_positive",
        )
    )
    evaluated_at = F.coalesce("eval_time", "asked_at")
    resolved = resolve_names(
        parse_expressions(queries), metrics.series, "metric"
    ).withColumn("kind", kind)
    validated = resolved.withColumns(
        {
            "refusal": rejection_reason,
            "instant": is_instant,
            "start_us": F.unix_micros(
                F.when(is_instant, evaluated_at).otherwise(F.col("range_start"))
            ),
            "end_us": F.unix_micros(
                F.when(is_instant, evaluated_at).otherwise(F.col("range_end"))
            ),
            "step_us": F.when(is_instant, _INSTANT_STEP_SECONDS).otherwise(
                F.col("step_seconds")
            )
            * MICROS,
            "lookback_seconds": lookback_seconds,
            "lookback_us": F.least(lookback_seconds, F.lit(_ALL_HISTORY_SECONDS))
            * MICROS,
            "series_name": F.when(
                is_quantile, buckets.base_name(F.col("metric"))
            ).otherwise(F.col("base_name")),
            "aggregation": F.when(F.col("kind") != CONSTANT, F.col("aggregation")),
        }
    )
    read_keys = ["refusal", "kind", "has_fn", "quantile", *_GRID_COLUMNS[1:]]
    with_read_id = validated.withColumns(
        _response_status_columns() | {"has_fn": has_fn}
    ).withColumn("read_id", _first_query_id(*read_keys))
    return with_read_id.withColumn(
        "same_as", _first_query_id(*read_keys, "endpoint", "expr")
    ).drop("has_fn")


def filter_runnable(validated: DataFrame) -> DataFrame:
    """Filter out queries that were rejected or whose time range is reversed."""
    return validated.where(
        F.col("refusal").isNull() & (F.col("start_us") <= F.col("end_us"))
    )


def deduplicate_queries(validated: DataFrame) -> DataFrame:
    """Keep the first of each set of equivalent queries. The others share its result through ``same_as``."""
    return validated.where(F.col("query_id") == F.col("same_as"))


def query_grid(longest: int = 0) -> Grid:
    """Build a per-row grid from the validated query columns. ``longest`` is the maximum tick count of any grid."""
    return Grid(*map(F.col, _GRID_COLUMNS[1:]), columns=_GRID_COLUMNS, longest=longest)


class Targets:
    """Materialized (query, series) pairs for the runnable queries, with statistics per query kind."""

    def __init__(self, validated: DataFrame, metrics: MetricTables) -> None:
        # LATEST and STEPS queries are aggregated during the scan. All other kinds share their series' raw rows.
        pairs = _matching_series(validated, metrics.series)
        pairs = pairs.withColumn(
            "reducer", F.when(F.col("kind").isin(LATEST, STEPS), F.col("read_id"))
        )
        scan_window = Window.partitionBy("series_id", "reducer")
        scan_columns = {
            "scan_from_us": F.min(_scan_start_us()).over(scan_window),
            "scan_until_us": F.max("end_us").over(scan_window),
            "leads_scan": F.col("query_id") == _first_query_id("series_id", "reducer"),
            "leads_read": F.col("query_id") == _first_query_id("series_id", "read_id"),
        }
        self.pairs = materialize(
            pairs.repartition("series_id").withColumns(scan_columns)
        )
        self.metrics = metrics
        self._queries = filter_runnable(validated)
        stats = self.pairs.groupBy("kind").agg(
            F.sum("bytes").alias("bytes"),
            F.min("series_id").alias("lowest"),
            F.max("series_id").alias("highest"),
        )
        self._measures = {row.kind: row for row in stats.collect()}

    def in_use(self, kinds: tuple[str, ...]) -> list[str]:
        """Return the ``kinds`` that have at least one (query, series) pair."""
        return [kind for kind in kinds if kind in self._measures]

    def join_side(
        self, kinds: list[str], *columns: Column | str, only: str | None = None
    ) -> DataFrame:
        """Select ``series_id`` and ``columns`` from the pairs of the given ``kinds``.

        ``only`` optionally names a boolean column to filter on. The result is broadcast if it is small enough.
        """
        filtered = self.pairs.where(
            F.col("kind").isin(kinds) & (F.col(only) if only else F.lit(True))
        )
        return broadcast_if_small(
            filtered.select("series_id", *columns),
            sum(self._measures[kind].bytes for kind in kinds),
        )

    def scan(self, fact_table: str, kinds: list[str]) -> DataFrame:
        """Read the fact rows needed by the given query ``kinds``, with a representative ``kind`` and ``step_us``.

        Each row is returned once per ``reducer`` (the ``read_id`` of a LATEST or STEPS query), and once with a null
        reducer for all other queries combined. LATEST queries only scan the last :data:`RECENT_US` of history.
        """
        bound_columns = ["scan_from_us", "scan_until_us"]
        scans = self.join_side(
            kinds, "reducer", "kind", "step_us", *bound_columns, only="leads_scan"
        )
        rows = self._narrowed(fact_table, kinds, _scan_start_us()).join(
            scans, "series_id"
        )
        return rows.where(
            F.unix_micros("time").between(*map(F.col, bound_columns))
        ).drop(*bound_columns)

    def per_read(self, rows: DataFrame, kinds: list[str]) -> DataFrame:
        """Join shared scan rows to every read that covers them, adding the read's ``fn`` and grid columns."""
        return _filter_to_grid_range(
            rows.join(
                self.join_side(kinds, "fn", *_GRID_COLUMNS, only="leads_read"),
                "series_id",
            )
        )

    def rows_in_range(self, fact_table: str, kinds: list[str]) -> DataFrame:
        """Join each fact row to every ``query_id`` whose result may depend on it."""
        rows = self._narrowed(
            fact_table, kinds, F.col("start_us") - F.col("lookback_us")
        )
        return _filter_to_grid_range(
            rows.join(self.join_side(kinds, "query_id", *_GRID_COLUMNS), "series_id")
        )

    def _narrowed(
        self, fact_table: str, kinds: list[str], start_us: Column
    ) -> DataFrame:
        """Scan the fact table once, pruned to the union of the queries' time ranges and their min/max series IDs."""
        time_ranges = TimeRanges.of_spans(
            self._queries.where(F.col("kind").isin(kinds)), start_us, F.col("end_us")
        )
        stats = [self._measures[kind] for kind in kinds]
        in_id_range = F.col("series_id").between(
            min(row.lowest for row in stats), max(row.highest for row in stats)
        )
        return time_ranges.narrow(self.metrics.facts_of(fact_table, time_ranges)).where(
            in_id_range
        )


def query_costs(metrics: MetricTables, validated: DataFrame) -> DataFrame:
    """Return the ``kind``, matching ``series`` count and ``rows_read`` for each accepted query."""
    targets = Targets(validated, metrics)
    cost_dfs = [targets.pairs.select("query_id", F.lit(True).alias("is_series"))]
    for fact_table, kinds in (
        ("samples", SAMPLE_KINDS),
        ("histograms", HISTOGRAM_KINDS),
    ):
        if used_kinds := targets.in_use(kinds):
            cost_dfs.append(
                targets.rows_in_range(fact_table, used_kinds).select(
                    "query_id", F.lit(False)
                )
            )
    costs = reduce(DataFrame.union, cost_dfs).groupBy("query_id")
    costs = costs.agg(
        F.count_if("is_series").alias("series"),
        F.count_if(~F.col("is_series")).alias("rows_read"),
    )
    accepted = validated.where(F.col("refusal").isNull()).select(
        "query_id", "expr", "kind"
    )
    return accepted.join(costs, "query_id", "left").fillna(0)


def _scan_start_us() -> Column:
    return F.col("start_us") - F.when(F.col("kind") == LATEST, RECENT_US).otherwise(
        F.col("lookback_us")
    )


def _filter_to_grid_range(rows: DataFrame) -> DataFrame:
    return rows.where(
        F.unix_micros("time").between(
            F.col("start_us") - F.col("lookback_us"), F.col("end_us")
        )
    )


def _first_query_id(*partition_keys: Column | str) -> Column:
    return F.min("query_id").over(Window.partitionBy(*partition_keys))


def _response_status_columns() -> dict[str, Column]:
    rejection_reason = F.col("refusal")
    metric = F.col("metric")
    status = F.when(rejection_reason.isNull(), HTTP_OK).when(
        rejection_reason == "step_not_positive", HTTP_UNPROCESSABLE_ENTITY
    )
    is_counter_range_query = (F.col("kind") == COUNTER_FUNCTION) & ~F.col("instant")
    is_unaggregated_quantile = (
        F.col("quantile").isNotNull() & F.col("aggregation").isNull()
    )
    warning_rules = {
        "step_above_lookback": is_counter_range_query
        & (F.col("step_seconds") > F.col("lookback_seconds")),
        "not_bucket_metric": is_unaggregated_quantile
        & (metric != "")
        & ~metric.endswith("_bucket"),
    }
    warnings = (
        F.when(rejection_reason.isNull() & condition, warning)
        for warning, condition in warning_rules.items()
    )
    return {
        "http_status": status.otherwise(HTTP_BAD_REQUEST),
        "warnings": F.array_compact(F.array(*warnings)),
    }


def _matching_series(validated: DataFrame, series: DataFrame) -> DataFrame:
    """Join each runnable query to its matching series, adding their ``series_id``, ``labels`` and bucket bounds."""
    kind, series_type = F.col("kind"), F.col("type")
    is_compatible_type = (
        F.when(
            kind.isin(*HISTOGRAM_KINDS),
            (series_type == HISTOGRAM) & (F.size("explicit_bounds") > 0),
        )
        .when(kind == COUNTER_FUNCTION, series_type == COUNTER)
        .when(kind != CONSTANT, series_type.isin(COUNTER, GAUGE))
    )
    candidates = series.join(
        filter_runnable(validated),
        (F.col("name") == F.col("series_name")) & is_compatible_type,
    )
    with_labels = with_column_once(
        candidates, "labels", labels.from_json(F.col("attributes"))
    )
    matched = with_labels.where(labels.contains_all(F.col("labels"), F.col("matchers")))
    # Upper bound on a pair's size in a join: labels, three names from the expression, bucket bounds and grid columns.
    num_values = F.size(coalesce_empty_array("explicit_bounds")) + len(_GRID_COLUMNS)
    size_bytes = (
        F.octet_length("attributes")
        + 3 * F.octet_length("expr")
        + num_values * BYTES_PER_VALUE
    )
    query_columns = validated.drop("expr", "matchers", "warnings").columns
    return matched.select(
        *query_columns,
        "series_id",
        "labels",
        "explicit_bounds",
        size_bytes.alias("bytes"),
    )

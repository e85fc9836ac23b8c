"""Query operators for histograms, whose rows hold cumulative counts since process start."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import buckets
from tickstone.functions.columns import coalesce_empty_array
from tickstone.functions.labels import label
from tickstone.functions.numbers import decimal_text
from tickstone.functions.times import Grid, seconds_between
from tickstone.operators.downsample import nearest_per_tick
from tickstone.operators.ordering import with_previous
from tickstone.operators.selection import Selection, between

# Lookback window for instant queries on a histogram's classic series.
INSTANT_WINDOW_SECONDS = 60

# The lookback is about as long as a default slice, so shorter slices are needed to avoid skew from a hot series.
_INSTANT_SLICE_SECONDS = 5


def bound_texts() -> Column:
    """Format a series' bounds as ``le`` label values in ``bound_texts``. Select this per series, not per row."""
    return F.transform("explicit_bounds", decimal_text).alias("bound_texts")


def classic_points(df: DataFrame, component: Column | str | None = None) -> DataFrame:
    """Explode histogram rows with ``bound_texts`` into points with ``component``, ``le`` and ``value``.

    Each row yields a cumulative ``bucket`` point for each bound that has a bucket and one for ``+Inf``,
    plus a ``sum`` point and a ``count`` point. A non-null ``component`` limits the output to that component.
    """
    component_filter = F.lit(component).cast("string")
    is_selected = {
        name: component_filter.isNull() | (component_filter == name)
        for name in buckets.COMPONENTS
    }
    num_bounded = F.least(F.size("bound_texts"), F.size("bucket_counts"))
    values = {
        "bucket": F.array_append(
            buckets.cumulative_counts(F.slice("bucket_counts", 1, num_bounded)),
            F.col("count"),
        ),
        "sum": F.array("sum"),
        "count": F.array("count"),
    }
    # The array holds only the values; component and le are derived from each value's position.
    point_values = F.concat(
        *(
            coalesce_empty_array(F.when(is_selected[name], items))
            for name, items in values.items()
        )
    )
    pos = F.col("place")
    inf_pos = F.when(is_selected["bucket"], num_bounded).otherwise(-1)
    name = (
        F.when(pos <= inf_pos, "bucket")
        .when(is_selected["sum"] & (pos == inf_pos + 1), "sum")
        .otherwise("count")
    )
    le = F.when(pos < inf_pos, F.get("bound_texts", pos)).when(
        pos == inf_pos, buckets.UNBOUNDED
    )
    passthrough_cols = [
        column
        for column in df.columns
        if column not in ("sum", "count", "bucket_counts", "bound_texts")
    ]
    points = df.select("*", F.posexplode(point_values).alias("place", "value"))
    return points.select(
        *passthrough_cols, name.alias("component"), le.alias("le"), "value"
    )


def reading_tiebreaker() -> Column:
    """Return the struct used to break ties between rows with the same timestamp; the maximum is kept."""
    return F.struct("count", "bucket_counts")


def deduplicate_histograms(
    df: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Keep one row per key and timestamp, returning ``keys``, ``time``, ``count`` and ``bucket_counts``."""
    deduped = df.groupBy(*keys, "time").agg(F.max(reading_tiebreaker()).alias("kept"))
    return deduped.select(*keys, "time", "kept.*")


def changes(df: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Apply :func:`deduplicate_histograms` and convert cumulative counts to increases since each key's previous row.

    ``seconds`` is the time between the two rows. The first row for a key keeps its cumulative counts,
    and its ``seconds`` is null.
    """
    lagged = with_previous(
        deduplicate_histograms(df, keys), keys, ["time", "count", "bucket_counts"]
    )
    count = F.col("count")
    bucket_counts = F.col("bucket_counts")
    return lagged.select(
        *keys,
        "time",
        seconds_between("previous.time", "time").alias("seconds"),
        F.coalesce(buckets.rise(F.col("previous.count"), count), count).alias("count"),
        F.coalesce(
            buckets.bucket_increases(F.col("previous.bucket_counts"), bucket_counts),
            bucket_counts,
        ).alias("bucket_counts"),
    )


def bucket_rates(df: DataFrame) -> DataFrame:
    """Convert :func:`changes` to per-second ``bucket_rate`` and ``count_rate``, with one row per ``bucket_no``."""
    seconds = F.coalesce("seconds", F.lit(1.0))
    return (
        changes(df)
        .select("*", _explode_buckets().alias("bucket_no", "rise"))
        .select(
            "series_id",
            "time",
            "bucket_no",
            "seconds",
            (F.col("rise") / seconds).alias("bucket_rate"),
            (F.col("count") / seconds).alias("count_rate"),
        )
    )


def bucket_gains(
    selection: Selection, *columns: Column | str, **periods: Column
) -> DataFrame:
    """Return each row's new ``observations`` per ``bucket_no``, with the series ``columns`` and named ``periods``.

    ``upper_bound`` is the bucket's bound, or null for the overflow bucket. Each series' first row is excluded.
    """
    increases = (
        changes(selection.rows).where(F.col("seconds").isNotNull()).withColumns(periods)
    )
    return (
        selection.describe(increases, "explicit_bounds", *columns)
        .select("*", _explode_buckets().alias("bucket_no", "observations"))
        .withColumn("upper_bound", F.get("explicit_bounds", "bucket_no"))
    )


def merge_histograms(
    selection: Selection, by_labels: Sequence[str], **periods: Column
) -> DataFrame:
    """Sum bucket increases into one histogram per combination of ``by_labels``, ``explicit_bounds`` and ``periods``."""
    # Bucket rows carry only a hash of their bounds; the bounds are joined back from one series in each group.
    bounds_hash = F.xxhash64(buckets.normalize_bounds("explicit_bounds")).alias(
        "layout"
    )
    group_keys = [*by_labels, "layout", *periods]
    representative_id = F.min("series_id").alias("series_id")
    sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket_no", "observations")))
    merged = (
        bucket_gains(selection, *map(label, by_labels), bounds_hash, **periods)
        .groupBy(*group_keys, "bucket_no")
        .agg(F.sum("observations").alias("observations"), representative_id)
        .groupBy(*group_keys)
        .agg(
            F.sum("observations").alias("count"),
            sorted_buckets["observations"].alias("bucket_counts"),
            representative_id,
        )
    )
    bounds = buckets.normalize_bounds("explicit_bounds").alias("explicit_bounds")
    return selection.describe(merged, bounds).drop("series_id", "layout")


def row_quantile(q: Column | float) -> Column:
    """Estimate quantile ``q`` from a row's ``explicit_bounds``, ``bucket_counts`` and ``count``."""
    return buckets.quantile(
        q, F.col("explicit_bounds"), F.col("bucket_counts"), F.col("count")
    )


def row_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    """Return one :func:`row_quantile` column per named quantile."""
    return [row_quantile(q).alias(name) for name, q in quantiles.items()]


def range_quantile(
    selection: Selection, q: float, grid: Grid, of_changes: bool = False
) -> DataFrame:
    """Return each series' quantile ``value`` and ``row_time`` at every ``tick`` that has a nearby row.

    The quantile covers all observations since process start or, with ``of_changes``, those since
    the previous row. Rows in the lookback window before the range are included only with ``of_changes``.
    """
    if of_changes:
        histograms = changes(
            between(selection.rows, grid.start - grid.lookback, grid.end)
        )
    else:
        histograms = deduplicate_histograms(
            between(selection.rows, grid.start, grid.end)
        )
    quantiles = selection.describe(histograms, "explicit_bounds").withColumn(
        "value", row_quantile(q)
    )
    return nearest_per_tick(quantiles, grid)


def instant_quantile(selection: Selection, q: float, grid: Grid) -> DataFrame:
    """Compute the quantile of each series' latest row in the lookback window ending at ``grid.end``.

    Returns ``row_time``, ``value`` (over all observations) and ``rate_value`` (over those since the previous
    row). ``rate_value`` falls back to ``value`` if the window has no previous row.
    """
    histograms = deduplicate_histograms(
        between(selection.rows, grid.end - grid.lookback, grid.end)
    )
    lagged = with_previous(
        histograms,
        ["series_id"],
        ["count", "bucket_counts"],
        slice_seconds=_INSTANT_SLICE_SECONDS,
    )
    latest = lagged.groupBy("series_id").agg(
        F.max_by(F.struct("time", "count", "bucket_counts", "previous"), "time").alias(
            "latest"
        )
    )
    delta_quantile = buckets.quantile(
        q,
        F.col("explicit_bounds"),
        buckets.bucket_increases(
            F.col("previous.bucket_counts"), F.col("bucket_counts")
        ),
        buckets.rise(F.col("previous.count"), F.col("count")),
    )
    return (
        selection.describe(latest.select("series_id", "latest.*"), "explicit_bounds")
        .withColumn("value", row_quantile(q))
        .withColumn(
            "rate_value",
            F.when(F.col("previous").isNull(), F.col("value")).otherwise(
                delta_quantile
            ),
        )
        .select("series_id", F.col("time").alias("row_time"), "value", "rate_value")
    )


def _explode_buckets() -> Column:
    """Explode ``bucket_counts`` with positions.

    The arrays are never empty here. A non-outer explode would evaluate each one twice just to check that.
    """
    return F.posexplode_outer("bucket_counts")

"""Latency reports across histogram series, which may have different bucket bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions import buckets
from tickstone.functions.columns import or_zero
from tickstone.functions.labels import label
from tickstone.functions.numbers import is_finite
from tickstone.operators.histograms import bucket_gains
from tickstone.operators.ordering import with_previous
from tickstone.operators.selection import Selection


def sum_and_count_increases(rows: DataFrame, **periods: Column) -> DataFrame:
    """Compute the increase in ``sum`` and ``count`` per series and named period. Buckets are not required."""
    sample_cols = ["time", "count", "sum"]
    deduplicated = (
        rows.where(is_finite("sum")).select("series_id", *sample_cols).distinct()
    )
    sample_pairs = with_previous(
        deduplicated, ["series_id"], ["count", "sum"], order=sample_cols
    ).dropna(subset="previous")
    increases = (
        F.sum(buckets.rise(F.col("previous")[name], F.col(name))).alias(name)
        for name in ("sum", "count")
    )
    return (
        sample_pairs.withColumns(periods).groupBy("series_id", *periods).agg(*increases)
    )


def mean_latency(
    selection: Selection, by: Sequence[str], **periods: Column
) -> DataFrame:
    """Compute ``mean_seconds`` per ``by`` labels and named period: the sum increase divided by the count increase."""
    return (
        selection.describe(
            sum_and_count_increases(selection.rows, **periods), *map(label, by)
        )
        .groupBy(*by, *periods)
        .agg(F.try_divide(F.sum("sum"), F.sum("count")).alias("mean_seconds"))
    )


def heatmap(
    selection: Selection, by: Sequence[str], bands: Sequence[float], **periods: Column
) -> DataFrame:
    """Compute the ``observations`` in each ``band``, and their ``share``, per ``by`` labels and named period.

    Each bucket is assigned entirely to the smallest band at or above its upper bound, or to ``+Inf`` if none exists.
    """
    candidate_bands = (
        F.when(F.col("upper_bound") <= band, str(float(band))) for band in sorted(bands)
    )
    cells = (
        bucket_gains(selection, *map(label, by))
        .withColumns(
            {**periods, "band": F.coalesce(*candidate_bands, F.lit(buckets.UNBOUNDED))}
        )
        .groupBy(*by, *periods, "band")
        .agg(F.sum("observations").alias("observations"))
        .where(F.col("observations") > 0)
    )
    total_observations = F.sum("observations").over(Window.partitionBy(*by, *periods))
    return cells.withColumn("share", F.col("observations") / total_observations)


def apdex(
    selection: Selection, by: Sequence[str], target_seconds: float, **periods: Column
) -> DataFrame:
    """Compute the Apdex score per ``by`` labels and named period.

    Calls in buckets up to the target are ``satisfied`` and have weight 1. Those in buckets above the target
    and up to four times the target are ``tolerating`` and have weight 0.5.
    """
    upper_bound = F.col("upper_bound")

    def sum_observations(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("observations"))))

    return (
        bucket_gains(selection, *map(label, by))
        .withColumns(periods)
        .groupBy(*by, *periods)
        .agg(
            F.sum("observations").alias("observations"),
            sum_observations(upper_bound <= target_seconds).alias("satisfied"),
            sum_observations(
                (upper_bound > target_seconds) & (upper_bound <= 4 * target_seconds)
            ).alias("tolerating"),
        )
        .where(F.col("observations") > 0)
        .withColumn(
            "apdex",
            (F.col("satisfied") + F.col("tolerating") / 2) / F.col("observations"),
        )
    )

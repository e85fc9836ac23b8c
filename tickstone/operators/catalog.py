"""Metadata queries that read only the series catalog. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.functions import buckets, labels
from tickstone.functions.columns import coalesce_empty_array
from tickstone.operators.ordering import with_row_number
from tickstone.operators.selection import with_labels
from tickstone.schemas import HISTOGRAM
from tickstone.session import materialize


def list_series(series: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct ``name`` and ``labels`` pairs, optionally filtered to the given metric names."""
    if names:
        series = series.where(F.col("name").isin(*names))
    label_sets = (
        with_labels(series)
        .select("name", labels.label_set("labels").alias("labels"))
        .distinct()
    )
    return label_sets.withColumn("labels", F.map_from_entries("labels"))


def label_names(series: DataFrame) -> DataFrame:
    """Return every ``label`` in use, plus ``__name__``, with its ``position`` in sorted order."""
    used_labels = (
        with_labels(series)
        .select(F.explode_outer(F.map_keys("labels")).alias("label"))
        .dropna()
    )
    name_label = series.sparkSession.range(1, numPartitions=1).select(
        F.lit(labels.NAME_LABEL).alias("label")
    )
    return with_row_number(
        used_labels.unionByName(name_label).distinct(), [], ["label"]
    )


def label_values(series: DataFrame, *label_keys: str) -> DataFrame:
    """Return each distinct ``label_value`` per ``label``, with its ``position`` in sorted order.

    Only ``label_keys`` are included, if any are given. The values of ``__name__`` are the metric names.
    """
    labels_with_name = labels.with_name("labels", F.col("name"))
    pairs = with_labels(series).select(
        F.explode(labels_with_name).alias("label", "label_value")
    )
    if label_keys:
        pairs = pairs.where(F.col("label").isin(*label_keys))
    return with_row_number(pairs.distinct(), ["label"], ["label_value"])


def summarize_metric_types(series: DataFrame) -> DataFrame:
    """Return the sorted ``types``, the ``series`` count and ``is_histogram`` for each metric ``name``."""
    return series.groupBy("name").agg(
        F.sort_array(F.collect_set("type")).alias("types"),
        F.count("*").alias("series"),
        F.bool_or(F.col("type") == HISTOGRAM).alias("is_histogram"),
    )


def query_names(series: DataFrame) -> DataFrame:
    """Return each ``query_name`` for a metric ``name``: the name itself and, for histograms, its component names."""
    suffixes = F.lit(["", *(f"_{component}" for component in buckets.COMPONENTS)])
    suffix = F.explode(
        F.when(F.col("is_histogram"), suffixes).otherwise(F.lit([""]))
    ).alias("suffix")
    suffixed = summarize_metric_types(series).select("name", suffix)
    return suffixed.select("name", F.concat("name", "suffix").alias("query_name"))


def resolve_names(names: DataFrame, series: DataFrame, column: str) -> DataFrame:
    """Resolve the metric name in ``column``, adding ``base_name``, ``component`` and ``is_histogram``.

    A suffix is treated as a component only if the base name is a histogram, so a gauge may end in ``_count``.
    """
    name = F.col(column)
    histograms = (
        series.where(F.col("type") == HISTOGRAM)
        .select(F.col("name").alias("histogram"))
        .distinct()
    )
    is_histogram = F.col("histogram").isNotNull()
    return names.join(
        histograms, F.col("histogram") == buckets.base_name(name), "left"
    ).select(
        *names.columns,
        F.coalesce("histogram", name).alias("base_name"),
        F.when(is_histogram, buckets.extract_component(name)).alias("component"),
        is_histogram.alias("is_histogram"),
    )


def label_cardinality(series: DataFrame) -> DataFrame:
    """Return the value distribution and cardinality contribution of each ``label`` per metric ``name``.

    ``sets_without`` is the number of label sets the metric would have without the label. The label is
    removed from the sets that contain it, and the results are deduplicated against each other and against
    the sets that never had it. This takes one row per label present on a series, avoiding a cross join of
    the series with all of the metric's labels.
    """
    entries = F.col("entries")
    label_sets = materialize(
        with_labels(series)
        .groupBy("name", labels.label_set("labels").alias("entries"))
        .count()
    )
    pairs = label_sets.select("*", F.inline(entries).alias("label", "value"))

    per_value = pairs.groupBy("name", "label", "value").agg(
        F.sum("count").alias("series")
    )
    most_common = F.min(F.struct((-F.col("series")).alias("rarity"), "value"))
    value_stats = per_value.groupBy("name", "label").agg(
        F.sum("series").alias("series"),
        F.count("*").alias("distinct_values"),
        most_common["value"].alias("top_value"),
        F.max("series").alias("top_series"),
    )

    reduced_fingerprint = labels.fingerprint(
        F.filter(entries, lambda entry: entry["key"] != F.col("label"))
    )
    reduced_sets = pairs.groupBy("name", "label", reduced_fingerprint.alias("set")).agg(
        F.count("*").alias("sets")
    )
    existing_sets = label_sets.select(
        "name", labels.fingerprint(entries).alias("set"), F.lit(True).alias("exists")
    )
    duplicate_counts = (
        reduced_sets.join(existing_sets, ["name", "set"], "left")
        .groupBy("name", "label")
        .agg((F.sum("sets") - F.count_if(F.col("exists").isNull())).alias("sets_lost"))
    )
    per_metric = label_sets.groupBy("name").agg(F.count("*").alias("sets"))
    return (
        value_stats.join(duplicate_counts, ["name", "label"])
        .join(per_metric, "name")
        .select(
            *value_stats.columns,
            (F.col("sets") - F.col("sets_lost")).alias("sets_without"),
        )
    )


def find_metadata_conflicts(series: DataFrame) -> DataFrame:
    """Return the metric names whose series have conflicting ``types``, ``units`` or bucket ``layouts``.

    ``deviating`` counts the series that differ from the most common combination of the three.
    """
    layout = F.when(
        F.col("type") == HISTOGRAM, coalesce_empty_array("explicit_bounds")
    ).alias("layout")
    variants = series.groupBy(
        "name", "type", F.coalesce("unit", F.lit("")).alias("unit"), layout
    ).count()
    summary = variants.groupBy("name").agg(
        F.sort_array(F.collect_set("type")).alias("types"),
        F.sort_array(F.collect_set("unit")).alias("units"),
        F.count_distinct("layout").alias("layouts"),
        F.sum("count").alias("series"),
        (F.sum("count") - F.max("count")).alias("deviating"),
    )
    return summary.where(F.col("deviating") > 0)

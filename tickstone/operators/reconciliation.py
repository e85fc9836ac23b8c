"""Reconcile queue messages against a store, for example after a crash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.operators.joins import GroupLookup
from tickstone.operators.reach import TimeRanges
from tickstone.operators.selection import (
    BYTES_PER_VALUE,
    MetricTables,
    get_broadcast_threshold,
)
from tickstone.schemas import HISTOGRAM
from tickstone.session import materialize
from tickstone.sources.store import with_series_key

_INSTANT = ["series_id", "time"]
_READINGS = {"samples": ["value"], "histograms": ["sum", "count", "bucket_counts"]}

# Each (series_id, time) key sets three bits in a 64-bit Bloom filter word. This load gives about 1% false positives.
_INSTANTS_PER_WORD = 4


def reconcile(points: DataFrame, metrics: MetricTables) -> DataFrame:
    """Compare each storable point, which must have a ``series_key``, with the stored rows for its series and time.

    ``stored_rows`` counts those rows and ``equal_rows`` counts the ones with matching values. ``state`` is
    ``unknown_series``, ``missing``, ``stored``, or ``conflict`` if every stored row differs from the point.
    """
    series_ids = (
        with_series_key(metrics.series)
        .groupBy("series_key")
        .agg(F.min("series_id").alias("series_id"))
    )
    fact_table = (
        F.when(F.col("type") == HISTOGRAM, "histograms")
        .otherwise("samples")
        .alias("fact")
    )
    projected = points.select(
        "msg_id",
        fact_table,
        "series_key",
        "time",
        *_READINGS["samples"],
        *_READINGS["histograms"],
    )
    resolved = materialize(projected.join(series_ids, "series_key", "left"))
    time_ranges = TimeRanges.around(
        resolved.where(F.col("series_id").isNotNull()), "time"
    )
    sample_results, histogram_results = (
        _compare_with_stored(
            resolved.where(F.col("fact") == name),
            time_ranges.narrow(getattr(metrics, name)),
            value_columns,
        )
        for name, value_columns in _READINGS.items()
    )
    return sample_results.unionByName(histogram_results)


def _compare_with_stored(
    points: DataFrame, rows: DataFrame, value_columns: list[str]
) -> DataFrame:
    """Compare points with stored rows in one scan, aggregating before the join so duplicates cannot cause fan-out."""
    keys = [*_INSTANT, "reading"]
    known_points = points.where(F.col("series_id").isNotNull())
    is_stored = F.col("is_stored")
    rows = _bloom_filter_rows(rows, known_points)
    reading = F.struct(*value_columns).alias("reading")
    combined = rows.select(*_INSTANT, reading, F.lit(True).alias("is_stored")).union(
        known_points.select(*_INSTANT, reading, F.lit(False))
    )
    reading_counts = materialize(
        combined.groupBy(*keys)
        .agg(
            F.count_if(is_stored).alias("equal_rows"),
            F.count_if(~is_stored).alias("points"),
        )
        .withColumn(
            "stored_rows", F.sum("equal_rows").over(Window.partitionBy(*_INSTANT))
        )
        .where(F.col("points") > 0)
    )
    count_columns = ["stored_rows", "equal_rows"]
    compared = GroupLookup(reading_counts, keys, F.col("points")).attach(
        points.select("*", reading), *count_columns, how="left"
    )
    state = (
        F.when(F.isnull("series_id"), "unknown_series")
        .when(F.col("stored_rows") == 0, "missing")
        .when(F.col("equal_rows") == 0, "conflict")
        .otherwise("stored")
    )
    filled_counts = (or_zero(name).alias(name) for name in count_columns)
    return compared.select(
        "msg_id", "fact", *_INSTANT, *filled_counts, state.alias("state")
    )


def _bloom_filter_rows(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Prefilter ``rows`` map-side with a broadcast Bloom filter of the points' (series_id, time) keys.

    All matching rows are kept. The filter is capped at the broadcast threshold; saturating it only adds false positives.
    """
    max_words = get_broadcast_threshold(points.sparkSession) // (2 * BYTES_PER_VALUE)
    num_words = min(points.count() // _INSTANTS_PER_WORD + 1, max_words)
    if num_words < 1:
        return rows
    key_hash = F.xxhash64(*_INSTANT)
    word_index = F.pmod(key_hash, num_words)
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = points.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")

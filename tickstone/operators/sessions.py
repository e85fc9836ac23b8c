"""Gap-based sessionization: merge nearby time intervals into sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstone.functions.times import seconds_between, window_start


def aggregate_partial_sessions(
    df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate rows into partial sessions (``start``, ``end``, ``samples``) with no gap over ``gap_seconds``.

    Rows in the same ``gap_seconds``-wide time bucket are always within the gap, so no sort is needed, and
    each key produces one row per bucket regardless of its volume.
    """
    return (
        df.groupBy(*keys, window_start("time", gap_seconds).alias("_bucket"))
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.count("*").alias("samples"),
        )
        .drop("_bucket")
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start``, shared by intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = seconds_between(prev_max_end, "start") <= gap_seconds
    new_session_start = F.when(is_same_session, None).otherwise(F.col("start"))
    return intervals.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )

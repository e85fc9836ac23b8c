"""Conversion of delta sums to cumulative totals, so that a smaller delta is not mistaken for a counter reset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.numbers import is_finite
from tickstone.functions.times import from_nanos
from tickstone.operators.ordering import with_running_totals
from tickstone.session import materialize


def accumulate_deltas(points: DataFrame) -> DataFrame:
    """Return each finite ``delta`` in the flattened points with its series' running ``total`` at ``timestamp_nano``.

    A series is identified by ``name`` and ``labels``. Its points are deduplicated by timestamp, keeping the one
    sent first; ``copies`` is the number of points before deduplication.
    """
    series_keys = ["name", "labels"]
    deltas = materialize(
        points.where(F.col("is_delta") & is_finite("value"))
        .groupBy("name", labels.label_set("labels").alias("labels"), "timestamp_nano")
        .agg(
            F.min_by("value", F.struct("request_id", "point_no")).alias("delta"),
            F.count("*").alias("copies"),
        )
    )
    with_time = deltas.withColumn("time", from_nanos(F.col("timestamp_nano")))
    totals = with_running_totals(
        with_time, series_keys, ["time", "timestamp_nano"], total=F.col("delta")
    )
    return totals.withColumn("labels", F.map_from_entries("labels")).select(
        *deltas.columns, "total"
    )

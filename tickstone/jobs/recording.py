"""Recording rules: precomputed results that are stored and queried like any other gauge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.times import Grid
from tickstone.jobs.worker import register_series
from tickstone.operators import counters
from tickstone.operators.selection import Selection, between
from tickstone.schemas import GAUGE
from tickstone.session import cached
from tickstone.sources.store import Store, with_msg_id


def record_rates(
    selection: Selection, target: Store, grid: Grid, without: Sequence[str], suffix: str
) -> None:
    """Store counter rates, summed over the labels in ``without``, as gauges with ``suffix`` appended to their names.

    Empty labels are treated as absent. Timestamps that are already recorded are skipped, so the rule can
    be rerun, or run on overlapping ranges, without duplicating series or samples.
    """
    gauge_name = F.concat("name", F.lit(suffix))
    gauge_labels = labels.drop_empty(labels.without("labels", *without))
    null_bounds = F.lit(None).cast("array<double>")
    series_key = labels.series_key(gauge_name, gauge_labels, null_bounds).alias(
        "series_key"
    )
    gauges = selection.series.select(
        "series_id",
        series_key,
        gauge_name.alias("name"),
        gauge_labels.alias("labels"),
        F.concat(F.lit("Per-second rate of "), "name").alias("description"),
        F.concat_ws("", "unit", F.lit("/s")).alias("unit"),
        F.lit(GAUGE).alias("type"),
        null_bounds.alias("explicit_bounds"),
    )
    rates = selection.describe(counters.rate(selection.rows, grid), series_key)
    summed_rates = rates.groupBy("series_key", F.col("tick").alias("time")).agg(
        F.sum("value").alias("value")
    )
    with cached(summed_rates) as samples:
        first_samples = between(samples, grid.start, grid.start)
        id_lookup = register_series(
            target,
            gauges.join(first_samples, "series_key", "left_semi"),
            first_by="series_id",
        )
        existing_keys = between(target.samples, grid.start, grid.end).select(
            "series_id", "time"
        )
        new_samples = id_lookup.attach(samples, "series_id").join(
            existing_keys, ["series_id", "time"], "left_anti"
        )
        target.facts["samples"].append(with_msg_id(new_samples))

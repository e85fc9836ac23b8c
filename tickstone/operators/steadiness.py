"""A summary that detects stuck sensors and idle counters. Also serves as an example of a custom summary."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.times import MICROS
from tickstone.operators.summaries import States, MergeableSummary


class StabilitySummary(MergeableSummary):
    """Measure the stability of a series, carrying each value forward until the next sample.

    Reports the number of ``samples``, their time-weighted mean (``weighted_mean``), the number of value ``changes``,
    and the duration and start of the longest flat run (``flat_seconds`` and ``flat_since``). A *flat run* is a
    maximal sequence of equal consecutive values. Ties go to the earliest run.

    A segment's first and last runs may continue into adjacent segments, so the state tracks their boundaries.
    """

    fields = (
        "first_value double, last_value double, area double, changes bigint, "
        "head_until_us bigint, tail_since_us bigint, flat_us bigint, flat_since_us bigint"
    )

    def of_samples(self, times_us: np.ndarray, values: np.ndarray) -> States:
        return (
            dict.fromkeys(["first_value", "last_value"], values)
            | dict.fromkeys(["area", "changes", "flat_us"], np.zeros(len(values)))
            | dict.fromkeys(
                ["head_until_us", "tail_since_us", "flat_since_us"], times_us
            )
        )

    def merge(self, earlier: States, later: States) -> States:
        run_continues = earlier["last_value"] == later["first_value"]
        start_us = earlier["tail_since_us"]
        end_us = later["head_until_us"]
        durations_us = np.stack(
            [
                earlier["flat_us"],
                np.where(run_continues, end_us - start_us, -1),
                later["flat_us"],
            ]
        )
        run_starts_us = [earlier["flat_since_us"], start_us, later["flat_since_us"]]
        gap_area = earlier["last_value"] * (
            (later["first_us"] - earlier["last_us"]) / MICROS
        )
        return {
            "first_value": earlier["first_value"],
            "last_value": later["last_value"],
            "area": earlier["area"] + gap_area + later["area"],
            "changes": earlier["changes"] + ~run_continues + later["changes"],
            "head_until_us": np.where(
                run_continues & (earlier["changes"] == 0),
                end_us,
                earlier["head_until_us"],
            ),
            "tail_since_us": np.where(
                run_continues & (later["changes"] == 0),
                start_us,
                later["tail_since_us"],
            ),
            "flat_us": durations_us.max(axis=0),
            "flat_since_us": durations_us.argmax(axis=0).choose(run_starts_us),
        }

    def results(self) -> list[Column | str]:
        duration_seconds = (F.col("last_us") - F.col("first_us")) / MICROS
        return [
            "samples",
            F.coalesce(F.try_divide("area", duration_seconds), "first_value").alias(
                "weighted_mean"
            ),
            "changes",
            (F.col("flat_us") / MICROS).alias("flat_seconds"),
            F.timestamp_micros("flat_since_us").alias("flat_since"),
        ]

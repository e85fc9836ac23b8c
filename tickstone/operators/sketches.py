"""Approximate aggregations using bounded-size sketches that are built map-side and then merged."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import coalesce_empty_array
from tickstone.session import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_PRECISION = 14
# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with n counters has an error of at most 3.5 / n of its item count. Doubling the factor
# allows for skew when items are hashed across several sketches.
_FREQUENT_ITEMS_ERROR = 2 * 3.5
_COUNTERS_PER_SKETCH = 2**16
_FILES_PER_MERGE = 256


def series_sketches(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``stored_rows`` and build a HyperLogLog ``sketch`` of ``series_id``, grouped by ``keys``."""
    return activity.groupBy(*keys).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.hll_sketch_agg("series_id", HLL_PRECISION).alias("sketch"),
    )


def active_series(sketches: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge :func:`series_sketches` by ``keys`` and estimate the number of distinct series across them."""
    return sketches.groupBy(*keys).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_series"),
    )


def quantile_estimates(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one approximate quantile aggregate per name. They share a sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def find_frequent_labels(df: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Return each ``label`` and ``label_value`` pair found in at least ``share`` of the rows, with its ``count``.

    The count error is at most ``tolerance`` times the row count, so pairs within that margin of the threshold
    may also be returned. The number of counters is derived from the average labels per row. Pairs are hashed across
    several sketches if one cannot hold that many counters, or if one task would merge sketches from too many files.
    """
    if not 0 < tolerance < share:
        raise ValueError(
            f"the tolerance must lie between 0 and the share, not at {tolerance}"
        )
    labels_df = materialize(df.select("labels"))
    row_count, labels_per_row = labels_df.agg(
        F.count("*"), F.avg(F.size(coalesce_empty_array(F.map_keys("labels"))))
    ).first()
    labels_per_row = max(labels_per_row or 0, 1)
    required_counters = math.ceil(_FREQUENT_ITEMS_ERROR * labels_per_row / tolerance)
    num_counters = min(required_counters, _COUNTERS_PER_SKETCH)
    num_sketches = max(
        math.ceil(required_counters / num_counters),
        len(labels_df.inputFiles()) // _FILES_PER_MERGE,
    )
    top_k = min(math.ceil(labels_per_row / (share - tolerance)), num_counters)

    # Length-prefix the key so the encoding is unambiguous whatever characters a pair contains.
    encoded_pair = F.concat(
        F.length("label").cast("string"), F.lit(":"), "label", "label_value"
    )
    key_length, pair_text = (F.split("item", ":", 2)[index] for index in (0, 1))
    return (
        labels_df.select(F.explode("labels").alias("label", "label_value"))
        .groupBy(F.pmod(F.xxhash64(encoded_pair), num_sketches))
        .agg(
            F.call_function(
                "approx_top_k", encoded_pair, F.lit(top_k), F.lit(num_counters)
            ).alias("top")
        )
        .select(F.inline("top"))
        # The sketch never underestimates counts, so this filter has no false negatives.
        .where(F.try_divide("count", F.lit(row_count)) >= share)
        .select(
            F.left(pair_text, key_length.cast("int")).alias("label"),
            F.substr(pair_text, key_length.cast("int") + 1).alias("label_value"),
            "count",
        )
    )

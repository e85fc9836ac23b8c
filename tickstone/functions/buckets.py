"""Column expressions that operate on a single histogram.

Bucket ``i`` counts the observations in ``(bounds[i - 1], bounds[i]]``, followed by a final overflow
bucket. Stored arrays may be shorter or longer than expected, so these functions do not assume a length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.columns import let, coalesce_empty_array, or_zero, total

# A histogram NAME is queried as the classic series NAME_bucket, NAME_sum and NAME_count.
COMPONENTS = ("bucket", "sum", "count")
UNBOUNDED = "+Inf"

_COMPONENT_SUFFIX = rf"_({'|'.join(COMPONENTS)})\z"


def base_name(name: Column) -> Column:
    """Strip one trailing component suffix from a metric name."""
    return F.regexp_replace(name, _COMPONENT_SUFFIX, "")


def extract_component(name: Column) -> Column:
    """Return the component suffix of a metric name, or null if it has none."""
    return F.nullif(F.regexp_extract(name, _COMPONENT_SUFFIX, 1), F.lit(""))


def normalize_bounds(bounds: Column | str) -> Column:
    """Convert null to an empty array and -0.0 to 0.0, so equal bounds serialize identically."""
    return F.transform(coalesce_empty_array(bounds), lambda bound: bound + 0.0)


def rise(earlier: Column, later: Column) -> Column:
    """Return the increase in a cumulative counter: 0 if it decreased, null if there is no earlier value."""
    return F.when(later < earlier, 0).otherwise(F.try_subtract(later, earlier))


def bucket_increases(earlier: Column, later: Column) -> Column:
    """Apply :func:`rise` to each bucket present in both arrays."""
    return F.slice(
        F.zip_with(earlier, later, rise), 1, F.least(F.size(earlier), F.size(later))
    )


def cumulative_counts(counts: Column) -> Column:
    """Return the cumulative bucket counts, as doubles to avoid integer overflow."""
    return F.aggregate(
        counts,
        F.array().cast("array<double>"),
        lambda acc, count: F.array_append(
            acc, or_zero(F.try_element_at(acc, F.lit(-1))) + count
        ),
    )


def quantile(
    q: Column | float, bounds: Column, counts: Column, total_count: Column
) -> Column:
    """Estimate a quantile by linear interpolation within the bucket containing its rank.

    The first bucket starts at 0. Return the last bound if the rank is in the overflow bucket or beyond
    all buckets. Return 0 if there are no observations or ``q`` is outside [0, 1].
    """
    q = F.lit(q).cast("double")
    rank = q * total_count

    # A scalar accumulator is several times faster than a struct. While positive, it holds the
    # remaining rank; after reaching zero, it is decremented once for each subsequent bucket.
    def update_remaining(remaining: Column, count: Column) -> Column:
        return F.when(
            remaining > 0, F.greatest(remaining - count, F.lit(0.0))
        ).otherwise(remaining - 1)

    def interpolate(bucket: Column) -> Column:
        lower = or_zero(F.get(bounds, bucket - 1))
        upper = F.get(bounds, bucket)
        count = F.get(counts, bucket)
        count_below = total(F.slice(counts, 1, bucket), kind="double")
        return (
            F.when(
                count.isNull() | upper.isNull(),
                or_zero(F.try_element_at(bounds, F.lit(-1))),
            )
            .when(count > 0, lower + (upper - lower) * ((rank - count_below) / count))
            .otherwise(lower)
        )

    def to_bucket_index(remaining: Column) -> Column:
        return F.when(
            remaining <= 0,
            F.greatest(F.size(counts) - 1 + remaining.cast("int"), F.lit(0)),
        )

    estimate = let(
        F.aggregate(
            counts, F.greatest(rank, F.lit(0.0)), update_remaining, to_bucket_index
        ),
        interpolate,
    )
    return F.when((total_count != 0) & q.between(0, 1), estimate).otherwise(0.0)

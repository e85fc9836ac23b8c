"""Skew-resistant joins, group aggregates and prefix sums that distribute hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.llm.corpus import stored

# Each key's salts are tracked in a 64-bit mask. Adaptive query execution splits any remaining skewed partitions.
_NUM_SALTS = 64


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but without moving a group to one task.

    ``salt_by`` is a column that varies within a group. Groups that fail ``having`` are dropped.
    """
    salted_df = _with_salt(df, salt_by)
    totals_df = salted_df.groupBy(key).agg(_salt_bitmask(), *aggregates)
    totals_df = totals_df if having is None else totals_df.where(having)
    return salted_df.join(_explode_salts(totals_df), [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key, on a salted join key."""
    salted_df = _with_salt(df, salt_by)
    matched_df = salted_df.groupBy(key).agg(_salt_bitmask()).join(lookup_df, key)
    return salted_df.join(_explode_salts(matched_df), [key, "_salt"], how).drop("_salt")


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a distributed exclusive prefix sum: the sum of ``value`` over the preceding rows of each group.

    Rows are range-partitioned by ``keys`` and ``order_by`` and summed within each range, so the group-wide
    window sees only one subtotal per range. The ranges are materialized so a retry cannot sample different bounds.
    """
    ranged_df = stored(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # A struct join key matches even when one of its fields is null.
    ranged_df = ranged_df.withColumn(
        "_range", F.struct(*keys, F.col("_range").alias("_number"))
    )

    def sum_preceding(column: Column, window: Window) -> Column:
        return (
            F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - column
        )

    group_window = Window.partitionBy(*(f"_range.{key}" for key in keys)).orderBy(
        "_range._number"
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_range", sum_preceding(F.col("_subtotal"), group_window).alias("_offset")
        )
    )
    local_sums_df = ranged_df.withColumn(
        output_col,
        sum_preceding(value, Window.partitionBy("_range").orderBy(*order_by)),
    )
    return (
        local_sums_df.join(offsets_df, "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_range", "_offset")
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row index within each group, without sorting a whole group in one task."""
    return with_prefix_sum(df, keys, order_by, F.lit(1), output_col)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), _NUM_SALTS).cast("int"))


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salt")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    bitmask = F.col("_salt")
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit(bitmask, salt) == 1,
    )
    # Fast path: most keys have one row, so one set bit. The negated mask's bit count gives its index without a scan.
    single_salt = F.array(
        _NUM_SALTS - F.bit_count(F.coalesce(F.try_subtract(F.lit(0), bitmask), bitmask))
    )
    return groups_df.withColumn(
        "_salt",
        F.explode(F.when(F.bit_count(bitmask) == 1, single_salt).otherwise(used_salts)),
    )

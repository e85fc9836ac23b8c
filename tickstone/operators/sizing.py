"""Size shuffle partitions by the number of rows each task will hold.

Adaptive query execution sizes partitions by compressed input bytes. It cannot know that a task will expand
each series into hundreds of ticks or each sample into a nested point, so operators that do so count rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero

TASK_ROWS_SETTING = "spark.tickstone.taskRows"
DEFAULT_TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def num_partitions_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of partitions needed for ``row_count`` rows, or None if they fit in one task.

    The result is rounded up to a multiple of the core count to keep all cores busy in every task wave.
    """
    rows_per_task = get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        -(-row_count // (rows_per_task * cores)) * cores
        if row_count > rows_per_task
        else None
    )


def estimate_num_partitions(
    df: DataFrame, keys: Sequence[str] = (), generated_rows: Column | int = 0
) -> int | None:
    """Return :func:`num_partitions_for_rows` for the rows in ``df`` plus the rows generated from them.

    ``generated_rows`` is a constant or an aggregate expression, evaluated per group of ``keys``.
    """
    counts_by_key = df.groupBy(*keys).agg(
        (F.count("*") + generated_rows).alias("_rows")
    )
    return num_partitions_for_rows(
        df.sparkSession, counts_by_key.agg(or_zero(F.sum("_rows"))).first()[0]
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``. Without ``num_partitions``, leave the partitioning to Spark."""
    return df.repartition(num_partitions, *keys) if num_partitions else df

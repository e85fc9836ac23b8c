"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on. `configure` applies each one only if it is not already set.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Facts are joined to their series and then grouped by series and time. By default, Spark reuses the
    # join's partitioning and leaves a skewed series in one task; this forces it to split that partition.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit Arrow batch size: each batch is held in JVM direct memory, with multiple copies in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Avoid the legacy INT96 encoding: it has no statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark's defaults suit gigabytes per task. These settings parallelize megabyte-scale inputs
# across all cores and reduce per-task overhead.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}

INTERMEDIATE = "intermediate"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_DEFAULTS` to a session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_local_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a local session tuned for small inputs, for tests and experiments."""
    cores = cores or os.cpu_count() or 1
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tickstone")
    return configure(
        builder.config(map=LOCAL_SETTINGS | resource_settings).getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstone-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, the written table gives the planner accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark, INTERMEDIATE)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for writes inside the ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_concurrently(
    spark: SparkSession, write_table: Callable[[str], None], tables: Iterable[str]
) -> None:
    """Write independent tables concurrently, so a straggler task in one write does not block the others.

    Waits for all writes to finish before returning or re-raising the exception from a failed write.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), table)
            for table in tables
        ]
    for future in futures:
        future.result()

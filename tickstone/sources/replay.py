"""Replay a stored backlog of queue messages as a stream, in enqueue order.

Jobs that use enqueue time as their clock rely on this order. A live queue guarantees it, but an export does not.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone import schemas
from tickstone.functions.times import timestamp
from tickstone.sources.files import FileSystem
from tickstone.sources.snapshot import read_parquet_stream

MESSAGES_PER_FILE = 200_000
END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)


def replay(
    deliveries: DataFrame,
    folder: str,
    min_batches: int = 1,
    add_end_marker: bool = False,
) -> DataFrame:
    """Sort ``deliveries`` into a new directory and stream them in roughly ``min_batches`` or more micro-batches.

    Each micro-batch has one file of bounded size per core. With ``add_end_marker``, the last row is an empty
    message at :data:`END_OF_TIME`, which closes all open windows.
    """
    spark = deliveries.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_messages = deliveries.count()
    messages = deliveries.select("msg_id", "enqueued_at", "data")
    if add_end_marker:
        end_marker = spark.range(1, numPartitions=1).select(
            timestamp(END_OF_TIME).alias("enqueued_at")
        )
        messages = messages.unionByName(end_marker, allowMissingColumns=True)
    num_partitions = max(min_batches * cores, -(-num_messages // MESSAGES_PER_FILE))
    # Salt the range key with the input partition id, so that a heavily duplicated message does not cause skew.
    messages = messages.withColumn("_task", F.spark_partition_id())
    messages.repartitionByRange(num_partitions, "enqueued_at", "msg_id", "_task").drop(
        "_task"
    ).write.parquet(folder)

    # Spark numbers the files in range order, but the file stream source reads them by modification time.
    num_files = FileSystem(spark, folder).order_by_name(folder, "part-")
    return read_parquet_stream(
        spark, folder, schemas.QUEUE_MESSAGES, min(cores, -(-num_files // min_batches))
    )

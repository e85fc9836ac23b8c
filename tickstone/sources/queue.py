"""File-based queue between the collector and the worker, holding JSON messages with increasing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone import schemas
from tickstone.sources.snapshot import read_parquet_stream
from tickstone.sources.table import Table

# monotonically_increasing_id reserves 2^33 ids per partition. Using it directly would exhaust the id range in months.
_ROW_BITS = 33


class Queue:
    """A single-producer queue stored in ``folder``. Each consumer tracks its offset by the files it has read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.messages = Table(spark, str(folder), schemas.QUEUE_MESSAGES, folds=False)

    def publish(self, payloads: DataFrame, token: str | None = None) -> None:
        """Atomically publish the ``data`` column as messages, at most once per ``token``.

        Message ids increase in row order and exceed all earlier ids, but may have gaps. ``payloads``
        is counted before it is written, so it should be cached.
        """
        partition_id = F.spark_partition_id().cast("bigint")
        row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
            partition_id, _ROW_BITS
        )
        envelope = {
            "msg_id": self._next_id()
            + partition_id * payloads.count()
            + row_in_partition,
            "enqueued_at": F.current_timestamp(),
        }
        self.messages.append(payloads.withColumns(envelope), token)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.messages.read()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream messages as they are published, starting from the earliest."""
        table = self.messages
        return read_parquet_stream(
            table.spark, table.folder, table.schema, files_per_batch
        )

    def _next_id(self) -> int:
        latest_batches = self.messages.batches()[-1:]
        return (
            self.messages.read(latest_batches[0].token).agg(F.max("msg_id")).first()[0]
            + 1
            if latest_batches
            else 0
        )

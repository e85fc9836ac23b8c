"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstone.session import cached, configure


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``base_path``.

    Spark commits a micro-batch only after :meth:`write_batch` returns, and replays an uncommitted batch
    after a restart. Writing with the batch's token makes the replay idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = configure(spark)
        self.folder = str(base_path).rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the stream unchanged."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, token: str) -> None:
        """Update the job's tables with one micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 seconds"``, or ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self.write_batch(batch, f"stream{batch_id}")
            )
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, and block until it is written."""
        self.start(stream).awaitTermination()


class StatefulJob(StreamJob):
    """A job whose :meth:`prepare` uses Spark's state store and whose results are final once emitted."""

    @abstractmethod
    def publish(self, results: DataFrame, token: str) -> None:
        """Append one micro-batch's results using its idempotency token."""

    def write_batch(self, batch: DataFrame, token: str) -> None:
        # count() forces every task to run and commit its state, even in a replayed batch whose writes are skipped.
        with cached(batch) as results:
            if results.count():
                self.publish(results, token)

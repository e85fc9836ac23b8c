"""Read-only access to exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickstone import schemas
from tickstone.session import configure
from tickstone.sources.table import DayFilter

TABLE_SCHEMAS = {
    "export_bodies": schemas.EXPORT_BODIES,
    "export_requests": schemas.EXPORT_REQUESTS,
    "queue_messages": schemas.QUEUE_MESSAGES,
    "metric_series": schemas.SERIES,
    "metric_samples": schemas.SAMPLES,
    "metric_histograms": schemas.HISTOGRAMS,
    "panel_queries": schemas.PANEL_QUERIES,
}

# Default input size per core for each micro-batch.
BATCH_BYTES_PER_CORE = 32 * 1024 * 1024


class Snapshot:
    """The exported tables in ``folder``. Tables are loaded lazily, so unused ones may be missing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in :data:`TABLE_SCHEMAS`."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream one of the tables in :data:`TABLE_SCHEMAS`, starting from its first file."""
        return read_parquet_stream(
            self.spark, self._path(table), TABLE_SCHEMAS[table], files_per_batch
        )

    @cached_property
    def series(self) -> DataFrame:
        """The series catalog."""
        return self.read("metric_series")

    @cached_property
    def samples(self) -> DataFrame:
        """Counter and gauge readings."""
        return self.read("metric_samples")

    @cached_property
    def histograms(self) -> DataFrame:
        """Histogram readings."""
        return self.read("metric_histograms")

    def facts_of(self, fact_table: str, days: DayFilter) -> DataFrame:
        """Return all ``samples`` or ``histograms``. Ignores ``days``, as a snapshot has no partitions to prune."""
        return getattr(self, fact_table)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file at ``path``, or all files that arrive under it, in bounded micro-batches."""
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    # The file source treats a plain path as a directory, so use a glob, which can also match a single file.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))

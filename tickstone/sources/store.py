"""The metric store: a series catalog and two fact tables partitioned by UTC day."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone import schemas
from tickstone.functions import labels
from tickstone.sources.files import FileSystem
from tickstone.sources.table import DayFilter, Table

FACT_SCHEMAS = {"samples": schemas.SAMPLES, "histograms": schemas.HISTOGRAMS}
DEAD_LETTERS_SCHEMA = "msg_id bigint, enqueued_at timestamp, reason string, data string"
# `time` is the data point's timestamp for a stored message, and the enqueue time for a dead letter.
PROCESSED_MESSAGES_SCHEMA = "msg_id bigint, time timestamp"
DRAINED_BATCHES_SCHEMA = (
    "batch_no bigint, first_msg_id bigint, last_msg_id bigint, messages bigint, sample_rows bigint, "
    "histogram_rows bigint, dead_letters bigint, known_series bigint, new_series bigint, backlog bigint"
)

# Rows per Parquet page in the catalog. A single-series lookup reads one page.
_SERIES_PER_PAGE = 500


class Store:
    """The metric store in ``folder``, which is empty until the first write.

    In addition to the common schemas, each series has a ``series_key``, the catalog's sort key and the worker's
    lookup key, and each fact row has its source ``msg_id``. ``handled`` records every stored or dead-lettered
    message. Maintenance never modifies it, so redelivery cannot reinsert a deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        catalog_schema = f"{schemas.SERIES}, series_key binary"
        self.catalog = Table(
            spark,
            f"{self.folder}/series",
            catalog_schema,
            order=["series_key"],
            page_rows=_SERIES_PER_PAGE,
        )
        self.dead_letters = Table(
            spark, f"{self.folder}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self.handled = Table(
            spark, f"{self.folder}/handled", PROCESSED_MESSAGES_SCHEMA, "time"
        )
        self.drain_plan = Table(
            spark, f"{self.folder}/drain_plan", DRAINED_BATCHES_SCHEMA
        )
        self.drain_log = Table(
            spark, f"{self.folder}/drain_log", DRAINED_BATCHES_SCHEMA
        )
        sort_keys = ["series_id", "time"]
        self.facts = {
            name: Table(
                spark,
                f"{self.folder}/{name}",
                f"{schema}, msg_id bigint",
                "time",
                sort_keys,
                folds=False,
            )
            for name, schema in FACT_SCHEMAS.items()
        }
        self._files = FileSystem(spark, self.folder)

    @property
    def series(self) -> DataFrame:
        """The current series catalog."""
        return self.catalog.read()

    @property
    def samples(self) -> DataFrame:
        """The currently stored counter and gauge readings."""
        return self.facts["samples"].read()

    @property
    def histograms(self) -> DataFrame:
        """The currently stored histogram readings."""
        return self.facts["histograms"].read()

    @property
    def tables(self) -> list[Table]:
        """All tables in the store."""
        quarantine_tables = map(self.quarantine, ["series", *self.facts])
        control_tables = [
            self.dead_letters,
            self.handled,
            self.drain_plan,
            self.drain_log,
        ]
        return [self.catalog, *self.facts.values(), *control_tables, *quarantine_tables]

    def facts_of(self, fact_table: str, days: DayFilter) -> DataFrame:
        """Read ``samples`` or ``histograms`` for the given days, pruning all other partitions."""
        return self.facts[fact_table].read(days=days)

    def quarantine(self, table: str) -> Table:
        """Return the table for ``series``, ``samples`` or ``histograms`` rows that violate a constraint on load."""
        schema = {"series": schemas.SERIES, **FACT_SCHEMAS}[table]
        return Table(self.spark, f"{self.folder}/quarantine/{table}", schema)

    def replace_series(self, series: DataFrame) -> None:
        """Overwrite the catalog with ``series``."""
        self.catalog.replace(with_series_key(series))

    def replace_facts(
        self,
        fact_table: str,
        df: DataFrame,
        days: DayFilter = None,
        placed: bool = False,
    ) -> None:
        """Overwrite ``samples`` or ``histograms``, or only the given days, with ``df``; see :meth:`Table.replace`."""
        self.facts[fact_table].replace(with_msg_id(df), days, placed)

    def open_batch(self) -> str:
        """Mark a batch of messages as in progress, and return the token to write it under."""
        token = uuid.uuid4().hex
        self._files.make_folder(f"{self.folder}/_open/{token}")
        return token

    def in_open_batches(self) -> DataFrame:
        """Return the messages written under any still-open :meth:`open_batch` token, in the ``handled`` schema."""
        time_columns = {
            self.dead_letters: "enqueued_at",
            **dict.fromkeys(self.facts.values(), "time"),
        }
        message_dfs = (
            table.read(token).select("msg_id", column)
            for token in self._open()
            for table, column in time_columns.items()
        )
        return reduce(
            DataFrame.union,
            message_dfs,
            self.spark.createDataFrame([], PROCESSED_MESSAGES_SCHEMA).limit(0),
        )

    def close_batches(self, messages: DataFrame | None = None) -> None:
        """Record ``messages`` in ``handled`` and close all open batches.

        For recovery after an interrupted run, ``messages`` defaults to those already written to their tables.
        """
        tokens = self._open()
        if tokens:
            self.handled.append(
                self.in_open_batches() if messages is None else messages
            )
        for token in tokens:
            self._files.publish(
                f"{self.folder}/_open/{token}", f"{self.folder}/_closed/{token}"
            )

    def _open(self) -> list[str]:
        return self._files.names(f"{self.folder}/_open", "")


def with_series_key(series: DataFrame) -> DataFrame:
    """Add ``series_key`` to catalog rows if it is missing. Rows read from a store already have it."""
    if "series_key" in series.columns:
        return series
    key = labels.series_key(
        F.col("name"), labels.from_json(F.col("attributes")), F.col("explicit_bounds")
    )
    return series.withColumn("series_key", key)


def with_msg_id(df: DataFrame) -> DataFrame:
    """Add a null ``msg_id`` if the column is missing, for fact rows that did not come from a message."""
    return (
        df
        if "msg_id" in df.columns
        else df.withColumn("msg_id", F.lit(None).cast("bigint"))
    )

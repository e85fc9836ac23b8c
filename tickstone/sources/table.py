"""Parquet tables made of immutable batch directories. Writes never delete existing files.

Each write goes to a hidden staging directory, and each day partition is then committed by a rename::

    <table>/[utc_day=<date>/]batch=<number>-<first>-<token>/part-*.parquet

A batch supersedes the earlier batches in its partition from number ``first`` on, and readers skip them. This lets
one partition be compacted or overwritten without touching the others. A table supports one writer at a time and,
like a streaming checkpoint, requires a file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstone.functions.times import HOUR, utc_day, window_start
from tickstone.session import configure
from tickstone.sources.files import FileSystem

DAY_COLUMN = "utc_day"

# Reading a single page requires loading the page index of its entire row group.
_PAGES_PER_ROW_GROUP = 100

# Days since 1970-01-01; None selects all days.
DayFilter = Container[int] | None


@dataclass(frozen=True)
class Batch:
    """A batch directory. ``parent`` is its partition directory, or the table root if the table is unpartitioned."""

    parent: str
    number: int
    first: int
    token: str

    @property
    def folder(self) -> str:
        return f"{self.parent}/batch={self.number:09d}-{self.first}-{self.token}"


class Table:
    """A Parquet table stored in ``folder`` with the given DDL ``schema``.

    With ``time_column``, the table is partitioned by that column's UTC day, exposed to readers as ``utc_day``. With
    ``order``, files are sorted by hour (if there is a time column) and then by those columns, enabling data skipping
    on Parquet statistics in pages of ``page_rows`` rows. Appends only sort within each file, while rewrites also
    range-partition the data. Appended files are compacted only if ``folds`` is set.

    Spark decodes thousands of rows at once, but never more than a row group. Use ``group_rows`` to cap the row
    group size for tables with large rows.
    """

    # Compact this many similarly sized batches into one, which keeps both read amplification and
    # write amplification logarithmic.
    FOLD_AFTER_BATCHES = 12

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time_column: str | None = None,
        order: Sequence[str] = (),
        folds: bool = True,
        page_rows: int = 20_000,
        group_rows: int | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.time_column = time_column
        self.order = list(order)
        self.folds = folds
        self.page_rows = page_rows
        self.group_rows = group_rows or page_rows * _PAGES_PER_ROW_GROUP
        self._files = FileSystem(spark, self.folder)
        self.columns = StructType.fromDDL(schema).fieldNames()

    def days(self) -> dict[int | None, list[Batch]]:
        """Return each day's current batches, oldest first."""
        return {
            day: self._current_batches(parent)
            for day, parent in self._parents().items()
        }

    def batches(self, days: DayFilter = None) -> list[Batch]:
        """Return the current batches for ``days``, oldest first within each day. Other partitions are not listed."""
        return [
            batch
            for parent in self._parents(days).values()
            for batch in self._current_batches(parent)
        ]

    def read(self, token: str | None = None, days: DayFilter = None) -> DataFrame:
        """Read the current table, or only the rows appended under ``token``, optionally limited to ``days``."""
        if token is None:
            return self._read(self.batches(days)).drop("batch")
        all_batches = (
            batch
            for parent in self._parents(days).values()
            for batch in self._all_batches(parent)
        )
        return self._read(
            [batch for batch in all_batches if batch.token == token]
        ).drop("batch")

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append ``df`` at most once per idempotency ``token`` and return the stored rows. Empty input adds no batch.

        Each day partition is committed atomically. A retry commits the partitions that an interrupted call missed.
        """
        if token is not None and self.has(token):
            return self.read(token)
        batch_token = token or uuid.uuid4().hex
        committed_batches = []
        for parent, staging_dir in self._stage(df, ranged=False).items():
            existing_batches = [
                batch
                for batch in self._all_batches(parent)
                if batch.token == batch_token
            ]
            committed_batches += existing_batches or [
                self._publish(staging_dir, parent, batch_token)
            ]
            if self.folds:
                self._fold(parent)
        if token is not None:
            self.note(token)
        return self._read(committed_batches).drop("batch")

    def replace(
        self, df: DataFrame, days: DayFilter = None, placed: bool = False
    ) -> None:
        """Overwrite the table with ``df``, or only the given ``days``, which must cover all of its rows.

        ``df`` may be derived from this table, since existing files are retained. Set ``placed`` if the rows
        are already clustered, to write them without a shuffle.
        """
        self._supersede(self._stage(df, placed=placed), days)

    def clear(self) -> None:
        """Truncate the table without deleting its files."""
        self._supersede({}, None)

    def replaced_folders(self) -> list[str]:
        """Return the directories of superseded batches."""
        current_batches = set(self.batches())
        all_batches = (
            batch
            for parent in self._parents().values()
            for batch in self._all_batches(parent)
        )
        return [batch.folder for batch in all_batches if batch not in current_batches]

    def staging_folders(self) -> list[str]:
        """Return all staging directories. Only those of running or interrupted writes contain data."""
        return [
            f"{self.folder}/_staging/{name}"
            for name in self._files.names(f"{self.folder}/_staging", "")
        ]

    def has(self, token: str) -> bool:
        """Return whether a completion marker exists for ``token``."""
        return self._files.exists(self._marker(token))

    def note(self, token: str) -> None:
        """Create the completion marker for ``token``."""
        self._files.make_folder(self._marker(token))

    def _marker(self, token: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", token):
            raise ValueError(
                f"a token has only letters, digits, dots and dashes, unlike {token!r}"
            )
        return f"{self.folder}/_done/{token}"

    def _parents(self, days: DayFilter = None) -> dict[int | None, str]:
        if not self.time_column:
            return {None: self.folder}
        partitions = {
            _parse_partition_day(name): f"{self.folder}/{name}"
            for name in self._files.names(self.folder, DAY_COLUMN)
        }
        return {
            day: parent
            for day, parent in partitions.items()
            if days is None or day is not None and day in days
        }

    def _all_batches(self, parent: str) -> list[Batch]:
        fields = (
            name.removeprefix("batch=").split("-", 2)
            for name in self._files.names(parent, "batch=")
        )
        return [
            Batch(parent, int(number), int(first), token)
            for number, first, token in fields
        ]

    def _current_batches(self, parent: str) -> list[Batch]:
        current_batches = []
        for batch in reversed(self._all_batches(parent)):
            if not current_batches or batch.number < current_batches[-1].first:
                current_batches.append(batch)
        return current_batches[::-1]

    def _read(self, batches: list[Batch]) -> DataFrame:
        schema = (
            self.schema
            + (f", {DAY_COLUMN} date" if self.time_column else "")
            + ", batch string"
        )
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*(b.folder for b in batches))
        )

    def _merged(self, batches: list[Batch]) -> DataFrame:
        return self._read(batches).drop("batch")

    def _stage(
        self, df: DataFrame, ranged: bool = True, placed: bool = False
    ) -> dict[str, str]:
        """Write ``df`` to staging and return the non-empty staged directories, keyed by destination directory."""
        staging_dir = self._new_staging_folder()
        writer = self._arranged(df, ranged, placed).write.option(
            "parquet.page.row.count.limit", self.page_rows
        )
        writer = writer.option("parquet.block.row.count.limit", self.group_rows)
        if not self.time_column:
            writer.parquet(staging_dir)
            return (
                {}
                if self.spark.read.schema(self.schema).parquet(staging_dir).isEmpty()
                else {self.folder: staging_dir}
            )
        writer.partitionBy(DAY_COLUMN).parquet(staging_dir)
        return {
            f"{self.folder}/{day}": f"{staging_dir}/{day}"
            for day in self._files.names(staging_dir, DAY_COLUMN)
        }

    def _arranged(self, df: DataFrame, ranged: bool, placed: bool) -> DataFrame:
        df = df.select(*self.columns)
        sort_keys = self.order
        if self.time_column:
            df = df.withColumn(DAY_COLUMN, utc_day(self.time_column))
            sort_keys = [DAY_COLUMN, window_start(self.time_column, HOUR), *self.order]
        if self.order and ranged and not placed:
            # Salt the range key with the input partition id, so that a heavily duplicated row does not cause skew.
            df = (
                df.withColumn("_task", F.spark_partition_id())
                .repartitionByRange(*sort_keys, "_task")
                .drop("_task")
            )
        elif self.time_column and not placed:
            # Rebalancing splits large day partitions across many files and coalesces small ones into a few.
            df = df.hint("rebalance", DAY_COLUMN)
        return df.sortWithinPartitions(*sort_keys) if self.order else df

    def _new_staging_folder(self) -> str:
        return f"{self.folder}/_staging/{uuid.uuid4().hex}"

    def _publish(
        self,
        staging_dir: str,
        parent: str,
        token: str | None = None,
        first: int | None = None,
    ) -> Batch:
        number = max(
            (batch.number + 1 for batch in self._all_batches(parent)), default=0
        )
        batch = Batch(
            parent,
            number,
            number if first is None else first,
            token or uuid.uuid4().hex,
        )
        self._files.publish(staging_dir, batch.folder)
        return batch

    def _supersede(self, staging_dirs: dict[str, str], days: DayFilter) -> None:
        for parent in self._parents(days).values():
            if parent not in staging_dirs and self._all_batches(parent):
                staging_dirs[parent] = self._new_staging_folder()
                self._files.make_folder(staging_dirs[parent])
        for parent, staging_dir in staging_dirs.items():
            self._publish(staging_dir, parent, first=0)

    def _fold(self, parent: str) -> None:
        candidates = self._current_batches(parent)[-self.FOLD_AFTER_BATCHES :]
        if (
            len(candidates) == self.FOLD_AFTER_BATCHES
            and len({batch.number - batch.first for batch in candidates}) == 1
        ):
            self._publish(
                self._stage(self._merged(candidates))[parent],
                parent,
                first=candidates[0].first,
            )
            self._fold(parent)


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. An upsert writes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
    ) -> None:
        if time_column is not None and time_column not in keys:
            raise ValueError(f"the time column {time_column} must be one of the keys")
        super().__init__(spark, folder, schema, time_column)
        self.keys = list(keys)

    def current(self, days: DayFilter = None) -> DataFrame:
        """Return the latest row for each key. Filters on the key and day columns are pushed down to the scan."""
        return self._merged(self.batches(days))

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Insert new rows and replace those with matching keys, at most once per ``token``."""
        self.append(df, token)

    def _merged(self, batches: list[Batch]) -> DataFrame:
        if len(batches) == len({batch.parent for batch in batches}):
            return super()._merged(batches)
        partition_columns = [DAY_COLUMN] if self.time_column else []
        values = F.struct(
            *(column for column in self.columns if column not in self.keys)
        )
        latest = (
            self._read(batches)
            .groupBy(*self.keys, *partition_columns)
            .agg(F.max_by(values, "batch").alias("newest"))
        )
        return latest.select(*self.keys, *partition_columns, "newest.*").select(
            *self.columns, *partition_columns
        )


def _parse_partition_day(folder_name: str) -> int | None:
    """Parse a partition directory name into days since the epoch, or None for the null partition."""
    date = folder_name.partition("=")[2]
    return (
        int(np.datetime64(date, "D").astype(np.int64)) if date[-1].isdigit() else None
    )

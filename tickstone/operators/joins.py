"""Skew-aware joins against a lookup table with one summary row per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.operators.selection import BYTES_PER_VALUE, can_broadcast

HOT_ROWS_SETTING = "spark.tickstone.hotGroupRows"
DEFAULT_HOT_ROWS = 500_000

_MAX_HOT_GROUPS = 100_000


@dataclass(frozen=True)
class GroupLookup:
    """A materialized lookup table, unique on ``keys``. ``size`` is the number of rows that will join to each key.

    The table is broadcast if it fits the broadcast budget. Otherwise both sides are shuffled and hot keys are
    salted: their rows are spread over as many replicas of the summary row as needed. The table's size in bytes
    is estimated from its data unless ``known_bytes`` is provided.
    """

    table: DataFrame
    keys: Sequence[str]
    size: Column
    known_bytes: int | None = None

    def attach(
        self, df: DataFrame, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join the given lookup ``columns`` onto ``df``."""
        join_keys = list(self.keys)
        summaries = self.table.select(*join_keys, *columns)
        if can_broadcast(df.sparkSession, self._bytes):
            return df.join(F.broadcast(summaries), join_keys, how)
        num_salts = F.coalesce("_copies", F.lit(1))
        # Derive the salt from the row's content so that it is deterministic across task retries.
        row_salt = F.when(
            num_salts > 1, F.pmod(F.xxhash64(_as_text(df)), num_salts)
        ).otherwise(0)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side.withColumn("_hash", F.xxhash64(*join_keys)).join(
                F.broadcast(self._hot), "_hash", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_copies")

        return (
            with_salt(df, row_salt)
            .join(with_salt(summaries, all_salts), [*join_keys, "_salt"], how)
            .drop("_salt")
        )

    @cached_property
    def _bytes(self) -> int:
        if self.known_bytes is not None:
            return self.known_bytes
        return self._total(F.octet_length(_as_text(self.table)) + BYTES_PER_VALUE)

    @cached_property
    def _hot(self) -> DataFrame:
        """The number of salts (``_copies``) per hot key ``_hash``, in at most ``_MAX_HOT_GROUPS`` rows."""
        hot_key_threshold = int(
            self.table.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        rows_per_salt = max(
            hot_key_threshold, self._total(self.size) // _MAX_HOT_GROUPS
        )
        hot_groups = self.table.where(self.size > rows_per_salt).groupBy(
            F.xxhash64(*self.keys).alias("_hash")
        )
        return hot_groups.agg(F.ceil(F.max(self.size) / rows_per_salt).alias("_copies"))

    def _total(self, column: Column) -> int:
        return self.table.agg(or_zero(F.sum(column))).first()[0]


def _as_text(df: DataFrame) -> Column:
    return F.to_json(F.struct(*(f"`{name}`" for name in df.columns)))

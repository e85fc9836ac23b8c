"""Jobs that rewrite a store: load, copy, delete, compact, apply retention and relabel.

Each job reads a ``source`` and writes a ``target`` store. When run in place (the source is the target), only affected
day partitions are rewritten, and a rerun completes an interrupted run. Otherwise the source is not modified.
No worker may write to the target during a job. The target's record of processed messages is preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.times import (
    HOUR,
    day_number,
    epoch_us,
    timestamp,
    utc_day,
    window_start,
)
from tickstone.operators.selection import (
    MetricTables,
    Selection,
    between,
    get_sample_times,
    with_labels,
)
from tickstone.schemas import METRIC_TYPES
from tickstone.session import materialize, write_concurrently
from tickstone.sources.store import FACT_SCHEMAS, Store, with_msg_id

# Tie-breakers for deduplication: among rows with the same series and time, keep the greatest by these columns.
VALUE_COLUMNS = {"samples": ("value",), "histograms": ("count", "bucket_counts", "sum")}

# A (series, time) key with roughly this many rows would cause a straggler task. Such keys are detected by sampling.
_SKEW_THRESHOLD_ROWS = 20_000
_SAMPLE_FRACTION = 0.001


def get_fact_tables(metrics: MetricTables) -> dict[str, DataFrame]:
    """Return both fact tables, keyed by name."""
    return {"samples": metrics.samples, "histograms": metrics.histograms}


def load(source: MetricTables, target: Store) -> None:
    """Overwrite the target store, quarantining series of unknown types and rows with no matching series."""
    _copy_processed_messages(source, target)
    is_known_type = F.coalesce(F.col("type").isin(*METRIC_TYPES), F.lit(False))
    series = source.series
    fact_tables = get_fact_tables(source)

    def write_table(table_name: str) -> None:
        if table_name == "series":
            target.quarantine(table_name).replace(series.where(~is_known_type))
            target.replace_series(series.where(is_known_type))
            return
        # Find the unknown ids first to avoid joining the fact rows with the whole catalog.
        df = fact_tables[table_name]
        unknown_ids = (
            df.select("series_id")
            .distinct()
            .join(series.where(is_known_type), "series_id", "left_anti")
        )
        if unknown_ids.isEmpty():
            target.quarantine(table_name).clear()
            target.replace_facts(table_name, df)
        else:
            unknown_ids = materialize(unknown_ids)
            target.quarantine(table_name).replace(
                df.join(unknown_ids, "series_id", "left_semi")
            )
            target.replace_facts(
                table_name, df.join(unknown_ids, "series_id", "left_anti")
            )

    write_concurrently(target.spark, write_table, ["series", *fact_tables])


def copy(source: MetricTables, target: Store) -> None:
    """Overwrite the target store with an unmodified copy of the source, including rows of unknown series."""
    _rewrite_facts(source, target, lambda _, df: df, lambda _: set())
    target.replace_series(source.series)


def delete_series(source: MetricTables, target: Store, condition: Column) -> None:
    """Delete the series matching a condition on their columns or ``labels``, along with all their rows."""
    series = with_labels(source.series)

    def select_to_delete(df: DataFrame) -> Selection:
        return Selection(series, df).where(condition)

    def get_affected_days(table_name: str) -> set[int]:
        return _collect_distinct_days(
            select_to_delete(target.facts[table_name].read()).rows
        )

    # Filtering without a shuffle preserves the store's layout for the remaining rows.
    preserves_layout = (
        source is target and select_to_delete(target.samples).filters_in_place
    )
    _rewrite_facts(
        source,
        target,
        lambda _, df: select_to_delete(df).other_rows,
        get_affected_days,
        preserves_layout,
    )
    target.replace_series(series.where(~condition.eqNullSafe(True)))


def compact(source: MetricTables, target: Store) -> None:
    """Deduplicate both fact tables by series and time, and compact each day into one batch of a few large files.

    When run in place, days unchanged since their last compaction are skipped without being read.
    """

    def get_compaction_tokens(table_name: str) -> dict[int, str]:
        return {
            day: f"compact-{day}-{batches[-1].number}"
            for day, batches in target.facts[table_name].days().items()
        }

    def get_affected_days(table_name: str) -> set[int]:
        table = target.facts[table_name]
        fragmented = {day for day, batches in table.days().items() if len(batches) > 1}
        unchecked = {
            day
            for day, token in get_compaction_tokens(table_name).items()
            if not table.has(token)
        } - fragmented
        key_counts = table.read(days=unchecked).groupBy("series_id", "time").count()
        return fragmented | _collect_distinct_days(key_counts.where(F.col("count") > 1))

    def deduplicate(table_name: str, df: DataFrame) -> DataFrame:
        dedup_keys = ["series_id", "time"]
        value_cols = VALUE_COLUMNS[table_name]
        if _is_skewed(df, dedup_keys):
            df = _keep_max_per_key(df, dedup_keys, value_cols)
        # The shuffle that range-partitions the output files also co-locates rows with the same series and time.
        period_cols = {"day": utc_day("time"), "hour": window_start("time", HOUR)}
        range_keys = [*period_cols, *dedup_keys]
        return _keep_max_per_key(
            df.withColumns(period_cols).repartitionByRange(*range_keys),
            range_keys,
            value_cols,
        )

    _rewrite_facts(source, target, deduplicate, get_affected_days, placed=True)
    for table_name, table in target.facts.items():
        for token in get_compaction_tokens(table_name).values():
            table.note(token)


def apply_retention(source: MetricTables, target: Store, cutoff: datetime) -> None:
    """Downsample rows before ``cutoff`` to the latest per series and UTC day, and drop series with no rows."""

    def filter_before_cutoff(df: DataFrame) -> DataFrame:
        return between(df, None, epoch_us(cutoff) - 1).withColumn(
            "day", utc_day("time")
        )

    def get_affected_days(table_name: str) -> set[int]:
        per_day = filter_before_cutoff(target.facts[table_name].read()).groupBy(
            "series_id", "day"
        )
        return _collect_distinct_days(
            per_day.agg(F.count("*").alias("rows"), F.max("time").alias("time")).where(
                F.col("rows") > 1
            )
        )

    def downsample(table_name: str, df: DataFrame) -> DataFrame:
        latest = _keep_max_per_key(
            filter_before_cutoff(df),
            ["series_id", "day"],
            ("time", *VALUE_COLUMNS[table_name]),
        ).drop("day")
        return (
            with_msg_id(df.where(F.col("time") >= timestamp(cutoff)))
            .select(latest.columns)
            .unionByName(latest)
        )

    _rewrite_facts(source, target, downsample, get_affected_days)
    target.replace_series(
        source.series.join(
            get_sample_times(target).select("series_id").distinct(), "series_id"
        )
    )


def relabel(source: MetricTables, target: Store, new_labels: Column) -> DataFrame:
    """Relabel every series with ``new_labels``, an expression over ``labels``, and merge series whose keys then match.

    A merge keeps the series with the lowest id, including its other columns, and reassigns the others' rows to it; no
    fact rows are dropped. Returns a mapping from each source ``series_id`` to its canonical id, ``survivor``.
    """
    series_key = labels.series_key(
        F.col("name"), F.col("labels"), F.col("explicit_bounds")
    )
    relabelled = with_labels(source.series).withColumn("labels", new_labels)
    relabelled = materialize(
        relabelled.withColumns(
            {"attributes": labels.to_json("labels"), "series_key": series_key}
        )
    )
    canonical_ids = relabelled.groupBy("series_key").agg(
        F.min("series_id").alias("survivor")
    )
    series = materialize(relabelled.join(canonical_ids, "series_key"))
    is_canonical = F.col("series_id") == F.col("survivor")

    def select_to_remap(df: DataFrame) -> Selection:
        return Selection(series, df).where(~is_canonical)

    def remap_ids(_: str, df: DataFrame) -> DataFrame:
        enriched = select_to_remap(df).describe(df, "survivor", keep_others=True)
        return enriched.withColumn("series_id", F.coalesce("survivor", "series_id"))

    _rewrite_facts(
        source,
        target,
        remap_ids,
        lambda name: _collect_distinct_days(
            select_to_remap(target.facts[name].read()).rows
        ),
    )
    target.replace_series(series.where(is_canonical))
    return series.select("series_id", "survivor")


def _rewrite_facts(
    source: MetricTables,
    target: Store,
    transform: Callable[[str, DataFrame], DataFrame],
    get_affected_days: Callable[[str], set[int]],
    placed: bool = False,
) -> None:
    """Rewrite both fact tables with ``transform``, which must not move rows between day partitions.

    Callers write the catalog afterwards, so an interrupted job still has the catalog it needs to resume.
    Set ``placed`` if the transformed rows already match the store's layout, to skip another shuffle.
    """
    _copy_processed_messages(source, target)

    def write_table(table_name: str) -> None:
        if source is not target:
            target.replace_facts(
                table_name,
                transform(table_name, getattr(source, table_name)),
                placed=placed,
            )
        elif days := get_affected_days(table_name):
            target.replace_facts(
                table_name,
                transform(table_name, target.facts[table_name].read(days=days)),
                days,
                placed,
            )

    write_concurrently(target.spark, write_table, FACT_SCHEMAS)


def _copy_processed_messages(source: MetricTables, target: Store) -> None:
    target.close_batches()
    if isinstance(source, Store) and source is not target:
        target.handled.replace(
            source.handled.read().unionByName(
                source.in_open_batches(), allowMissingColumns=True
            )
        )


def _collect_distinct_days(df: DataFrame) -> set[int]:
    return {day for (day,) in df.select(day_number("time")).distinct().collect()}


def _is_skewed(df: DataFrame, keys: list[str]) -> bool:
    """Estimate from a sample whether any key has enough rows to need map-side pre-aggregation."""
    sample_counts = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    return not sample_counts.where(
        F.col("count") > _SKEW_THRESHOLD_ROWS * _SAMPLE_FRACTION
    ).isEmpty()


def _keep_max_per_key(
    df: DataFrame, keys: list[str], order_cols: tuple[str, ...]
) -> DataFrame:
    max_per_key = (
        with_msg_id(df)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_cols, "msg_id")).alias("kept"))
    )
    return max_per_key.select(*keys, "kept.*")

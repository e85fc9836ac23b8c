"""An inverted index for finding series by negated matchers, regular expressions and alternatives.

The index has a *posting* for every label of every series, and a *dictionary* of the distinct labels. A matcher
is evaluated once per distinct value of its key, regardless of how many series have that value, and only the
postings of values that affect the result are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import any_of, with_column_once
from tickstone.functions.labels import NAME_LABEL, with_name
from tickstone.operators.joins import GroupLookup
from tickstone.operators.selection import with_labels
from tickstone.session import materialize

COMPARISONS = ("=", "!=", "=~", "!~")

_POSTINGS = "key string, value string, series_id bigint"
_DICTIONARY = "key string, value string, series bigint"


@dataclass(frozen=True)
class Matcher:
    """A predicate on one label. The key ``__name__`` refers to the metric name.

    ``=`` requires the label to be present and equal. Other comparisons treat a missing label as an empty string.
    Patterns are Java regular expressions that must match the whole value; ``.`` also matches line breaks.
    """

    key: str
    comparison: str
    text: str

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; choose from {list(COMPARISONS)}"
            )

    def holds(self, value: Column) -> Column:
        """Return whether a label value matches. A null ``value`` represents a missing label."""
        if self.comparison == "=":
            return value.eqNullSafe(self.text)
        value_or_empty = F.coalesce(value, F.lit(""))
        if self.comparison == "!=":
            return value_or_empty != self.text
        matches = value_or_empty.rlike(rf"(?s)\A(?:{self.text})\z")
        return matches if self.comparison == "=~" else ~matches


# A series is selected if it satisfies all matchers of at least one alternative.
Selector = Sequence[Sequence[Matcher]]


class LabelIndex:
    """An inverted label index whose parts are stored in ``folders``.

    Each part is a snapshot of a disjoint set of series, taken when :meth:`build` ran.
    :mod:`tickstone.jobs.indexing` keeps a store's index parts up to date.
    """

    def __init__(self, spark: SparkSession, *folders: str) -> None:
        self.postings = spark.read.schema(_POSTINGS).parquet(
            *(f"{folder}/postings" for folder in folders)
        )
        self.dictionary = spark.read.schema(_DICTIONARY).parquet(
            *(f"{folder}/dictionary" for folder in folders)
        )
        if len(folders) > 1:
            self.dictionary = self.dictionary.groupBy("key", "value").agg(
                F.sum("series").alias("series")
            )

    @classmethod
    def build(cls, series: DataFrame, folder: str) -> LabelIndex:
        """Index a catalog into a new folder. Files are sorted by label so that searches can skip unrelated keys."""
        spark = series.sparkSession
        sort_keys = ["key", "value", "series_id"]
        postings = materialize(
            with_labels(series).select(
                F.explode(with_name("labels", F.col("name"))), "series_id"
            )
        )
        # Range partitioning includes series_id, so a label shared by most series is spread over many files.
        postings.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        ).write.parquet(f"{folder}/postings")
        dictionary = postings.groupBy("key", "value").agg(F.count("*").alias("series"))
        dictionary.sortWithinPartitions("key", "value").write.parquet(
            f"{folder}/dictionary"
        )
        return cls(spark, folder)

    def search(self, selectors: Mapping[str, Selector]) -> DataFrame:
        """Return one (``selector``, ``series_id``) row for each named selector and each series it matches.

        Each alternative starts from the number of its matchers that a series without labels would fail. Each label
        contributes a delta to that count, so summing over postings computes the intersections and differences for
        all selectors in one aggregation. An empty alternative matches every series; an empty selector matches none.
        """
        alternatives = [
            (name, matchers)
            for name, selector in selectors.items()
            for matchers in selector
        ]
        deltas = {
            f"change_{i}": _failure_count_delta(matchers)
            for i, (_, matchers) in enumerate(alternatives)
        }
        if not deltas:
            return self.postings.select(F.lit("").alias("selector"), "series_id").limit(
                0
            )
        base_failures = [
            _count_failures_without_labels(matchers) for _, matchers in alternatives
        ]
        # Every series has a name, so the name postings also cover series that have none of the queried labels.
        needs_all_series = (F.col("key") == NAME_LABEL) & any_of(
            *(count == 0 for count in base_failures)
        )
        is_queried_key = F.col("key").isin(
            NAME_LABEL,
            *{matcher.key for _, matchers in alternatives for matcher in matchers},
        )
        delta_struct = F.struct(*(delta.alias(name) for name, delta in deltas.items()))
        label_deltas = with_column_once(
            self.dictionary.where(is_queried_key), "verdicts", delta_struct
        )
        label_deltas = label_deltas.select("key", "value", "series", "verdicts.*")
        relevant_labels = materialize(
            label_deltas.where(
                any_of(needs_all_series, *(F.col(name) != 0 for name in deltas))
            )
        )

        matched_postings = GroupLookup(
            relevant_labels, ["key", "value"], F.col("series")
        ).attach(self.postings.where(is_queried_key), *deltas)
        totals = matched_postings.groupBy("series_id").agg(
            *(F.sum(name).alias(name) for name in deltas)
        )
        matched_selectors = (
            F.when(count + F.col(delta_col) == 0, name)
            for (name, _), count, delta_col in zip(
                alternatives, base_failures, deltas, strict=True
            )
        )
        return totals.select(
            F.explode(
                F.array_distinct(F.array_compact(F.array(*matched_selectors)))
            ).alias("selector"),
            "series_id",
        )

    def select(self, series: DataFrame, *alternatives: Sequence[Matcher]) -> DataFrame:
        """Return the catalog rows that match any alternative, with ``labels``, for use in a ``Selection``."""
        return materialize(
            with_labels(
                series.join(self.search({"": alternatives}), "series_id", "left_semi")
            )
        )


def _failure_indicator(matcher: Matcher, value: Column | None) -> Column:
    return (~matcher.holds(F.lit(value).cast("string"))).cast("int")


def _count_failures_without_labels(matchers: Sequence[Matcher]) -> Column:
    return sum((_failure_indicator(matcher, None) for matcher in matchers), F.lit(0))


def _failure_count_delta(matchers: Sequence[Matcher]) -> Column:
    """Return the number of matchers that fail with a dictionary row's label minus the number that fail without it."""
    matcher_deltas = (
        F.when(
            F.col("key") == matcher.key,
            _failure_indicator(matcher, F.col("value"))
            - _failure_indicator(matcher, None),
        ).otherwise(0)
        for matcher in matchers
    )
    return sum(matcher_deltas, F.lit(0))

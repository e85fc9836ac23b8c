"""Helpers for labels, a ``map<string, string>`` whose keys and values are compared by exact string match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.buckets import normalize_bounds
from tickstone.functions.columns import let, coalesce_empty_array
from tickstone.functions.strict_json import is_text, parse_members

NAME_LABEL = "__name__"


def label(key: str) -> Column:
    """Extract a value from ``labels``, aliased to its key. A missing label becomes an empty string for grouping."""
    return F.coalesce(F.col("labels")[key], F.lit("")).alias(key)


def get_values(keys: Sequence[str]) -> Column:
    """Return the values of the given labels as an array, for use as a grouping or join key."""
    return F.array(*map(label, keys)).cast("array<string>")


def from_values(keys: Sequence[str], values: Column | str) -> Column:
    """Rebuild a label map from distinct ``keys`` and their :func:`get_values` array, dropping empty values."""
    return drop_empty(
        F.map_from_arrays(F.lit(list(keys)).cast("array<string>"), values)
    )


def entry(key: Column | str, value: Column) -> Column:
    """Build a key-value struct in the format returned by ``map_entries``."""
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def from_entries(entries: Column) -> Column:
    """Build a label map from an array of entries, keeping the last value for duplicate keys.

    ``entries`` is referenced several times, so it should be a column or be bound by ``let``.
    """
    keys = entries["key"]
    size = F.size(keys)
    deduplicated = F.filter(
        entries,
        lambda item, i: ~F.array_contains(F.slice(keys, i + 2, size), item["key"]),
    )
    return F.map_from_entries(
        F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(deduplicated)
    )


def from_json(attributes: Column) -> Column:
    """Parse stored ``attributes`` into a label map, which is empty unless the input is a JSON object of strings."""

    def to_label_map(members: Column) -> Column:
        entries = F.when(
            F.forall(F.map_values(members), is_text), F.map_entries(members)
        )
        return let(coalesce_empty_array(entries), from_entries).cast(
            "map<string, string>"
        )

    return let(parse_members(attributes, "variant"), to_label_map)


def to_json(labels: Column | str) -> Column:
    """Serialize labels to the stored ``attributes`` JSON format, sorted by key."""
    return F.to_json(F.map_from_entries(label_set(labels)))


def label_set(labels: Column | str) -> Column:
    """Return the entries sorted by key. Unlike a map, the result can be joined on, compared and hashed."""
    return F.sort_array(F.map_entries(labels))


def label_list(labels: Column | str) -> Column:
    """Format labels for display as ``key=value`` strings in code point order."""
    pairs = F.transform(
        F.map_entries(labels), lambda item: F.concat_ws("=", item["key"], item["value"])
    )
    return F.sort_array(pairs)


def without(labels: Column | str, *keys: str) -> Column:
    """Drop the labels with the given ``keys``."""
    return F.map_filter(labels, lambda key, _: ~key.isin(*keys))


def only(labels: Column | str, *keys: str) -> Column:
    """Keep only the labels with the given ``keys``."""
    return F.map_filter(labels, lambda key, _: key.isin(*keys))


def drop_empty(labels: Column | str) -> Column:
    """Drop labels with empty or null values."""
    return F.map_filter(labels, lambda _, value: value != "")


def with_name(labels: Column | str, name: Column) -> Column:
    """Set the ``__name__`` label to the metric name, overwriting any existing value."""
    return F.map_concat(
        F.create_map(F.lit(NAME_LABEL), name), without(labels, NAME_LABEL)
    )


def shown_name() -> Column:
    """Return the ``__name__`` label, falling back to the ``name`` column."""
    return F.coalesce(F.col("labels")[NAME_LABEL], "name")


def contains_all(labels: Column, matchers: Column) -> Column:
    """Check whether the labels contain every key-value pair in ``matchers``. A missing label matches no string."""
    return F.forall(
        F.map_entries(matchers),
        lambda matcher: labels[matcher["key"]].eqNullSafe(matcher["value"]),
    )


def fingerprint(*columns: Column) -> Column:
    """Hash values of any size to a 32-byte digest to keep join keys and shuffled rows small."""
    fields = [column.alias(str(i)) for i, column in enumerate(columns)]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def series_key(name: Column, labels: Column, bounds: Column) -> Column:
    """Build a series key from the name, label set and bucket bounds. The metric type is not part of the key."""
    return fingerprint(name, label_set(labels), normalize_bounds(bounds))

"""Convert typed OTLP attribute lists to label entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.columns import any_of, coalesce_empty_array
from tickstone.functions.labels import entry
from tickstone.functions.numbers import format_compact, parse_integer

# Prefixes of the attributes that describe the telemetry library rather than the application.
SYSTEM_KEY_PREFIXES = ("telemetry.sdk.", "otel.scope.", "otel.library.")


def to_label_entries(attributes: Column) -> Column:
    """Convert attributes to string key-value entries, preserving order.

    System keys and empty values are dropped, and dots in keys are replaced with underscores.
    """
    entries = F.transform(
        F.filter(coalesce_empty_array(attributes), _is_user_attribute),
        lambda attr: entry(
            F.replace(attr["key"], F.lit("."), F.lit("_")),
            _value_to_string(attr["value"]),
        ),
    )
    return F.filter(entries, lambda item: item["value"] != "")


def has_missing_field(attributes: Column) -> Column:
    """Check whether any attribute has a null key or value, including attributes excluded from labels."""
    return F.exists(
        attributes, lambda attr: attr["key"].isNull() | attr["value"].isNull()
    )


def has_invalid_integer(attributes: Column) -> Column:
    """Check whether any ``int_value`` used as a label value fails to parse as an integer."""

    def is_invalid(attr: Column) -> Column:
        value = attr["value"]
        falls_back_to_int = (
            value["string_value"].isNull() & value["bool_value"].isNull()
        )
        return (
            falls_back_to_int
            & value["int_value"].isNotNull()
            & parse_integer(value["int_value"]).isNull()
        )

    return F.exists(
        attributes, lambda attr: is_invalid(attr) & _is_user_attribute(attr)
    )


def _is_user_attribute(attribute: Column) -> Column:
    return ~any_of(
        *(attribute["key"].startswith(prefix) for prefix in SYSTEM_KEY_PREFIXES)
    )


def _value_to_string(value: Column) -> Column:
    return F.coalesce(
        value["string_value"],
        value["bool_value"].cast("string"),
        parse_integer(value["int_value"]).cast("string"),
        F.when(
            value["double_value"].isNotNull(), format_compact(value["double_value"])
        ),
    )

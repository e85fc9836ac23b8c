"""JSON parsing that accepts only complete, well-formed objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.columns import let

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
_END_MARKER = "_end_of_text"


def parse_record(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct of ``fields_ddl``. Return null on malformed JSON or a type mismatch."""
    return _parse_strict(text, f"struct<{fields_ddl}, {_END_MARKER} string>")


def parse_members(text: Column, member_type: str = "string") -> Column:
    """Parse a JSON object into a map. Return null for any other input.

    Spark coerces any value to a string, whereas a variant preserves its JSON type; see :func:`is_text`.
    """
    return _parse_strict(text, f"map<string, {member_type}>")


def is_text(member: Column) -> Column:
    """Check whether a member parsed as a variant is a JSON string."""
    return F.schema_of_variant(member).eqNullSafe("STRING")


def _parse_strict(text: Column, object_type: str) -> Column:
    """Parse exactly one JSON object, rejecting the trailing content that ``from_json`` would ignore.

    The input is wrapped in an array and followed by a sentinel holding its checksum, which the input
    cannot itself contain. The sentinel is the second element only if the input was exactly one value.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_END_MARKER}":"'),
        checksum,
        F.lit('"}]}'),
    )
    parsed = F.from_json(wrapped, f"items array<{object_type}>, fault string", _OPTIONS)

    def unwrap(result: Column) -> Column:
        is_valid = result["fault"].isNull() & (
            F.get(result["items"], 1)[_END_MARKER].cast("string") == checksum
        )
        return F.when(is_valid, F.get(result["items"], 0))

    return let(parsed, unwrap)

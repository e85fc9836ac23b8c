"""Parse a table of dashboard PromQL expressions into columns.

The supported subset of PromQL has a fixed nesting structure, so it can be parsed with regex column
expressions. The components remain columns that :mod:`tickstone.operators.serving` can join on::

    histogram_quantile(0.9, sum(rate(name{key="value"}[5m])) by (key))

Everything except the selector is optional, and the closing parentheses of the inner calls need not
balance. A plain number is parsed as a scalar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.columns import let, with_column_once
from tickstone.operators.aggregate import AGGREGATIONS

FUNCTIONS = ("rate", "increase")
# Seconds per duration unit in a range selector such as [5m].
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}
# Dashboards send this query as a data source health check; no other arithmetic is supported.
PROBE_TEXT, PROBE_VALUE = "1+1", 2.0

_SCALAR_PATTERN = r"\A-?\d+(\.\d*)?([eE][+-]?\d+)?\z"
_QUANTILE_CALL_PATTERN = (
    r"(?is)\Ahistogram_quantile\s*\(\s*(\d+\.?\d*|\.\d+)\s*,\s*(.*?)\s*\)\z"
)

_LABEL_KEY_PATTERN = r"[A-Za-z_]\w*+"
_QUOTED_VALUE_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Unquoted values have no whitespace. Quoted substrings may contain commas and braces; an unmatched quote is literal.
_UNQUOTED_VALUE_PATTERN = (
    rf"(?!{_QUOTED_VALUE_PATTERN})" + r'(?:[^\s,"}]++|"(?:[^\s"\\]++|\\\S)*+"|")++'
)
_MATCHER_PATTERN = rf"(?s)({_LABEL_KEY_PATTERN})\s*+=\s*+(?:({_QUOTED_VALUE_PATTERN})|({_UNQUOTED_VALUE_PATTERN}))\s*+(?:,|\z)"

# Expression components in match order, each with one capturing group.
_COMPONENT_PATTERNS = {
    "aggregation": rf"(?:({'|'.join(AGGREGATIONS)})\s*\(\s*)?",
    "fn": rf"(?:({'|'.join(FUNCTIONS)})\s*\(\s*)?",
    "name": r"([A-Za-z_:][\w:]*+)?",
    "braces": r"(\{.*\})?",
    "range": rf"(?:\[\s*(\d+(?:\.\d+)?[{''.join(UNIT_SECONDS)}])\s*\])?",
    "by": rf"\s*\)*(?:\s+by\s*\(([\s,]*+(?:{_LABEL_KEY_PATTERN}\s*+(?:,[\s,]*+|(?=\))))*+)\))?",
}
_EXPRESSION_PATTERN = rf"(?is)\A{''.join(_COMPONENT_PATTERNS.values())}\z"


def parse_expressions(queries: DataFrame) -> DataFrame:
    """Parse ``expr`` into a ``valid`` flag and component columns, which are null for invalid expressions.

    The components are ``scalar``, ``metric``, ``matchers`` (a map), ``fn``, ``range_seconds``,
    ``aggregation``, ``by_labels``, ``quantile`` and ``result_name`` (the display name). For invalid expressions,
    ``fault`` is ``empty``, ``unsupported``, ``bad_matcher``, ``conflicting_names`` or ``bad_range``.
    """
    text = F.col("_text")
    components = F.col("_piece")
    selector = F.col("_selector")
    inner_expr = F.regexp_replace(text, _QUANTILE_CALL_PATTERN, "$2")
    component_cols = [
        _group(inner_expr, _EXPRESSION_PATTERN, i).alias(name)
        for i, name in enumerate(_COMPONENT_PATTERNS, 1)
    ]
    matchers_text = F.regexp_replace(
        F.coalesce(components["braces"], F.lit("")), r"\A\{|\}\z", ""
    )

    parsed = queries.withColumn("_text", F.regexp_replace("expr", r"\A\s+|\s+\z", ""))
    parsed = with_column_once(parsed, "_piece", F.struct(*component_cols))
    parsed = with_column_once(parsed, "_selector", _parse_matchers(matchers_text))

    scalar = F.when(text == PROBE_TEXT, PROBE_VALUE).when(
        text.rlike(_SCALAR_PATTERN), text.try_cast("double")
    )
    selector_name = selector[labels.NAME_LABEL]
    metric = F.coalesce(selector_name, components["name"])
    fn = F.lower(components["fn"])
    aggregation = F.lower(components["aggregation"])
    range_seconds = _parse_range_seconds(components["range"])
    error_code = (
        F.when(scalar.isNotNull(), None)
        .when(text.isNull() | (text == ""), "empty")
        .when(
            components["name"].isNull() & components["braces"].isNull(), "unsupported"
        )
        .when(
            F.regexp_replace(matchers_text, _MATCHER_PATTERN, "").rlike(r"[^\s,]"),
            "bad_matcher",
        )
        .when(selector_name != components["name"], "conflicting_names")
        .when(components["range"].isNotNull() & range_seconds.isNull(), "bad_range")
    )
    display_name = _call(
        aggregation, _call(fn, F.when(metric != "", metric).otherwise("unknown"))
    )
    parsed_fields = {
        "scalar": scalar,
        "metric": metric,
        "matchers": labels.without(selector, labels.NAME_LABEL),
        "fn": fn,
        "range_seconds": range_seconds,
        "aggregation": aggregation,
        "by_labels": F.regexp_extract_all(
            F.coalesce(components["by"], F.lit("")), F.lit(_LABEL_KEY_PATTERN), 0
        ),
        "quantile": _group(text, _QUANTILE_CALL_PATTERN, 1).cast("double"),
        "result_name": F.when(scalar.isNotNull(), text).otherwise(display_name),
    }
    validated = parsed.withColumn("fault", error_code).withColumn(
        "valid", F.isnull("fault")
    )
    output_cols = (
        F.when(F.col("valid"), value).alias(name)
        for name, value in parsed_fields.items()
    )
    return validated.select(*queries.columns, "valid", *output_cols, "fault")


def _group(text: Column, pattern: str, group_index: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group_index), F.lit(""))


def _parse_matchers(text: Column) -> Column:
    """Parse label matchers into a map. A backslash escapes the next character in quoted values only."""

    def to_entry(matcher: Column) -> Column:
        key, quoted, unquoted = (
            F.regexp_extract(matcher, _MATCHER_PATTERN, i) for i in (1, 2, 3)
        )
        return labels.entry(
            key, F.concat(F.regexp_replace(quoted, r'(?s)\\(.)|"', "$1"), unquoted)
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(_MATCHER_PATTERN), 0), to_entry),
        labels.from_entries,
    )


def _parse_range_seconds(text: Column) -> Column:
    """Convert a duration to seconds, rounding half to even to whole units: 1.5h becomes 2h and 0.4h becomes 0."""
    amount = F.rint(F.regexp_extract(text, r"[\d.]+", 0).cast("double")).try_cast(
        "bigint"
    )
    unit = F.lower(F.right(text, F.lit(1)))
    unit_seconds = F.coalesce(
        *(F.when(unit == name, seconds) for name, seconds in UNIT_SECONDS.items())
    )
    return F.try_multiply(amount, unit_seconds)


def _call(function_name: Column, argument: Column) -> Column:
    return F.coalesce(
        F.concat(function_name, F.lit("("), argument, F.lit(")")), argument
    )

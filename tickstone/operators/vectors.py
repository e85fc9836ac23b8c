"""Arithmetic, comparisons and set operations between two query results, matched on labels.

A *vector* is any DataFrame with ``labels``, ``tick`` and ``value``, such as the result of a range query.
Elements that share a tick and the matching labels form a *match group*. To avoid a many-to-many join, both
sides are aggregated to one row per group, and each element then looks up its own group. This keeps the cost
linear even if an entire fleet falls into one group.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.times import MICROS
from tickstone.operators.aggregate import aggregate_points
from tickstone.operators.joins import GroupLookup
from tickstone.session import materialize

ONE_TO_ONE = "one_to_one"
MANY_TO_ONE = "many_to_one"
ONE_TO_MANY = "one_to_many"
MATCHINGS = (ONE_TO_ONE, MANY_TO_ONE, ONE_TO_MANY)

MATCHED = "matched"
UNMATCHED = "unmatched"
AMBIGUOUS = "ambiguous"

SET_OPERATIONS = ("and", "or", "unless")

Operation = Callable[[Column, Column], Column]


def _divide(dividend: Column, divisor: Column) -> Column:
    return F.when(divisor == 0, dividend * math.inf).otherwise(
        F.try_divide(dividend, divisor)
    )


def _remainder(dividend: Column, divisor: Column) -> Column:
    return F.when(divisor == 0, math.nan).otherwise(F.try_mod(dividend, divisor))


def _nan_safe_comparison(comparator: Operation) -> Operation:
    """Apply IEEE 754 NaN semantics. Spark orders NaN above all numbers, but NaN must not trigger a threshold."""

    def compare(left: Column, right: Column) -> Column:
        has_nan = F.isnan(left) | F.isnan(right)
        return (
            F.when(has_nan, comparator is operator.ne)
            .otherwise(comparator(left, right))
            .cast("double")
        )

    return compare


# Comparisons return 1 for true and 0 for false.
COMPARISONS: dict[str, Operation] = {
    "==": _nan_safe_comparison(operator.eq),
    "!=": _nan_safe_comparison(operator.ne),
    "<": _nan_safe_comparison(operator.lt),
    "<=": _nan_safe_comparison(operator.le),
    ">": _nan_safe_comparison(operator.gt),
    ">=": _nan_safe_comparison(operator.ge),
}
# Division by zero returns infinity or NaN instead of raising an error.
OPERATIONS: dict[str, Operation] = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": _divide,
    "%": _remainder,
    "^": F.pow,
    **COMPARISONS,
}


class VectorMatch:
    """A pair of vectors whose match group counts are computed once and reused across operations.

    Elements match on the ``on`` labels or, if omitted, on all labels except those in ``ignoring``. Missing
    labels are treated as empty, and strings are compared exactly. A matched element copies the labels listed
    in ``include`` from the other side. Each vector is read more than once, so materialize expensive inputs first.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str] | None = None,
        ignoring: Sequence[str] = (),
        include: Sequence[str] = (),
    ) -> None:
        if on is not None and ignoring:
            raise ValueError("match either on some labels or ignoring some, not both")
        join_key = (
            labels.label_set(_labels_ignoring(ignoring))
            if on is None
            else labels.get_values(on)
        )
        self._sides = {
            "left": left.withColumn("_match", join_key),
            "right": right.withColumn("_match", join_key),
        }
        self._include = list(include)
        self._groups = GroupLookup(
            materialize(self._count()),
            ["tick", "_match"],
            F.greatest(*map(_elements, self._sides)),
        )

    def calculate(self, operation: str, matching: str = ONE_TO_ONE) -> DataFrame:
        """Return every left element (right for ``one_to_many``) with the result of ``operation`` as its ``value``.

        ``left_elements`` and ``right_elements`` hold the match group's size on each side. ``outcome`` is
        ``unmatched`` if the other side is empty, ``ambiguous`` if a side that must be unique has multiple elements,
        and ``matched`` otherwise. Only matched elements have a value, and a failed match does not affect other groups.
        """
        _validate_choice("operation", operation, OPERATIONS)
        result = F.when(
            F.col("outcome") == MATCHED,
            OPERATIONS[operation](*_ordered_operands(matching)),
        )
        return self._paired(matching).withColumn("value", result).drop("partner_value")

    def where(self, comparison: str, matching: str = ONE_TO_ONE) -> DataFrame:
        """Return matched elements where ``left <comparison> right`` holds, with their value and ``partner_value``."""
        _validate_choice("comparison", comparison, COMPARISONS)
        matched_df = matched(self._paired(matching))
        return matched_df.where(
            COMPARISONS[comparison](*_ordered_operands(matching)) == 1
        )

    def keep(self, operation: str) -> DataFrame:
        """Apply a set operation, leaving elements unchanged and preserving duplicates.

        ``and`` is a left semi join, and ``unless`` is a left anti join. ``or`` returns all left elements plus
        the unmatched right elements; columns missing from one side are filled with nulls.
        """
        _validate_choice("set operation", operation, SET_OPERATIONS)
        if operation == "or":
            unmatched_right = self._having("right", "left", matches=False)
            return (
                self._sides["left"]
                .drop("_match")
                .unionByName(unmatched_right, allowMissingColumns=True)
            )
        return self._having("left", "right", matches=operation == "and")

    def _paired(self, matching: str) -> DataFrame:
        _validate_choice("matching", matching, MATCHINGS)
        side, other_side = (
            ("right", "left") if matching == ONE_TO_MANY else ("left", "right")
        )
        size = (
            F.greatest(_elements(side), _elements(other_side))
            if matching == ONE_TO_ONE
            else _elements(other_side)
        )
        outcome = (
            F.when(_elements(other_side) == 0, UNMATCHED)
            .when(size > 1, AMBIGUOUS)
            .otherwise(MATCHED)
        )
        lookup_columns = [F.col(f"_{other_side}_value").alias("partner_value")]
        result_columns = {"outcome": outcome}
        if self._include:
            lookup_columns.append(F.col(f"_{other_side}_entries"))
            new_labels = F.map_concat(
                labels.without("labels", *self._include),
                F.map_from_entries(lookup_columns[-1]),
            )
            result_columns["labels"] = F.when(outcome == MATCHED, new_labels).otherwise(
                F.col("labels")
            )
        count_columns = ["left_elements", "right_elements"]
        elements = self._sides[side].drop(*count_columns, "outcome", "partner_value")
        joined = self._groups.attach(
            elements, *count_columns, *lookup_columns
        ).withColumns(result_columns)
        return joined.select(
            *elements.drop("_match").columns, *count_columns, "outcome", "partner_value"
        )

    def _having(self, side: str, other_side: str, matches: bool) -> DataFrame:
        elements = self._sides[side]
        flagged = self._groups.attach(
            elements, (_elements(other_side) > 0).alias("_matches")
        )
        return flagged.where(F.col("_matches") == matches).select(
            elements.drop("_match").columns
        )

    def _count(self) -> DataFrame:
        """Return the count and a representative element per group and side. The element is valid only if unique."""
        fields = {"value": F.col("value").cast("double")}
        if self._include:
            fields["entries"] = labels.label_set(labels.only("labels", *self._include))
        left, right = (
            df.select(
                "tick",
                "_match",
                F.lit(side).alias("side"),
                *(expr.alias(name) for name, expr in fields.items()),
            )
            for side, df in self._sides.items()
        )
        agg_exprs = []
        for side in self._sides:
            is_side = F.col("side") == side
            agg_exprs.append(F.count_if(is_side).alias(f"{side}_elements"))
            agg_exprs += [
                F.max(F.when(is_side, F.col(name))).alias(f"_{side}_{name}")
                for name in fields
            ]
        return left.unionByName(right).groupBy("tick", "_match").agg(*agg_exprs)


def combine(
    left: DataFrame,
    right: DataFrame,
    operation: str,
    on: Sequence[str] | None = None,
    matching: str = ONE_TO_ONE,
    ignoring: Sequence[str] = (),
    include: Sequence[str] = (),
) -> DataFrame:
    """Apply one of :data:`OPERATIONS` or :data:`SET_OPERATIONS` to two vectors; see :class:`VectorMatch`."""
    _validate_choice("operation", operation, [*OPERATIONS, *SET_OPERATIONS])
    match = VectorMatch(left, right, on, ignoring, include)
    return (
        match.keep(operation)
        if operation in SET_OPERATIONS
        else match.calculate(operation, matching)
    )


def matched(result: DataFrame) -> DataFrame:
    """Return the matched elements of a calculation as a vector that can be used in further operations."""
    return result.where(F.col("outcome") == MATCHED).drop(
        "left_elements", "right_elements", "outcome"
    )


def aggregate_vector(
    vector: DataFrame, aggregation: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a vector by tick and the ``by`` labels, keeping only the non-empty ``by`` labels in the output."""
    keys = list(dict.fromkeys(by))
    aggregated = aggregate_points(
        vector.withColumn("_group", labels.get_values(keys)), ["_group"], [aggregation]
    )
    group_labels = labels.from_values(keys, "_group")
    return aggregated.select(
        group_labels.alias("labels"),
        "tick",
        F.col(f"{aggregation}_value").alias("value"),
    )


def apply_scalar_operation(
    vector: DataFrame, operation: str, number: float, number_first: bool = False
) -> DataFrame:
    """Apply one of :data:`OPERATIONS` between each value in the vector and a constant."""
    _validate_choice("operation", operation, OPERATIONS)
    operands = F.col("value").cast("double"), F.lit(float(number))
    return vector.withColumn(
        "value", OPERATIONS[operation](*(operands[::-1] if number_first else operands))
    )


def offset(vector: DataFrame, seconds: int) -> DataFrame:
    """Shift ticks forward by ``seconds`` so that past values can be matched with current ones."""
    return vector.withColumn(
        "tick", F.timestamp_micros(F.unix_micros("tick") + seconds * MICROS)
    )


def replace_label(
    vector: DataFrame,
    target: str,
    source: str,
    pattern: str = "(.*)",
    replacement: str = "$1",
) -> DataFrame:
    """Derive the ``target`` label from ``source`` so that vectors with different label conventions can be matched.

    An element is updated only if the Java regex matches its entire source label; a missing label is treated as empty.
    ``replacement`` may reference capture groups as ``$1`` and so on. An empty result removes the target label.
    """
    anchored_regex = rf"(?s)\A(?:{pattern})\z"
    value = labels.label(source)
    target_map = labels.drop_empty(
        F.create_map(
            F.lit(target), F.regexp_replace(value, anchored_regex, replacement)
        )
    )
    new_labels = F.map_concat(labels.without("labels", target), target_map)
    return vector.withColumn(
        "labels",
        F.when(value.rlike(anchored_regex), new_labels).otherwise(F.col("labels")),
    )


def _ordered_operands(matching: str) -> tuple[Column, Column]:
    value = F.col("value").cast("double")
    partner_value = F.col("partner_value")
    return (partner_value, value) if matching == ONE_TO_MANY else (value, partner_value)


def _elements(side: str) -> Column:
    return F.col(f"{side}_elements")


def _labels_ignoring(ignoring: Sequence[str]) -> Column:
    return labels.drop_empty(labels.without("labels", labels.NAME_LABEL, *ignoring))


def _validate_choice(
    option_name: str, choice: str, valid_choices: Sequence[str] | dict
) -> None:
    if choice not in valid_choices:
        raise ValueError(
            f"unknown {option_name} {choice!r}; choose from {list(valid_choices)}"
        )

"""Parse numbers from strings and format them as label values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstone.functions.columns import let

_NUMBER_PATTERN = (
    r'(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|"?(nan|[+-]?inf(inity)?)"?)\s*$'
)

# Integers wider than 64 bits are represented as groups of 18 digits; 18 groups fit the largest double.
_GROUP_DIGITS = 18
_GROUP_BASE = 10**_GROUP_DIGITS
_GROUPS = 18


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number) < math.inf


def finite_sum(number: str) -> Column:
    """Return the aggregate sum of a column's finite values, or 0 if there are none."""
    return F.coalesce(F.sum(F.when(is_finite(number), F.col(number))), F.lit(0.0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit decimal integer, allowing a sign and surrounding whitespace. Return null if invalid."""
    return text.try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity. Return null if invalid.

    The regex rejects Java literals that a cast would accept (``1d``, ``0x1p3``), and allows
    the quotes that Spark's JSON reader adds around a bare ``NaN`` or ``Infinity``.
    """
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.btrim(text, F.lit('"')).try_cast("double")
    )


def decimal_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``0.025``, ``1.0``, ``2.5e-05``.

    Nonzero magnitudes below 0.0001 or at least 1e16 use scientific notation. Spark's cast would produce ``1.0E7``.
    """
    magnitude = F.abs(number)
    use_fixed_point = (magnitude >= 1e-4) & (magnitude < 1e16)

    def apply_notation(scientific: Column) -> Column:
        padded = scientific.try_cast("decimal(38,21)").cast("string")
        return F.when(
            use_fixed_point, F.regexp_replace(padded, r"(?<=\d)0+$", "")
        ).otherwise(F.regexp_replace(scientific, r"\.?0*e", "e"))

    return (
        F.when(F.isnan(number), "nan")
        .when(number == math.inf, "inf")
        .when(number == -math.inf, "-inf")
        .when(number == 0, number.cast("string"))
        .otherwise(let(_format_shortest_scientific(number), apply_notation))
    )


def format_compact(number: Column) -> Column:
    """Format like :func:`decimal_text`, but write whole numbers as integers with all their digits."""
    return (
        F.when(~is_finite(number) | (number != F.rint(number)), decimal_text(number))
        .when(F.abs(number) < 2.0**63, number.try_cast("bigint").cast("string"))
        .otherwise(
            F.concat(
                F.when(number < 0, "-").otherwise(""),
                _format_large_integer(F.abs(number)),
            )
        )
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Format in scientific notation that round-trips. Precisions up to 15 digits differ only in trailing zeros."""

    def find_round_trip(candidates: list[Column]) -> Column:
        return F.get(
            F.filter(F.array(*candidates), lambda text: text.cast("double") == number),
            0,
        )

    def to_scientific(digits: Column) -> Column:
        return F.concat(digits, F.lit("e"), (F.length(digits) - 1).cast("string"))

    mag = F.abs(number)
    int_digits = F.when(
        mag < 2.0**63, mag.try_cast("bigint").cast("string")
    ).otherwise(_format_large_integer(mag))
    # At 1e16 and above, Java's formatter does not always use the nearest digits, so use the exact integer digits.
    precise = F.when(mag >= 1e16, let(int_digits, to_scientific)).otherwise(
        F.format_string("%.16e", mag)
    )
    short_form = find_round_trip(
        [F.format_string(f"%.{digits - 1}e", number) for digits in (1, 15)]
    )
    return F.coalesce(
        short_form,
        let(
            precise,
            lambda text: find_round_trip(_rounding_candidates(text, number < 0)),
        ),
    )


def _rounding_candidates(scientific: Column, is_negative: Column) -> list[Column]:
    """Round a magnitude to 15, 16 and 17 significant digits, and also up to 16, which a power of two may need."""
    digits, exponent = (
        F.split(F.replace(scientific, F.lit(".")), "e")[i] for i in (0, 1)
    )
    significand = F.rpad(digits, _GROUP_DIGITS, "0").cast("bigint")
    sign = F.when(is_negative, "-").otherwise("")

    def format_rounded(precision: int, bias_tenths: int) -> Column:
        unit = 10 ** (_GROUP_DIGITS - precision)
        rounded = F.call_function(
            "div", significand + unit * bias_tenths // 10, F.lit(unit)
        ).cast("string")
        new_exp = exponent.cast("int") + F.length(rounded) - precision
        return F.format_string(
            "%s%s.%se%+03d",
            sign,
            F.left(rounded, F.lit(1)),
            F.substr(rounded, F.lit(2)),
            new_exp,
        )

    return [
        format_rounded(15, 5),
        format_rounded(16, 5),
        format_rounded(16, 10),
        format_rounded(17, 5),
    ]


def _format_large_integer(magnitude: Column) -> Column:
    """Return the exact digits of a double >= 2^63 by scaling it down to a bigint, then repeatedly doubling it."""
    num_doublings = F.floor(F.log2(magnitude)) - 56
    scaled = (magnitude / F.pow(F.lit(2.0), num_doublings)).cast("bigint")
    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _GROUPS - 1), scaled
    )

    def double_groups(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, i: Column) -> Column:
            return group * 2 % _GROUP_BASE + F.when(
                F.get(groups, i + 1) * 2 >= _GROUP_BASE, 1
            ).otherwise(0)

        return F.transform(groups, double_with_carry)

    groups = F.aggregate(
        F.sequence(F.lit(1), num_doublings), initial_groups, double_groups
    )
    digits = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.regexp_replace(F.array_join(digits, ""), "^0+", "")

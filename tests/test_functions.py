import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import make_dataframe
from tickstone.functions import buckets, labels, numbers, times
from tickstone.functions.strict_json import parse_members
from tickstone.functions.times import Grid, Span


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each value of column `x`, in input order."""

    def evaluate_expression(expression, values, data_type):
        indexed_df = make_dataframe(
            spark, list(enumerate(values)), f"n int, x {data_type}"
        )
        return [
            result for _, result in sorted(indexed_df.select("n", expression).collect())
        ]

    return evaluate_expression


def test_decimal_text_returns_shortest_round_trip_representation(evaluate):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        0.025,
        1.0,
        100.0,
        1e7,
        1e-4,
        9.9e-5,
        1e16,
        9999999999999998.0,
        2e23,
        5e-324,
        0.1 + 0.2,
    ]
    values += [math.nan, math.inf, -math.inf]
    values += [7.826063001355027e18, 1e23, 9.999999999999999e22, 1.7976931348623157e308]
    values += [2.0**power for power in range(-1022, 1024)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 30) for _ in range(6_000)]
    values += [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(1_000)
    ]
    values += [
        float(f"{rng.randint(1, 9999)}e{rng.randint(-30, 30)}") for _ in range(2_000)
    ]
    assert evaluate(numbers.decimal_text(F.col("x")), values, "double") == list(
        map(repr, values)
    )


def test_format_compact_writes_whole_numbers_as_integers(evaluate):
    integers = [
        0.0,
        -0.0,
        42.0,
        -3.0,
        2.0**62,
        2.0**63,
        -(2.0**63),
        3e20,
        -1e23,
        1.7976931348623157e308,
    ]
    non_integers = [42.5, 2.5e-5, math.nan, -math.inf]
    expected = [str(int(value)) for value in integers] + list(map(repr, non_integers))
    assert (
        evaluate(numbers.format_compact(F.col("x")), integers + non_integers, "double")
        == expected
    )


def test_parse_integer_accepts_only_64_bit_decimal_integers(evaluate):
    cases = {"007": 7, " -4 ": -4, "+5": 5, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e3", "0x1", "1L", "", "-", "many"])
    assert evaluate(numbers.parse_integer(F.col("x")), cases, "string") == list(
        cases.values()
    )


def test_from_nanos_rounds_half_up_to_microseconds(evaluate):
    values = [499, 500, -500, -501, 1748811600123456500, 2**63 - 1, -(2**63)]
    micros = evaluate(F.unix_micros(times.from_nanos(F.col("x"))), values, "bigint")
    assert micros == [(ns + 500) // 1000 for ns in values]


def test_weekly_windows_start_on_monday(evaluate):
    timestamps = [datetime(2024, 1, 10, tzinfo=UTC), datetime(1969, 12, 31, tzinfo=UTC)]
    starts = evaluate(
        times.utc_day(times.window_start(F.col("x"), 7 * times.DAY)),
        timestamps,
        "timestamp",
    )
    assert [str(day) for day in starts] == ["2024-01-08", "1969-12-29"]


def test_format_utc_hour_ignores_session_time_zone(spark, evaluate):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        hours = evaluate(
            times.format_utc_hour(F.col("x")),
            [datetime(2025, 6, 1, 23, 59, tzinfo=UTC)],
            "timestamp",
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == ["2025-06-01T23"]


@pytest.mark.parametrize(
    ("step", "lookback"), [(0, 300), (-60, 300), (60, 0), (60, -1)]
)
def test_grid_rejects_non_positive_durations(step, lookback):
    with pytest.raises(ValueError, match="must be positive"):
        Grid.over(Span(datetime(2025, 1, 1), datetime(2025, 1, 2)), step, lookback)


def test_labels_parse_only_from_json_objects_with_string_values(evaluate):
    invalid_inputs = [
        '{"a":1,"b":null}',
        '{"a":"1","b":null}',
        '{"a":"1","b":["2"]}',
        '{"a":true}',
        "[]",
        None,
    ]
    actual = evaluate(
        labels.from_json(F.col("x")), ['{"a":"1","b":""}', *invalid_inputs], "string"
    )
    assert actual == [{"a": "1", "b": ""}] + [{}] * len(invalid_inputs)


def test_parse_members_accepts_only_well_formed_json_objects(evaluate):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":"b"} x',
        '{"a":"b"}{}',
        '{"a":"b"},{}',
        '{"a":"b"}]}',
        "{'a':'b'}",
        '{"a":"b",}',
        '{"a":',
    ]
    non_objects = ["[]", '"text"', "null", " ", "", None]
    results = evaluate(
        parse_members(F.col("x")),
        [' {"a" :\n"\\u00e9"} ', "{}", *malformed, *non_objects],
        "string",
    )
    assert results == [{"a": "é"}, {}] + [None] * (len(malformed) + len(non_objects))


def test_label_list_sorts_key_value_strings_by_code_point(evaluate):
    labels_json = '{"🌧": "", "a": "old", "ｆ": "", "a1": "x", "a": "new"}'
    actual = evaluate(
        labels.label_list(labels.from_json(F.col("x"))), [labels_json], "string"
    )
    assert actual == [["a1=x", "a=new", "ｆ=", "🌧="]]


@pytest.mark.parametrize(
    ("one", "other", "same"),
    [
        (('{"a":"1","b":"2"}', None), ('{"b": "2", "a": "1"}', []), True),
        (("{}", [0.0]), ("{}", [-0.0]), True),
        (('{"a":"b=c"}', None), ('{"a=b":"c"}', None), False),
        (('{"a":""}', None), ("{}", None), False),
        (("{}", [1.0]), ("{}", [1.0, 2.0]), False),
    ],
)
def test_series_keys_match_only_for_equivalent_series(evaluate, one, other, same):
    key = labels.series_key(
        F.lit("name"), labels.from_json(F.col("x.text")), F.col("x.bounds")
    )
    first_key, second_key = evaluate(
        key, [one, other], "struct<text string, bounds array<double>>"
    )
    assert (first_key == second_key) is same


def evaluate_quantiles(evaluate, cases):
    estimate = buckets.quantile(
        F.col("x.q"), F.col("x.bounds"), F.col("x.counts"), F.col("x.n")
    )
    return evaluate(
        estimate,
        cases,
        "struct<q double, bounds array<double>, counts array<bigint>, n bigint>",
    )


def test_quantiles_match_known_values(evaluate):
    histogram = ([1.0, 2.0, 5.0], [10, 20, 30, 40], 100)
    cases = [
        ((0.5, *histogram), 4.0),
        ((0.1, *histogram), 1.0),
        ((0.95, *histogram), 5.0),
        ((1.5, *histogram), 0.0),
        ((0.5, [1.0], [3, 4], 0), 0.0),
        ((0.95, [0.1, 0.5, 1.0], [1, 2, 3], 10), 1.0),
        ((0.5, [0.1, 0.5, 1.0, 2.0], [1, 3, 6, 8], 10), 0.5 + 0.5 / 6),
        ((0.5, [-4.0, 0.0], [2, 0, 0], 2), -2.0),
    ]
    assert evaluate_quantiles(evaluate, [case for case, _ in cases]) == pytest.approx(
        [expected for _, expected in cases]
    )


def test_quantiles_of_ragged_histograms_match_reference(evaluate):
    rng = random.Random(2)
    cases = []
    for _ in range(2_000):
        counts = rng.choices([0, 0, 1, 5, 2**40], k=rng.choice([0, 1, 3, 5, 130]))
        bounds = sorted(rng.uniform(-1, 9) for _ in range(rng.choice([1, 4, 129])))
        cases.append(
            (
                rng.choice([0.0, 0.5, 0.95, 1.0]),
                bounds,
                counts,
                sum(counts) + rng.choice([0, 0, 2]),
            )
        )
    assert evaluate_quantiles(evaluate, cases) == pytest.approx(
        [by_hand.quantile(*case) for case in cases]
    )

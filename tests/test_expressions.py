from tests.building import make_dataframe
from tickstone.operators.expressions import parse_expressions

DEFAULT_FIELDS = {
    "fault": None,
    "scalar": None,
    "metric": None,
    "matchers": {},
    "fn": None,
    "range_seconds": None,
    "aggregation": None,
    "by_labels": [],
    "quantile": None,
}
SELECTOR_FIELDS = {"metric": "m", "result_name": "m"}
SUM_OF_RATES = {
    "metric": "m",
    "fn": "rate",
    "range_seconds": 300,
    "aggregation": "sum",
    "result_name": "sum(rate(m))",
}

VALID = {
    "42": {"scalar": 42.0, "result_name": "42"},
    " -3.50\n": {"scalar": -3.5, "result_name": "-3.50"},
    "1+1": {"scalar": 2.0, "result_name": "1+1"},
    "m": SELECTOR_FIELDS,
    "m{}))": SELECTOR_FIELDS,
    "sum": {"metric": "sum", "result_name": "sum"},
    "rate_of:things": {"metric": "rate_of:things", "result_name": "rate_of:things"},
    'm{ a = "1" , b="",}': SELECTOR_FIELDS | {"matchers": {"a": "1", "b": ""}},
    'm{a="1",a="2"}': SELECTOR_FIELDS | {"matchers": {"a": "2"}},
    r'm{a="x,y=z", b="\"\\\n", c="/{id}"}': SELECTOR_FIELDS
    | {"matchers": {"a": "x,y=z", "b": '"\\n', "c": "/{id}"}},
    'm{a=200, b=~"GET|POST"}': SELECTOR_FIELDS
    | {"matchers": {"a": "200", "b": '~"GET|POST"'}},
    'm{a="' + "long " * 5_000 + '"}': SELECTOR_FIELDS
    | {"matchers": {"a": "long " * 5_000}},
    'm{a="1}': SELECTOR_FIELDS | {"matchers": {"a": '"1'}},
    'm{a=b"c}': SELECTOR_FIELDS | {"matchers": {"a": 'b"c'}},
    r'm{a=~"x\"y", b=~"{1,2}"}': SELECTOR_FIELDS
    | {"matchers": {"a": r'~"x\"y"', "b": '~"{1,2}"'}},
    'm{__name__="m"}': SELECTOR_FIELDS,
    '{__name__="a.b"}': {"metric": "a.b", "result_name": "a.b"},
    '{a="1"}': {"matchers": {"a": "1"}, "result_name": "unknown"},
    "m[2w]": SELECTOR_FIELDS | {"range_seconds": 1_209_600},
    "m[1.5h]": SELECTOR_FIELDS | {"range_seconds": 7_200},
    "m[2.5m]": SELECTOR_FIELDS | {"range_seconds": 120},
    "m[0.4d]": SELECTOR_FIELDS | {"range_seconds": 0},
    "increase(m)": {"metric": "m", "fn": "increase", "result_name": "increase(m)"},
    "sum(rate(m[5m]))": SUM_OF_RATES,
    "SUM (Rate(m[300s]) BY (z , a)": SUM_OF_RATES | {"by_labels": ["z", "a"]},
    "histogram_quantile(.5,m)": SELECTOR_FIELDS | {"quantile": 0.5},
    "Histogram_Quantile(1.5 , sum(rate(m[5m])) by (le))": SUM_OF_RATES
    | {"quantile": 1.5, "by_labels": ["le"]},
}
UNSUPPORTED = [
    "1+2",
    "a.b",
    "é",
    "a / b",
    "rate(",
    "irate(m[5m])",
    "rate(m[5x])",
    "rate(sum(m))",
    "sum by (a) (m)",
    "sum(m) by (a b)",
    "sum(m) by (a.b)",
    "histogram_quantile(0.5, 1)",
    "histogram_quantile(0.5.1, m)",
    "histogram_quantile(0.5, m",
    "histogram_quantile(0.5, m) by (le)",
]
BAD_MATCHERS = [
    'm{a!="1"}',
    'm{1a="1"}',
    'm{a="1" b="2"}',
    "m{a}",
    'm{a="1"} / n{a="1"}',
    "m{}}",
]
EXPECTED_ERRORS = {
    **dict.fromkeys([None, "", " "], "empty"),
    **dict.fromkeys(UNSUPPORTED, "unsupported"),
    **dict.fromkeys(BAD_MATCHERS, "bad_matcher"),
    'm{__name__="other"}': "conflicting_names",
    "m[99999999999999999999w]": "bad_range",
}


def parse(spark, expressions):
    parsed = parse_expressions(
        make_dataframe(spark, [(expr,) for expr in expressions], "expr string")
    )
    return {row.pop("expr"): row for row in (row.asDict() for row in parsed.collect())}


def test_parses_valid_expressions(spark):
    assert parse(spark, VALID) == {
        expr: {"valid": True} | DEFAULT_FIELDS | fields
        for expr, fields in VALID.items()
    }


def test_invalid_expressions_return_error_and_null_fields(spark):
    invalid_result = {"valid": False, "result_name": None} | dict.fromkeys(
        DEFAULT_FIELDS
    )
    assert parse(spark, EXPECTED_ERRORS) == {
        expr: invalid_result | {"fault": error}
        for expr, error in EXPECTED_ERRORS.items()
    }

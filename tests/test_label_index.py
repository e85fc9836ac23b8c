"""Test the label index against a brute-force evaluation of every matcher on every series."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.comparing import assert_same_rows, rows
from tests.inspecting import NO_BROADCAST
from tickstone import schemas
from tickstone.jobs.indexing import refresh_index
from tickstone.operators import label_index
from tickstone.operators.joins import HOT_ROWS_SETTING
from tickstone.operators.label_index import COMPARISONS, LabelIndex, Matcher
from tickstone.sources.store import Store, with_series_key

VALUES = ["a", "A", "ab", "a\n", "a\nb", "b", "", " a", "🌧"]
PATTERNS = ["a", "", "a|b", "a.", "a.b", ".", ".*", ".+", "(?i)a"]
KEYS = ["job", "zone", "a.b", "__name__"]


@pytest.fixture(scope="module")
def catalog():
    rng = random.Random(3)
    return {
        series_id: (
            rng.choice(VALUES),
            {key: rng.choice(VALUES) for key in KEYS if rng.random() < 0.6},
        )
        for series_id in range(150)
    }


@pytest.fixture(scope="module")
def series(spark, catalog):
    series_rows = [
        building.series(series_id, name, "gauge", labels)
        for series_id, (name, labels) in catalog.items()
    ]
    return building.make_dataframe(spark, series_rows, schemas.SERIES)


@pytest.fixture(scope="module")
def index(series, tmp_path_factory):
    return LabelIndex.build(series, str(tmp_path_factory.mktemp("index")))


def holds(matcher, name, labels):
    value = (labels | {"__name__": name}).get(matcher.key)
    if matcher.comparison in ("=", "!="):
        return (
            value == matcher.text
            if matcher.comparison == "="
            else (value or "") != matcher.text
        )
    return bool(re.fullmatch(matcher.text, value or "", re.DOTALL)) == (
        matcher.comparison == "=~"
    )


@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST | {HOT_ROWS_SETTING: "4"}],
    ids=["broadcast", "salted"],
)
def test_random_selectors_match_brute_force_filter(
    index, catalog, use_settings, settings
):
    use_settings(settings)
    rng = random.Random(len(settings))

    def make_random_matcher():
        return Matcher(
            rng.choice([*KEYS, "unused"]), rng.choice(COMPARISONS), rng.choice(PATTERNS)
        )

    selectors = {
        f"selector {i}": [
            [make_random_matcher() for _ in range(rng.randrange(4))]
            for _ in range(i % 3)
        ]
        for i in range(45)
    }
    expected = [
        (name, series_id)
        for name, selector in selectors.items()
        for series_id, metadata in catalog.items()
        if any(
            all(holds(matcher, *metadata) for matcher in matchers)
            for matchers in selector
        )
    ]
    assert_same_rows(index.search(selectors), expected)


def test_only_equality_distinguishes_missing_from_empty_labels(index, series, catalog):
    def find_series_ids(*matchers):
        return {
            series_id
            for (series_id,) in rows(index.select(series, matchers).select("series_id"))
        }

    zones = {
        series_id: labels.get("zone") for series_id, (_, labels) in catalog.items()
    }
    assert find_series_ids(Matcher("zone", "=", "")) == {
        series_id for series_id, zone in zones.items() if zone == ""
    }
    assert find_series_ids(Matcher("zone", "=~", "")) == {
        series_id for series_id, zone in zones.items() if not zone
    }


def test_regex_runs_on_dictionary_and_key_filter_is_pushed_down_to_postings(
    index, monkeypatch, capsys
):
    materialize = label_index.materialize
    monkeypatch.setattr(
        label_index,
        "materialize",
        lambda df: df.explain("formatted") or materialize(df),
    )
    matches = index.search({"some": [[Matcher("job", "=~", "a.")]]})
    dictionary_plan = capsys.readouterr().out
    matches.explain("formatted")
    postings_plan = capsys.readouterr().out
    assert (
        "RLIKE" in dictionary_plan
        and "dictionary" in dictionary_plan
        and "postings" not in dictionary_plan
    )
    assert "RLIKE" not in postings_plan and re.search(
        r"PushedFilters: .*In\(key", postings_plan
    )
    assert index.dictionary.where(F.col("key") == "job").count() == len(VALUES)


def test_refresh_index_tracks_catalog_changes_incrementally(
    spark, series, catalog, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    matcher = Matcher("job", "!~", "a.*")
    build = LabelIndex.build
    indexed_counts = []
    monkeypatch.setattr(
        LabelIndex,
        "build",
        lambda df, folder: indexed_counts.append(df.count()) or build(df, folder),
    )

    def refresh_and_assert_matches(series_ids):
        actual = (
            refresh_index(store, tmp_path / "index")
            .search({"": [[matcher]]})
            .select("series_id")
        )
        assert_same_rows(
            actual,
            [
                (series_id,)
                for series_id in series_ids
                if holds(matcher, *catalog[series_id])
            ],
        )

    refresh_and_assert_matches([])
    store.catalog.append(with_series_key(series.where("series_id < 140")))
    refresh_and_assert_matches(range(140))
    store.catalog.append(with_series_key(series.where("series_id >= 140")))
    refresh_and_assert_matches(range(150))
    refresh_and_assert_matches(range(150))
    store.replace_series(store.series.where("series_id < 30"))
    refresh_and_assert_matches(range(30))
    assert indexed_counts == [140, 10, 30]


def test_empty_search_returns_no_rows_and_unknown_comparison_raises(index):
    assert rows(index.search({})) == []
    with pytest.raises(ValueError):
        Matcher("job", "==", "a")

import random

import pytest

from tests import by_hand
from tests.building import at, make_dataframe, samples
from tests.comparing import assert_same_rows, rows
from tickstone import schemas
from tickstone.functions.times import Grid, Span, window_start
from tickstone.operators import counters


@pytest.mark.parametrize(
    ("points", "tick", "lookback", "expected"),
    [
        pytest.param(
            [(0, 10), (60, 20), (120, 30), (180, 40), (240, 50)],
            300,
            300,
            50,
            id="to the window's end",
        ),
        pytest.param(
            [(0, 10), (60, 20), (120, 5), (180, 15)], 180, 180, 25, id="reset"
        ),
        pytest.param(
            [(100, 2), (160, 12), (220, 22)], 220, 160, 22, id="not back beyond zero"
        ),
        pytest.param(
            [(150, 100), (160, 110)], 300, 300, 20, id="half an interval after silence"
        ),
        pytest.param([(150, 100)], 300, 300, 0, id="one sample"),
        pytest.param([(150, 7), (150, 3)], 300, 300, 4, id="one instant"),
        pytest.param(
            [(-1, 900), (0, 10), (300, 40)],
            300,
            300,
            30,
            id="drop from outside the window",
        ),
    ],
)
def test_increase_matches_hand_computed_values(spark, points, tick, lookback, expected):
    samples_df = make_dataframe(spark, samples(1, *points), schemas.SAMPLES)
    grid = Grid.at(at(tick), lookback)
    assert_same_rows(
        counters.increase(samples_df, grid), [(1, at(tick), float(expected))]
    )


@pytest.mark.parametrize(
    ("step", "lookback"), [(60, 300), (7, 1_000), (300, 45), (100, 100), (5_000, 30)]
)
def test_rate_matches_reference_on_any_grid(spark, step, lookback):
    rng = random.Random(step)
    sample_rows = [
        row
        for series_id, num_samples in enumerate([1, 2, 5, 40, 600])
        for _ in range(num_samples)
        for row in samples(
            series_id, (rng.randrange(-1_200, 2_200, 5), rng.randrange(-1, 30))
        )
    ]
    grid = Grid.over(Span(at(15), at(2_000)), step, lookback)
    points_by_series = {}
    for series_id, timestamp_us, value in rows(sample_rows):
        if grid.start - grid.lookback <= timestamp_us <= grid.end:
            points_by_series.setdefault(series_id, []).append((timestamp_us, value))
    expected = [
        (series_id, tick, by_hand.increase(points, tick, grid.lookback) / lookback)
        for series_id, points in points_by_series.items()
        for tick in range(grid.start, grid.end + 1, grid.step)
    ]
    assert_same_rows(
        counters.rate(make_dataframe(spark, sample_rows, schemas.SAMPLES), grid),
        expected,
    )


def test_extreme_outlier_does_not_mask_later_resets(spark):
    samples_df = make_dataframe(
        spark, samples(1, (0, 1e300), (60, 1), (600, 50), (660, 10)), schemas.SAMPLES
    )
    increases_df = counters.increase(
        samples_df, Grid.over(Span(at(60), at(660)), 600, 60)
    )
    assert rows(increases_df)[-1][-1] == 10.0


def test_warns_when_step_exceeds_lookback(spark, caplog):
    counters.rate(
        make_dataframe(spark, [], schemas.SAMPLES),
        Grid.over(Span(at(0), at(900)), 900, 600),
    )
    assert "exceeds the look-back" in caplog.text


def test_first_sample_has_null_increase_even_when_duplicated(spark):
    samples_df = make_dataframe(
        spark,
        samples(1, (0, 5), (0, 5), (600, 5), (1_200, 2), (1_200, 3)),
        schemas.SAMPLES,
    )
    increases_df = counters.compute_increases(
        samples_df, period=window_start("time", 600)
    ).select("period", "gain")
    assert_same_rows(increases_df, [(at(0), None), (at(600), 0.0), (at(1_200), 3.0)])

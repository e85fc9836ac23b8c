import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest

from tests import building
from tests.comparing import assert_same_rows
from tickstone import schemas
from tickstone.functions.calendar import Calendar
from tickstone.operators.local_time import local_increases, series_increases
from tickstone.operators.selection import select_counters
from tickstone.sources.store import Store

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
# Synthetic counter that increments every 30 minutes for a year, with periodic resets.
HALF_HOURS = [
    (1, NEW_YEAR + timedelta(minutes=30 * n), float(n % 1000 + 1))
    for n in range(-100, 17_700)
]
PERIOD_OF = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
}


@pytest.fixture(scope="module")
def counter(spark, tmp_path_factory):
    series = [building.series(1, "beats", "counter")]
    snapshot_dir = tmp_path_factory.mktemp("year")
    return select_counters(
        building.snapshot(
            spark, snapshot_dir, metric_series=series, metric_samples=HALF_HOURS * 2
        )
    )


@pytest.mark.parametrize(
    ("zone", "day", "start", "hours"),
    [
        ("Europe/Berlin", date(2025, 3, 30), "2025-03-29T23:00Z", 23),
        ("Europe/Berlin", date(2025, 10, 26), "2025-10-25T22:00Z", 25),
        ("America/Santiago", date(2025, 9, 7), "2025-09-07T04:00Z", 23),
        ("Australia/Lord_Howe", date(2025, 4, 6), "2025-04-05T13:00Z", 24.5),
    ],
)
def test_daily_increases_handle_dst_transitions(
    counter, use_settings, zone, day, start, hours
):
    use_settings({"spark.sql.session.timeZone": "Pacific/Chatham"})
    daily = local_increases(counter, [zone], day - timedelta(days=1), day)
    expected = (
        zone,
        "beats",
        day,
        datetime.fromisoformat(start),
        int(hours * 3600),
        1,
        2.0 * hours,
        1 / 1800,
    )
    assert_same_rows(daily.where(daily.period == day), [expected])


@pytest.mark.parametrize("unit", PERIOD_OF)
def test_time_zones_are_aggregated_independently(counter, unit):
    zones = ["America/St_Johns", "Asia/Kathmandu", "UTC"]
    start_date = date(2025, 2, 20)
    end_date = date(2025, 11, 5)
    expected = Counter()
    for zone in zones:
        days = [time.astimezone(ZoneInfo(zone)).date() for _, time, _ in HALF_HOURS]
        for _, day in pairwise(day for day in days if start_date <= day <= end_date):
            expected[zone, 1, PERIOD_OF[unit](day)] += 1.0
    increases = series_increases(counter.rows, zones, start_date, end_date, unit)
    assert_same_rows(
        increases, [(*key, increase) for key, increase in expected.items()]
    )


def test_local_day_query_prunes_to_overlapping_utc_partitions(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    day = date(2025, 1, 3)
    store.replace_facts(
        "samples", building.make_dataframe(spark, HALF_HOURS[:400], schemas.SAMPLES)
    )
    series_increases(
        store.samples, ["Asia/Kathmandu", "Europe/Berlin"], day, day
    ).explain("formatted")
    (partition_filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert "<= 2025-01-03" in partition_filters and ">= 2025-01-02" in partition_filters


def test_rejects_unknown_unit_and_empty_zone_list(counter):
    with pytest.raises(ValueError):
        Calendar("UTC", "fortnight")
    with pytest.raises(ValueError):
        series_increases(counter.rows, [], date.min, date.min)

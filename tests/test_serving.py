"""Check the query endpoints against a naive reference that evaluates one query, series and tick at a time."""

import json
import math
import re
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import fmean

import pytest

from tests import building, by_hand
from tests.building import at, make_instant_panel, make_range_panel
from tests.by_hand import SECOND
from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from tickstone.functions.times import STEP_ORIGIN_US
from tickstone.jobs.dashboard import Dashboard
from tickstone.operators import serving
from tickstone.plans import dashboards, health, shared_sql
from tickstone.sources import exports

AGGREGATORS = {
    "sum": math.fsum,
    "avg": fmean,
    "min": min,
    "max": max,
    "count": lambda values: float(len(values)),
}


class ReferenceStore:
    def __init__(self, spark, data_dir):
        self.series = collect_records(run_sql(f"FROM {shared_sql.SERIES}", data_dir))
        self.histogram_names = {
            series["name"] for series in self.series if series["type"] == "histogram"
        }
        self.samples = defaultdict(list)
        self.histograms = defaultdict(list)
        for rows_by_series, table in (
            (self.samples, "metric_samples"),
            (self.histograms, "metric_histograms"),
        ):
            for row in collect_records(run_sql(f"FROM {table}", data_dir)):
                rows_by_series[row["series_id"]].append(row)
        parsed = {
            row["query_id"]: row
            for row in collect_records(dashboards.query_text_parse(spark, data_dir))
        }
        panels = collect_records(run_sql("FROM panel_queries", data_dir))
        self.queries = [
            ReferenceQuery(self, panel | parsed[panel["query_id"]]) for panel in panels
        ]


class ReferenceQuery:
    def __init__(self, store, fields):
        vars(self).update(fields)
        self.store, self.instant = store, self.endpoint == "query"
        self.stem, self.component = re.fullmatch(
            "(.*?)(?:_(bucket|sum|count))?", self.metric or ""
        ).groups()
        self.lookback = SECOND * (
            self.range_seconds if self.fn and self.range_seconds is not None else 300
        )
        cases = {
            "scalar": self.scalar is not None,
            "quantile": self.quantile is not None,
            "classic": self.stem in store.histogram_names,
            "up": self.metric == "up",
            "counter": self.fn,
            "raw": True,
        }
        self.case = next(case for case, applies in cases.items() if applies)
        if self.instant:
            self.start = self.end = self.eval_time or self.asked_at
            self.step = 1
        else:
            self.start, self.end, self.step = (
                self.range_start,
                self.range_end,
                (self.step_seconds or 0) * SECOND,
            )

    def is_refused(self):
        is_unsupported = (
            self.case == "scalar"
            and not self.instant
            or self.case == "counter"
            and not self.lookback
        )
        return (
            not self.valid
            or None in (self.start, self.end)
            or self.step < 1
            or is_unsupported
        )

    def selected(self):
        """Return each matching series with its rows in the query's time range, including any lookback."""
        name, rows_by_series, types_by_case = (
            self.metric,
            self.store.samples,
            {"counter": ["counter"], "raw": ["counter", "gauge"]},
        )
        if self.case in ("quantile", "classic"):
            name, rows_by_series, types_by_case = (
                self.stem,
                self.store.histograms,
                {self.case: ["histogram"]},
            )
        if self.instant:
            lookback = {"classic": 60 * SECOND, "raw": math.inf}.get(
                self.case, self.lookback
            )
        else:
            lookback = self.lookback if self.fn and self.case != "classic" else 0
        return [
            (
                series,
                [
                    row
                    for row in rows_by_series[series["series_id"]]
                    if self.start - lookback <= row["time"] <= self.end
                ],
            )
            for series in self.store.series
            if series["name"] == name
            and series["type"] in types_by_case.get(self.case, [])
            and self.start <= self.end
            if set(self.matchers) <= {"=".join(pair) for pair in series["label_map"]}
            if series["bounds"] or series["type"] != "histogram"
        ]

    def answer(self):
        if self.case in ("scalar", "up"):
            value = 1.0 if self.scalar is None else self.scalar
            return [
                (self.query_id, self.result_name, self.matchers, tick, value)
                for tick in self.ticks()
            ]
        groups = defaultdict(list)
        for series, series_rows in self.selected():
            for component, le, tick, value in getattr(self, f"{self.case}_points")(
                series["bounds"], series_rows
            ):
                labels = dict(series["label_map"]) | ({"le": le} if le else {})
                if self.aggregation:
                    labels = {
                        key: labels[key]
                        for key in self.by_labels
                        if labels.get(key) and key != "__name__"
                    }
                    if component and "__name__" not in self.by_labels:
                        component = self.component or "bucket"
                groups[
                    component, tuple(sorted(map("=".join, labels.items()))), tick
                ].append(value)
        return [
            (self.query_id, self.shown_name(component), labels, tick, value)
            for (component, labels, tick), values in groups.items()
            for value in (
                [AGGREGATORS[self.aggregation](values)] if self.aggregation else values
            )
        ]

    def warnings(self):
        conditions = {
            "step_above_lookback": self.case == "counter"
            and not self.instant
            and self.step > self.lookback,
            "not_bucket_metric": self.case == "quantile"
            and not self.aggregation
            and self.component != "bucket",
        }
        return [
            warning
            for warning, applies in conditions.items()
            if applies and self.metric
        ]

    def items(self):
        points_by_item = defaultdict(list)
        for index, (_, name, labels, tick, value) in enumerate(self.answer()):
            points_by_item[name, tuple(labels), self.instant and index].append(
                (tick, value)
            )
        items = []
        for (name, labels, _), points in points_by_item.items():
            name_labels = [label for label in labels if label.startswith("__name__=")]
            display_name = (
                name_labels[0].removeprefix("__name__=")
                if name_labels and self.instant
                else name
            )
            sorted_points = sorted(
                points, key=lambda point: (point[0], math.isnan(point[1]), point[1])
            )
            items.append(
                (
                    display_name,
                    [label for label in labels if label not in name_labels],
                    *zip(*sorted_points, strict=True),
                )
            )
        return items

    def shown_name(self, component):
        metric_name = f"{self.stem}_{component}" if component else self.metric
        keep_name = (
            re.search("_bucket|_sum|_count", metric_name)
            if self.instant
            else component and not self.aggregation
        )
        return metric_name if keep_name else self.result_name

    def ticks(self):
        return range(self.start, self.end + 1, self.step)

    def step_of(self, time):
        return self.end if self.instant else time - (time - STEP_ORIGIN_US) % self.step

    def raw_points(self, _, series_rows):
        finite_points = sorted(
            (row["time"], row["value"])
            for row in series_rows
            if math.isfinite(row["value"])
        )
        for tick, (time, value) in {
            self.step_of(point[0]): point for point in finite_points
        }.items():
            yield None, None, (
                time if self.instant and not self.aggregation else tick
            ), value

    def counter_points(self, _, series_rows):
        finite_points = [
            (row["time"], row["value"])
            for row in series_rows
            if math.isfinite(row["value"])
        ]
        divisor = self.lookback / SECOND if self.fn == "rate" else 1
        for tick in self.ticks() if finite_points else ():
            yield None, None, tick, by_hand.increase(
                finite_points, tick, self.lookback
            ) / divisor

    def classic_points(self, bounds, series_rows):
        for row in series_rows:
            buckets = [
                *zip(map(repr, bounds), accumulate(row["bucket_counts"]), strict=False),
                ("+Inf", row["count"]),
            ]
            points = [("bucket", *pair) for pair in buckets] + [
                (field, None, row[field]) for field in ("sum", "count")
            ]
            for component, le, value in points if row["bucket_counts"] else ():
                if self.component in (None, component):
                    yield component, le, self.step_of(row["time"]), float(value)

    def quantile_points(self, bounds, series_rows):
        valid_rows = (row for row in series_rows if row["bucket_counts"])
        counts_by_time = dict(
            sorted(
                (row["time"], (row["count"], *row["bucket_counts"]))
                for row in valid_rows
            )
        )
        for tick in self.ticks() if counts_by_time else ():
            distance, nearest_time = min(
                (abs(time - tick), time) for time in counts_by_time
            )
            counts, earlier_times = counts_by_time[nearest_time], [
                time for time in counts_by_time if time < nearest_time
            ]
            if self.fn and earlier_times:
                counts = [
                    max(curr - prev, 0)
                    for curr, prev in zip(
                        counts, counts_by_time[earlier_times[-1]], strict=False
                    )
                ]
            if self.instant or distance <= 1.5 * self.step:
                yield None, None, tick, by_hand.quantile(
                    self.quantile, bounds, counts[1:], counts[0]
                )


@pytest.mark.parametrize(
    ("endpoint", "serve"),
    [
        ("query", dashboards.serve_instant_queries),
        ("query_range", dashboards.serve_range_queries),
    ],
)
def test_panel_results_match_reference(spark, data_dir, endpoint, serve):
    queries = [
        query
        for query in ReferenceStore(spark, data_dir).queries
        if query.endpoint == endpoint
    ]
    expected = [
        point for query in queries if not query.is_refused() for point in query.answer()
    ]
    assert len({point[0] for point in expected}) > 15
    assert_same_rows(serve(spark, data_dir), expected)


def test_panel_responses_contain_results_or_rejection_reason(spark, data_dir):
    reasons = dict(
        dashboards.refused_queries(spark, data_dir)
        .select("query_id", "refusal")
        .collect()
    )
    expected = []
    for query in ReferenceStore(spark, data_dir).queries:
        envelope = (
            query.query_id,
            200,
            "success",
            "vector" if query.instant else "matrix",
            None,
            query.warnings(),
        )
        if query.is_refused():
            reason = reasons[query.query_id]
            envelope = (
                query.query_id,
                422 if reason == "step_not_positive" else 400,
                None,
                None,
                reason,
                [],
            )
        expected += [
            envelope + item
            for item in ([] if query.is_refused() else query.items()) or [(None,) * 4]
        ]

    def explode_values(items):
        return [
            (*item[:9], n, value)
            for item in items
            for n, value in enumerate(item[9] or [None])
        ]

    assert_same_rows(
        explode_values(rows(dashboards.panel_responses(spark, data_dir))),
        explode_values(expected),
    )


def test_duplicate_panels_each_get_a_complete_json_response(spark, tmp_path):
    panels = [
        make_range_panel(1, "load"),
        make_range_panel(2, "load"),
        make_instant_panel(3, "load", 0),
        make_instant_panel(4, "nothing"),
    ]
    snapshot = building.snapshot(
        spark,
        tmp_path,
        metric_series=[
            building.series(1, "load", "gauge", {"__name__": "own"}),
            building.series(2, "load", "gauge"),
        ],
        metric_samples=building.samples(1, (-0.000001, 1), (60, 1))
        + building.samples(2, (60, 2)),
        panel_queries=[*panels, make_instant_panel(5, "")],
    )
    Dashboard(spark, str(tmp_path / "log"), snapshot).respond(
        snapshot.read("panel_queries"), str(tmp_path / "out")
    )
    bodies = defaultdict(str)
    for chunk in (
        spark.read.parquet(str(tmp_path / "out")).orderBy("position").collect()
    ):
        bodies[chunk.query_id] += chunk.text
    first, second, vector, empty, rejected = (
        json.loads(bodies[query_id]) for query_id in range(1, 6)
    )
    assert first == second and len(first["data"]["result"]) == 2
    assert vector["data"]["result"] == [
        {"metric": {"__name__": "own"}, "value": [1748811599.999999, "1.0"]}
    ]
    assert empty == {
        "status": "success",
        "data": {"resultType": "vector", "result": []},
    }
    assert rejected == {"detail": "invalid_expression"}


def test_lookback_can_exceed_timestamp_range(spark, tmp_path):
    weeks = 999_999_999_999
    snapshot = building.snapshot(
        spark,
        tmp_path,
        metric_series=[building.series(1, "m", "counter")],
        metric_samples=building.samples(1, (-1.7e9, 0), (0, 34)),
        panel_queries=[
            make_range_panel(1, "increase(m[2000000w])", end=0),
            make_instant_panel(2, f"rate(m[{weeks}w])", 0),
        ],
    )
    results_df = Dashboard(spark, str(tmp_path / "log"), snapshot).refresh(
        snapshot.read("panel_queries")
    )
    values = dict(results_df.select("query_id", "value").collect())
    assert (values[1], values[2] * weeks * 604_800) == pytest.approx((34, 34))


def test_each_panel_is_either_rejected_or_has_a_query_cost(spark, data_dir):
    queries = ReferenceStore(spark, data_dir).queries
    rejected_ids = [(query.query_id,) for query in queries if query.is_refused()]
    selections = {
        query.query_id: query.selected() for query in queries if not query.is_refused()
    }
    costs = [
        (
            query_id,
            len(selection),
            sum(len(series_rows) for _, series_rows in selection),
        )
        for query_id, selection in selections.items()
    ]
    assert_same_rows(
        dashboards.refused_queries(spark, data_dir).select("query_id"), rejected_ids
    )
    assert_same_rows(
        dashboards.panel_query_cost(spark, data_dir).select(
            "query_id", "series", "rows_read"
        ),
        costs,
    )


def test_metrics_are_unused_when_no_valid_expression_references_them(spark, data_dir):
    store = ReferenceStore(spark, data_dir)
    used = {query.metric for query in store.queries} | {
        query.stem for query in store.queries
    } & store.histogram_names
    row_counts = Counter(
        row["series_id"]
        for series_rows in (*store.samples.values(), *store.histograms.values())
        for row in series_rows
    )
    unused = defaultdict(list)
    for series in store.series:
        if series["name"] not in used:
            unused[series["name"]].append(row_counts[series["series_id"]])
    expected = [
        (name, len(counts), sum(counts), sum(counts) / row_counts.total())
        for name, counts in unused.items()
    ]
    assert_same_rows(health.unused_metrics(spark, data_dir), expected)


def test_rejected_queries_are_logged_with_reasons(spark, tmp_path):
    panels = {
        "invalid_expression": make_instant_panel(1, "a +"),
        "missing_parameter": make_range_panel(2, "up", end=None),
        "step_not_positive": make_range_panel(3, "up", step=0),
        "scalar_in_range": make_range_panel(4, "1+1"),
        "lookback_not_positive": make_instant_panel(5, "rate(m[0s])"),
        "unknown_endpoint": (7, at(0), "series", "up", None, None, None, None),
    }
    snapshot = building.snapshot(
        spark, tmp_path, panel_queries=[*panels.values(), make_instant_panel(8, "1+1")]
    )
    dashboard = Dashboard(spark, str(tmp_path / "dashboard"), snapshot)
    assert_same_rows(
        dashboard.refresh(snapshot.read("panel_queries")).select("query_id", "value"),
        [(8, 2.0)],
    )
    rejections_df = dashboard.refusals.read().select("query_id", "refusal")
    assert_same_rows(
        rejections_df, [(panel[0], reason) for reason, panel in panels.items()]
    )


def test_single_queries_are_evaluated_exported_or_rejected(spark, tmp_path):
    labels = {"path": 'C:\\ "é"'}
    snapshot = building.snapshot(
        spark,
        tmp_path,
        metric_series=[building.series(1, "load", "gauge", labels)],
        metric_samples=building.samples(1, (0.25, 0.1), (70, 2)),
    )
    exports.write_vector(
        serving.instant_query(snapshot, "load", at(30)), str(tmp_path / "vector")
    )
    exports.write_matrix(
        serving.range_query(snapshot, "max(load)", at(0), at(90), 60),
        str(tmp_path / "matrix"),
    )
    vector, matrix = (
        json.loads(spark.read.text(str(tmp_path / kind)).first()[0])
        for kind in ("vector", "matrix")
    )
    start = at(0).timestamp()
    assert vector == {
        "metric": {"__name__": "load"} | labels,
        "value": [start + 0.25, "0.1"],
    }
    assert matrix == {
        "metric": {"__name__": "max(load)"},
        "values": [[start, "0.1"], [start + 60, "2.0"]],
    }
    assert serving.instant_query(snapshot, "load").first().value == 2
    with pytest.raises(serving.QueryRejectedError, match="step_not_positive"):
        serving.range_query(snapshot, "load", at(0), at(90), 0)


def test_extreme_histogram_counts_do_not_cause_overflow_errors(spark, tmp_path):
    max_int64 = 2**63 - 1
    snapshot = building.snapshot(
        spark,
        tmp_path,
        metric_series=[building.series(1, "timing", "histogram", {}, [1.0, 2.0])],
        metric_histograms=[
            building.make_histogram_row(1, 0, [-max_int64] * 3, count=-max_int64),
            building.make_histogram_row(1, 60, [max_int64] * 3, count=max_int64),
        ],
    )
    assert (
        serving.instant_query(snapshot, "max(timing_bucket)", at(60)).first().value
        == 2.0 * max_int64
    )
    assert (
        serving.instant_query(snapshot, "histogram_quantile(0.5, rate(timing))", at(60))
        .first()
        .value
        <= 2
    )

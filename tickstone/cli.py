"""Collect, store and query application metrics with Apache Spark."""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone import __version__, schemas
from tickstone.functions import labels
from tickstone.functions.times import Span
from tickstone.jobs import exporting, maintenance, publishing
from tickstone.jobs.dashboard import Dashboard
from tickstone.jobs.draining import drain_queue
from tickstone.jobs.indexing import refresh_index
from tickstone.jobs.reclaiming import reclaim
from tickstone.operators import catalog, ranking, serving, vectors
from tickstone.operators.label_index import Matcher
from tickstone.plans import all_queries
from tickstone.session import (
    INTERMEDIATE,
    configure,
    create_local_session,
    materialize,
    make_temp_path,
)
from tickstone.sources import exports
from tickstone.sources.files import FileSystem
from tickstone.sources.queue import Queue
from tickstone.sources.snapshot import Snapshot, read_parquet_stream
from tickstone.sources.store import Store
from tickstone.streaming.deadlines import WatermarkPolicy
from tickstone.streaming.ingest import CollectorStream, StorageWorker
from tickstone.streaming.job import StreamJob
from tickstone.streaming.silence import SilenceAlerts
from tickstone.streaming.thresholds import AlertRule, ThresholdAlerts
from tickstone.streaming.windows import WindowAggregator

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except serving.QueryRejectedError as exc:
        print(f"query refused: {exc}", file=sys.stderr)
        return 1
    except FileNotFoundError as exc:
        print(f"no such file or folder: {exc}", file=sys.stderr)
        return 1
    return 0


def _collect(args: argparse.Namespace) -> None:
    """publish export requests to the queue in a collector directory"""
    spark = _get_session()
    path, schema = (
        (args.bodies, schemas.EXPORT_BODIES)
        if args.bodies
        else (args.requests, schemas.EXPORT_REQUESTS)
    )
    stream = read_parquet_stream(spark, _require_existing_path(path), schema)
    CollectorStream(spark, args.collector).start(stream, args.every).awaitTermination()


def _work(args: argparse.Namespace) -> None:
    """ingest messages from a queue into a store"""
    _consume(args, StorageWorker(Store(_get_session(), args.store)))


def _summarise(args: argparse.Namespace) -> None:
    """aggregate gauges from a queue by window, emitting each window once after its grace period"""
    _consume(
        args,
        WindowAggregator(
            _get_session(), args.output, args.by, args.window, args.grace, args.ahead
        ),
    )


def _watch(args: argparse.Namespace) -> None:
    """write an alert event when a series in a queue stops or resumes reporting"""
    _consume(
        args, SilenceAlerts(_get_session(), args.output, args.silence, args.forget)
    )


def _alert(args: argparse.Namespace) -> None:
    """write an alert event when a gauge in a queue has a sustained threshold breach, and when it resolves"""
    rule = AlertRule(
        args.metric,
        args.comparison,
        args.threshold,
        args.held,
        [Matcher(*parts) for parts in args.where],
    )
    watermark_policy = WatermarkPolicy(args.window, args.grace, args.ahead)
    _consume(
        args,
        ThresholdAlerts(
            _get_session(),
            args.output,
            {args.metric: rule},
            watermark_policy,
            args.stale,
        ),
    )


def _drain(args: argparse.Namespace) -> None:
    """drain a queue's backlog into a store in fixed-size batches"""
    spark = _get_session()
    log = drain_queue(
        Store(spark, args.store),
        Queue(spark, _require_existing_path(args.queue)).read(),
        args.messages,
    )
    _show_or_write(log.orderBy(F.desc("batch_no")), None)


def _load(args: argparse.Namespace) -> None:
    """overwrite a store with the contents of a snapshot"""
    spark = _get_session()
    maintenance.load(
        Snapshot(spark, _require_existing_path(args.snapshot)), Store(spark, args.store)
    )


def _compact(args: argparse.Namespace) -> None:
    """deduplicate rows by series and timestamp"""
    store = _open_store(args)
    maintenance.compact(store, store)


def _retain(args: argparse.Namespace) -> None:
    """downsample old data to one row per series per day"""
    store = _open_store(args)
    maintenance.apply_retention(store, store, args.before)


def _delete(args: argparse.Namespace) -> None:
    """delete the series matching a label value, along with their data"""
    store = _open_store(args)
    maintenance.delete_series(store, store, F.col("labels")[args.label] == args.value)


def _drop_labels(args: argparse.Namespace) -> None:
    """drop labels from all series and merge the resulting duplicates"""
    store = _open_store(args)
    maintenance.relabel(store, store, labels.without("labels", *args.labels))


def _reclaim(args: argparse.Namespace) -> None:
    """write a list of a store's obsolete files to a new directory and show their sizes"""
    files_df = reclaim(_open_store(args), args.output, args.intermediates_before)
    _show_or_write(
        files_df.groupBy("reason").agg(
            F.count("*").alias("files"), F.sum("bytes").alias("bytes")
        ),
        None,
    )


def _export(args: argparse.Namespace) -> None:
    """write historical data in a time range as export requests"""
    exporting.export_history(
        _open_store(args), args.output, Span(args.start, args.end), args.points
    )


def _widen(args: argparse.Namespace) -> None:
    """pivot gauges into a wide table with one row per label value and tick"""
    span = Span(args.start, args.end)
    exporting.write_wide_table(
        _open_store(args),
        args.output,
        args.gauges,
        args.by,
        span,
        args.step,
        args.max_gap,
    )


def _query(args: argparse.Namespace) -> None:
    """evaluate an expression at a single timestamp"""
    _show_or_write(
        serving.instant_query(_open_store(args), args.expr, args.time),
        args.output,
        exports.write_vector,
    )


def _query_range(args: argparse.Namespace) -> None:
    """evaluate an expression over a time range"""
    points = serving.range_query(
        _open_store(args), args.expr, args.start, args.end, args.step
    )
    _show_or_write(points, args.output, exports.write_matrix)


def _combine(args: argparse.Namespace) -> None:
    """evaluate two expressions over a time range and apply a binary operator to the results"""
    store = _open_store(args)

    def evaluate(expr: str, offset_seconds: int) -> DataFrame:
        start, end = (
            time - timedelta(seconds=offset_seconds) for time in (args.start, args.end)
        )
        return materialize(
            vectors.offset(
                serving.range_query(store, expr, start, end, args.step), offset_seconds
            )
        )

    left = evaluate(args.left, 0)
    right = evaluate(args.right, args.steps_ago * args.step)
    combined = vectors.combine(
        left, right, args.operation, args.on, args.matching, args.ignoring, args.include
    )
    _show_or_write(
        ranking.top_elements(combined, args.top) if args.top else combined, args.output
    )


def _respond(args: argparse.Namespace) -> None:
    """write the JSON response for each panel query in a Parquet table"""
    store = _open_store(args)
    panels = store.spark.read.schema(schemas.PANEL_QUERIES).parquet(
        _require_existing_path(args.panels)
    )
    Dashboard(store.spark, args.output, store).respond(
        panels, f"{args.output}/responses"
    )


def _publish(args: argparse.Namespace) -> None:
    """write the JSON responses of a catalog endpoint"""
    publishing.publish_catalog(
        _open_store(args).series, args.output, args.endpoint, args.arguments
    )


def _series(args: argparse.Namespace) -> None:
    """list the label sets of all metrics, optionally filtered by name"""
    _show_or_write(
        catalog.list_series(_open_store(args).series, args.names), args.output
    )


def _find(args: argparse.Namespace) -> None:
    """find series by label matchers, including negated and regex matchers"""
    store = _open_store(args)
    index = refresh_index(
        store, args.index or make_temp_path(store.spark, INTERMEDIATE)
    )
    matched_df = index.select(store.series, [Matcher(*parts) for parts in args.where])
    _show_or_write(
        matched_df.select("series_id", "name", "type", "labels"), args.output
    )


def _labels(args: argparse.Namespace) -> None:
    """list the label names, or the values of one label"""
    series = _open_store(args).series
    labels_df = (
        catalog.label_values(series, args.label)
        if args.label
        else catalog.label_names(series)
    )
    _show_or_write(labels_df.orderBy("position"), args.output)


def _list(_: argparse.Namespace) -> None:
    """list the built-in queries"""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """run a built-in query on a snapshot"""
    _show_or_write(
        all_queries()[args.name](_get_session(), _require_existing_path(args.snapshot)),
        args.output,
    )


def _get_session() -> SparkSession:
    under_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if under_spark_submit or SparkSession.getActiveSession():
        return configure(SparkSession.builder.getOrCreate())
    return create_local_session()


def _open_store(args: argparse.Namespace) -> Store:
    return Store(_get_session(), _require_existing_path(args.store))


def _consume(args: argparse.Namespace, job: StreamJob) -> None:
    job.start(
        Queue(job.spark, _require_existing_path(args.queue)).stream(), args.every
    ).awaitTermination()


def _require_existing_path(path: str) -> str:
    """Raise if ``path`` does not exist. Streams and stores would read it as empty, hiding a typo."""
    if not FileSystem(_get_session(), path).exists(path):
        raise FileNotFoundError(path)
    return path


def _show_or_write(
    df: DataFrame,
    path: str | None,
    writer: Callable[[DataFrame, str], None] | None = None,
) -> None:
    if path is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif writer is None:
        df.write.parquet(path)
    else:
        writer(df, path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickstone", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="command")
    time_options = {
        "type": datetime.fromisoformat,
        "help": "an ISO time, in UTC unless it says otherwise",
    }
    matcher_options = {
        "nargs": 3,
        "action": "append",
        "metavar": ("LABEL", "{=,!=,=~,!~}", "TEXT"),
    }

    def add_cmd(
        name: str, action: Callable, *positionals: str, output: str | None = None
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for positional in positionals:
            sub.add_argument(positional)
        if output:
            sub.add_argument(
                "--output",
                help=f"write all rows as {output} to this new folder instead of showing some",
            )
        return sub

    collect = add_cmd("collect", _collect, "collector")
    source = collect.add_mutually_exclusive_group(required=True)
    source.add_argument("--requests", help="Parquet file or folder of decoded requests")
    source.add_argument("--bodies", help="Parquet file or folder of posted bodies")
    summarise = add_cmd("summarise", _summarise, "queue", "output")
    summarise.add_argument("--by", default="service_name", help="the label to group by")
    alert = add_cmd("alert", _alert, "queue", "output", "metric")
    alert.add_argument("comparison", choices=vectors.COMPARISONS)
    alert.add_argument("threshold", type=float)
    alert.add_argument(
        "--for",
        dest="held",
        type=int,
        default=0,
        help="seconds that a breach must last",
    )
    alert.add_argument(
        "--stale",
        type=int,
        default=300,
        help="seconds without a point after which an alert expires",
    )
    alert.add_argument("--where", default=[], **matcher_options)
    for windowed in (summarise, alert):
        windowed.add_argument(
            "--window", type=int, default=60, help="seconds per window"
        )
        windowed.add_argument(
            "--grace",
            type=int,
            default=120,
            help="seconds to wait for points after a window's end",
        )
        windowed.add_argument(
            "--ahead",
            type=int,
            default=600,
            help="seconds by which a sender's clock may be ahead",
        )
    watch = add_cmd("watch", _watch, "queue", "output")
    watch.add_argument(
        "--silence",
        type=int,
        default=300,
        help="seconds without a message that raise no alert yet",
    )
    watch.add_argument(
        "--forget",
        type=int,
        default=0,
        help="seconds of silence after which a series counts as gone",
    )
    for streaming in (
        collect,
        add_cmd("work", _work, "queue", "store"),
        summarise,
        alert,
        watch,
    ):
        streaming.add_argument(
            "--every",
            help='keep running, with a batch at this interval, such as "10 seconds"',
        )
    add_cmd("drain", _drain, "queue", "store").add_argument(
        "--messages", required=True, type=int, help="per batch"
    )

    add_cmd("load", _load, "snapshot", "store")
    add_cmd("compact", _compact, "store")
    add_cmd("retain", _retain, "store").add_argument(
        "--before", required=True, **time_options
    )
    add_cmd("delete", _delete, "store", "label", "value")
    add_cmd("drop-labels", _drop_labels, "store").add_argument("labels", nargs="+")
    add_cmd("reclaim", _reclaim, "store", "output").add_argument(
        "--intermediates-before", **time_options
    )
    export = add_cmd("export", _export, "store", "output")
    export.add_argument(
        "--points",
        type=int,
        default=exporting.POINTS_PER_REQUEST,
        help="the most per request",
    )
    widen = add_cmd("widen", _widen, "store", "output")
    widen.add_argument("gauges", nargs="+")
    widen.add_argument(
        "--by", default="service_instance_id", help="the label that makes the rows"
    )
    widen.add_argument(
        "--max-gap",
        type=int,
        default=600,
        help="the longest gap to interpolate, in seconds",
    )

    add_cmd("query", _query, "store", "expr", output="JSON items").add_argument(
        "--time", **time_options
    )
    query_range = add_cmd(
        "query-range", _query_range, "store", "expr", output="JSON items"
    )
    combine = add_cmd("combine", _combine, "store", "left", output="Parquet")
    combine.add_argument(
        "operation",
        choices=[*vectors.OPERATIONS, *vectors.SET_OPERATIONS],
        metavar="operation",
    )
    combine.add_argument("right")
    combine.add_argument(
        "--matching", choices=vectors.MATCHINGS, default=vectors.ONE_TO_ONE
    )
    combine.add_argument(
        "--include", nargs="+", default=[], help="labels to take over from the partner"
    )
    combine.add_argument(
        "--steps-ago",
        type=int,
        default=0,
        help="evaluate the right side so many steps earlier",
    )
    combine.add_argument(
        "--top", type=int, help="keep so many of the highest results at each tick"
    )
    match_group = combine.add_mutually_exclusive_group()
    match_group.add_argument("--on", nargs="*", help="the labels to match on")
    match_group.add_argument(
        "--ignoring", nargs="+", default=[], help="the labels not to match on"
    )
    for range_parser in (export, widen, query_range, combine):
        range_parser.add_argument("--start", required=True, **time_options)
        range_parser.add_argument("--end", required=True, **time_options)
        if range_parser is not export:
            range_parser.add_argument(
                "--step", required=True, type=int, help="seconds between ticks"
            )
    find = add_cmd("find", _find, "store", output="Parquet")
    find.add_argument("--where", required=True, **matcher_options)
    find.add_argument("--index", help="a folder that keeps the index between searches")
    add_cmd("series", _series, "store", output="Parquet").add_argument(
        "names", nargs="*"
    )
    add_cmd("labels", _labels, "store", output="Parquet").add_argument(
        "label", nargs="?"
    )
    add_cmd("respond", _respond, "store", "panels", "output")
    publish = add_cmd("publish", _publish, "store", "output")
    publish.add_argument("endpoint", choices=publishing.ENDPOINTS)
    publish.add_argument(
        "arguments", nargs="*", help="metric names for series, labels for label_values"
    )

    add_cmd("list", _list)
    add_cmd("run", _run, "snapshot", output="Parquet").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser

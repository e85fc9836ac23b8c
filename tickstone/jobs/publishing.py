"""Publish the catalog as responses for the series, label-names and label-values endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.operators import catalog
from tickstone.sources.responses import read_responses, write_responses

SERIES_ENDPOINT = "series"
LABELS_ENDPOINT = "labels"
VALUES_ENDPOINT = "label_values"
ENDPOINTS = (SERIES_ENDPOINT, LABELS_ENDPOINT, VALUES_ENDPOINT)

_KEYS = ["endpoint", "argument"]


def publish_catalog(
    series: DataFrame, folder: str, endpoint: str, arguments: Sequence[str] = ()
) -> None:
    """Write an endpoint's responses to a new folder; see :mod:`tickstone.sources.responses`.

    ``series`` takes metric names and writes one response, keyed by the argument ``match`` (``all`` if there are none).
    ``label_values`` takes label names (default: all in use) and writes one response per label. ``labels`` takes
    no arguments. Unknown metric names and labels produce a successful response with an empty list.
    """

    def build_requests(*values: str) -> DataFrame:
        return series.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(sorted(set(values))))
        )

    if endpoint == SERIES_ENDPOINT:
        argument = "match" if arguments else "all"
        labels_json = F.to_json(labels.with_name("labels", labels.shown_name()))
        requests = build_requests(argument)
        elements = catalog.list_series(series, arguments).select(
            F.lit(argument), F.xxhash64(labels_json), labels_json
        )
    elif endpoint == LABELS_ENDPOINT:
        requests = build_requests("")
        elements = catalog.label_names(series).select(
            F.lit(""), "position", _to_json_string("label")
        )
    elif endpoint == VALUES_ENDPOINT:
        requests = (
            build_requests(*arguments)
            if arguments
            else catalog.label_names(series).select("label")
        )
        elements = catalog.label_values(series, *arguments).select(
            "label", "position", _to_json_string("label_value")
        )
    else:
        raise ValueError(
            f"unknown endpoint {endpoint!r}; choose from {list(ENDPOINTS)}"
        )
    endpoint_cols = {"endpoint": F.lit(endpoint)}
    envelope_cols = {
        "opening": F.lit('{"status":"success","data":['),
        "closing": F.lit("]}"),
    }
    envelopes = requests.toDF("argument").withColumns(endpoint_cols | envelope_cols)
    write_responses(
        envelopes,
        elements.toDF("argument", "rank", "text").withColumns(endpoint_cols),
        _KEYS,
        folder,
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response element, with its ``status`` and either a series' ``labels`` or a numbered ``entry``."""
    is_series = F.col("endpoint") == SERIES_ENDPOINT
    return read_responses(spark, folder, _KEYS).select(
        *_KEYS,
        F.get_json_object("envelope", "$.status").alias("status"),
        F.when(~is_series, F.col("position")).alias("position"),
        F.when(~is_series, F.parse_json("element").cast("string")).alias("entry"),
        F.when(is_series, F.from_json("element", "map<string, string>")).alias(
            "labels"
        ),
    )


def _to_json_string(col_name: str) -> Column:
    return F.to_json(F.col(col_name).cast("variant"))

"""Dashboard query serving and end-to-end ingestion of export requests into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.labels import fingerprint, shown_name
from tickstone.jobs.collector import Collector
from tickstone.jobs.worker import store_messages
from tickstone.operators.panel_queries import validate_queries
from tickstone.operators.selection import MetricTables
from tickstone.operators.serving import execute_queries
from tickstone.session import materialize
from tickstone.sources import exports
from tickstone.sources.responses import read_responses, write_responses
from tickstone.sources.store import Store
from tickstone.sources.table import Table

REJECTED_QUERIES_SCHEMA = "query_id bigint, asked_at timestamp, endpoint string, expr string, refusal string, fault string"


class Dashboard:
    """Runs panel queries against ``metrics`` and logs rejected queries to the ``refusals`` table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, metrics: MetricTables) -> None:
        self.metrics = metrics
        self.refusals = Table(spark, f"{folder}/refusals", REJECTED_QUERIES_SCHEMA)

    def refresh(self, queries: DataFrame) -> DataFrame:
        """Return the data points for all valid queries. A rejected query does not affect the others."""
        return execute_queries(self.metrics, self._check(queries))

    def respond(self, queries: DataFrame, folder: str) -> None:
        """Write every panel's JSON response, with its ``http_status`` and ``warnings``, to a new folder.

        Responses are stored in chunks keyed by ``query_id``; see :mod:`tickstone.sources.responses`.
        """
        validated = self._check(queries)
        is_instant = F.col("instant")
        results = execute_queries(self.metrics, validated)
        points = materialize(
            results.join(validated.select("query_id", is_instant), "query_id")
        )
        vectors = exports.serialize_vector_items(
            points.where(is_instant).withColumn("name", shown_name()), "query_id"
        )
        vectors = vectors.withColumns(
            {"rank": fingerprint(F.col("text")), "part": F.lit(0)}
        )
        items = vectors.unionByName(
            exports.serialize_matrix_chunks(points.where(~is_instant), "query_id")
        )

        result_type = F.when(is_instant, "vector").otherwise("matrix")
        success_prefix = F.format_string(
            '{"status":"success","data":{"resultType":"%s","result":[', result_type
        )
        prefix = F.nvl2(
            "refusal",
            F.to_json(F.struct(F.col("refusal").alias("detail"))),
            success_prefix,
        ).alias("opening")
        suffix = F.nvl2("refusal", F.lit(""), F.lit("]}}")).alias("closing")
        envelopes = validated.select(
            "query_id", "http_status", "warnings", "fault", prefix, suffix
        )
        write_responses(envelopes, materialize(items), ["query_id"], folder)

    def _check(self, queries: DataFrame) -> DataFrame:
        validated = materialize(validate_queries(self.metrics, queries))
        self.refusals.append(validated.where(F.col("refusal").isNotNull()))
        return validated


def read_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :meth:`Dashboard.respond`, one row per item with its ``name``, ``labels`` and ``samples``."""
    json_paths = {
        "status": "$.status",
        "result_type": "$.data.resultType",
        "detail": "$.detail",
    }
    envelope_cols = (
        F.get_json_object("envelope", path).alias(name)
        for name, path in json_paths.items()
    )
    items = exports.parse_items(read_responses(spark, folder, ["query_id"]), "element")
    return items.select(
        "query_id",
        "http_status",
        *envelope_cols,
        "warnings",
        "name",
        "labels",
        "samples",
    )


def ingest(requests: DataFrame, folder: str, token: str) -> Store:
    """Run requests through the collector, queue and worker in ``folder`` and return the store.

    ``token`` is the idempotency key for these requests: a retry completes the first call without adding duplicates.
    """
    spark = requests.sparkSession
    collector = Collector(spark, folder)
    store = Store(spark, f"{folder}/store")
    collector.collect_requests(requests, token)
    store_messages(store, collector.queue.messages.read(token))
    return store

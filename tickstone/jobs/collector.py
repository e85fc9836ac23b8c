"""Convert export requests to queue messages and record a receipt for each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstone.functions.columns import or_zero
from tickstone.functions.numbers import finite_sum
from tickstone.operators.messages import serialize_message
from tickstone.operators.requests import (
    decode_and_validate_bodies,
    validate_requests,
    flatten_points,
    supported_body,
)
from tickstone.schemas import METRIC_TYPES
from tickstone.session import cached
from tickstone.sources.queue import Queue
from tickstone.sources.table import Table

RECEIPTS_SCHEMA = (
    "request_id bigint, received_at timestamp, status int, reason string, received bigint, "
    "counter_points bigint, gauge_points bigint, histogram_points bigint, label_count bigint, "
    "value_total double"
)


class Collector:
    """A collector that stores its ``queue`` and ``receipts`` under ``base_path``.

    Points are published in order of request ID, then position within the request, because the worker
    takes a series' type, unit and description from its first message.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.queue = Queue(spark, f"{base_path}/queue")
        self.receipts = Table(
            spark, f"{base_path}/receipts", RECEIPTS_SCHEMA, "received_at"
        )

    def collect_requests(
        self, requests: DataFrame, token: str | None = None
    ) -> DataFrame:
        """Publish decoded export requests and return their receipts. Idempotent for a given ``token``."""
        return self._publish(
            validate_requests(_in_order(requests, "request_id")), token
        )

    def collect_bodies(self, bodies: DataFrame, token: str | None = None) -> DataFrame:
        """Publish raw request bodies and return their receipts. Idempotent for a given ``token``."""
        return self._publish(
            decode_and_validate_bodies(
                _in_order(bodies.withColumn("body", supported_body()), "body_id")
            ),
            token,
        )

    def _publish(self, validated_df: DataFrame, token: str | None) -> DataFrame:
        with cached(flatten_points(validated_df, keep_empty=True)) as points:
            points_to_publish = points.where(F.col("point_no").isNotNull())
            self.queue.publish(
                points_to_publish.select(serialize_message().alias("data")), token
            )
            return self.receipts.append(_build_receipts(points), token)


def _in_order(requests: DataFrame, id_column: str) -> DataFrame:
    """Sort requests by ID before flattening, while the data is still compact. Later steps preserve this order."""
    return requests.repartitionByRange(id_column).sortWithinPartitions(id_column)


def _build_receipts(points: DataFrame) -> DataFrame:
    return points.groupBy("request_id", "received_at", "status", "reason").agg(
        F.count("point_no").alias("received"),
        *(
            F.count_if(F.col("type") == metric_type).alias(f"{metric_type}_points")
            for metric_type in METRIC_TYPES
        ),
        or_zero(F.sum(F.array_size(F.map_keys("labels")))).alias("label_count"),
        finite_sum("value").alias("value_total"),
    )

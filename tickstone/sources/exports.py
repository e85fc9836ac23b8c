"""Read and write results as JSON lines in the Prometheus HTTP API item format used by dashboards.

Each sample is a pair of a numeric timestamp in epoch seconds and a string value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstone.functions import labels
from tickstone.functions.times import MICROS, floor_div
from tickstone.operators.ordering import with_row_number

SAMPLES_PER_CHUNK = 4096

_SECONDS_TYPE = "decimal(19,6)"


def serialize_vector_items(points: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and the JSON ``text`` of each point, given its ``name``, ``labels``, ``tick`` and ``value``."""
    return points.select(
        *keys, _item("value", _serialize_sample(F.col("tick"), F.col("value")))
    )


def serialize_matrix_items(series: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and one JSON ``text`` per ``name`` and ``labels``, given :func:`collect_samples` output.

    Samples are sorted by time, then value. Item size is bounded by the number of query ticks.
    """
    samples = F.flatten(F.collect_list("samples"))
    items = series.groupBy(*keys, "name", labels.label_set("labels").alias("labels"))
    items = items.agg(F.sort_array(samples).alias("samples")).withColumn(
        "labels", F.map_from_entries("labels")
    )
    return items.select(
        *keys, _item("values", F.concat(F.lit("["), _serialize_samples(), F.lit("]")))
    )


def serialize_matrix_chunks(
    points: DataFrame, *keys: str, chunk_size: int = SAMPLES_PER_CHUNK
) -> DataFrame:
    """Serialize points as matrix items in chunks of at most ``chunk_size`` samples, so no task buffers a whole item.

    Returns ``keys``, a ``rank`` identifying the item, the zero-based chunk index ``part`` and its ``text``. Joining
    an item's chunks with commas in ``part`` order gives the same JSON as :func:`serialize_matrix_items`.
    """
    item_keys = [*keys, "name", "labels"]
    part = F.col("part")
    keyed_points = points.select(
        *keys, "name", labels.label_set("labels").alias("labels"), "tick", "value"
    )
    chunks = (
        with_row_number(keyed_points, item_keys, ["tick", "value"])
        .groupBy(*item_keys, floor_div(F.col("position") - 1, chunk_size).alias("part"))
        .agg(F.sort_array(collect_samples()).alias("samples"))
        .withColumn("is_last", part == F.max(part).over(Window.partitionBy(*item_keys)))
        .withColumn("rank", labels.fingerprint(F.col("name"), F.col("labels")))
        .withColumn("labels", F.map_from_entries("labels"))
    )
    prefix = F.when(part == 0, F.concat(_build_item_prefix("values"), F.lit("[")))
    text = F.concat_ws("", prefix, _serialize_samples(), F.when(F.col("is_last"), "]}"))
    return chunks.select(*keys, "rank", part, text.alias("text"))


def write_vector(points: DataFrame, folder: str) -> None:
    """Write the output of :func:`serialize_vector_items` to a new directory."""
    serialize_vector_items(points).write.text(folder)


def write_matrix(series: DataFrame, folder: str) -> None:
    """Write one line per matrix item to a new directory, given :func:`collect_samples` output or individual points.

    With individual points, item size is unlimited because each line is written one chunk at a time.
    """
    if "samples" in series.columns:
        serialize_matrix_items(series).write.text(folder)
        return
    sorted_chunks = (
        serialize_matrix_chunks(series)
        .repartition("rank")
        .sortWithinPartitions("rank", "part")
    )
    separator = F.when(F.col("text").endswith("}"), "\n").otherwise(",")
    sorted_chunks.select(F.concat("text", separator)).write.text(folder, lineSep=" ")


def collect_samples() -> Column:
    """Aggregate the ``tick`` and ``value`` of a series' points on the query grid into a ``samples`` array."""
    return F.collect_list(F.struct("tick", "value")).alias("samples")


def read_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_vector` as ``name``, ``labels``, ``tick`` and ``value``."""
    items = spark.read.schema("metric map<string, string>, value array<string>").json(
        folder
    )
    return items.select(
        *_extract_name_and_labels(), _parse_sample(F.col("value")).alias("sample")
    ).select("name", "labels", "sample.*")


def read_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_matrix` as ``name``, ``labels`` and ``samples``."""
    items = spark.read.schema(
        "metric map<string, string>, values array<array<string>>"
    ).json(folder)
    return items.select(
        *_extract_name_and_labels(),
        F.transform("values", _parse_sample).alias("samples"),
    )


def parse_items(df: DataFrame, column: str) -> DataFrame:
    """Parse a JSON column of vector or matrix items, adding ``name``, ``labels`` and ``samples`` columns."""
    item = F.from_json(
        column,
        "metric map<string, string>, value array<string>, values array<array<string>>",
    )
    pairs = F.when(F.col("value").isNotNull(), F.array("value")).otherwise(
        F.col("values")
    )
    parsed = df.withColumn("_item", item).select(*df.columns, "_item.*")
    return parsed.select(
        *df.columns,
        *_extract_name_and_labels(),
        F.transform(pairs, _parse_sample).alias("samples"),
    )


def _item(field_name: str, json_text: Column) -> Column:
    return F.concat(_build_item_prefix(field_name), json_text, F.lit("}")).alias("text")


def _build_item_prefix(field_name: str) -> Column:
    return F.concat(
        F.lit('{"metric":'),
        F.to_json(labels.with_name("labels", F.col("name"))),
        F.lit(f',"{field_name}":'),
    )


def _serialize_samples() -> Column:
    return F.array_join(
        F.transform(
            "samples", lambda sample: _serialize_sample(sample["tick"], sample["value"])
        ),
        ",",
    )


def _serialize_sample(tick: Column, value: Column) -> Column:
    """Build a sample's JSON manually, because ``to_json`` cannot mix a number and a string in one array."""
    epoch_us = F.unix_micros(tick)
    whole_seconds = F.call_function("div", epoch_us, F.lit(MICROS)).cast("string")
    decimal_seconds = (
        (epoch_us.cast("decimal(19,0)") / MICROS).cast(_SECONDS_TYPE).cast("string")
    )
    seconds = F.when(epoch_us % MICROS == 0, whole_seconds).otherwise(decimal_seconds)
    return F.concat(F.lit("["), seconds, F.lit(',"'), value.cast("string"), F.lit('"]'))


def _extract_name_and_labels() -> list[Column]:
    name = F.col("metric")[labels.NAME_LABEL]
    return [
        name.alias("name"),
        labels.without("metric", labels.NAME_LABEL).alias("labels"),
    ]


def _parse_sample(pair: Column) -> Column:
    tick = F.timestamp_seconds(pair[0].cast(_SECONDS_TYPE))
    return F.struct(tick.alias("tick"), pair[1].cast("double").alias("value"))

"""Cluster time series by shape, independent of their absolute level."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstone.functions.numbers import is_finite
from tickstone.functions.times import MICROS, epoch_us, floor_div
from tickstone.operators.selection import between
from tickstone.session import materialize

_SEED = 1
_MAX_ITERATIONS = 50
# Profiles have unit variance, so centroids that move less than this have effectively converged.
_CONVERGENCE_TOLERANCE = 0.02


def build_normalized_profiles(
    samples: DataFrame, start: datetime, parts: int, part_seconds: int, min_span: float
) -> DataFrame:
    """Return each series' ``profile`` (z-normalized means of consecutive time buckets) and mean ``level``.

    Series are excluded if they have an empty bucket, if the range of their means is below ``min_span``,
    or if their values are so large that the variance overflows.
    """
    start_us = epoch_us(start)
    part_us = part_seconds * MICROS
    means = (
        between(samples, start_us, start_us + parts * part_us - 1)
        .groupBy(
            "series_id",
            floor_div(F.unix_micros("time") - start_us, part_us).alias("part"),
        )
        .agg(F.avg("value").alias("mean"))
    )
    series_stats = means.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "mean")))["mean"].alias("means"),
        F.avg("mean").alias("level"),
        F.stddev_pop("mean").alias("deviation"),
    )
    value_range = F.array_max("means") - F.array_min("means")
    valid_series = series_stats.where(
        (F.size("means") == parts) & (value_range >= min_span) & is_finite("deviation")
    )
    z_scores = F.transform(
        "means", lambda mean: (mean - F.col("level")) / F.col("deviation")
    )
    return valid_series.select("series_id", "level", z_scores.alias("profile"))


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign each profile a zero-based k-means ``cluster``. No cluster is empty, given enough distinct profiles."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The default solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters,
        predictionCol="cluster",
        solver="row",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    clustered = k_means.fit(vectors).transform(vectors).drop("features")
    assigned_clusters = clustered.agg(F.collect_set("cluster")).first()[0]
    for empty_cluster in sorted(set(range(clusters)) - set(assigned_clusters)):
        clustered = _reassign_farthest_profile(clustered, empty_cluster)
    return clustered


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return the size (``members``) and centroid (``mean_profile``) of each ``cluster``."""
    exploded = clustered.select(
        "cluster", F.posexplode("profile").alias("part", "value")
    )
    means = exploded.groupBy("cluster", "part").agg(
        F.avg("value").alias("mean"), F.count("*").alias("members")
    )
    ordered = F.sort_array(F.collect_list(F.struct("part", "mean")))
    return means.groupBy("cluster").agg(
        F.max("members").alias("members"), ordered["mean"].alias("mean_profile")
    )


def distance(left_column: str, right_column: str) -> Column:
    """Return the Euclidean distance between two profiles."""
    squared_diffs = F.zip_with(
        left_column, right_column, lambda left, right: (left - right) * (left - right)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _reassign_farthest_profile(clustered: DataFrame, new_cluster: int) -> DataFrame:
    """Move the profile farthest from its centroid, along with its duplicates, to ``new_cluster``.

    Only clusters with more than one distinct profile are considered.
    """
    splittable = (
        clustered.groupBy("cluster")
        .agg((F.min("profile") != F.max("profile")).alias("mixed"))
        .where("mixed")
    )
    candidates = clustered.join(
        F.broadcast(mean_profiles(clustered).join(splittable, "cluster")), "cluster"
    )
    farthest = candidates.agg(
        F.max_by("profile", distance("profile", "mean_profile"))
    ).scalar()
    updated_cluster = F.when(F.col("profile") == farthest, new_cluster).otherwise(
        F.col("cluster")
    )
    return materialize(clustered.withColumn("cluster", updated_cluster))

"""Cluster symbols by their intraday trading activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.market import SESSION_MINUTES
from minutebars.session import materialize

HOURS = range(SESSION_MINUTES.start // 60, SESSION_MINUTES.stop // 60)


def hourly_profiles(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Return the fraction of each symbol's bars in each session hour as a ``profile`` array."""
    hour = F.hour("date")
    fractions = F.array(
        *(F.count_if(hour == session_hour) / F.count("*") for session_hour in HOURS)
    )
    return (
        bars.filter(hour.between(HOURS[0], HOURS[-1]))
        .groupBy("symbol")
        .agg(fractions.alias("profile"), F.count("*").alias("bar_count"))
        .filter(F.col("bar_count") >= min_bars)
        .drop("bar_count")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its ``distance`` from the cluster centroid."""
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        clustered = points.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
        clustered = kmeans.fit(points).transform(points)

    dims = range(len(HOURS))
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("profile")[dim]) for dim in dims)).alias("centre")
    )
    squared_distance = sum(
        (F.col("profile")[dim] - F.col("centre")[dim]) ** 2 for dim in dims
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of symbols.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "symbol", "profile", "cluster_id", F.sqrt(squared_distance).alias("distance")
    )

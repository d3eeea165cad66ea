"""Dense clusters of stations, and how much of each is saturated at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.operators.spatial import candidate_pairs


def smallest_reachable(links: DataFrame, keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``label``, the smallest node it can reach over links a - b (given both ways).

    Every node takes the smallest label next to it, then that node's own label: labels travel twice as far each
    round, so a chain of a thousand nodes takes about ten. ``keep`` stores a round's table under a name.
    """
    labels, step = keep("labels_0", links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))), 0
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step += 1
        rounds = keep(f"labels_{step}", best.join(further, "near").select(
            "node", F.col("far").alias("label"), (F.col("far") != F.col("label")).alias("moved")))
        if rounds.where("moved").isEmpty():
            return rounds.select("node", "label")
        labels = rounds.select("node", "label")


def cluster_members(stations: DataFrame, keep: Callable[[str, DataFrame], DataFrame], radius_km: float = 3.0,
                    min_neighbors: int = 4) -> DataFrame:
    """Every station with ``is_core`` and ``cluster_id``, null outside clusters.

    Stations with ``min_neighbors`` others within ``radius_km`` are cores; near cores share a cluster, named by its
    smallest one; other stations join that of their nearest core.
    """
    near = keep("near", candidate_pairs(stations, radius_km).select(
        F.col("focal_station_id").alias("a"), F.col("neighbor_station_id").alias("b"), F.col("_distance").alias("distance")))
    cores = keep("cores", near.groupBy("a").count().where(F.col("count") >= min_neighbors).select("a"))
    to_core = near.join(cores.withColumnRenamed("a", "b"), "b", "left_semi")
    labels = smallest_reachable(keep("links", to_core.join(cores, "a", "left_semi").select("a", "b")), keep)
    alone = cores.join(labels, F.col("a") == F.col("node"), "left_anti").select(F.col("a").alias("node"), F.col("a").alias("label"))
    labels = labels.unionByName(alone)
    nearest = to_core.join(cores, "a", "left_anti").groupBy(F.col("a").alias("station_id")).agg(
        F.min(F.struct("distance", "b")).alias("_nearest")).select("station_id", F.col("_nearest.b").alias("node"))
    homes = cores.select(F.col("a").alias("station_id"), F.col("a").alias("node"), F.lit(True).alias("is_core")).unionByName(
        nearest.withColumn("is_core", F.lit(False)))
    placed = homes.join(labels, "node").select("station_id", "is_core", F.col("label").alias("cluster_id"))
    return stations.select("station_id").join(placed, "station_id", "left").select(
        "station_id", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster_id")


def cluster_saturation(members: DataFrame, util: DataFrame, threshold: float = 80.0) -> DataFrame:
    """``members`` with their cluster's size, and its largest saturated share of a slot with the earliest such slot."""
    placed = members.where("cluster_id is not null")
    sizes = placed.groupBy("cluster_id").agg(F.count("*").alias("cluster_stations"))
    hot = util.where(F.col("utilization_pct") >= threshold).join(placed, "station_id").groupBy("cluster_id", "timestamp_15min").count()
    peaks = hot.groupBy("cluster_id").agg(F.min(F.struct((-F.col("count")).alias("n"), "timestamp_15min")).alias("_peak"))
    clusters = sizes.join(peaks, "cluster_id", "left").select(
        "cluster_id", "cluster_stations", F.coalesce(-F.col("_peak.n") / F.col("cluster_stations"), F.lit(0.0)).alias("peak_saturation"),
        F.col("_peak.timestamp_15min").alias("peak_at"))
    return members.join(clusters, "cluster_id", "left").select(
        "station_id", "is_core", "cluster_id", "cluster_stations", "peak_saturation", "peak_at")

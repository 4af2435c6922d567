"""Nearest-neighbour search, neighbourhood statistics and spatial clustering of map points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from zoneload.config import HIGH
from zoneload.functions.scoring import is_high_impact
from zoneload.operators.proximity import (
    POSITION_COLUMNS,
    cluster_by_distance,
    find_nearest_neighbours,
    sum_within_radius,
)
from zoneload.operators.reuse import materialize
from zoneload.plans.maps.markers import read_map_points


def find_relief_options(
    points: DataFrame, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Find the ``k`` nearest Moderate points within ``radius_km`` of each Critical or Extreme point."""
    points = materialize(points.select("pincode", *POSITION_COLUMNS, "z_score"))
    high_impact_points = points.filter(is_high_impact(col("z_score")))
    relief_candidates = points.filter(col("z_score") < HIGH.lowest_z).toDF(
        "relief_pincode", *POSITION_COLUMNS, "relief_z"
    )
    return (
        find_nearest_neighbours(
            high_impact_points, relief_candidates, "relief_pincode", k, radius_km
        )
        .join(high_impact_points, POSITION_COLUMNS)
        .select("pincode", "position", "relief_pincode", "distance_km", "relief_z")
    )


def compute_neighbourhood_stats(
    points: DataFrame, radius_km: float = 15.0
) -> DataFrame:
    """Compute each point's neighbour count, mean neighbour z-score and a ``pattern`` label based on both z-scores."""
    points = materialize(points.select("pincode", *POSITION_COLUMNS, "z_score"))
    z_score = col("z_score")
    neighbourhood_totals = sum_within_radius(
        points, points, radius_km, in_reach=lit(1), z_sum=z_score
    )
    is_hot = z_score >= HIGH.lowest_z
    is_neighbourhood_hot = col("neighbour_z") >= HIGH.lowest_z
    pattern = (
        when(col("neighbours") == 0, "alone")
        .when(is_hot & is_neighbourhood_hot, "hot_region")
        .when(is_hot, "hot_spot")
        .when(is_neighbourhood_hot, "cool_spot")
        .otherwise("calm")
    )
    return (
        points.join(neighbourhood_totals, POSITION_COLUMNS)
        .withColumn("neighbours", col("in_reach") - 1)
        .withColumn("neighbour_z", try_divide(col("z_sum") - z_score, "neighbours"))
        .select(
            "pincode", z_score, "neighbours", "neighbour_z", pattern.alias("pattern")
        )
    )


def cluster_stressed_regions(points: DataFrame, link_km: float = 20.0) -> DataFrame:
    """Cluster points in the High tier or above, using single linkage with a distance threshold of ``link_km``."""
    stressed_points = materialize(
        points.filter(col("z_score") >= HIGH.lowest_z).select(
            "pincode", *POSITION_COLUMNS, "EMA_i"
        )
    )
    members = materialize(cluster_by_distance(stressed_points, "pincode", link_km))
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("EMA_i").alias("cluster_ema")
    )
    return members.join(cluster_stats, "cluster_id").select(
        "pincode", "cluster_id", "cluster_size", "cluster_ema"
    )


def nearest_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest nearby well-served pincodes that could absorb demand from each overloaded pincode."""
    return find_relief_options(read_map_points(spark, data_dir))


def neighbourhood_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish isolated hot spots, whose neighbours can absorb demand, from those in high-load regions."""
    return compute_neighbourhood_stats(read_map_points(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring high-load pincodes into regions for joint planning."""
    return cluster_stressed_regions(read_map_points(spark, data_dir))

"""Cluster pincodes by their mix of services and age groups, independent of volume."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from zoneload.config import SERVICES
from zoneload.functions.combine import sum_columns
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import build_service_aggregates, read_records
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.exports import write_parquet

PROFILE_COLUMNS = [column for _, _, column in SERVICES]

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
_SEEDS = (1, 2, 3)


def build_service_profiles(records: DataFrame) -> DataFrame:
    """Compute each pincode's total ``people`` and each service's share of it. Negative sums are clipped to 0."""
    return (
        records.groupBy("pincode")
        .agg(*build_service_aggregates())
        .withColumns({name: greatest(name, lit(0.0)) for name in PROFILE_COLUMNS})
        .withColumn("people", sum_columns(map(col, PROFILE_COLUMNS)))
        .filter(col("people") > 0)
        .withColumns({name: col(name) / col("people") for name in PROFILE_COLUMNS})
    )


def assign_segments(profiles: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster the profiles with k-means and add the zero-based cluster ID as ``segment``."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    vectors = VectorAssembler(
        inputCols=PROFILE_COLUMNS, outputCol="features"
    ).transform(profiles)
    # The block solver fails when there are fewer distinct profiles than segments.
    estimators = (
        KMeans(k=n_segments, seed=seed, solver="row", predictionCol="segment")
        for seed in _SEEDS
    )
    fit_tasks = (partial(estimator.fit, vectors) for estimator in estimators)
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Compute each segment's pincode count and centroid (mean profile)."""
    means = (avg(name).alias(f"mean_{name}") for name in PROFILE_COLUMNS)
    return assignments.groupBy("segment").agg(count("*").alias("pincodes"), *means)


def with_centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each pincode's segment and its Euclidean distance from that segment's centroid."""
    distance = sqrt(
        sum_columns(
            F.pow(col(name) - col(f"mean_{name}"), 2) for name in PROFILE_COLUMNS
        )
    )
    return assignments.join(centroids, "segment").select(
        "pincode", "people", "segment", distance.alias("distance")
    )


def demand_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster pincodes into five segments by service demand, and write a summary of each segment."""
    assignments = assign_segments(build_service_profiles(read_records(spark, data_dir)))
    return with_centroid_distances(
        assignments,
        write_parquet(
            describe_segments(assignments),
            f"{resolve_output_folder(spark, out_dir)}/segments",
        ),
    )

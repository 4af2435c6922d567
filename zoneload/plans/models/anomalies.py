"""Detect pincodes with an anomalous mix of feed loads, even when their total load is normal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, lit, sqrt

from zoneload.config import FEEDS, STANDARD_MODEL, LoadModel
from zoneload.functions.combine import sum_columns
from zoneload.functions.scoring import NOISE_RATIO, damped_load
from zoneload.operators.reuse import materialize
from zoneload.plans.scoring.scores import monthly_load

FEED_LOAD_COLUMNS = [f"{feed.name}_load" for feed in FEEDS]


def compute_feed_loads(
    monthly_loads: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute each feed's contribution to ``EMA_i`` per pincode."""
    demands = (col(feed.score_total) * model.feed_weights[feed.name] for feed in FEEDS)
    load_exprs = (
        F.sum(damped_load(demand, col("Nt"), model) * col("Wt")) for demand in demands
    )
    return monthly_loads.groupBy("pincode").agg(
        *(expr.alias(name) for expr, name in zip(load_exprs, FEED_LOAD_COLUMNS))
    )


def mahalanobis_distance(df: DataFrame, columns: list[str]) -> Column:
    """Return each row's Mahalanobis distance over ``columns``, or null if their population covariance is singular.

    Singularity is checked on the correlation matrix, so it does not depend on the columns' units.
    """
    means, covariances = df.agg(
        array(*map(avg, columns)),
        array(
            *(array(*(covar_pop(row, column) for column in columns)) for row in columns)
        ),
    ).first()
    null_distance = lit(None).cast("double")
    if None in means:
        return null_distance
    stddevs = np.sqrt(np.diag(covariances))
    if (stddevs <= NOISE_RATIO * np.abs(means)).any():
        return null_distance
    eigenvalues, eigenvectors = np.linalg.eigh(covariances / np.outer(stddevs, stddevs))
    if eigenvalues.min() <= NOISE_RATIO:
        return null_distance
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centred = [col(name) - mean for name, mean in zip(columns, means)]
    whitened = (
        sum_columns(value * weight for value, weight in zip(centred, weights))
        for weights in whitening.tolist()
    )
    return sqrt(sum_columns(F.pow(component, 2) for component in whitened))


def detect_feed_mix_anomalies(
    loads: DataFrame, distance_threshold: float = 4.0
) -> DataFrame:
    """Add the Mahalanobis ``distance`` and an ``is_anomaly`` flag to the output of :func:`compute_feed_loads`."""
    loads = materialize(loads)
    return loads.withColumn(
        "distance", mahalanobis_distance(loads, FEED_LOAD_COLUMNS)
    ).withColumn(
        "is_anomaly", coalesce(col("distance") >= distance_threshold, lit(False))
    )


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pincodes with an unusual combination of enrolment, biometric and demographic load."""
    return detect_feed_mix_anomalies(compute_feed_loads(monthly_load(spark, data_dir)))

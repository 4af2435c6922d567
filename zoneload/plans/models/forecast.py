"""Forecast each pincode's load one month ahead.

A single linear model is pooled across all pincodes, so those with little history benefit from the others' data. It
combines short- and long-term load features and is trained on all earlier months. Training minimises Huber loss by
iteratively reweighted least squares (IRLS), because a few outlier months would dominate ordinary least squares. A ridge
penalty shrinks the forecast towards the three-month moving average, and has less effect as the training set grows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from zoneload.config import REPORTING_PERIOD, Period
from zoneload.functions.combine import sum_columns
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import read_records
from zoneload.plans.scoring.scores import calendar_loads
from zoneload.session import resolve_output_folder
from zoneload.sources.exports import report_totals

_LOOKBACK_MONTHS = 12
_FEATURES = (
    "last_load",
    "mean_of_3",
    "mean_of_6",
    "mean_of_12",
    "median_of_5",
    "level_if_reporting",
)
_PRIOR_WEIGHTS = np.array([float(name == "mean_of_3") for name in _FEATURES])
# Ridge penalty strength and Huber threshold, both in units of the prior's mean absolute error.
_PENALTY, _SMALL_ERROR = 10.0, 0.5
# The fit has converged once an iteration reduces the cost by no more than this fraction.
_TOLERANCE = 1e-5


def build_forecast_examples(loads: DataFrame, month_index: int) -> DataFrame:
    """Build one example per pincode and ``target`` month up to ``month_index``, labelled with ``actual_load``.

    Features cover the preceding 12 months. Every pincode with an earlier record gets a row for ``month_index``.
    Training months that follow a year without records can be omitted: all their features are 0, so they cannot affect
    a model without an intercept.
    """
    history = loads.filter(col("month_no") <= month_index)
    target_months = sequence(
        col("month_no"), least(col("month_no") + _LOOKBACK_MONTHS, lit(month_index))
    )
    lag = col("target") - col("month_no")
    actual, *lagged_loads = (
        col(f"lag_{months}") for months in range(_LOOKBACK_MONTHS + 1)
    )
    means = {
        f"mean_of_{months}": sum_columns(lagged_loads[:months]) / months
        for months in (3, 6, 12)
    }
    return (
        history.repartition("pincode")
        .withColumn(
            "target", explode(array_union(target_months, array(lit(month_index))))
        )
        .groupBy("pincode", "target")
        .agg(
            bool_or(lag > 0).alias("has_history"),
            *(
                F.sum(when(lag == months, col("load")).otherwise(0.0)).alias(
                    f"lag_{months}"
                )
                for months in range(_LOOKBACK_MONTHS + 1)
            ),
        )
        .filter("has_history")
        .withColumns(
            {
                "actual_load": actual,
                "last_load": lagged_loads[0],
                **means,
                "median_of_5": sort_array(array(*lagged_loads[:5]))[2],
                "level_if_reporting": when(
                    lagged_loads[0] != 0, means["mean_of_12"]
                ).otherwise(0.0),
            }
        )
        .select("pincode", "target", "actual_load", *_FEATURES)
    )


def _weighted_feature_sum(weights: np.ndarray) -> Column:
    return sum_columns(
        col(name) * float(weight) for name, weight in zip(_FEATURES, weights)
    )


def fit_forecast(train_df: DataFrame) -> Column:
    """Fit a Huber regression with a ridge penalty and return the forecast as a column expression.

    Each iteration aggregates the weighted feature products in Spark and collects only those sums to the driver. The
    cost is convex and never increases between iterations, so the fit converges to its minimum.
    """
    actual = col("actual_load")
    n_features = len(_FEATURES)
    error_scale = (
        train_df.agg(
            avg(F.abs(actual - _weighted_feature_sum(_PRIOR_WEIGHTS)))
        ).first()[0]
        or 1.0
    )
    scaled = [col(name) / error_scale for name in (*_FEATURES, "actual_load")]
    weights, cost = _PRIOR_WEIGHTS, np.inf
    while True:
        error = F.abs(actual - _weighted_feature_sum(weights)) / error_scale
        clipped = greatest(error, lit(_SMALL_ERROR))
        weighted_df = train_df.withColumns(
            {"weight": 1 / clipped, "loss": (error * error / clipped + clipped) / 2}
        )
        products = (
            F.sum(col("weight") * left * right)
            for left, right in combinations_with_replacement(scaled, 2)
        )
        loss, *sums = (
            value or 0.0 for value in weighted_df.agg(F.sum("loss"), *products).first()
        )
        moments = np.zeros((n_features + 1, n_features + 1))
        moments[np.triu_indices_from(moments)] = moments.T[
            np.triu_indices_from(moments)
        ] = sums
        previous_cost = cost
        cost = loss + _PENALTY / 2 * np.sum((weights - _PRIOR_WEIGHTS) ** 2)
        regularised_gram = moments[:-1, :-1] + _PENALTY * np.eye(n_features)
        weights = np.linalg.solve(
            regularised_gram, moments[-1, :-1] + _PENALTY * _PRIOR_WEIGHTS
        )
        if not previous_cost - cost > _TOLERANCE * cost:
            return greatest(_weighted_feature_sum(weights), lit(0.0))


def forecast_month(loads: DataFrame, month_index: int) -> DataFrame:
    """Forecast ``month_index`` from earlier calendar loads only, and return the forecast with the actual load."""
    examples = materialize(build_forecast_examples(loads, month_index))
    forecast = fit_forecast(examples.filter(col("target") < month_index)).alias(
        "forecast"
    )
    return examples.filter(col("target") == month_index).select(
        "pincode", "last_load", "actual_load", forecast
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a naive baseline that repeats the previous month."""
    return forecasts.agg(
        count("*").alias("pincodes"),
        avg(F.abs(col("forecast") - col("actual_load"))).alias("forecast_error"),
        avg(F.abs(col("last_load") - col("actual_load"))).alias("repeat_error"),
    )


def load_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Forecast the period's last month as a holdout and report the error metrics."""
    forecasts = forecast_month(
        calendar_loads(read_records(spark, data_dir)), period.last_month
    )
    report_totals(
        compute_forecast_errors(forecasts),
        resolve_output_folder(spark, out_dir),
        "forecast_errors",
    )
    return forecasts

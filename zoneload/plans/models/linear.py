"""Fit linear models with MLlib and apply them as column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from zoneload.functions.combine import sum_columns

log = logging.getLogger(__name__)


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit ``estimator`` and return its linear predictor: the intercept plus the weighted sum of ``features``."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning("the fit had not converged after %d iterations", model.getMaxIter())
    return (
        sum_columns(
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        + model.intercept
    )

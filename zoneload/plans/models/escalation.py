"""Predict the probability that a Moderate pincode soon escalates to a higher tier, using past monthly snapshots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log1p,
    sqrt,
)

from zoneload.config import HIGH, REPORTING_PERIOD, Period
from zoneload.functions.dates import to_month_index
from zoneload.operators.reuse import materialize
from zoneload.plans.history.snapshots import read_snapshots
from zoneload.plans.models.linear import fit_linear

HORIZON_MONTHS = 3

_FEATURES = ("z_score", "last_step", "usual_level", "peak_level", "volatility")


def build_escalation_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example per Moderate pincode and month, with features from the trailing 12 months.

    The ``escalated`` label marks an escalation within the prediction horizon. Level features are relative to the
    current z-score, which keeps the features nearly independent.
    """
    z = col("z_score")
    window = Window.partitionBy("pincode").orderBy("month_no")
    lookback_window = window.rangeBetween(-11, 0)
    horizon_window = window.rangeBetween(1, HORIZON_MONTHS)
    return (
        snapshots.select("pincode", to_month_index(col("as_of")).alias("month_no"), z)
        .withColumn("last_step", coalesce(z - lag(z).over(window), lit(0.0)))
        .withColumns(
            {
                "usual_level": avg(z).over(lookback_window) - z,
                "peak_level": log1p(F.max(z).over(lookback_window) - z),
                "volatility": sqrt(avg(F.abs("last_step")).over(lookback_window)),
                "escalated": coalesce(
                    F.max(z).over(horizon_window) >= HIGH.lowest_z, lit(False)
                ),
            }
        )
        .filter(z < HIGH.lowest_z)
    )


def fit_risk(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the escalation probability as a column expression.

    Falls back to the Laplace-smoothed escalation rate unless both classes are present.
    """
    n_examples, n_escalations = train_df.agg(count("*"), count_if("escalated")).first()
    if not 0 < n_escalations < n_examples:
        return lit((n_escalations + 1) / (n_examples + 2))
    estimator = LogisticRegression(regParam=1 / n_examples, maxIter=1000, tol=1e-4)
    log_odds = fit_linear(
        estimator,
        train_df.withColumn("label", col("escalated").cast("double")),
        _FEATURES,
    )
    return 1 / (1 + exp(-log_odds))


def predict_risk_as_of(snapshots: DataFrame, month_index: int) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for each pincode that is Moderate at ``month_index``.

    To avoid label leakage, training uses only months whose outcome was already known by then.
    """
    examples = materialize(
        build_escalation_examples(snapshots).filter(col("month_no") <= month_index)
    )
    risk = fit_risk(examples.filter(col("month_no") <= month_index - HORIZON_MONTHS))
    return examples.filter(col("month_no") == month_index).select(
        "pincode", "z_score", "escalated", risk.alias("risk")
    )


def escalation_risk(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict escalation risk for Moderate pincodes, holding out the period's last three months for evaluation."""
    return predict_risk_as_of(
        read_snapshots(spark, data_dir, period), period.last_month - HORIZON_MONTHS
    )

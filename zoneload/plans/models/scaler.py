"""Standardise load against a fixed baseline, so that an overall increase remains visible in the z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from zoneload.config import REPORTING_PERIOD, Period
from zoneload.functions.scoring import has_negligible_variance, severity
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import read_records
from zoneload.plans.scoring.scores import compute_yearly_loads
from zoneload.session import resolve_output_folder
from zoneload.sources.exports import write_parquet


def fit_scaler(loads: DataFrame) -> DataFrame:
    """Return one row with the ``fit_mean`` and ``fit_sd`` of ``EMA_i``. Both are null if there are no values to fit."""
    return loads.agg(
        avg("EMA_i").alias("fit_mean"), stddev_pop("EMA_i").alias("fit_sd")
    )


def apply_scaler(loads: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add the scaler's parameters and the resulting ``z_score`` and ``severity``.

    If the fitted variance is negligible, loads are centred but not scaled.
    """
    mean, stddev = (
        lit(value).cast("double")
        for value in scaler.select("fit_mean", "fit_sd").first()
    )
    z = (col("EMA_i") - mean) / when(
        has_negligible_variance(mean, stddev), 1.0
    ).otherwise(stddev)
    return loads.withColumns(
        {"fit_mean": mean, "fit_sd": stddev, "z_score": z, "severity": severity(z)}
    )


def frozen_scaler(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Fit a scaler on the period's first year, save it, and use it to score the last year."""
    fit_year = period.first_day.year
    score_year = period.last_day.year
    loads = materialize(
        compute_yearly_loads(read_records(spark, data_dir), (fit_year, score_year))
    )
    scaler = write_parquet(
        fit_scaler(loads.filter(col("year") == fit_year)),
        f"{resolve_output_folder(spark, out_dir)}/load_scaler",
    )
    return apply_scaler(loads.filter(col("year") == score_year).drop("year"), scaler)

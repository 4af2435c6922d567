"""Robust standardisation methods that prevent a few very large pincodes from masking other outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    nullif,
    size,
    stddev_pop,
    try_divide,
    when,
)

from zoneload.config import EXTREME
from zoneload.functions.scoring import NOISE_RATIO, severity, z_score
from zoneload.operators.ranking import compute_exact_medians
from zoneload.plans.scoring.scores import monthly_load, compute_pincode_loads

# Makes the median absolute deviation of normally distributed values equal their standard deviation.
_MAD_TO_STDDEV = 1.4826


def standardise_by_median(loads: DataFrame) -> DataFrame:
    """Score materialised pincode loads by their exact median and median absolute deviation (``mad``).

    If more than half of the loads are equal, the MAD is zero and the scores are null.
    """
    ema = col("EMA_i")
    median = lit(_compute_median_load(loads.select(ema.alias("load")))).cast("double")
    mad = lit(
        _compute_median_load(loads.select(F.abs(ema - median).alias("load")))
    ).cast("double")
    mad = when(mad <= F.abs(median) * NOISE_RATIO, 0.0).otherwise(mad)
    return (
        loads.select("pincode", ema, median.alias("median_ema"), mad.alias("mad"))
        .withColumn("robust_z", try_divide(ema - median, mad * _MAD_TO_STDDEV))
        .withColumn("robust_severity", severity(col("robust_z")))
    )


def _compute_median_load(loads: DataFrame) -> float | None:
    return compute_exact_medians(loads, [], ["load"]).first()["median_load"]


def standardise_by_clipping(
    loads: DataFrame, z_threshold: float = EXTREME.lowest_z
) -> DataFrame:
    """Standardise by sigma clipping: repeatedly remove loads with a z-score >= ``z_threshold`` until none remain.

    ``removed_in`` is the iteration that removed a pincode, and ``clipped_z`` scores all pincodes against the
    remaining ones. The remaining set is always defined by an upper bound, so each iteration is one filtered
    aggregation of the materialised loads and the query plan does not grow with the number of iterations.
    """
    ema = col("EMA_i")
    remaining, upper_bounds = loads, []
    while True:
        mean, stddev, upper_bound, max_z = remaining.agg(
            avg(ema),
            stddev_pop(ema),
            F.max(ema),
            z_score(F.max(ema), avg(ema), stddev_pop(ema)),
        ).first()
        z = z_score(ema, lit(mean).cast("double"), lit(stddev).cast("double"))
        upper_bounds.append(upper_bound)
        if max_z is None or max_z < z_threshold:
            break
        remaining = loads.filter((ema <= upper_bound) & (z < z_threshold))
    iteration_count = size(
        F.filter(lit(upper_bounds).cast("array<double>"), lambda bound: ema <= bound)
    )
    removed_in = nullif(iteration_count, lit(len(upper_bounds)))
    return loads.select(
        "pincode", ema, removed_in.alias("removed_in"), z.alias("clipped_z")
    )


def robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pincodes against the median load, which is robust to extreme values."""
    return standardise_by_median(compute_pincode_loads(monthly_load(spark, data_dir)))


def clipped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers masked by larger ones by iteratively removing Extreme pincodes until none remain."""
    return standardise_by_clipping(compute_pincode_loads(monthly_load(spark, data_dir)))

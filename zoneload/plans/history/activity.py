"""Per-pincode time series analysis: spikes, trends, reporting gaps and late-arriving data.

Records are aggregated to one row per pincode and day or month before any window function runs, so window size is
bounded by the date range regardless of the pincode's record volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    unix_date,
    when,
)

from zoneload.config import REPORTING_PERIOD, STANDARD_MODEL, LoadModel, Period
from zoneload.functions.dates import month_start, utc_day
from zoneload.functions.scoring import damped_load, zero_if_tiny
from zoneload.plans.feeds.records import read_records
from zoneload.plans.scoring.scores import calendar_loads


def _filter_to_period(records: DataFrame, period: Period) -> DataFrame:
    return records.filter(col("txn_day").between(period.first_day, period.last_day))


def detect_daily_spikes(
    records: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 5,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return days when a pincode's ``people`` is at least ``min_z_score`` standard deviations above its rolling mean.

    The baseline only includes days with records. Its standard deviation is floored at 1 so that a small increase
    in a stable pincode is not flagged as a spike.
    """
    baseline_window = (
        Window.partitionBy("pincode").orderBy("day_no").rangeBetween(-lookback_days, -1)
    )
    spike_z = (col("people") - col("baseline_mean")) / greatest("baseline_sd", lit(1.0))
    return (
        records.groupBy("pincode", "txn_day")
        .agg(F.sum("people").alias("people"))
        .withColumn("day_no", unix_date("txn_day"))
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window).cast("int"),
                "baseline_mean": avg("people").over(baseline_window),
                "baseline_sd": stddev_pop("people").over(baseline_window),
            }
        )
        .withColumn("spike_z", spike_z)
        .filter(
            (col("baseline_days") >= min_baseline_days)
            & (F.round("spike_z", 6) >= min_z_score)
        )
        .drop("day_no", "baseline_sd")
    )


def fit_linear_trends(
    records: DataFrame, period: Period, min_months: int = 6
) -> DataFrame:
    """Fit a least-squares line to each pincode's monthly loads and forecast the month after the period.

    Months without records are excluded rather than treated as 0.
    """
    month_offset = col("month_no") - (period.last_month + 1)
    has_enough_months = count("*") >= min_months
    return (
        calendar_loads(_filter_to_period(records, period))
        .groupBy("pincode")
        .agg(
            count("*").cast("int").alias("active_months"),
            zero_if_tiny(avg("load")).alias("mean_load"),
            when(
                has_enough_months, zero_if_tiny(regr_slope("load", month_offset))
            ).alias("slope"),
            when(
                has_enough_months, zero_if_tiny(regr_intercept("load", month_offset))
            ).alias("next_load"),
        )
    )


def find_reporting_gaps(
    records: DataFrame, period: Period, min_gap_days: int = 30
) -> DataFrame:
    """Find reporting gaps of at least ``min_gap_days`` between a pincode's first record in the period and its end."""
    next_report_day = lead("txn_day").over(
        Window.partitionBy("pincode").orderBy("txn_day")
    )
    last_day = lit(period.last_day)
    return (
        _filter_to_period(records, period)
        .select("pincode", "txn_day")
        .distinct()
        .select(
            "pincode",
            date_add("txn_day", 1).alias("gap_start"),
            coalesce(date_sub(next_report_day, 1), last_day).alias("gap_end"),
        )
        .withColumns(
            {
                "gap_days": datediff("gap_end", "gap_start") + 1,
                "still_silent": col("gap_end") == last_day,
            }
        )
        .filter(col("gap_days") >= min_gap_days)
    )


def find_restated_months(
    records: DataFrame, grace_days: int = 7, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Return the closing and final loads for each pincode and month with late-arriving records.

    A month closes ``grace_days`` UTC days after it ends. Records received after that are late.
    """
    is_on_time = utc_day(col("received_at")) <= date_add(
        F.last_day("txn_day"), grace_days
    )
    on_time_demand = F.sum(when(is_on_time, col("demand")).otherwise(0.0))
    return (
        records.groupBy("pincode", month_start(col("txn_day")).alias("month_start"))
        .agg(
            count_if(is_on_time).alias("on_time_records"),
            count_if(~is_on_time).alias("late_records"),
            damped_load(on_time_demand, count_if(is_on_time), model).alias(
                "closing_load"
            ),
            damped_load(F.sum("demand"), count("*"), model).alias("final_load"),
        )
        .filter(col("late_records") > 0)
    )


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a pincode's volume is far above its trailing four-week baseline."""
    return detect_daily_spikes(read_records(spark, data_dir))


def load_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the slope of each pincode's monthly load to show where load is increasing."""
    return fit_linear_trends(read_records(spark, data_dir), period)


def reporting_gaps(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """List reporting gaps of 30 days or more, because a pincode that stops reporting appears well served."""
    return find_reporting_gaps(read_records(spark, data_dir), period)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data changed the loads of closed months."""
    return find_restated_months(read_records(spark, data_dir))

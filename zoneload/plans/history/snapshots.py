"""Month-end score snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    struct,
)

from zoneload.config import (
    REPORTING_PERIOD,
    STANDARD_MODEL,
    LoadModel,
    Period,
    date_to_month_index,
)
from zoneload.functions.dates import from_month_index, to_month_index
from zoneload.functions.scoring import severity
from zoneload.operators.reuse import materialize
from zoneload.operators.standardise import standardise_by_group
from zoneload.plans.feeds.records import read_records
from zoneload.plans.scoring.scores import calendar_loads
from zoneload.session import resolve_output_folder
from zoneload.sources.exports import write_parquet
from zoneload.sources.folders import Folder

UNSCORED = "Unscored"


def build_monthly_snapshots(
    loads: DataFrame, period: Period, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute ``EMA_i``, ``z_score`` and ``severity`` per pincode as of each month in the period, from calendar loads.

    The ``as_of`` month uses December's weight, the previous month November's, and so on for twelve months. Pincodes
    with no records in that window are omitted. Loads are repartitioned by pincode before each is exploded into its
    twelve snapshots, so the exploded rows are never shuffled.
    """
    weights = lit(list(reversed(model.month_weights)))
    snapshot_month = col("month_no") + col("months_ago")
    weighted_loads = (
        loads.filter(
            col("month_no").between(
                period.first_month - len(model.month_weights) + 1, period.last_month
            )
        )
        .repartition("pincode")
        .select("*", posexplode(weights).alias("months_ago", "weight"))
        .filter(snapshot_month.between(period.first_month, period.last_month))
        .groupBy(from_month_index(snapshot_month).alias("as_of"), "pincode")
        .agg(F.sum(col("load") * col("weight")).alias("EMA_i"))
    )
    scores = standardise_by_group(
        materialize(weighted_loads), ["as_of"], "EMA_i", "z_score"
    )
    return scores.withColumn("severity", severity(col("z_score")))


def read_snapshots(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Read the bulk feeds and build their monthly snapshots."""
    return build_monthly_snapshots(
        calendar_loads(read_records(spark, data_dir)), period
    )


def count_tier_transitions(snapshots: DataFrame, period: Period) -> DataFrame:
    """Count pincodes per month-over-month tier transition, starting from the period's second month.

    A pincode present in only one of two consecutive snapshots is treated as ``Unscored`` in the other.
    """

    def build_transition(as_of: Column, from_tier: Column, to_tier: Column) -> Column:
        return struct(
            as_of.alias("as_of"), from_tier.alias("from_tier"), to_tier.alias("to_tier")
        )

    tier = col("severity")
    null_tier = lit(None).cast("string")
    partial_transitions = array(
        build_transition(col("as_of"), null_tier, tier),
        build_transition(add_months("as_of", 1), tier, null_tier),
    )
    return (
        snapshots.select("pincode", inline(partial_transitions))
        .filter(
            to_month_index(col("as_of")).between(
                period.first_month + 1, period.last_month
            )
        )
        .groupBy("as_of", "pincode")
        .agg(
            *(
                coalesce(F.max(name), lit(UNSCORED)).alias(name)
                for name in ("from_tier", "to_tier")
            )
        )
        .groupBy("as_of", "from_tier", "to_tier")
        .agg(count("*").alias("pincodes"))
        .withColumn(
            "share",
            col("pincodes")
            / F.sum("pincodes").over(Window.partitionBy("as_of", "from_tier")),
        )
    )


def write_snapshots(snapshots: DataFrame, path: str, period: Period) -> DataFrame:
    """Overwrite the snapshot partition for each month in the period, even if the new snapshot is empty."""
    existing_names = Folder(snapshots.sparkSession, path).names()
    existing_months = {
        date.fromisoformat(name.removeprefix("as_of="))
        for name in existing_names
        if name.startswith("as_of=")
    }
    if months_to_overwrite := {
        month
        for month in existing_months
        if period.first_month <= date_to_month_index(month) <= period.last_month
    }:
        for month in months_to_overwrite.difference(
            snapshots.agg(collect_set("as_of")).first()[0]
        ):
            write_parquet(snapshots.drop("as_of").limit(0), f"{path}/as_of={month}")
    stored = write_parquet(
        snapshots.hint("rebalance", "as_of"), path, "as_of", keep_other_partitions=True
    )
    return stored.filter(
        to_month_index(col("as_of")).between(period.first_month, period.last_month)
    )


def score_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Backfill score and tier snapshots for each month in the period, leaving other partitions unchanged."""
    path = f"{resolve_output_folder(spark, out_dir)}/score_snapshots"
    return write_snapshots(read_snapshots(spark, data_dir, period), path, period)


def tier_transitions(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Measure tier stability by counting month-over-month transitions."""
    return count_tier_transitions(read_snapshots(spark, data_dir, period), period)

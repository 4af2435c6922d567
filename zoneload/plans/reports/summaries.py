"""Aggregate matched pincodes by tier, district, state and nation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    try_divide,
    when,
)

from zoneload.functions.scoring import is_high_impact, tier_rank
from zoneload.operators.ranking import argmax, running_totals, rank_top_k
from zoneload.plans.directory.master import geo_master, read_directory
from zoneload.plans.feeds.records import to_records
from zoneload.plans.reports.priority import publish, publish_priority_list, read_matched
from zoneload.plans.scoring.scores import compute_feed_totals, with_month
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.tables import read_feed_rows


def tier_counts(matched: DataFrame) -> DataFrame:
    """Count the pincodes in each non-empty tier, and include the tier's fixed ``position``."""
    position = tier_rank(col("z_score")).alias("position")
    return matched.groupBy("severity", position).agg(count("*").alias("pincodes"))


def count_high_impact_by_state(matched: DataFrame) -> DataFrame:
    """Count Critical or Extreme pincodes per non-null state. States with none are omitted."""
    high_impact = matched.filter(
        is_high_impact(col("z_score")) & col("state").isNotNull()
    )
    return high_impact.groupBy("state").agg(count("*").alias("pincodes"))


def leading_states(matched: DataFrame, length: int = 10) -> DataFrame:
    """Return the top ``length`` states by number of Critical or Extreme pincodes."""
    ranked = rank_top_k(
        count_high_impact_by_state(matched), col("pincodes"), ["state"], length
    )
    return ranked.select("state", "position", "pincodes")


def aggregate_by_district(matched: DataFrame) -> DataFrame:
    """Compute total load, mean criticality index and pincode count per non-null district and state.

    Despite its name, ``Critical_Pincodes_Count`` includes every tier.
    """
    return (
        matched.dropna(subset=["district", "state"])
        .groupBy(col("district").alias("District"), col("state").alias("State"))
        .agg(
            F.sum("EMA_i").alias("Cumulative_EMA_Gap"),
            avg("Criticality_Index").alias("Avg_Criticality"),
            count("*").alias("Critical_Pincodes_Count"),
        )
    )


def leading_districts(matched: DataFrame, length: int = 15) -> DataFrame:
    """Return the top ``length`` districts by total load."""
    ranked = rank_top_k(
        aggregate_by_district(matched),
        F.round("Cumulative_EMA_Gap", 9),
        ["District", "State"],
        length,
    )
    return ranked.select(
        "District",
        "State",
        "position",
        "Cumulative_EMA_Gap",
        "Avg_Criticality",
        "Critical_Pincodes_Count",
    )


CHARTS = {
    "severity_distribution": tier_counts,
    "top_states": leading_states,
    "top_districts": leading_districts,
}


def publish_chart(matched: DataFrame, out_dir: str, chart: str) -> DataFrame:
    """Write the data for one of the :data:`CHARTS` to a folder named after the chart."""
    return publish(CHARTS[chart](matched), f"{out_dir}/{chart}")


def publish_reports(matched: DataFrame, out_dir: str) -> DataFrame:
    """Write the priority list and all chart tables concurrently, and return the priority list."""
    chart_tasks = (partial(publish_chart, matched, out_dir, chart) for chart in CHARTS)
    return run_concurrently(
        matched.sparkSession,
        partial(publish_priority_list, matched, out_dir),
        *chart_tasks,
    )[0]


def roll_up_by_area(matched: DataFrame) -> DataFrame:
    """Roll up totals by district, state and nation.

    A pincode with a null district or state still counts towards the higher levels.
    """
    level = (
        when(grouping("state") == 1, "nation")
        .when(grouping("district") == 1, "state")
        .otherwise("district")
    )
    areas = matched.rollup("state", "district").agg(
        level.alias("area_level"),
        count("*").alias("pincodes"),
        count_if(is_high_impact(col("z_score"))).alias("high_impact"),
        F.sum("EMA_i").alias("total_ema"),
        avg("Criticality_Index").alias("avg_criticality"),
        argmax(F.round("EMA_i", 6), "pincode").alias("worst_pincode"),
    )
    level = col("area_level")
    has_area_name = (level == "nation") | col("state").isNotNull() & (
        (level == "state") | col("district").isNotNull()
    )
    other_columns = [name for name in areas.columns if name != "area_level"]
    return (
        areas.filter(has_area_name)
        .fillna("", ["state", "district"])
        .select(level, *other_columns)
    )


def compute_load_concentration(matched: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of pincode loads and the top decile's load share for each non-null state.

    Negative loads are clipped to 0. The coefficient uses ranks instead of pairwise differences: the load at rank
    ``r`` of ``n`` is above ``n - r`` loads and below ``r - 1``.
    """
    load = col("load")
    rank = col("running_pincodes")
    n = col("total_pincodes")
    loads = matched.filter(col("state").isNotNull()).select(
        "state", "pincode", greatest("EMA_i", lit(0.0)).alias("load")
    )
    ranked = running_totals(loads, ["state"], [load.desc(), "pincode"], pincodes=lit(1))
    return ranked.groupBy("state").agg(
        count("*").alias("pincodes"),
        F.sum(load).alias("total_load"),
        try_divide(F.sum(load * (n + 1 - 2 * rank)), count("*") * F.sum(load)).alias(
            "gini"
        ),
        try_divide(F.sum(when(rank <= ceil(n / 10), load)), F.sum(load)).alias(
            "top_tenth_share"
        ),
    )


def compute_control_totals(feed_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row of input and output counts for each step from raw feed rows to matched pincodes."""
    monthly_counts = compute_feed_totals(
        with_month(to_records(feed_rows)), "pincode", "Month"
    ).select("pincode", "Nt")
    master_pincodes = geo_master(directory).select(
        "pincode", lit(True).alias("in_master")
    )
    pincode_stats = (
        monthly_counts.unionByName(master_pincodes, allowMissingColumns=True)
        .groupBy("pincode")
        .agg(
            F.sum("Nt").alias("records"),
            F.max("Nt").alias("max_nt"),
            F.max("in_master").alias("in_master"),
        )
    )
    totals = pincode_stats.agg(
        coalesce(F.sum("records"), lit(0)).alias("scored_rows"),
        count("in_master").alias("master_rows"),
        count("records").alias("scored_pincodes"),
        count_if(col("in_master") & col("records").isNotNull()).alias(
            "matched_pincodes"
        ),
        F.max("max_nt").alias("max_nt"),
    )
    return totals.select(
        feed_rows.agg(count("*")).scalar().alias("feed_rows"),
        "scored_rows",
        directory.agg(count("*")).scalar().alias("directory_rows"),
        "master_rows",
        "scored_pincodes",
        "matched_pincodes",
        "max_nt",
        (col("matched_pincodes") > 0).alias("reports_allowed"),
    )


def severity_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the pincode count for each severity tier."""
    return publish_chart(
        read_matched(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        "severity_distribution",
    )


def top_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 states by number of Critical or Extreme pincodes."""
    return publish_chart(
        read_matched(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        "top_states",
    )


def top_districts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 15 districts by total load."""
    return publish_chart(
        read_matched(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        "top_districts",
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load and criticality at every administrative level, with each area's highest-load pincode."""
    return roll_up_by_area(read_matched(spark, data_dir))


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each state's load is concentrated in a few pincodes or spread across many."""
    return compute_load_concentration(read_matched(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and pincodes at each step of scoring, to reconcile a run with its inputs."""
    return compute_control_totals(
        read_feed_rows(spark, data_dir), read_directory(spark, data_dir)
    )

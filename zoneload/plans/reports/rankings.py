"""Full national rankings, per-state rankings and priority list changes between years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from zoneload.config import REPORTING_PERIOD, Period
from zoneload.functions.names import to_safe_folder_name
from zoneload.functions.scoring import severity
from zoneload.operators.ranking import running_totals, top_k_per_group
from zoneload.operators.reuse import materialize
from zoneload.operators.standardise import standardise_by_group
from zoneload.plans.directory.master import read_master
from zoneload.plans.feeds.records import read_records
from zoneload.plans.reports.priority import (
    PRIORITY_LIST_LENGTH,
    join_master,
    read_matched,
)
from zoneload.plans.scoring.scores import compute_yearly_loads
from zoneload.session import resolve_output_folder
from zoneload.sources.csv_tables import write_partitioned_csv


def _order_by_load_desc() -> list[Column | str]:
    return [F.round("EMA_i", 6).desc(), "pincode"]


def build_national_ranking(matched: DataFrame) -> DataFrame:
    """Rank all matched pincodes by load, adding ``position`` and the cumulative share of total load."""
    columns = [
        "pincode",
        "district",
        "state",
        "EMA_i",
        "z_score",
        "severity",
        "Criticality_Index",
    ]
    ranked = running_totals(
        matched.select(*columns),
        [],
        _order_by_load_desc(),
        pincodes=lit(1),
        load=col("EMA_i"),
    )
    share = when(col("total_load") > 0, try_divide("running_load", "total_load"))
    return ranked.select(
        *columns,
        col("running_pincodes").alias("position"),
        share.alias("cumulative_share"),
    )


def build_state_rankings(matched: DataFrame, length: int = 20) -> DataFrame:
    """Return the top ``length`` pincodes by load for each non-null state.

    Severity is based on ``state_z``, the z-score computed over all pincodes in the state.
    """
    state_pincodes = matched.filter(col("state").isNotNull()).select(
        "state", "pincode", "district", "EMA_i", "z_score"
    )
    ranked = top_k_per_group(
        state_pincodes, ["state"], _order_by_load_desc(), length, "state_position"
    )
    state_severity = severity(F.round("state_z", 9)).alias("state_severity")
    return standardise_by_group(
        ranked, ["state"], "EMA_i", "state_z", population=state_pincodes
    ).select(
        "state",
        "pincode",
        "state_position",
        "district",
        "z_score",
        "state_z",
        state_severity,
    )


def compare_priority_lists(
    records: DataFrame,
    master: DataFrame,
    start_year: int,
    end_year: int,
    length: int = PRIORITY_LIST_LENGTH,
) -> DataFrame:
    """Return the pincodes on either year's priority list, with their ``movement`` and each year's rank and z-score."""
    if start_year >= end_year:
        raise ValueError(
            f"two different years are needed in rising order, not {start_year} and {end_year}"
        )
    years = (start_year, end_year)
    scores = standardise_by_group(
        materialize(compute_yearly_loads(records, years)), ["year"], "EMA_i", "z_score"
    )
    matched = join_master(scores, master).select(
        "year", "pincode", "state", "EMA_i", "z_score"
    )
    ranked = running_totals(matched, ["year"], _order_by_load_desc(), pincodes=lit(1))
    pivot_exprs = {
        f"{prefix}_{year}": F.max(when(col("year") == year, col(column)))
        for prefix, column in (("position", "running_pincodes"), ("z", "z_score"))
        for year in years
    }
    was_listed, is_listed = (col(f"position_{year}") <= length for year in years)
    movement = (
        when(was_listed & is_listed, "stayed")
        .when(is_listed, "entered")
        .otherwise("left")
    )
    return (
        ranked.groupBy("pincode", "state")
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
        .filter(was_listed | is_listed)
        .select("pincode", "state", movement.alias("movement"), *pivot_exprs)
    )


def criticality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every matched pincode and report the cumulative share of total load at each rank."""
    return build_national_ranking(read_matched(spark, data_dir))


def state_priority_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 pincodes for each state, since low-load states never appear on the national list."""
    rankings = materialize(build_state_rankings(read_matched(spark, data_dir)))
    sorted_rankings = (
        rankings.withColumn("list", to_safe_folder_name(col("state")))
        .repartition("list")
        .sortWithinPartitions("list", "state_position")
    )
    write_partitioned_csv(
        sorted_rankings,
        f"{resolve_output_folder(spark, out_dir)}/state_priority_lists",
        "list",
    )
    return rankings


def priority_list_changes(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report which pincodes entered, stayed on or left the priority list between the period's first and last year."""
    records = read_records(spark, data_dir)
    master = read_master(spark, data_dir)
    return compare_priority_lists(
        records, master, period.first_day.year, period.last_day.year
    )

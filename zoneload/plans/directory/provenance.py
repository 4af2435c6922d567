"""Data lineage and coordinate quality checks for the geo master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from zoneload.functions.geometry import great_circle_km, is_valid_coordinate
from zoneload.operators.joins import lookup_join
from zoneload.operators.ranking import compute_exact_medians
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import (
    select_first_valid_offices,
    read_directory,
    parse_offices,
)


def trace_line_outcomes(directory: DataFrame) -> DataFrame:
    """Return each line's validation and deduplication outcome (``fate``) and the line number kept for its pincode."""
    offices = parse_offices(directory).select("line_no", "pincode", "fault")
    first_valid_lines = (
        offices.filter(col("fault").isNull())
        .groupBy("pincode")
        .agg(F.min("line_no").alias("kept_line_no"))
    )
    dedup_status = when(col("line_no") == col("kept_line_no"), "kept").otherwise(
        "later_office"
    )
    return lookup_join(
        offices,
        materialize(first_valid_lines),
        "pincode",
        spread_by=col("line_no"),
        how="left",
    ).select(
        "line_no",
        "pincode",
        coalesce("fault", dedup_status).alias("fate"),
        "kept_line_no",
    )


def compute_position_offsets(
    directory: DataFrame, max_offset_km: float = 25.0
) -> DataFrame:
    """Compute the distance from each pincode's master coordinates to the median coordinates of its valid offices."""
    offices = parse_offices(directory)
    coordinates = col("latitude"), col("longitude")
    valid_offices = offices.filter(
        col("fault").isNull() & is_valid_coordinate(*coordinates)
    )
    medians = compute_exact_medians(
        valid_offices, ["pincode"], ["latitude", "longitude"]
    )
    offset_km = great_circle_km(
        *coordinates, col("median_latitude"), col("median_longitude")
    )
    return (
        select_first_valid_offices(offices)
        .join(medians, "pincode", "left")
        .select(
            "pincode",
            coalesce("values", lit(0)).alias("offices"),
            "median_latitude",
            "median_longitude",
            when(is_valid_coordinate(*coordinates), offset_km).alias("offset_km"),
        )
        .withColumn("suspect", coalesce(col("offset_km") > max_offset_km, lit(True)))
    )


def directory_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each directory line was kept in the master and, if not, why it was dropped."""
    return trace_line_outcomes(read_directory(spark, data_dir))


def location_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag master coordinates far from the pincode's median, since those of the first office may be mistyped."""
    return compute_position_offsets(read_directory(spark, data_dir))

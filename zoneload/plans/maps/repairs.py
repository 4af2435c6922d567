"""Recover coordinates from the directory for pincodes that have no valid position in the geo master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)

from zoneload.functions.cells import directory_pincode, parse_number
from zoneload.operators.polygons import PolygonIndex
from zoneload.operators.proximity import POSITION_COLUMNS
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once
from zoneload.plans.directory.master import geo_master, read_directory
from zoneload.plans.maps.markers import read_boundary

# Ordered from highest to lowest confidence.
REPAIR_TYPES = ("other_office", "notation", "swapped")

_DMS_PATTERN = (
    r"""^ *+(\d{1,3})° *+([0-5]?\d)' *+([0-5]?\d(?:\.\d++)?)" *+[NSEW]? *+\z"""
)
_DECIMAL_DEGREES_PATTERN = r"^ *+(-?\d{1,3}(?:[.,]\d++)?)°? *+[NSEW]? *+\z"


def parse_degrees(raw_value: Column) -> Column:
    """Parse a plain number or a form like ``28.6N``, ``28,6`` or ``28°36'0"`` to degrees; null if invalid."""
    degrees, minutes, seconds = (
        regexp_extract(raw_value, _DMS_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    decimal_degrees = translate(
        regexp_extract(raw_value, _DECIMAL_DEGREES_PATTERN, 1), ",", "."
    ).try_cast("double")
    parsed_degrees = when(
        raw_value.rlike(_DMS_PATTERN), degrees + minutes / 60 + seconds / 3600
    ).when(raw_value.rlike(_DECIMAL_DEGREES_PATTERN), decimal_degrees)
    return coalesce(
        parse_number(raw_value),
        parsed_degrees * when(raw_value.rlike("[SW]"), -1).otherwise(1),
    )


def find_position_repairs(directory: DataFrame, boundary: PolygonIndex) -> DataFrame:
    """Find the highest-confidence repair for each listed pincode without a master position inside the boundary.

    ``repair`` is ``other_office`` if a later row is already inside, ``notation`` if a row is inside once its
    coordinate format is parsed, and ``swapped`` if its coordinates must be swapped. Ties go to the lowest ``line_no``.
    """
    latitude, longitude = map(col, POSITION_COLUMNS)
    offices = evaluate_once(
        directory.select("line_no", "pincode", *POSITION_COLUMNS),
        pincode=directory_pincode(col("pincode")),
        latitude=parse_degrees(latitude),
        longitude=parse_degrees(longitude),
        is_plain=parse_number(latitude).isNotNull()
        & parse_number(longitude).isNotNull(),
    ).filter(col("pincode").isNotNull() & (latitude != 0) & (longitude != 0))

    is_inside = col("is_inside")
    flagged_offices = boundary.flag_inside(
        boundary.flag_inside(offices), "swap_fits", x="latitude", y="longitude"
    )
    repair_rank = (
        when(is_inside & col("is_plain"), 0)
        .when(is_inside, 1)
        .when(col("swap_fits"), 2)
    )
    candidates = evaluate_once(flagged_offices, guesswork=repair_rank).dropna(
        subset="guesswork"
    )
    best_repairs = first_per_group(candidates, ["pincode"], ["guesswork", "line_no"])

    mapped_pincodes = boundary.flag_inside(geo_master(directory)).filter(is_inside)
    repair_type = get(lit(list(REPAIR_TYPES)), "guesswork")
    return best_repairs.join(mapped_pincodes, "pincode", "left_anti").select(
        "pincode",
        "line_no",
        repair_type.alias("repair"),
        when(repair_type == "swapped", longitude).otherwise(latitude).alias("latitude"),
        when(repair_type == "swapped", latitude)
        .otherwise(longitude)
        .alias("longitude"),
    )


def repaired_positions(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Propose corrections for pincodes whose master coordinates are unparseable or outside the boundary."""
    return find_position_repairs(
        read_directory(spark, data_dir), read_boundary(spark, data_dir, geojson)
    )

"""Spatial queries on the national boundary (the first GeoJSON feature) and planning zones (the other features)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from zoneload.functions.cells import parse_number
from zoneload.functions.scoring import is_high_impact, zero_if_tiny
from zoneload.operators.joins import lookup_join
from zoneload.operators.polygons import PolygonIndex, compute_edge_distances
from zoneload.operators.proximity import POSITION_COLUMNS
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.plans.directory.master import read_directory
from zoneload.plans.reports.priority import join_master, build_scores_and_master
from zoneload.session import run_concurrently
from zoneload.sources.geojson import extract_feature_edges, feature_name, read_features
from zoneload.sources.tables import read_table


def read_geography(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Read features from ``geojson`` if given, otherwise from ``data_dir``, and add ``is_boundary``."""
    features = (
        read_features(spark, geojson)
        if geojson
        else read_table(spark, data_dir, "boundary_features")
    )
    return mark_boundary(features)


def mark_boundary(features: DataFrame) -> DataFrame:
    """Add ``is_boundary``, true for the feature with the lowest ``feature_no``."""
    return features.withColumn(
        "is_boundary", col("feature_no") == features.agg(F.min("feature_no")).scalar()
    )


def extract_boundary_edges(features: DataFrame) -> DataFrame:
    """Extract and materialise the edges of the national boundary."""
    return materialize(extract_feature_edges(features.filter("is_boundary")))


def parse_office_positions(directory: DataFrame) -> DataFrame:
    """Parse office coordinates and keep the rows where both are numeric. Ranges are not validated."""
    coordinates = {name: parse_number(col(name)) for name in POSITION_COLUMNS}
    return evaluate_once(
        directory.select("line_no", *POSITION_COLUMNS), **coordinates
    ).dropna(subset=POSITION_COLUMNS)


def find_offices_outside_boundary(directory: DataFrame, edges: DataFrame) -> DataFrame:
    """Return offices not inside the boundary, with their distance to it and whether swapped coordinates fall inside."""
    boundary = PolygonIndex.of(edges)
    offices = boundary.flag_inside(parse_office_positions(directory))
    outside_offices = materialize(offices.filter(~col("is_inside")).drop("is_inside"))
    diagnostics = boundary.flag_inside(
        compute_edge_distances(outside_offices, edges),
        "swap_fits",
        x="latitude",
        y="longitude",
    )
    distance = zero_if_tiny(col("distance")).alias("distance_deg")
    position = struct(*POSITION_COLUMNS).alias("position")
    return lookup_join(
        outside_offices.select("line_no", position),
        materialize(diagnostics.select(position, distance, "swap_fits")),
        "position",
        spread_by=col("line_no"),
    ).drop("position")


def aggregate_by_zone(
    geocoded_scores: DataFrame, zones: DataFrame, zone_index: PolygonIndex
) -> DataFrame:
    """Aggregate geocoded pincode scores by zone. Zones may overlap, and empty zones are included."""
    totals = (
        zone_index.containing(geocoded_scores.dropna(subset=POSITION_COLUMNS))
        .groupBy("feature_no")
        .agg(
            count("*").alias("pincodes"),
            count_if(is_high_impact(col("z_score"))).alias("high_impact"),
            F.sum("EMA_i").alias("total_ema"),
            avg("z_score").alias("mean_z"),
        )
    )
    return (
        zones.select("feature_no", feature_name(col("geojson")).alias("zone_name"))
        .join(totals, "feature_no", "left")
        .fillna(0, ["pincodes", "high_impact", "total_ema"])
    )


def boundary_edges(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Flatten the boundary and the zones into line segments, for drawing borders and for spatial joins."""
    edges = extract_feature_edges(read_geography(spark, data_dir, geojson))
    return edges.select(
        *(name for name in edges.columns if name != "is_boundary"), "is_boundary"
    )


def offices_within_boundary(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Flag whether each post office's coordinates are inside the national boundary."""
    boundary = PolygonIndex.of(
        extract_boundary_edges(read_geography(spark, data_dir, geojson))
    )
    return boundary.flag_inside(parse_office_positions(read_directory(spark, data_dir)))


def border_distance(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Report offices outside the boundary, to distinguish near misses, distant outliers and swapped coordinates."""
    return find_offices_outside_boundary(
        read_directory(spark, data_dir),
        extract_boundary_edges(read_geography(spark, data_dir, geojson)),
    )


def zone_rollup(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> DataFrame:
    """Aggregate load by planning zone, assigning pincodes by coordinates rather than by state or district."""
    zones = read_geography(spark, data_dir, geojson).filter(~col("is_boundary"))
    geocoded_scores, zone_index = run_concurrently(
        spark,
        lambda: join_master(*build_scores_and_master(spark, data_dir)),
        lambda: PolygonIndex.of(materialize(extract_feature_edges(zones))),
    )
    return aggregate_by_zone(geocoded_scores, zones, zone_index)

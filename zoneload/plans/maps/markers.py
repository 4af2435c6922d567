"""Build *map points* (matched pincodes inside the boundary) and report on unmapped pincodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    median,
    mode,
    substring,
    when,
)

from zoneload.config import EXTREME
from zoneload.functions.cells import directory_pincode
from zoneload.functions.geometry import mercator_x, mercator_y
from zoneload.functions.names import title_case
from zoneload.functions.scoring import marker_style
from zoneload.operators.polygons import PolygonIndex
from zoneload.operators.proximity import POSITION_COLUMNS
from zoneload.operators.ranking import argmax
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import read_directory
from zoneload.plans.maps.boundary import extract_boundary_edges, read_geography
from zoneload.plans.reports.priority import (
    ensure_exports,
    load_exports,
    join_master,
    build_scores_and_master,
)
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.exports import write_parquet

WEB_MAP_LATITUDE_LIMIT = 85
MAP_ZOOMS = range(4, 11)

_POSTAL_AREA_DIGITS = 3


def read_boundary(
    spark: SparkSession, data_dir: str, geojson: str | None = None
) -> PolygonIndex:
    """Read the national boundary and index it for point-in-polygon tests."""
    return PolygonIndex.of(
        extract_boundary_edges(read_geography(spark, data_dir, geojson))
    )


def read_map_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, PolygonIndex]:
    """Build the scores, geo master and boundary index from ``data_dir`` concurrently."""
    (scores, master), boundary = run_concurrently(
        spark,
        lambda: build_scores_and_master(spark, data_dir),
        lambda: read_boundary(spark, data_dir),
    )
    return scores, master, boundary


def map_points(
    scores: DataFrame, master: DataFrame, boundary: PolygonIndex
) -> DataFrame:
    """Join scores to the master and keep pincodes strictly inside the boundary. Scores are not restandardised."""
    return (
        boundary.flag_inside(join_master(scores, master))
        .filter("is_inside")
        .drop("is_inside")
    )


def read_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map points from the inputs in ``data_dir``."""
    return map_points(*read_map_inputs(spark, data_dir))


def style_markers(points: DataFrame) -> DataFrame:
    """Add tier-based styling, a title-cased district name and ``popup`` text to each map point."""
    style_columns = (
        value.alias(name) for name, value in marker_style(col("z_score")).items()
    )
    district = title_case(col("district")).alias("district")
    popup = concat_ws("\n", "district", "label", concat(lit("PIN: "), "pincode"))
    return points.select(
        "pincode", *POSITION_COLUMNS, "EMA_i", "z_score", district, *style_columns
    ).withColumn("popup", popup)


def publish_map_layers(
    scores: DataFrame, master: DataFrame, boundary: PolygonIndex, out_dir: str
) -> DataFrame:
    """Write ``map_markers`` and ``heat_points``, and return the markers.

    Markers are written in ascending z-score order, so drawing them in order puts the most severe on top.
    """
    markers = materialize(style_markers(map_points(scores, master, boundary)))
    run_concurrently(
        markers.sparkSession,
        lambda: write_parquet(
            markers.orderBy("z_score", "pincode"), f"{out_dir}/map_markers"
        ),
        lambda: write_parquet(
            markers.select(*POSITION_COLUMNS, "z_score"), f"{out_dir}/heat_points"
        ),
    )
    return markers


def summarise_tiles(points: DataFrame, zooms: range = MAP_ZOOMS) -> DataFrame:
    """Return the point count, underserved count and highest-scoring pincode per non-empty Web Mercator tile."""
    tiles_per_axis = F.pow(lit(2), "zoom")
    return (
        points.filter(F.abs("latitude") <= WEB_MAP_LATITUDE_LIMIT)
        .withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            floor(tiles_per_axis * mercator_x(col("longitude")))
            .try_cast("int")
            .alias("tile_x"),
            floor(tiles_per_axis * mercator_y(col("latitude")))
            .cast("int")
            .alias("tile_y"),
        )
        .agg(
            count("*").alias("points"),
            count_if(col("z_score") >= EXTREME.lowest_z).alias("underserved"),
            F.max("z_score").alias("z_max"),
            argmax(F.round("z_score", 9), "pincode").alias("worst_pincode"),
        )
    )


def compute_map_coverage(
    directory: DataFrame, scores: DataFrame, master: DataFrame, boundary: PolygonIndex
) -> DataFrame:
    """Label each listed or scored pincode with the first mapping check it fails, or ``mapped`` if it passes all."""
    office_counts = (
        directory.groupBy(directory_pincode(col("pincode")).alias("pincode"))
        .agg(count("*").alias("offices"))
        .dropna(subset="pincode")
    )
    status = (
        when(col("z_score").isNull(), "no_demand")
        .when(col("offices").isNull(), "unlisted")
        .when(col("is_inside").isNull(), "no_position")
        .when(col("latitude").isNull() | col("longitude").isNull(), "bad_position")
        .when(~col("is_inside"), "outside")
        .otherwise("mapped")
    )
    return (
        office_counts.join(boundary.flag_inside(master), "pincode", "left")
        .join(scores, "pincode", "full")
        .select(
            "pincode",
            status.alias("status"),
            coalesce("offices", lit(0)).alias("offices"),
            "z_score",
        )
    )


def estimate_positions(scores: DataFrame, points: DataFrame) -> DataFrame:
    """Impute coordinates for scored, unmapped pincodes as the median of their postal area's map points (``donors``).

    A postal area is a three-digit prefix, so each group has at most 1,000 pincodes and fits in a single task.
    """
    area = substring("pincode", 1, _POSTAL_AREA_DIGITS)
    area_stats = points.groupBy(area.alias("area")).agg(
        count("*").alias("donors"),
        *(median(name).alias(name) for name in POSITION_COLUMNS),
        mode("state", deterministic=True).alias("state"),
    )
    return (
        scores.join(points, "pincode", "left_anti")
        .withColumn("area", area)
        .join(area_stats, "area", "left")
        .select(
            "pincode",
            "z_score",
            coalesce("donors", lit(0)).alias("donors"),
            *POSITION_COLUMNS,
            "state",
        )
    )


def map_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    geojson: str | None = None,
    scores_json: str | None = None,
    master_csv: str | None = None,
) -> DataFrame:
    """Publish the coverage map's two layers: a styled marker and a heat point for each pincode in the country."""
    out_dir = resolve_output_folder(spark, out_dir)
    export_paths, boundary = run_concurrently(
        spark,
        lambda: ensure_exports(spark, data_dir, out_dir, scores_json, master_csv),
        lambda: read_boundary(spark, data_dir, geojson),
    )
    return publish_map_layers(
        *load_exports(spark, *export_paths, with_positions=True), boundary, out_dir
    )


def map_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write marker summaries by zoom level and tile, so the browser fetches only the tiles in its viewport."""
    return write_parquet(
        summarise_tiles(read_map_points(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/map_tiles",
        "zoom",
    )


def pincode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known pincode is mapped or lacks demand, a directory entry or valid coordinates."""
    return compute_map_coverage(
        read_directory(spark, data_dir), *read_map_inputs(spark, data_dir)
    )


def locate_unmatched_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinates for scored, unmapped pincodes from map points with the same pincode prefix."""
    scores, master, boundary = read_map_inputs(spark, data_dir)
    return estimate_positions(scores, materialize(map_points(scores, master, boundary)))

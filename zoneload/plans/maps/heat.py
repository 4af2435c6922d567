"""Heatmap outputs: grid cell aggregates, a kernel density surface and pre-rendered raster tiles."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_add,
    try_subtract,
)

from zoneload.config import EXTREME
from zoneload.functions.geometry import mercator_x, mercator_y
from zoneload.operators.reuse import materialize
from zoneload.plans.maps import painting
from zoneload.plans.maps.markers import (
    MAP_ZOOMS,
    WEB_MAP_LATITUDE_LIMIT,
    read_map_points,
)
from zoneload.session import resolve_output_folder
from zoneload.sources.exports import write_parquet

# Serialise the painting module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(painting)

_TILE_KEY = ("zoom", "tile_x", "tile_y")
_TILE_SCHEMA = (
    "zoom int, tile_x int, tile_y int, points bigint, peak_heat double, png binary"
)


def aggregate_by_grid_cell(points: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Compute the count, sum and maximum of z-scores per grid cell. Cells are indexed by their south-west corner."""
    return points.groupBy(
        floor(col("latitude") / cell_degrees).try_cast("int").alias("cell_lat"),
        floor(col("longitude") / cell_degrees).try_cast("int").alias("cell_lon"),
    ).agg(
        count("*").alias("points"),
        F.sum("z_score").alias("z_sum"),
        F.max("z_score").alias("z_max"),
    )


def compute_kernel_density(
    points: DataFrame,
    nodes_per_degree: int = 4,
    radius_degrees: float = 0.5,
    min_density: float = 0.01,
) -> DataFrame:
    """Estimate point density at grid nodes using a quartic kernel.

    ``density`` sums the weights at a node and ``heat`` sums the weighted z-scores. Each point is exploded to a
    fixed number of nearby nodes, which avoids building and joining a full grid.
    """

    def explode_nearby_nodes(degrees: Column) -> Column:
        centre = floor(degrees * nodes_per_degree).try_cast("int")
        steps = int(radius_degrees * nodes_per_degree)
        return explode(
            sequence(try_subtract(centre, lit(steps)), try_add(centre, lit(steps + 1)))
        )

    delta_lat = col("node_y") / nodes_per_degree - col("latitude")
    delta_lon = col("node_x") / nodes_per_degree - col("longitude")
    kernel_base = (
        1 - (delta_lat * delta_lat + delta_lon * delta_lon) / radius_degrees**2
    )
    return (
        points.withColumn("node_y", explode_nearby_nodes(col("latitude")))
        .withColumn("node_x", explode_nearby_nodes(col("longitude")))
        .filter(kernel_base > 0)
        .withColumn("weight", kernel_base * kernel_base)
        .groupBy("node_y", "node_x")
        .agg(
            F.sum("weight").alias("density"),
            F.sum(col("weight") * col("z_score")).alias("heat"),
        )
        .filter(F.round("density", 9) >= min_density)
    )


def render_raster_tiles(points: DataFrame, zooms: range = MAP_ZOOMS) -> DataFrame:
    """Render the blurred, colour-mapped heatmap as 256-pixel Web Mercator PNG tiles.

    Points are pre-aggregated by pixel, so a tile's input size is bounded by its area. To avoid seams, each pixel
    is replicated to the neighbouring tiles within the kernel radius, and each zoom level uses one colour scale.
    ``points`` counts the points within the tile, and ``peak_heat`` is its maximum pixel intensity from 0 to 1.
    """
    tile_size = painting.TILE_PIXELS
    radius = painting.KERNEL_RADIUS

    def explode_overlapping_tiles(pixel: Column) -> Column:
        return explode(
            sequence(
                *(
                    floor((pixel + offset) / tile_size).cast("int")
                    for offset in (-radius, radius)
                )
            )
        )

    def render_tile(tile: pa.Table) -> pa.Table:
        rows, columns, counts, weights = (
            tile[name].to_numpy() for name in ("row", "column", "points", "heat")
        )
        heat = painting.blur(rows, columns, weights)
        image = painting.encode_png(
            painting.colourise(heat, painting.blur(rows, columns, counts))
        )
        points_in_tile = counts[
            (rows // tile_size == 0) & (columns // tile_size == 0)
        ].sum()
        summary = {
            "points": [points_in_tile],
            "peak_heat": [heat.max().clip(0, 1)],
            "png": [image],
        }
        return pa.table({name: tile[name][:1] for name in _TILE_KEY} | summary)

    max_tile_index = F.pow(lit(2), "zoom") - 1
    num_partitions = points.sparkSession.sparkContext.defaultParallelism
    return (
        _aggregate_heat_by_pixel(points, zooms)
        .withColumn("tile_x", explode_overlapping_tiles(col("x")))
        .withColumn("tile_y", explode_overlapping_tiles(col("y")))
        .filter(
            col("tile_x").between(0, max_tile_index)
            & col("tile_y").between(0, max_tile_index)
        )
        .withColumns(
            {
                "column": col("x") - col("tile_x") * tile_size,
                "row": col("y") - col("tile_y") * tile_size,
            }
        )
        .repartition(num_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(render_tile, _TILE_SCHEMA)
    )


def _aggregate_heat_by_pixel(points: DataFrame, zooms: range) -> DataFrame:
    """Count points and sum z-scores per zoom level and global pixel coordinate.

    ``heat`` is normalised per zoom level by the largest z-score sum in a block one kernel radius wide,
    or by the Extreme tier's threshold if that is greater.
    """
    pixels_per_axis = F.pow(lit(2), "zoom") * painting.TILE_PIXELS
    pixels = materialize(
        points.filter(
            (F.abs("latitude") <= WEB_MAP_LATITUDE_LIMIT) & (F.abs("longitude") <= 180)
        )
        .withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            floor(pixels_per_axis * mercator_x(col("longitude"))).alias("x"),
            floor(pixels_per_axis * mercator_y(col("latitude"))).alias("y"),
        )
        .agg(count("*").alias("points"), F.sum("z_score").alias("z_sum"))
    )
    scale_by_zoom = (
        pixels.groupBy(
            "zoom",
            floor(col("x") / painting.KERNEL_RADIUS),
            floor(col("y") / painting.KERNEL_RADIUS),
        )
        .agg(F.sum("z_sum").alias("block_sum"))
        .groupBy("zoom")
        .agg(greatest(F.max("block_sum"), lit(EXTREME.lowest_z)).alias("full_heat"))
    )
    heat = col("z_sum") / col("full_heat")
    return pixels.join(broadcast(scale_by_zoom), "zoom").select(
        "zoom", "x", "y", "points", heat.alias("heat")
    )


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate map point z-scores by one-degree cell for a coarse view of where load is concentrated."""
    return aggregate_by_grid_cell(read_map_points(spark, data_dir))


def heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth map point z-scores onto a quarter-degree grid, for contours and shaded maps."""
    return compute_kernel_density(read_map_points(spark, data_dir))


def heat_raster_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zooms: range = MAP_ZOOMS,
) -> DataFrame:
    """Render and write heatmap tiles partitioned by zoom level, so the browser need not draw individual points."""
    tiles = render_raster_tiles(read_map_points(spark, data_dir), zooms)
    return write_parquet(
        tiles, f"{resolve_output_folder(spark, out_dir)}/heat_tiles", "zoom"
    )

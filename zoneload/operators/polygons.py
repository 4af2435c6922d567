"""Planar point-in-polygon and distance queries between points (``longitude``, ``latitude``) and polygon edges.

The edge DataFrame has columns ``feature_no``, ``x1``, ``y1``, ``x2`` and ``y2``. It is read more than once, so
materialise it first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    struct,
    when,
)

from zoneload.functions.geometry import segment_distance
from zoneload.operators.grid import Grid
from zoneload.operators.joins import broadcast_if_small

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
_BYTES_PER_BANDED_EDGE = 200
_MIN_BAND_HEIGHT = 1e-6


@dataclass(frozen=True)
class PolygonIndex:
    """Polygon edges indexed by feature and latitude band, so a point is only tested against edges in its band.

    Uses ray casting: a point is inside a feature if its ray crosses an odd number of the feature's edges and it lies
    on none. This handles holes, islands and islands within holes, regardless of winding order. Each band row holds
    part of one feature, so it is never larger than the GeoJSON value it was parsed from.
    """

    bands: DataFrame
    band_height: float
    edge_count: int

    @classmethod
    def of(cls, edges: DataFrame) -> PolygonIndex:
        """Build the index. Band height is the mean edge height, so an edge spans at most three bands on average."""
        edge_count, mean_height = edges.agg(
            count("*"), avg(F.abs(col("y2") - col("y1")))
        ).first()
        height = max(mean_height or 0.0, _MIN_BAND_HEIGHT)
        band_range = sequence(
            floor(least("y1", "y2") / height), floor(greatest("y1", "y2") / height)
        )
        bands = (
            edges.withColumn("band", explode(band_range))
            .groupBy("feature_no", "band")
            .agg(collect_list(struct(*_ENDPOINT_COLUMNS)).alias("band_edges"))
        )
        return cls(
            broadcast_if_small(bands, edge_count * _BYTES_PER_BANDED_EDGE),
            height,
            edge_count,
        )

    def flag_inside(
        self,
        points: DataFrame,
        output_col: str = "is_inside",
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Flag whether each point lies strictly inside the indexed feature. Assumes at most one feature.

        If the index is empty, every position counts as inside. A point with a null coordinate is never inside.
        """
        if not self.edge_count:
            return points.withColumn(
                output_col, col(x).isNotNull() & col(y).isNotNull()
            )
        return self._with_edges(points, y, "left").select(
            *points.columns, _is_inside(col(x), col(y)).alias(output_col)
        )

    def containing(self, points: DataFrame) -> DataFrame:
        """Return one row per point and feature that strictly contains it, with that ``feature_no``."""
        return (
            self._with_edges(points, "latitude", "inner")
            .filter(_is_inside(col("longitude"), col("latitude")))
            .select(*points.columns, "feature_no")
        )

    def _with_edges(self, points: DataFrame, y: str, how: str) -> DataFrame:
        return points.withColumn("band", floor(col(y) / self.band_height)).join(
            self.bands, "band", how
        )


def _is_inside(x: Column, y: Column) -> Column:
    def count_crossing(crossings: Column, edge: Column) -> Column:
        """Increment the count if the ray crosses the edge. The count becomes and stays null if the point is on it."""
        x1, y1, x2, y2 = (edge[name] for name in _ENDPOINT_COLUMNS)
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        in_bbox = x.between(least(x1, x2), greatest(x1, x2)) & y.between(
            least(y1, y2), greatest(y1, y2)
        )
        crosses = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
        return when(~(in_bbox & (cross_product == 0)), crossings + crosses.cast("int"))

    return coalesce(
        aggregate("band_edges", lit(0), count_crossing) % 2 == 1, lit(False)
    )


def compute_edge_distances(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``distance`` from each distinct position in ``points`` to the nearest edge, with no radius limit.

    At each grid level, a cell is pruned if its lower distance bound exceeds another cell's upper bound.
    """
    midpoints = {
        f"centre_{axis}": (col(f"{axis}1") + col(f"{axis}2")) / 2 for axis in "xy"
    }
    items = edges.withColumns(
        {**midpoints, "radius": hypot(col("x2") - col("x1"), col("y2") - col("y1")) / 2}
    )
    extent = items.agg(
        greatest(*(F.max(name) - F.min(name) for name in midpoints))
    ).first()[0]
    grid = Grid(("x", "y"), extent or 1.0)
    *cell_levels, items = levels = grid.levels(items)
    # A top-level cell is as wide as the extent of all edge midpoints, so they occupy at most four cells.
    top_cells = levels[0].agg(collect_set("parent")).scalar()

    candidate_cells = (
        points.select(col("longitude").alias("x"), col("latitude").alias("y"))
        .distinct()
        .withColumn("top_cells", top_cells)
        .select("x", "y", explode("top_cells").alias("parent"))
    )
    for level in cell_levels:
        candidate_cells = (
            candidate_cells.join(level, "parent")
            .select(
                "x",
                "y",
                "node",
                grid.nearest().alias("nearest"),
                grid.farthest().alias("farthest"),
            )
            .withColumn("bound", F.min("farthest").over(Window.partitionBy("x", "y")))
            .filter(col("nearest") <= col("bound"))
            .select("x", "y", col("node").alias("parent"))
        )
    return (
        candidate_cells.join(items, "parent")
        .groupBy("x", "y")
        .agg(
            F.min(segment_distance(*map(col, ("x", "y", *_ENDPOINT_COLUMNS)))).alias(
                "distance"
            )
        )
        .withColumnsRenamed({"x": "longitude", "y": "latitude"})
    )

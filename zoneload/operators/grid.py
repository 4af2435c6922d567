"""Hierarchical grid index that keeps distance joins efficient on dense data.

With a single-level grid, each point is compared with every item in a dense cell. Here items are also aggregated
into progressively finer cells, each with a bounding sphere. A distance join descends the hierarchy with one
equi-join per level, and stops at any sphere that is entirely out of range or entirely within range.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, sqrt, struct, when

from zoneload.functions.combine import sum_columns
from zoneload.operators.joins import broadcast_if_small

_SPLITS_PER_AXIS = 4
_MAX_ITEMS_PER_CELL = 32
# About sixteen million subdivisions per axis. Items that still share a cell at this level are compared individually.
_MAX_LEVEL = 12
_BYTES_PER_ITEM = 160


@dataclass(frozen=True)
class Grid:
    """A grid of cubic (or square) cells with edge length ``side`` over the coordinate columns ``axes``.

    Items and cells store their bounding sphere in ``centre_<axis>`` and ``radius``; points use ``<axis>``. Spheres
    are slightly looser than bounding boxes, but their predicates are small enough for the JVM to compile chained joins.
    """

    axes: tuple[str, ...]
    side: float

    def cell(self, coordinates: Sequence[str], level: int | Column = 0) -> Column:
        """Return the cell containing a position. Each level splits its parent cells in four along each axis."""
        splits = F.pow(lit(_SPLITS_PER_AXIS), level)
        return struct(
            *(
                floor(col(coordinate) / self.side * splits).alias(axis)
                for coordinate, axis in zip(coordinates, self.axes)
            )
        )

    def levels(self, items: DataFrame, *aggregations: Column) -> list[DataFrame]:
        """Return the cell DataFrames from coarse to fine, then ``items``, which must be narrow and materialised.

        Each row's ``parent`` references a ``node`` in the previous level, or a top-level cell in the first level.
        Cells include the ``aggregations`` over their items. The number of levels depends on the data's density.
        """
        centre_cols = [f"centre_{axis}" for axis in self.axes]
        depth, item_count = self._measure(items, centre_cols)
        midpoints = [
            ((F.min(name) + F.max(name)) / 2).alias(name) for name in centre_cols
        ]
        radius = _euclidean_norm(
            F.max(name) - F.min(name) for name in centre_cols
        ) / 2 + F.max("radius")
        level_dfs = [
            items.groupBy(
                self.cell(centre_cols, level).alias("parent"),
                self.cell(centre_cols, level + 1).alias("node"),
            ).agg(*midpoints, radius.alias("radius"), *aggregations)
            for level in range(depth)
        ]
        level_dfs.append(items.withColumn("parent", self.cell(centre_cols, depth)))
        return [
            broadcast_if_small(df, item_count * _BYTES_PER_ITEM) for df in level_dfs
        ]

    def _measure(self, items: DataFrame, centre_cols: Sequence[str]) -> tuple[int, int]:
        """Return the first level with no oversized cell (capped at ``_MAX_LEVEL``) and the item count."""
        level = col("level")
        items_per_cell = col("count")
        depth, item_count = (
            items.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL - 1))))
            .groupBy(level, self.cell(centre_cols, level))
            .count()
            .agg(
                F.max(when(items_per_cell > _MAX_ITEMS_PER_CELL, level + 1)),
                F.sum(when(level == 0, items_per_cell)),
            )
            .first()
        )
        return depth or 0, item_count or 0

    def cells_in_reach(self, points: DataFrame, search_radius: float) -> DataFrame:
        """Return one row per point and top-level cell (``parent``) within ``search_radius`` along every axis."""
        exploded = points
        for axis in self.axes:
            first, last = (
                floor((col(axis) + offset) / self.side)
                for offset in (-search_radius, search_radius)
            )
            exploded = exploded.withColumn(
                f"cell_{axis}", explode(sequence(first, last))
            )
        parent = struct(*(col(f"cell_{axis}").alias(axis) for axis in self.axes))
        return exploded.select(*points.columns, parent.alias("parent"))

    def nearest(self) -> Column:
        """Return a lower bound on the distance from a point to any item in the row's bounding sphere."""
        return self._to_centre() - col("radius")

    def farthest(self) -> Column:
        """Return an upper bound on the distance from a point to any item in the row's bounding sphere."""
        return self._to_centre() + col("radius")

    def _to_centre(self) -> Column:
        return _euclidean_norm(col(axis) - col(f"centre_{axis}") for axis in self.axes)


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return sqrt(sum_columns(F.pow(offset, 2) for offset in offsets))

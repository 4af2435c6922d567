"""Exact great-circle distance joins between DataFrames with ``latitude`` and ``longitude`` columns.

Rows that share a position are aggregated before any join, and dense areas use the cell aggregates
from :mod:`zoneload.operators.grid`, so neither case degenerates into a Cartesian product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, when

from zoneload.functions.geometry import arc_km, chord_km, great_circle_km, to_cartesian
from zoneload.operators.components import connected_components
from zoneload.operators.grid import Grid
from zoneload.operators.ranking import top_k_per_group
from zoneload.operators.reuse import materialize

POSITION_COLUMNS = ["latitude", "longitude"]
CARTESIAN_AXES = ("x", "y", "z")

# Radii are inclusive; this tolerance keeps floating-point error from excluding points exactly on the boundary.
_TOLERANCE_KM = 1e-9
_RANKING_DECIMALS = 6


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` columns derived from latitude and longitude."""
    return df.withColumns(to_cartesian(col("latitude"), col("longitude")))


def is_within_radius(
    locations: Sequence[tuple[float, float]], radius_km: float
) -> Column:
    """Whether a row is in reach of any of a few fixed (latitude, longitude) places."""
    return exists(
        lit([list(loc) for loc in locations]).cast("array<array<double>>"),
        lambda loc: great_circle_km(loc[0], loc[1], *map(col, POSITION_COLUMNS))
        <= radius_km + _TOLERANCE_KM,
    )


def sum_within_radius(
    centres: DataFrame, points: DataFrame, radius_km: float, **measures: Column
) -> DataFrame:
    """Sum the measures over the ``points`` in range of each position in ``centres``, omitting positions with none."""
    search_radius = chord_km(radius_km + _TOLERANCE_KM)
    grid = Grid(CARTESIAN_AXES, 2 * search_radius)
    sums = [F.sum(name).alias(name) for name in measures]
    position_totals = points.groupBy(*POSITION_COLUMNS).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    probes = _build_probes(centres, grid, search_radius)
    levels = grid.levels(_build_grid_items(position_totals, *measures), *sums)
    return (
        _search_grid_within_radius(
            probes, grid, levels, search_radius, [*POSITION_COLUMNS, *measures]
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(*sums)
    )


def find_nearest_neighbours(
    centres: DataFrame, points: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Return the ``k`` nearest ``points`` in range of each position in ``centres``, with their other columns.

    Adds ``distance_km`` and a 1-based rank, ``position``. Distances are compared to the millimetre, and ties are
    broken by ascending ``key``.
    """
    search_radius = chord_km(radius_km + _TOLERANCE_KM)
    grid = Grid(CARTESIAN_AXES, 2 * search_radius)
    # Among points at the same position, only the k lowest keys can be selected.
    eligible = top_k_per_group(points, POSITION_COLUMNS, [key], k).withColumn(
        "members", lit(1)
    )
    payload_cols = [name for name in points.columns if name not in POSITION_COLUMNS]
    *cell_levels, items = grid.levels(
        _build_grid_items(eligible, *payload_cols, "members"),
        F.sum("members").alias("members"),
    )

    probes = _build_probes(centres, grid, search_radius)
    centre_window = Window.partitionBy(*POSITION_COLUMNS)
    running_window = centre_window.orderBy("farthest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kth_distance_bound = F.min(when(col("members_so_far") >= k, col("farthest"))).over(
        centre_window
    )
    for level in cell_levels:
        candidate_cells = (
            probes.join(level, "parent")
            .withColumns({"nearest": grid.nearest(), "farthest": grid.farthest()})
            .filter(col("nearest") <= search_radius)
            .withColumn("members_so_far", F.sum("members").over(running_window))
            .withColumn(
                "bound",
                coalesce(kth_distance_bound, lit(search_radius))
                + 2 * 10.0**-_RANKING_DECIMALS,
            )
            .filter(col("nearest") <= col("bound"))
        )
        probes = _build_next_level_probes(probes, candidate_cells)
    neighbours = (
        probes.join(items, "parent")
        .filter(grid.nearest() <= search_radius)
        .select(
            *POSITION_COLUMNS,
            *payload_cols,
            arc_km(grid.nearest()).alias("distance_km"),
        )
    )
    return top_k_per_group(
        neighbours,
        POSITION_COLUMNS,
        [F.round("distance_km", _RANKING_DECIMALS), key],
        k,
    )


def cluster_by_distance(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Add ``cluster_id``: the lowest ``key`` in each connected component of points linked within ``radius_km``.

    Points are first grouped into patches: grid cells small enough that all their points are connected. Only edges
    between patches are kept, and each patch has a bounded number of neighbours regardless of data density.
    """
    search_radius = chord_km(radius_km + _TOLERANCE_KM)
    grid = Grid(CARTESIAN_AXES, 4 * chord_km(radius_km) / math.sqrt(3))
    indexed_points = with_cartesian_coordinates(points).withColumn(
        "patch_cell", grid.cell(CARTESIAN_AXES, level=1)
    )
    patches = indexed_points.groupBy("patch_cell").agg(F.min(key).alias("patch"))
    indexed_points = materialize(
        indexed_points.join(patches, "patch_cell").drop("patch_cell")
    )

    targets = indexed_points.select(
        *POSITION_COLUMNS, col("patch").alias("lowest"), col("patch").alias("highest")
    ).distinct()
    patch_range = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    edges = _search_grid_within_radius(
        _build_probes(indexed_points, grid, search_radius, "patch"),
        grid,
        grid.levels(_build_grid_items(targets, "lowest", "highest"), *patch_range),
        search_radius,
        ["patch", "lowest"],
        is_relevant=col("lowest") < col("patch"),
        is_uniform=col("lowest") == col("highest"),
    )
    components = connected_components(edges).withColumnRenamed("node", "patch")
    cluster_id = coalesce("component", "patch").alias("cluster_id")
    return indexed_points.join(components, "patch", "left").select(
        *points.columns, cluster_id
    )


def _build_probes(
    df: DataFrame, grid: Grid, search_radius: float, *payload_cols: str
) -> DataFrame:
    """Pair each distinct position with the top-level cells within ``search_radius``.

    Repartitions across all cores, because Spark sizes tasks by bytes and probes are small but expensive to process.
    """
    positions = with_cartesian_coordinates(
        df.select(*POSITION_COLUMNS, *payload_cols)
    ).distinct()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return grid.cells_in_reach(positions, search_radius).repartition(
        parallelism, *POSITION_COLUMNS
    )


def _build_grid_items(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Convert positions to zero-radius bounding spheres and materialise the result."""
    centre_cols = (col(axis).alias(f"centre_{axis}") for axis in CARTESIAN_AXES)
    return materialize(
        with_cartesian_coordinates(df).select(
            *centre_cols, lit(0.0).alias("radius"), *payload_cols
        )
    )


def _build_next_level_probes(
    probes: DataFrame, candidate_cells: DataFrame
) -> DataFrame:
    """Build the probes for the next level, using each remaining candidate cell as a parent."""
    return candidate_cells.withColumn("parent", col("node")).select(*probes.columns)


def _search_grid_within_radius(
    probes: DataFrame,
    grid: Grid,
    levels: Sequence[DataFrame],
    search_radius: float,
    columns: Sequence[str],
    is_relevant: Column | bool = True,
    is_uniform: Column | bool = True,
) -> DataFrame:
    """Join each probe to the cells and items that together cover exactly the items within ``search_radius``.

    A cell is returned instead of its items if it is entirely in range and satisfies ``is_uniform``. Cells and items
    that do not satisfy ``is_relevant`` for a probe are skipped.
    """
    *cell_levels, items = levels
    is_candidate = (grid.nearest() <= search_radius) & is_relevant
    is_full_match = (grid.farthest() <= search_radius) & is_uniform
    match_dfs = []
    for level in cell_levels:
        candidate_cells = probes.join(level, "parent").filter(is_candidate)
        match_dfs.append(candidate_cells.filter(is_full_match).select(*columns))
        probes = _build_next_level_probes(
            probes, candidate_cells.filter(~is_full_match)
        )
    match_dfs.append(probes.join(items, "parent").filter(is_candidate).select(*columns))
    return reduce(DataFrame.union, match_dfs)

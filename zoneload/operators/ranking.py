"""Deduplication, top-k, ranking, running totals and exact medians without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from zoneload.operators.reuse import materialize
from zoneload.session import get_shuffle_partitions

Ordering = Sequence[Column | str]

_SLICE_KEY = ["group_key", "slice_no"]


def top_k_per_group(
    table: DataFrame,
    by: Sequence[str],
    order: Ordering,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    return table.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col(rank_col) <= k)


def first_per_group(table: DataFrame, by: Sequence[str], order: Ordering) -> DataFrame:
    """Return the first row of each group. Unlike ``dropDuplicates``, this lets ``order`` decide which row is kept."""
    return top_k_per_group(table, by, order, 1, "place_in_group").drop("place_in_group")


def rank_top_k(
    table: DataFrame, score: Column, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by descending ``score``, then ascending ``tie_breakers``, with a 1-based ``position``."""
    entry = struct(
        (-score).alias("rank_key"), *tie_breakers, struct(*table.columns).alias("row")
    )
    return (
        table.orderBy(score.desc(), *tie_breakers)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).alias("position"))
    )


def argmax(value: Column, key: str) -> Column:
    """Build an aggregate that returns the key of the row with the largest value, breaking ties by lowest key."""
    return F.min(struct((-value).alias("rank_key"), col(key)))[key]


def running_totals(
    table: DataFrame, by: Sequence[str], order: Ordering, **measures: Column
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, per group and sorted by ``order``.

    A constant measure of 1 gives ranks and group sizes. A plain window would sort each group, or the whole table
    if ``by`` is empty, in a single task. Instead, rows are range-partitioned into slices that are summed in parallel
    and then offset by the subtotals of preceding slices. ``order`` must be unique within each group.
    """
    # Range boundaries are sampled, so materialise the partitions to keep them stable across both reads.
    partitioned = materialize(
        table.withColumns(
            {f"amount_{name}": measure for name, measure in measures.items()}
        )
        .repartitionByRange(*by, *order)
        .withColumns(
            {
                "group_key": struct(*by) if by else lit(0),
                "slice_no": spark_partition_id(),
            }
        )
    )
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*order)
    running_window, full_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    running_sums = (
        coalesce(f"before_{name}", lit(0))
        + F.sum(f"amount_{name}").over(running_window)
        for name in measures
    )
    totals = (
        coalesce(f"all_{name}", F.sum(f"amount_{name}").over(full_window))
        for name in measures
    )
    return (
        partitioned.repartitionById(
            get_shuffle_partitions(table.sparkSession), "slice_no"
        )
        .join(
            broadcast(_compute_slice_offsets(partitioned, list(measures))),
            _SLICE_KEY,
            "left",
        )
        .select(
            *table.columns,
            *(
                value.alias(f"running_{name}")
                for value, name in zip(running_sums, measures)
            ),
            *(value.alias(f"total_{name}") for value, name in zip(totals, measures)),
        )
    )


def _compute_slice_offsets(
    partitioned: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute slice offsets (``before_<name>``) and group totals (``all_<name>``) for groups that span slices.

    Only a slice's first and last groups can cross its boundaries, so there are at most two rows per slice.
    """
    group_window = Window.partitionBy("group_key")
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(*_SLICE_KEY)
        .agg(*(F.sum(f"amount_{name}").alias(name) for name in measures))
        .select(
            *_SLICE_KEY,
            *(
                F.sum(name).over(preceding_window).alias(f"before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
            count("*").over(group_window).alias("slices_spanned"),
        )
        .filter(col("slices_spanned") > 1)
    )


def compute_exact_medians(
    table: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``median_<column>`` for each group: the middle value, or the mean of the two middle values.

    Rows with a null in any of the columns are dropped, and ``values`` counts the remaining rows. Spark's built-in
    ``median`` holds all distinct values of a group in one task's memory. This instead computes value counts and
    locates the median with :func:`running_totals`.
    """
    value_counts = (
        table.dropna(subset=list(columns))
        .unpivot(list(by), list(columns), "measured", "value")
        .groupBy(*by, "measured", "value")
        .count()
    )
    ranked = running_totals(
        value_counts, [*by, "measured"], ["value"], rows=col("count")
    )
    midpoint = col("total_rows") / 2
    return (
        ranked.filter(
            (col("running_rows") >= midpoint)
            & (col("running_rows") - col("count") <= midpoint)
        )
        .groupBy(*by)
        .agg(
            F.max("total_rows").alias("values"),
            *(
                avg(when(col("measured") == name, col("value"))).alias(f"median_{name}")
                for name in columns
            ),
        )
    )

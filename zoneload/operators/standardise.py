"""Global and per-group z-scores, computed without shuffling rows into a single window partition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from zoneload.functions.scoring import z_score


def compute_mean_and_stddev(
    df: DataFrame, columns: Iterable[str]
) -> list[tuple[Column, Column]]:
    """Return each column's mean and population stddev as literals. Runs an action, so materialise ``df`` first."""
    stats = df.agg(*(struct(avg(name), stddev_pop(name)) for name in columns)).first()
    return [
        (lit(mean).cast("double"), lit(stddev).cast("double")) for mean, stddev in stats
    ]


def standardise(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a population z-score to a materialised DataFrame for each ``{input column: output column}`` entry."""
    return df.withColumns(
        {
            output_col: z_score(col(input_col), *stats)
            for (input_col, output_col), stats in zip(
                columns.items(), compute_mean_and_stddev(df, columns)
            )
        }
    )


def standardise_by_group(
    df: DataFrame,
    by: Sequence[str],
    input_col: str,
    output_col: str,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add the z-score of ``input_col`` using per-group statistics from ``population``, which defaults to ``df``."""
    population = df if population is None else population
    group_stats = population.groupBy(*by).agg(
        avg(input_col).alias("group_mean"), stddev_pop(input_col).alias("group_sd")
    )
    return (
        df.join(group_stats, list(by))
        .withColumn(
            output_col, z_score(col(input_col), col("group_mean"), col("group_sd"))
        )
        .drop("group_mean", "group_sd")
    )

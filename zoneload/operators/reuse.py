"""Helpers that prevent Spark from recomputing DataFrames and expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from zoneload.session import session_setting, get_shared_folder
from zoneload.sources.folders import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 2 << 20


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss.

    Upstream shuffle files are no longer needed afterwards, so Spark is configured to delete them immediately.
    A checkpoint has one partition per writing task regardless of size, so small partitions are coalesced.
    """
    spark = table.sparkSession
    get_shared_folder(spark)
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        table = table.select("*")
    checkpointed = table.checkpoint()
    rdd = checkpointed._jdf.logicalPlan().rdd()
    parallelism = spark.sparkContext.defaultParallelism
    if rdd.getNumPartitions() <= parallelism:
        return checkpointed
    return checkpointed.coalesce(
        max(
            parallelism,
            Folder(spark, rdd.getCheckpointFile().get()).size_bytes()
            // _MIN_TASK_BYTES,
        )
    )


def evaluate_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown copies a column's expression into the filter, so text would be parsed once for the
    filter and again for the result. Emitting the columns through a generator blocks the pushdown.
    """
    passthrough_cols = [name for name in table.columns if name not in columns]
    return table.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )

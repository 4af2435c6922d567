"""Streaming aggregations that maintain the monthly loads and the priority list.

There is no watermark, because records must be counted no matter how late they arrive. The state still stays small:
one row per pincode and month.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from zoneload.functions.dates import month_start
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import read_master
from zoneload.plans.feeds.records import to_records
from zoneload.plans.reports.priority import with_criticality, join_master, priority_list
from zoneload.plans.scoring.scores import (
    compute_feed_totals,
    compute_load_from_totals,
    score_months,
    apply_month_weights,
    with_month,
)
from zoneload.session import resolve_output_folder
from zoneload.sources.versioned import VersionedTable
from zoneload.streaming.arrivals import stream_feed_rows
from zoneload.streaming.queries import finish, start, upsert_batch

_TOTALS_SCHEMA = "Et double, Bt double, Dt double, Nt bigint"
_PRIORITY_LIST_SCHEMA = (
    "pincode string, position int, district string, state string, z_score double, severity string, "
    "Criticality_Index double"
)


def loads_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of loads per pincode and calendar month, partitioned by month."""
    schema = f"pincode string, month_start date, {_TOTALS_SCHEMA}, raw_load_t double"
    return VersionedTable(
        spark, f"{out_dir}/live_monthly_load", schema, col("month_start")
    )


def start_monthly_load(
    rows: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the monthly totals updated by each micro-batch into :func:`loads_table`."""
    totals = compute_feed_totals(
        to_records(rows), "pincode", month_start(col("txn_day")).alias("month_start")
    )
    upsert = partial(
        upsert_batch,
        loads_table(rows.sparkSession, out_dir),
        ["pincode", "month_start"],
    )
    writer = (
        totals.withColumn("raw_load_t", compute_load_from_totals())
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    return start(writer, out_dir, "live_monthly_load", interval)


def priority_list_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table that stores the priority list as of the latest micro-batch."""
    return VersionedTable(spark, f"{out_dir}/live_priority_list", _PRIORITY_LIST_SCHEMA)


def start_priority_list(
    rows: DataFrame, master: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """After each micro-batch, overwrite :func:`priority_list_table` with the list for all rows processed so far.

    A single new record changes the mean and therefore every z-score, so the list is recomputed from the complete
    running totals (at most twelve rows per pincode) rather than updated incrementally.
    """
    master, table = materialize(master), priority_list_table(rows.sparkSession, out_dir)

    def overwrite_priority_list(totals: DataFrame, batch_id: int) -> None:
        scores = score_months(apply_month_weights(totals))
        table.update(
            batch_id,
            lambda _: priority_list(with_criticality(join_master(scores, master))),
        )

    totals = compute_feed_totals(with_month(to_records(rows)), "pincode", "Month")
    return start(
        totals.writeStream.outputMode("complete").foreachBatch(overwrite_priority_list),
        out_dir,
        "live_priority",
        interval,
    )


def stream_monthly_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Aggregate new feed files into the table of loads per pincode and calendar month, and return its contents."""
    out_dir = resolve_output_folder(spark, out_dir)
    finish(start_monthly_load(stream_feed_rows(spark, data_dir, batches), out_dir))
    return loads_table(spark, out_dir).read()


def stream_priority_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh the priority list after each micro-batch of new feed files, without rereading earlier files."""
    out_dir = resolve_output_folder(spark, out_dir)
    finish(
        start_priority_list(
            stream_feed_rows(spark, data_dir, batches),
            read_master(spark, data_dir),
            out_dir,
        )
    )
    return priority_list_table(spark, out_dir).read()

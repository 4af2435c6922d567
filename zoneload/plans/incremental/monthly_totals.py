"""Monthly totals per feed and pincode, updated incrementally without rereading processed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zoneload.plans.feeds.records import to_records
from zoneload.plans.scoring.scores import with_month
from zoneload.session import resolve_output_folder
from zoneload.sources.backlog import DeliveryBacklog
from zoneload.sources.versioned import VersionedTable

_KEY = ("feed", "pincode", "Month")
_SCHEMA = "feed string, pincode string, Month string, score double, txn_count bigint, last_received timestamp"


def get_totals_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the totals table, partitioned by month. Its high-water mark is the last merged batch number."""
    return VersionedTable(spark, f"{out_dir}/monthly_totals", _SCHEMA, col("Month"))


def merge_deliveries(
    totals: VersionedTable, feed_rows: DataFrame, batch_no: int
) -> None:
    """Merge a batch of feed rows into the affected month partitions, skipping it if already merged."""
    records = with_month(to_records(feed_rows)).withColumns(
        {"txn_count": lit(1), "last_received": col("received_at")}
    )
    totals.merge(
        batch_no, records, _KEY, score=F.sum, txn_count=F.sum, last_received=F.max
    )


def monthly_totals_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge pending feed deliveries into the monthly totals, committing each batch independently."""
    out_dir = resolve_output_folder(spark, out_dir)
    totals = get_totals_table(spark, out_dir)
    backlog = DeliveryBacklog(spark, data_dir, f"{out_dir}/progress/monthly_totals")
    for batch_no, feed_rows in backlog.batches_after(totals.mark(), batches):
        merge_deliveries(totals, feed_rows, batch_no)
    return totals.read()

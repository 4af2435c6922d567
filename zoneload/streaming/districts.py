"""Aggregate demand per district over sliding four-week windows.

Lateness depends on a record's own ``received_at``, not on when its file is loaded. A watermark would drop on-time
records from a feed that is loaded late, so the window totals are persisted in a table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    length,
    lit,
    struct,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from zoneload.functions.dates import month_start, utc_day
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import read_master
from zoneload.plans.feeds.records import to_records
from zoneload.session import resolve_output_folder
from zoneload.sources.versioned import AppendTable, VersionedTable
from zoneload.streaming.arrivals import stream_feed_rows
from zoneload.streaming.queries import finish, start

MAX_LATENESS_DAYS = 14
WINDOW_WEEKS = 4

_KEY_COLUMNS = ["window_start", "state", "district"]
_SUM_COLUMNS = ("records", "people", "demand")
_SCHEMA = "window_start date, state string, district string, records bigint, people double, demand double"
_REJECTED_SCHEMA = (
    "feed string, row_id bigint, source_file string, received_at timestamp, pincode string, txn_day date, "
    "infant double, child double, adult double, people double, score double, demand double, reason string"
)


def windows_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of totals for open and closed windows, partitioned by the month of ``window_start``."""
    return VersionedTable(
        spark, f"{out_dir}/district_windows", _SCHEMA, month_start(col("window_start"))
    )


def rejected_records_table(spark: SparkSession, out_dir: str) -> AppendTable:
    """Return the table of late and future-dated records, each with its rejection ``reason``."""
    return AppendTable(spark, f"{out_dir}/untimely_records", _REJECTED_SCHEMA)


def build_district_lookup(master: DataFrame) -> DataFrame:
    """Map each six-digit pincode to its state and district, materialised for reuse across micro-batches."""
    valid_pincodes = master.filter(length("pincode") == 6)
    return materialize(
        valid_pincodes.select(
            "pincode", col("statename").alias("state"), "district"
        ).dropna()
    )


def aggregate_weekly(records: DataFrame) -> DataFrame:
    """Sum on-time records per pincode and ``week``, keeping rejected records in separate rows as ``untimely`` structs.

    A single aggregation does both, so records are parsed once and only the rejected ones are copied.
    """
    delay_days = datediff(utc_day(col("received_at")), "txn_day")
    reason = when(delay_days < 0, "future_dated").when(
        delay_days > MAX_LATENESS_DAYS, "late"
    )
    rejected_record = when(
        reason.isNotNull(), struct(*records.columns, reason.alias("reason"))
    )
    week_start = date_sub("txn_day", weekday("txn_day"))
    return (
        records.withColumn("records", lit(1))
        .groupBy("pincode", week_start.alias("week"), rejected_record.alias("untimely"))
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def start_district_windows(
    rows: DataFrame,
    district_lookup: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge on-time records into :func:`windows_table` and append the rest to :func:`rejected_records_table`."""
    windows = windows_table(rows.sparkSession, out_dir)
    rejected_records = rejected_records_table(rows.sparkSession, out_dir)
    is_on_time = col("untimely").isNull()
    window_starts = explode(
        array(
            *(date_sub("week", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
        )
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        if windows.has_applied(batch_id):
            return
        weekly_totals = materialize(aggregate_weekly(records))
        rejected_copies = array_repeat("untimely", col("records").cast("int"))
        rejected_records.append(
            batch_id, weekly_totals.filter(~is_on_time).select(inline(rejected_copies))
        )
        window_rows = (
            weekly_totals.filter(is_on_time)
            .join(district_lookup, "pincode")
            .withColumn("window_start", window_starts)
        )
        windows.merge(
            batch_id, window_rows, _KEY_COLUMNS, **dict.fromkeys(_SUM_COLUMNS, F.sum)
        )

    writer = (
        to_records(rows)
        .drop("state", "district")
        .writeStream.foreachBatch(process_batch)
    )
    return start(writer, out_dir, "district_windows", interval)


def stream_district_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Compute four-week demand per district, rejecting records that are future-dated or over two weeks late."""
    out_dir = resolve_output_folder(spark, out_dir)
    district_lookup = build_district_lookup(read_master(spark, data_dir))
    finish(
        start_district_windows(
            stream_feed_rows(spark, data_dir, batches), district_lookup, out_dir
        )
    )
    return windows_table(spark, out_dir).read()

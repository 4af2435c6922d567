"""Row-level streams: data cleaning with a quarantine table, and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from zoneload.config import AGE_BUCKETS
from zoneload.functions.dates import month_name
from zoneload.functions.names import clean_district, clean_state
from zoneload.functions.scoring import record_score
from zoneload.operators.joins import BROADCAST_LIMIT_BYTES
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import (
    validate_rows,
    is_valid,
    rejection_reason,
    to_records,
)
from zoneload.plans.scoring.sensitivity import DEDUPLICATION_KEY
from zoneload.session import resolve_output_folder
from zoneload.sources.folders import unsorted_writes
from zoneload.sources.versioned import AppendTable
from zoneload.streaming.arrivals import stream_feed_rows
from zoneload.streaming.queries import finish, start

CLEANED, QUARANTINE = "cleaned", "quarantine"

_INTAKE_SCHEMA = (
    "feed string, row_id bigint, source_file string, received_at timestamp, txn_date string, Month string, "
    "state string, district string, pincode string, infant string, child string, adult string, reason string, "
    "destination string"
)
_DISTINCT_SCHEMA = "feed string, pincode string, txn_day date, infant double, child double, adult double, score double"
# Estimated size of one key: a feed name, a six-digit pincode, a date and three counts.
_DEDUP_KEY_BYTES = 80


def start_cleaning(
    rows: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Clean rows, appending valid ones to the cleaned table and invalid ones to the quarantine with a ``reason``.

    Both tables are partitions of one file sink, so the feeds are read once and both commit together. The sink reads
    its configuration on every batch, so run the query inside :func:`~zoneload.sources.folders.unsorted_writes`.
    """
    routed = validate_rows(rows).withColumns(
        {
            "Month": month_name(col("txn_day")),
            "state": clean_state(col("state")),
            "district": clean_district(col("district")),
            "reason": rejection_reason(),
            "destination": when(is_valid(), CLEANED).otherwise(QUARANTINE),
        }
    )
    writer = (
        routed.drop("valid_pincode", "txn_day")
        .writeStream.format("parquet")
        .partitionBy("destination")
    )
    return start(
        writer.options(path=f"{out_dir}/intake", compression="zstd"),
        out_dir,
        "intake",
        interval,
    )


def read_intake(spark: SparkSession, out_dir: str, *destinations: str) -> DataFrame:
    """Read committed rows from the :data:`CLEANED` table, the :data:`QUARANTINE` table or both."""
    intake = spark.read.schema(_INTAKE_SCHEMA).parquet(f"{out_dir}/intake")
    return intake.filter(col("destination").isin(*destinations)).drop("destination")


def distinct_records(spark: SparkSession, out_dir: str) -> AppendTable:
    """Return the table of deduplicated records, partitioned by transaction date."""
    return AppendTable(
        spark, f"{out_dir}/distinct_records", _DISTINCT_SCHEMA, col("txn_day")
    )


def start_deduplication(
    rows: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming records against the full history and append the new ones.

    Without a watermark, ``dropDuplicates`` would keep every record in executor state indefinitely and send all
    duplicates of a record to one task. Instead, each batch is deduplicated, with partial aggregation before the
    shuffle, and anti-joined against the output table. Only the date partitions in the batch are read. Small batches
    are also broadcast to filter those partitions at the scan, so a few late records do not shuffle months of history.
    """
    table = distinct_records(rows.sparkSession, out_dir)
    score = record_score(col("feed"), {bucket: col(bucket) for bucket in AGE_BUCKETS})

    def append_new_records(batch: DataFrame, batch_id: int) -> None:
        new_records = batch.distinct()
        if table.exists():
            new_records = materialize(new_records)
            size_bytes = _DEDUP_KEY_BYTES * new_records.count()
            existing_records = table.read(table.partitions_of(new_records))
            if size_bytes <= BROADCAST_LIMIT_BYTES:
                existing_records = existing_records.join(
                    broadcast(new_records), list(DEDUPLICATION_KEY), "semi"
                )
            new_records = new_records.join(
                existing_records, list(DEDUPLICATION_KEY), "anti"
            )
        table.append(batch_id, new_records.withColumn("score", score))

    writer = (
        to_records(rows)
        .select(*DEDUPLICATION_KEY)
        .writeStream.foreachBatch(append_new_records)
    )
    return start(writer, out_dir, "distinct_records", interval)


def stream_clean_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Ingest new feed files into the cleaned and quarantine tables, and return counts by feed, month and outcome."""
    out_dir = resolve_output_folder(spark, out_dir)
    with unsorted_writes(spark, subfolders=2):
        finish(start_cleaning(stream_feed_rows(spark, data_dir, batches), out_dir))
    return (
        read_intake(spark, out_dir, CLEANED, QUARANTINE)
        .fillna({"Month": "", "reason": "accepted"})
        .groupBy("feed", "Month", col("reason").alias("outcome"))
        .agg(count("*").alias("total_rows"), count_distinct("state").alias("states"))
    )


def stream_dedup_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Ingest new feed files into the deduplicated records table and return its contents."""
    out_dir = resolve_output_folder(spark, out_dir)
    finish(start_deduplication(stream_feed_rows(spark, data_dir, batches), out_dir))
    return distinct_records(spark, out_dir).read()

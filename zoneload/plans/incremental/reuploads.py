"""Incremental updates to the cleaned output folders, handling corrected and corrupt uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros, when

from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import with_scores
from zoneload.plans.uploads.cleaning import clean_files, write_cleaned_files
from zoneload.plans.uploads.files import (
    FILE_KEY,
    is_scorable,
    is_csv,
    is_readable,
    get_latest_versions,
    read_uploads,
)
from zoneload.session import resolve_output_folder
from zoneload.sources.backlog import get_pending_batches
from zoneload.sources.exports import report_findings
from zoneload.sources.versioned import AppendTable

_UPLOAD_COLUMNS = ("upload_id", *FILE_KEY, "uploaded_at", "damage")
_LEDGER_SCHEMA = (
    "upload_id bigint, feed string, file_name string, uploaded_at timestamp, damage string, "
    "records bigint, score double"
)


def get_upload_ledger(spark: SparkSession, store_dir: str) -> AppendTable:
    """Return the ledger of processed uploads, with the record count and score of each."""
    return AppendTable(spark, f"{store_dir}/upload_ledger", _LEDGER_SCHEMA)


def apply_uploads(uploads: DataFrame, store_dir: str) -> None:
    """Overwrite the cleaned output of each file whose latest readable upload is in this batch.

    The ledger is written last. If the job fails before then, a retry rewrites the same files.
    """
    ledger = get_upload_ledger(uploads.sparkSession, store_dir)
    cleaned = clean_files(uploads)
    total_score = F.sum(when(is_scorable(), col("score")).otherwise(0.0))
    aggregations = (count("record_no").alias("records"), total_score.alias("score"))
    ledger_entries = materialize(
        with_scores(cleaned).groupBy(*_UPLOAD_COLUMNS).agg(*aggregations)
    )
    latest_versions = get_latest_versions(
        ledger.read().unionByName(ledger_entries).filter(is_readable())
    )
    ids_to_write = materialize(
        ledger_entries.join(latest_versions, "upload_id", "semi").select("upload_id")
    )
    rows_to_write = cleaned.join(
        broadcast_if_small(ids_to_write, 8 * ids_to_write.count()), "upload_id", "semi"
    )
    write_cleaned_files(rows_to_write, store_dir, keep_others=True)
    ledger.append(None, ledger_entries)


def get_active_files(ledger: DataFrame) -> DataFrame:
    """Return each stored file's active upload, record count and score, flagged ``stale`` if a later upload failed."""

    def get_latest_upload(condition: Column) -> Column:
        return F.max(
            when(condition, struct("uploaded_at", "upload_id", "records", "score"))
        )

    is_stale = coalesce(col("failed") > col("in_force"), lit(False))
    return (
        ledger.groupBy(*FILE_KEY)
        .agg(
            get_latest_upload(is_readable()).alias("in_force"),
            get_latest_upload(~is_readable()).alias("failed"),
        )
        .filter(col("in_force").isNotNull())
        .select(
            *FILE_KEY,
            "in_force.upload_id",
            "in_force.records",
            "in_force.score",
            is_stale.alias("stale"),
        )
    )


def reupload_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert pending uploads into the cleaned folders. Corrections replace existing files; corrupt uploads do not."""
    uploads = read_uploads(spark, data_dir).filter(is_csv())
    out_dir = resolve_output_folder(spark, out_dir)
    store_dir = f"{out_dir}/uploads_in_force"
    ledger = get_upload_ledger(spark, store_dir)
    for batch in get_pending_batches(
        uploads, ledger, "upload_id", unix_micros("uploaded_at"), batches
    ):
        apply_uploads(batch, store_dir)
    report_findings(
        ledger.read().filter(~is_readable()).select(*_UPLOAD_COLUMNS),
        out_dir,
        "unreadable_uploads",
    )
    return get_active_files(ledger.read())

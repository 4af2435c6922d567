"""Exactly-once ingestion of new CSV deliveries into the bulk feed tables.

New rows are staged, committed to a ledger and only then moved into the tables. A run that fails before the ledger
commit leaves the tables unchanged, and one that fails after it is completed by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_micros

from zoneload.config import AGE_BUCKETS
from zoneload.operators.joins import lookup_join
from zoneload.operators.ranking import running_totals
from zoneload.operators.reuse import materialize
from zoneload.plans.uploads.cleaning import (
    extract_upload_records,
    with_cleaned_fields,
    write_cleaned_files,
)
from zoneload.plans.uploads.files import (
    FILE_KEY,
    is_csv,
    is_readable,
    get_latest_versions,
    locate_columns,
    read_uploads,
)
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.backlog import spans
from zoneload.sources.csv_files import cell_at
from zoneload.sources.exports import report_findings
from zoneload.sources.feed_folders import (
    list_feed_folders,
    scan_deliveries,
    with_file_columns,
)
from zoneload.sources.folders import Folder
from zoneload.sources.tables import (
    COMMON_FEED_FIELDS,
    FEED_TABLES,
    read_feed_rows,
    table_path,
)
from zoneload.sources.versioned import AppendTable

_VERSION_KEY = [*FILE_KEY, "uploaded_at"]
_LEDGER_SCHEMA = (
    "feed string, file_name string, uploaded_at timestamp, damage string, records bigint, last_row_id bigint, "
    "batch_no bigint, staged_in string"
)


class FeedTables:
    """Manage the three feed tables in a data folder, with the ledger, cleaned files and reports under ``imports``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._home = f"{data_dir}/imports"
        self._ledger = AppendTable(spark, f"{self._home}/ledger", _LEDGER_SCHEMA)
        self._move_in_staged_rows()

    def new_among(self, files: DataFrame) -> DataFrame:
        """Return files not yet ingested, excluding versions already found to be unreadable.

        Rows consumed by downstream jobs cannot be retracted, so a file modified after ingestion is only reported.
        """
        new_versions = materialize(
            files.join(self._ledger.read(), _VERSION_KEY, "anti")
        )
        ingested = self._ledger.read().filter(is_readable())
        report_findings(
            new_versions.join(ingested, FILE_KEY, "semi").select(*FILE_KEY),
            self._home,
            "changed_deliveries",
        )
        return materialize(new_versions.join(ingested, FILE_KEY, "anti"))

    def append(self, records: DataFrame) -> None:
        """Append the raw records of readable files to the feed tables and write their cleaned CSV files."""
        column_mapping = {"txn_date": "date"} | {
            name: name for name in ("state", "district", "pincode", *AGE_BUCKETS)
        }
        raw = struct(
            *(
                cell_at(col(f"{column}_at")).alias(name)
                for name, column in column_mapping.items()
            )
        )
        cleaned = with_cleaned_fields(records.withColumn("raw", raw))
        cleaned = materialize(
            cleaned.select(
                *_VERSION_KEY, "damage", "record_no", "names", "fields", "raw"
            )
        )
        batch_no = (self._ledger.mark() or 0) + 1
        staging_id = uuid.uuid4().hex
        record_counts = cleaned.groupBy(*_VERSION_KEY, "damage").agg(
            count("record_no").alias("records")
        )
        ledger_entries = materialize(
            running_totals(
                record_counts, [], FILE_KEY, records=col("records")
            ).withColumns(
                {
                    "last_row_id": col("running_records") + self._last_row_id(),
                    "batch_no": lit(batch_no),
                    "staged_in": lit(staging_id),
                }
            )
        )
        data_records = cleaned.dropna(subset="record_no")
        rows = _with_row_id_offsets(
            data_records, ledger_entries, col("file_name"), col("record_no")
        ).select(
            "feed",
            (col("ids_before") + col("record_no")).alias("row_id"),
            col("file_name").alias("source_file"),
            col("uploaded_at").alias("received_at"),
            "raw.*",
        )

        def stage_rows() -> None:
            for table, feed in FEED_TABLES.items():
                counts = (
                    col(bucket).alias(column)
                    for bucket, column in feed.count_columns.items()
                )
                feed_rows = rows.filter(col("feed") == feed.name).select(
                    *COMMON_FEED_FIELDS, *counts
                )
                feed_rows.write.parquet(f"{self._home}/staged/{staging_id}/{table}")

        readable = cleaned.filter(is_readable())
        run_concurrently(
            self._spark,
            stage_rows,
            lambda: write_cleaned_files(readable, self._home, keep_others=True),
        )
        self._ledger.append(batch_no, ledger_entries)
        self._move_in_staged_rows()

    def report_unreadable(self) -> None:
        """Report files that have no readable version."""
        ledger = self._ledger.read()
        latest_attempts = get_latest_versions(
            ledger.withColumn("upload_id", col("batch_no"))
        )
        unreadable = latest_attempts.join(
            ledger.filter(is_readable()), FILE_KEY, "anti"
        )
        report_findings(
            unreadable.select(*FILE_KEY, col("damage").alias("reason")),
            self._home,
            "unreadable_deliveries",
        )

    def appended_rows(self) -> DataFrame:
        """Return the rows ingested from deliveries, each with its ``record_no`` in the source file."""
        rows = read_feed_rows(self._spark, self._data_dir)
        ledger_entries = self._ledger.read().filter(is_readable())
        record_no = (col("row_id") - col("ids_before")).alias("record_no")
        return (
            _with_row_id_offsets(
                rows, ledger_entries, col("source_file"), col("row_id")
            )
            .select(
                "feed",
                "source_file",
                record_no,
                "row_id",
                "txn_date",
                "state",
                "district",
                "pincode",
                *AGE_BUCKETS,
            )
            .filter(col("record_no") > 0)
        )

    def _last_row_id(self) -> int:
        """Return the highest row ID from the ledger, falling back to the tables, which may hold preloaded rows."""
        if self._ledger.exists():
            return self._ledger.read().agg(F.max("last_row_id")).first()[0]
        return (
            read_feed_rows(self._spark, self._data_dir).agg(F.max("row_id")).first()[0]
            or 0
        )

    def _move_in_staged_rows(self) -> None:
        staging_id = (
            self._ledger.exists()
            and self._ledger.read().agg(max_by("staged_in", "batch_no")).first()[0]
        )
        for table in FEED_TABLES:
            target_dir = Folder(self._spark, table_path(self._data_dir, table))
            target_dir.create()
            if staging_id:
                staging_dir = Folder(
                    self._spark, f"{self._home}/staged/{staging_id}/{table}"
                )
                for name in staging_dir.names():
                    if name.endswith(".parquet"):
                        staging_dir.child(name).move_to(target_dir.child(name))


def _with_row_id_offsets(
    rows: DataFrame, ledger_entries: DataFrame, file_name: Column, spread_by: Column
) -> DataFrame:
    """Add each file's row ID offset (``ids_before``) from its ledger entry. Row IDs are consecutive within a file."""
    row_id_offset = (col("last_row_id") - col("records")).alias("ids_before")
    keyed_rows = rows.withColumn("file", struct("feed", file_name.alias("file_name")))
    return lookup_join(
        keyed_rows,
        ledger_entries.select(struct(*FILE_KEY).alias("file"), row_id_offset),
        "file",
        spread_by,
    )


def import_deliveries(spark: SparkSession, raw_dir: str, data_dir: str) -> None:
    """Ingest new CSV files of any size from the feed folders into the feed tables in ``data_dir``."""
    tables = FeedTables(spark, data_dir)
    new_files = tables.new_among(
        with_file_columns(list_feed_folders(spark, raw_dir).filter(is_csv()))
    )
    if not new_files.isEmpty():
        tables.append(locate_columns(scan_deliveries(new_files)))
    tables.report_unreadable()


def append_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest the latest version of each file in the upload log exactly once into feed tables for downstream jobs."""
    uploads = read_uploads(spark, data_dir).filter(is_csv())
    tables = FeedTables(spark, resolve_output_folder(spark, out_dir))
    pending_files = tables.new_among(get_latest_versions(uploads.drop("content")))
    upload_micros = unix_micros("uploaded_at")
    min_micros, max_micros = pending_files.agg(
        F.min(upload_micros), F.max(upload_micros)
    ).first()
    for time_range in (
        spans(min_micros, max_micros, batches) if min_micros is not None else ()
    ):
        batch_upload_ids = pending_files.filter(
            upload_micros.between(*time_range)
        ).select("upload_id")
        min_id, max_id = batch_upload_ids.agg(
            F.min("upload_id"), F.max("upload_id")
        ).first()
        if min_id is not None:
            uploads_in_range = uploads.filter(col("upload_id").between(min_id, max_id))
            tables.append(
                extract_upload_records(
                    lookup_join(
                        uploads_in_range,
                        batch_upload_ids,
                        "upload_id",
                        col("upload_id"),
                    )
                )
            )
    tables.report_unreadable()
    return tables.appended_rows()

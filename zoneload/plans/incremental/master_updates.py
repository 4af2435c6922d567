"""Incremental upserts of new directory issues into the geo master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from zoneload.operators.reuse import materialize
from zoneload.plans.directory.issues import (
    extract_issue_records,
    parse_issues,
    rejected_issues,
)
from zoneload.plans.directory.master import (
    MASTER_COLUMNS,
    PLACE_COLUMNS,
    select_first_valid_offices,
    read_master,
    parse_offices,
)
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.backlog import get_pending_batches
from zoneload.sources.exports import report_findings
from zoneload.sources.tables import read_table
from zoneload.sources.versioned import AppendTable, VersionedTable

_SCHEMA = (
    "pincode string, district string, statename string, latitude double, longitude double, "
    "in_base boolean, issued_at timestamp, issue_id bigint"
)
_LEDGER_SCHEMA = (
    "issue_id bigint, file_name string, reason string, absent_columns string"
)


def get_master_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the geo master table, which includes lineage columns for each row."""
    return VersionedTable(spark, f"{out_dir}/current_geo_master", _SCHEMA)


def get_issue_ledger(spark: SparkSession, out_dir: str) -> AppendTable:
    """Return the ledger of applied and rejected directory issues."""
    return AppendTable(spark, f"{out_dir}/issue_ledger", _LEDGER_SCHEMA)


def upsert_issues(master: VersionedTable, parsed_issues: DataFrame) -> None:
    """Upsert directory issues into the master. This is idempotent, so the ledger can be written afterwards.

    Each pincode keeps the row with the latest issue date, regardless of arrival order.
    Rows from the initial master have no issue date, so any issue replaces them.
    """
    records = extract_issue_records(parsed_issues)
    offices = select_first_valid_offices(
        parse_offices(records), order="record_no", within=["issue_id", "issued_at"]
    )
    latest_record = F.max(struct("issued_at", "issue_id", *PLACE_COLUMNS))
    master.update(
        None,
        lambda existing: existing.unionByName(offices.withColumn("in_base", lit(False)))
        .groupBy("pincode")
        .agg(latest_record.alias("newest"), bool_or("in_base").alias("in_base"))
        .select("pincode", "in_base", "newest.*"),
    )


def geo_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert each pincode's latest coordinates and names, and return the geo master with row-level lineage."""
    out_dir = resolve_output_folder(spark, out_dir)
    master = get_master_table(spark, out_dir)
    ledger = get_issue_ledger(spark, out_dir)
    issues = read_table(spark, data_dir, "directory_files")
    pending_batches, _ = run_concurrently(
        spark,
        lambda: get_pending_batches(
            issues, ledger, "issue_id", col("issue_id"), batches
        ),
        lambda: master.initialise(
            read_master(spark, data_dir).withColumn("in_base", lit(True))
        ),
    )
    for batch in pending_batches:
        parsed_issues = materialize(parse_issues(batch))
        upsert_issues(master, parsed_issues)
        ledger.append(None, parsed_issues)
    report_findings(rejected_issues(ledger.read()), out_dir, "rejected_issues")
    origin = (
        when(col("issue_id").isNull(), "base")
        .when(col("in_base"), "updated")
        .otherwise("inserted")
    )
    return master.read().select(*MASTER_COLUMNS, origin.alias("origin"), "issue_id")

"""Ingestion of later directory issues (releases), which arrive as CSV files with varying headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    transform,
    when,
)

from zoneload.functions.names import strip
from zoneload.plans.directory.master import MASTER_COLUMNS
from zoneload.session import resolve_output_folder
from zoneload.sources.csv_files import (
    cell_at,
    column_position,
    explode_file_records,
    parse_files,
    utf8,
)
from zoneload.sources.exports import report_findings
from zoneload.sources.tables import read_table


def parse_issues(issues: DataFrame) -> DataFrame:
    """Parse each issue, adding its rejection ``reason``, if any, and listing missing columns in ``absent_columns``."""
    missing_cols = array_except(lit(list(MASTER_COLUMNS)), coalesce("header", array()))
    return (
        parse_files(issues, utf8(col("content")))
        .withColumn("header", transform("header", lambda name: lower(strip(name))))
        .withColumn("absent_columns", array_join(missing_cols, " "))
        .withColumn(
            "reason",
            coalesce("damage", when(col("absent_columns") != "", "absent_columns")),
        )
    )


def extract_issue_records(parsed: DataFrame) -> DataFrame:
    """Extract the records of accepted issues, with the five master columns as strings."""
    accepted = parsed.filter(col("reason").isNull()).select(
        "issue_id",
        "issued_at",
        "lines",
        *(column_position(name).alias(f"{name}_at") for name in MASTER_COLUMNS),
    )
    return explode_file_records(accepted, ["issue_id"]).select(
        "issue_id",
        "issued_at",
        "record_no",
        *(cell_at(col(f"{name}_at")).alias(name) for name in MASTER_COLUMNS),
    )


def rejected_issues(parsed: DataFrame) -> DataFrame:
    """Return the rejected issues with their rejection reasons."""
    return parsed.filter(col("reason").isNotNull()).select(
        "issue_id", "file_name", "reason", "absent_columns"
    )


def read_directory_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise later directory issues to a common schema, and report those that are corrupt or missing columns."""
    parsed = parse_issues(read_table(spark, data_dir, "directory_files"))
    report_findings(
        rejected_issues(parsed),
        resolve_output_folder(spark, out_dir),
        "rejected_issues",
    )
    return extract_issue_records(parsed).drop("issued_at")

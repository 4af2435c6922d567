"""Recover demand from uploads that standard cleaning and scoring exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, posexplode, size, when

from zoneload.config import AGE_BUCKETS
from zoneload.functions.cells import embedded_pincode
from zoneload.functions.csv_text import has_open_quote
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.plans.feeds.records import with_scores
from zoneload.plans.uploads.files import (
    FILE_KEY,
    clean_records,
    parse_current_files,
    is_readable,
    read_uploads,
)
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.csv_files import explode_file_records
from zoneload.sources.exports import report_findings, write_parquet

_SALVAGED_COLUMNS = ("Month", "state", "district", "pincode", "score")


def classify_damaged_records(files: DataFrame) -> DataFrame:
    """Assign a ``status`` to each record of the malformed files that have a header. Only valid records are scored."""
    malformed = files.filter(~is_readable() & col("header").isNotNull())
    status = (
        when(has_open_quote(col("line")), "open_quote")
        .when(size("cells") > size("header"), "surplus_fields")
        .otherwise("kept")
    )
    records = with_scores(
        clean_records(
            explode_file_records(malformed, FILE_KEY).withColumn("status", status)
        )
    )
    masked_cols = (
        when(col("status") == "kept", col(name)).alias(name)
        for name in _SALVAGED_COLUMNS + AGE_BUCKETS
    )
    return records.select(*FILE_KEY, "record_no", "status", "line", *masked_cols)


def explode_file_cells(files: DataFrame) -> DataFrame:
    """Explode parsed files to one row per record and column: 1-based ``position``, ``column_name`` and ``cell``."""
    return (
        explode_file_records(files, FILE_KEY)
        .select(
            *FILE_KEY,
            "record_no",
            "cells",
            posexplode("header").alias("index", "column_name"),
        )
        .withColumns({"position": col("index") + 1, "cell": get("cells", "index")})
        .drop("cells", "index")
    )


def compute_pincode_match_rates(files: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Compute the fraction of records containing six consecutive digits for each column of the readable files.

    ``is_pincode`` is true if that fraction exceeds ``threshold``, regardless of the column name.
    """
    match_count = count(embedded_pincode(col("cell")))
    return (
        explode_file_cells(files.filter(is_readable()))
        .groupBy(*FILE_KEY, "position", "column_name")
        .agg(match_count.alias("matches"), (match_count / count("*")).alias("density"))
        .withColumn("is_pincode", col("density") > threshold)
    )


def with_detected_pincodes(files: DataFrame) -> DataFrame:
    """Return readable files with records but no ``pincode`` column, setting ``pincode_at`` to the best match.

    ``column_name`` is null if no pincode column is detected.
    """
    unmapped = materialize(
        files.filter(is_readable() & (col("pincode_at") == 0) & (size("lines") > 0))
    )
    best_matches = first_per_group(
        compute_pincode_match_rates(unmapped).filter("is_pincode"),
        FILE_KEY,
        [desc("matches"), "position"],
    )
    detected = best_matches.select(
        *FILE_KEY, "column_name", col("position").alias("pincode_at")
    )
    return unmapped.drop("pincode_at").join(materialize(detected), FILE_KEY, "left")


def aggregate_recovered_demand(files: DataFrame) -> DataFrame:
    """Aggregate record count and score by file, pincode and month label for files with a detected pincode column."""
    records = clean_records(
        explode_file_records(files.filter(col("column_name").isNotNull()), FILE_KEY)
    )
    keyed = evaluate_once(
        records, pincode=embedded_pincode(col("pincode")), Month=col("Month")
    )
    return (
        with_scores(keyed.dropna(subset=["pincode", "Month"]))
        .groupBy(*FILE_KEY, "pincode", "Month", "column_name")
        .agg(count("*").alias("txn_count"), F.sum("score").alias("score"))
    )


def salvage_feed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Write the valid records of malformed uploads and quarantine the rest instead of rejecting whole files."""
    out_dir = resolve_output_folder(spark, out_dir)
    classified = materialize(
        classify_damaged_records(
            parse_current_files(read_uploads(spark, data_dir, raw_dir))
        )
    )
    is_valid = col("status") == "kept"
    quarantined = classified.filter(~is_valid).select(
        *FILE_KEY, "record_no", col("status").alias("reason"), "line"
    )
    run_concurrently(
        spark,
        lambda: write_parquet(
            classified.filter(is_valid).drop("status", "line"),
            f"{out_dir}/salvaged_records",
        ),
        lambda: write_parquet(quarantined, f"{out_dir}/quarantined_lines"),
    )
    return classified.select(*FILE_KEY, "record_no", "status", *_SALVAGED_COLUMNS)


def detect_pincode_columns(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Detect the pincode columns of uploads by content rather than by name."""
    return compute_pincode_match_rates(
        parse_current_files(read_uploads(spark, data_dir, raw_dir))
    )


def ingest_unmapped_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Aggregate demand from uploads with a nonstandard pincode column name, and report uploads without pincodes."""
    files = with_detected_pincodes(
        parse_current_files(read_uploads(spark, data_dir, raw_dir))
    )
    undetected = files.filter(col("column_name").isNull()).select(
        *FILE_KEY, "upload_id"
    )
    report_findings(
        undetected, resolve_output_folder(spark, out_dir), "files_without_pincodes"
    )
    return aggregate_recovered_demand(files)

"""Audit uploads for scoring coverage, duplicate files and schema drift from the standard headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from zoneload.config import FEEDS
from zoneload.functions.combine import case_when
from zoneload.operators.joins import lookup_join
from zoneload.operators.reuse import materialize
from zoneload.plans.uploads.files import (
    FILE_KEY,
    clean_records,
    is_scorable,
    is_csv,
    is_readable,
    get_latest_versions,
    parse_uploads,
    read_uploads,
)
from zoneload.sources.csv_files import explode_file_records, latin1, parse_headers


def audit_files(uploads: DataFrame) -> DataFrame:
    """Return each file's version count and its latest version's ``status`` and total and scored record counts."""
    status = (
        when(~is_csv(), "not_csv")
        .when(~is_readable(), col("damage"))
        .when(col("pincode_at") == 0, "no_pincode")
        .when(col("date_at") + col("Month_at") == 0, "no_month")
        .otherwise("ok")
    )
    is_countable = ~col("status").isin("not_csv", "empty", "open_quote")
    files = (
        parse_uploads(get_latest_versions(uploads))
        .withColumn("status", status)
        .withColumns(
            {
                "records": when(is_countable, size("lines").cast("long")),
                "lines": when(col("status") == "ok", col("lines")).otherwise(array()),
            }
        )
    )
    file_stats = (
        clean_records(explode_file_records(files, FILE_KEY, keep_empty=True))
        .groupBy(*FILE_KEY, "upload_id", "status", "records")
        .agg(count_if(is_scorable()).alias("scored_records"))
    )
    version_counts = uploads.groupBy(*FILE_KEY).agg(
        count_distinct("upload_id").alias("versions")
    )
    return file_stats.join(version_counts, FILE_KEY).select(
        *FILE_KEY, "upload_id", "versions", "status", "records", "scored_records"
    )


def summarise_header_layouts(uploads: DataFrame) -> DataFrame:
    """Compare each header in use with its feed's standard header, reporting missing, extra and reordered columns."""
    expected = case_when(
        (col("feed") == feed.name, lit(list(feed.standard_header))) for feed in FEEDS
    )
    actual = col("names")
    return (
        get_latest_versions(
            parse_headers(uploads.filter(is_csv()), latin1(col("content"))).drop("text")
        )
        .filter(col("header").isNotNull())
        .withColumnRenamed("header", "names")
        .groupBy("feed", array_join(actual, "|").alias("header"))
        .agg(
            count("*").alias("files"),
            F.min("uploaded_at").alias("first_upload"),
            F.max("uploaded_at").alias("last_upload"),
            F.min(actual).alias("names"),
        )
        .withColumns(
            {
                "absent": array_join(array_except(expected, actual), "|"),
                "extra": array_join(
                    F.filter(actual, lambda name: ~array_contains(expected, name)), "|"
                ),
                "reordered": array_intersect(actual, expected)
                != array_intersect(expected, actual),
            }
        )
        .drop("names")
    )


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Return current, readable files whose header and record lines duplicate an earlier file in the same feed."""
    fingerprinted = parse_uploads(uploads.filter(is_csv())).withColumns(
        {
            "records": size("lines").cast("long"),
            "fingerprint": sha2(to_json(struct("feed", "header", "lines")), 256),
        }
    )
    non_empty_files = materialize(
        get_latest_versions(fingerprinted)
        .filter(is_readable() & (col("records") > 0))
        .select(*FILE_KEY, "upload_id", "uploaded_at", "records", "fingerprint")
    )
    originals = (
        non_empty_files.groupBy("fingerprint")
        .agg(
            min_by("file_name", struct("uploaded_at", "upload_id")).alias("copy_of"),
            count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    return (
        lookup_join(
            non_empty_files,
            materialize(originals),
            "fingerprint",
            spread_by=col("upload_id"),
        )
        .filter(col("file_name") != col("copy_of"))
        .select(*FILE_KEY, "upload_id", "copy_of", "records")
    )


def feed_file_audit(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Report for every file in the feed folders whether its records are scored, and if not, why."""
    return audit_files(read_uploads(spark, data_dir, raw_dir))


def header_drift(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """List the header layouts that field offices use, to identify templates that need correcting."""
    return summarise_header_layouts(read_uploads(spark, data_dir, raw_dir))


def copied_uploads(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Find files that were re-uploaded under another name, and whose records are therefore double-counted."""
    return find_duplicate_files(read_uploads(spark, data_dir, raw_dir))

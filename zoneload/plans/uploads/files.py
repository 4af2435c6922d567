"""Read uploads, select the latest version of each file, resolve column positions and clean the records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lit,
    struct,
    transform,
    when,
)

from zoneload.config import AGE_BUCKETS, SERVICES
from zoneload.functions.cells import feed_pincode, parse_day
from zoneload.functions.combine import case_when
from zoneload.functions.dates import month_name
from zoneload.functions.names import ALIASES, Aliases, clean_district, clean_state
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.sources.csv_files import cell_at, column_position, latin1, parse_files
from zoneload.sources.feed_folders import read_feed_folders
from zoneload.sources.tables import read_table

FILE_KEY = ["feed", "file_name"]
CLEANED_COLUMNS = ("Month", "state", "district", "pincode", *AGE_BUCKETS)


def read_uploads(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Read uploads from the feed folders under ``raw_dir`` if given, otherwise from the upload log in ``data_dir``."""
    return (
        read_feed_folders(spark, raw_dir)
        if raw_dir
        else read_table(spark, data_dir, "feed_files")
    )


def is_csv() -> Column:
    """Return whether an upload has the ``.csv`` extension that identifies a feed file."""
    return col("file_name").endswith(".csv")


def is_readable() -> Column:
    """Return whether a file was parsed without errors."""
    return col("damage").isNull()


def get_latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each feed and file name."""
    return first_per_group(uploads, FILE_KEY, [desc("uploaded_at"), desc("upload_id")])


def drop_superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Like :func:`get_latest_versions`, but without shuffling file content. Duplicate log rows are preserved."""
    versions = uploads.select("upload_id", *FILE_KEY, "uploaded_at")
    latest_id = F.max(struct("uploaded_at", "upload_id")).over(
        Window.partitionBy(*FILE_KEY)
    )["upload_id"]
    superseded = materialize(
        versions.withColumn("newest", latest_id)
        .filter("upload_id != newest")
        .select("upload_id")
    )
    return uploads.join(
        broadcast_if_small(superseded, 8 * superseded.count()), "upload_id", "anti"
    )


def standard_name(field: str) -> Column:
    """Return a field's column name in the file's feed, or null for an age bucket that the feed does not report."""
    if field not in AGE_BUCKETS:
        return lit(field)
    return case_when(
        (col("feed") == feed, column)
        for feed, bucket, column in SERVICES
        if bucket == field
    )


def is_date_name(name: Column) -> Column:
    """Return whether standard cleaning would treat a column with this name as a date."""
    return name.rlike("(?i)date")


def locate_columns(files: DataFrame) -> DataFrame:
    """Add ``<column>_at``, the 1-based header position of each standard column in a parsed file, or 0 if missing.

    The date column is the first whose name contains ``date``. All others require an exact name match.
    """
    date_position = array_position(transform("header", is_date_name), True).cast("int")
    positions = {
        f"{field}_at": coalesce(column_position(standard_name(field)), lit(0))
        for field in CLEANED_COLUMNS
    }
    return files.withColumns({"date_at": date_position, **positions})


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads as Latin-1 CSV and locate their columns."""
    return locate_columns(parse_files(uploads, latin1(col("content"))))


def parse_current_files(uploads: DataFrame) -> DataFrame:
    """Parse the latest version of each feed file."""
    return parse_uploads(get_latest_versions(uploads.filter(is_csv())))


def with_cells(records: DataFrame, *columns: str) -> DataFrame:
    """Add the raw values of ``columns`` to file records, using their resolved header positions."""
    return evaluate_once(
        records, **{name: cell_at(col(f"{name}_at")) for name in columns}
    )


def clean_records(records: DataFrame, aliases: Aliases = ALIASES) -> DataFrame:
    """Add the :data:`CLEANED_COLUMNS` to file records. A file without a date column keeps its own ``Month`` labels."""
    return with_cells(records, "date", *CLEANED_COLUMNS).withColumns(
        {
            "Month": when(
                col("date_at") > 0, month_name(parse_day(col("date")))
            ).otherwise(col("Month")),
            "state": clean_state(col("state"), aliases),
            "district": clean_district(col("district"), aliases),
        }
    )


def is_scorable() -> Column:
    """Return whether a cleaned row has the month label and valid pincode required for scoring."""
    return col("Month").isNotNull() & feed_pincode(col("pincode")).isNotNull()

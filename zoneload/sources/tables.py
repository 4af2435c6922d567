"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in the data folder.

Explicit schemas avoid a schema inference job per table and allow the feeds to be read as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from zoneload.config import AGE_BUCKETS, FEEDS, SERVICES, Feed
from zoneload.functions.combine import case_when

FEED_TABLES = {f"{feed.name}_feed": feed for feed in FEEDS}

COMMON_FEED_FIELDS = {
    "row_id": "bigint",
    "source_file": "string",
    "received_at": "timestamp",
    "txn_date": "string",
    "state": "string",
    "district": "string",
    "pincode": "string",
}


def feed_schema(*feeds: Feed) -> str:
    """Build a DDL schema from the common feed columns and the count columns of the given feeds."""
    count_fields = {
        column: "string" for feed in feeds for column in feed.count_columns.values()
    }
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in (COMMON_FEED_FIELDS | count_fields).items()
    )


SCHEMAS = {
    **{table: feed_schema(feed) for table, feed in FEED_TABLES.items()},
    "feed_files": "upload_id bigint, feed string, file_name string, uploaded_at timestamp, content binary",
    "directory_files": "issue_id bigint, file_name string, issued_at timestamp, content binary",
    "boundary_features": "feature_no bigint, geojson string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three bulk feeds into one DataFrame of raw values, with ``feed`` and one count column per age bucket.

    A single scan covers all three, so that reading, parsing and aggregation share one whole-stage codegen loop.
    """
    return read_feed_files(
        spark, [table_path(data_dir, table) for table in FEED_TABLES]
    )


def read_feed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read specific files or folders of the feed tables, with the same schema as :func:`read_feed_rows`."""
    return normalize_feed_columns(
        spark.read.schema(feed_schema(*FEEDS)).parquet(*paths)
    )


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed table ``file``, as a URI relative to ``data_dir``, and its ``length`` without opening it."""
    paths = [table_path(data_dir, table) for table in FEED_TABLES]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    relative_uri = regexp_extract(
        "_metadata.file_path", rf".*/((?:{'|'.join(FEED_TABLES)})\.parquet(?:/.*)?)", 1
    )
    return files.select(relative_uri.alias("file"), "length")


def normalize_feed_columns(df: DataFrame) -> DataFrame:
    """Derive ``feed`` from the file path and coalesce the count columns by age bucket. Unreported buckets are null."""
    path = col("_metadata.file_path")
    feed = case_when(
        (path.contains(table_path("", table)), feed.name)
        for table, feed in FEED_TABLES.items()
    )
    count_columns = (
        coalesce(
            *(
                column
                for _, service_bucket, column in SERVICES
                if service_bucket == bucket
            )
        ).alias(bucket)
        for bucket in AGE_BUCKETS
    )
    return df.select(feed.alias("feed"), *COMMON_FEED_FIELDS, *count_columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty, so it is pruned from joins and unions."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )

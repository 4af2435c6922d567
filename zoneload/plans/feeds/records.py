"""Transform raw feed rows into cleaned rows, scored records and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from zoneload.config import AGE_BUCKETS, FEEDS, SERVICES, STANDARD_MODEL, LoadModel
from zoneload.functions.cells import feed_pincode, is_missing, parse_count, parse_day
from zoneload.functions.combine import sum_columns
from zoneload.functions.dates import month_name
from zoneload.functions.names import (
    ALIASES,
    Aliases,
    clean_district,
    clean_state,
    replace_aliases,
    tidy_name,
)
from zoneload.functions.scoring import feed_weight, record_score
from zoneload.operators.reuse import evaluate_once
from zoneload.session import resolve_output_folder
from zoneload.settings import load_settings
from zoneload.sources.exports import write_parquet
from zoneload.sources.folders import unsorted_writes
from zoneload.sources.tables import read_feed_rows


def clean_rows(rows: DataFrame, aliases: Aliases = ALIASES) -> DataFrame:
    """Replace each row's date with a ``Month`` name and normalize its place names. No rows are dropped."""
    return evaluate_once(rows, txn_day=parse_day(col("txn_date"))).select(
        "feed",
        "row_id",
        month_name(col("txn_day")).alias("Month"),
        clean_state(col("state"), aliases).alias("state"),
        clean_district(col("district"), aliases).alias("district"),
        "pincode",
        *AGE_BUCKETS,
    )


def with_clean_names(
    df: DataFrame, *fields: str, aliases: Aliases = ALIASES
) -> DataFrame:
    """Clean ``state``, ``district`` or both. This is much cheaper on data already aggregated by raw spelling."""
    normalized = evaluate_once(df, **{field: tidy_name(col(field)) for field in fields})
    return normalized.withColumns(
        {field: replace_aliases(col(field), aliases[field]) for field in fields}
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add parsed ``valid_pincode`` and ``txn_day`` columns. A row is valid only if both are non-null."""
    return evaluate_once(
        rows,
        valid_pincode=feed_pincode(col("pincode")),
        txn_day=parse_day(col("txn_date")),
    )


def is_valid() -> Column:
    """Return a predicate that selects the valid rows in the output of ``validate_rows``."""
    return col("valid_pincode").isNotNull() & col("txn_day").isNotNull()


def rejection_reason() -> Column:
    """Return why a row failed ``validate_rows``, or null if it passed. The pincode is checked before the date."""
    invalid_pincode = col("valid_pincode").isNull()
    invalid_date = col("txn_day").isNull()
    return (
        when(invalid_pincode & is_missing(col("pincode")), "missing_pincode")
        .when(invalid_pincode, "bad_pincode")
        .when(invalid_date & is_missing(col("txn_date")), "missing_date")
        .when(invalid_date, "bad_date")
    )


def with_scores(rows: DataFrame, model: LoadModel = STANDARD_MODEL) -> DataFrame:
    """Parse the count columns and add ``people``, the age-weighted ``score`` and the feed-weighted ``demand``."""
    counts = {bucket: col(bucket) for bucket in AGE_BUCKETS}
    return (
        rows.withColumns(
            {bucket: parse_count(column) for bucket, column in counts.items()}
        )
        .withColumns(
            {
                "people": sum_columns(counts.values()),
                "score": record_score(col("feed"), counts, model),
            }
        )
        .withColumn("demand", col("score") * feed_weight(col("feed"), model))
    )


def to_records(rows: DataFrame, model: LoadModel = STANDARD_MODEL) -> DataFrame:
    """Return *records*: parsed, scored feed rows with a six-digit pincode and a valid date. Supports streaming."""
    valid_rows = validate_rows(rows).filter(is_valid()).drop("pincode", "txn_date")
    return with_scores(valid_rows.withColumnRenamed("valid_pincode", "pincode"), model)


def read_records(
    spark: SparkSession, data_dir: str, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Read the three bulk feeds as validated, scored records."""
    return to_records(read_feed_rows(spark, data_dir), model)


def build_service_aggregates() -> list[Column]:
    """Build aggregate expressions that sum people per feed and age bucket, named after the feeds' count columns."""
    return [
        F.sum(when(col("feed") == feed, col(bucket)).otherwise(0.0)).alias(column)
        for feed, bucket, column in SERVICES
    ]


def get_rejected_rows(rows: DataFrame, model: LoadModel = STANDARD_MODEL) -> DataFrame:
    """Return invalid rows with their raw columns, rejection ``reason`` and the score they would have had."""
    rejected = (
        validate_rows(rows).filter(~is_valid()).withColumn("raw", struct(*rows.columns))
    )
    lost_score = col("score").alias("lost_score")
    return with_scores(rejected, model).select(
        "raw.*", rejection_reason().alias("reason"), lost_score
    )


def write_cleaned_rows(
    rows: DataFrame, out_dir: str, aliases: Aliases = ALIASES
) -> DataFrame:
    """Write the cleaned rows with their counts to ``cleaned_rows``, partitioned by feed."""
    with unsorted_writes(rows.sparkSession, subfolders=len(FEEDS)):
        return write_parquet(
            clean_rows(rows, aliases), f"{out_dir}/cleaned_rows", "feed"
        )


def read_cleaned_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the stored cleaned rows with only the columns needed for scoring."""
    schema = ", ".join(
        f"{name} string" for name in ("feed", "Month", "pincode", *AGE_BUCKETS)
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/cleaned_rows")


def clean_feed_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Write the bulk feeds to a single table with normalized month and place names."""
    rows = read_feed_rows(spark, data_dir)
    aliases = load_settings(spark, settings).aliases
    return write_cleaned_rows(
        rows, resolve_output_folder(spark, out_dir), aliases
    ).drop(*AGE_BUCKETS)


def record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid feed row with its parsed counts and score, from which all load metrics are derived."""
    return read_records(spark, data_dir).select(
        "feed", "row_id", "pincode", "txn_day", *AGE_BUCKETS, "people", "score"
    )


def rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine feed rows that cannot be scored so their demand is not silently dropped."""
    quarantine = write_parquet(
        get_rejected_rows(read_feed_rows(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/quarantine",
    )
    return quarantine.select(
        "feed", "row_id", "source_file", "txn_date", "pincode", "reason", "lost_score"
    )

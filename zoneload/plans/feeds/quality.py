"""Data quality checks for bulk deliveries and their place names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lower,
    struct,
    when,
)

from zoneload.config import AGE_BUCKETS, FEEDS
from zoneload.functions.cells import parse_number
from zoneload.functions.combine import sum_columns, case_when
from zoneload.functions.dates import utc_day
from zoneload.functions.names import (
    ALIASES,
    clean_state,
    replace_aliases,
    to_match_key,
    tidy_name,
)
from zoneload.operators.fuzzy import find_fuzzy_matches
from zoneload.operators.ranking import argmax
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import read_master
from zoneload.plans.feeds.records import (
    validate_rows,
    is_valid,
    read_records,
    with_clean_names,
)
from zoneload.session import run_concurrently
from zoneload.sources.tables import read_feed_rows


def profile_deliveries(rows: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count valid rows and each type of data quality issue per feed and ``source_file``."""
    expected_counts = case_when(
        (col("feed") == feed.name, len(feed.count_columns)) for feed in FEEDS
    )
    parsed_counts = sum_columns(
        parse_number(col(bucket)).isNotNull().cast("int") for bucket in AGE_BUCKETS
    )
    scored_day = when(is_valid(), col("txn_day"))
    delay_days = datediff(utc_day(col("received_at")), scored_day)
    return (
        validate_rows(rows)
        .groupBy("feed", "source_file")
        .agg(
            count("*").alias("total_rows"),
            count(scored_day).alias("scored_rows"),
            count_if(col("valid_pincode").isNull()).alias("bad_pincodes"),
            count_if(col("txn_day").isNull()).alias("bad_dates"),
            F.sum(expected_counts - parsed_counts).alias("zeroed_counts"),
            count_if(clean_state(col("state")).isNull()).alias("no_state"),
            count_if(delay_days > late_after_days).alias("late_rows"),
            count_if(delay_days < 0).alias("future_rows"),
            F.min(scored_day).alias("first_day"),
            F.max(scored_day).alias("last_day"),
        )
    )


def find_spelling_variants(rows: DataFrame) -> DataFrame:
    """Return each raw state or district spelling with its frequency, cleaned name and the cleaning action applied."""
    spellings = (
        rows.unpivot("feed", ["state", "district"], "field", "raw_name")
        .filter(col("raw_name").isNotNull())
        .groupBy("field", "raw_name")
        .agg(
            count("*").alias("total_rows"),
            sum_columns(
                bool_or(col("feed") == feed.name).cast("int") for feed in FEEDS
            ).alias("feeds"),
        )
    )
    raw = col("raw_name")
    normalized = col("tidy_name")
    cleaned = col("clean_name")
    canonical_name = case_when(
        (col("field") == field, replace_aliases(normalized, ALIASES[field]))
        for field in ALIASES
    )
    cleaning_action = (
        when(cleaned.isNull(), "nulled")
        .when(cleaned != normalized, "replaced")
        .when(cleaned != raw, "reformatted")
        .otherwise("unchanged")
    )
    return (
        spellings.withColumn("tidy_name", tidy_name(raw))
        .withColumn("clean_name", canonical_name)
        .select(
            "field",
            raw,
            cleaned,
            cleaning_action.alias("treatment"),
            "total_rows",
            "feeds",
        )
    )


def suggest_district_aliases(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest the closest master district for each cleaned district name missing from the master.

    Names are compared on alphanumeric characters only. ``suggestion`` is null if the edit distance exceeds 2.
    """
    master_districts = (
        master.select(col("district").alias("suggestion")).dropna().distinct()
    )
    spelling_counts = with_clean_names(rows.groupBy("district").count(), "district")
    feed_districts = (
        spelling_counts.dropna()
        .groupBy("district")
        .agg(F.sum("count").alias("total_rows"))
    )
    master_districts, feed_districts = run_concurrently(
        rows.sparkSession,
        lambda: materialize(
            master_districts.withColumn("known_form", to_match_key(col("suggestion")))
        ),
        lambda: materialize(
            feed_districts.withColumn("form", to_match_key(col("district")))
        ),
    )
    unmatched = feed_districts.join(
        master_districts, lower("district") == lower("suggestion"), "left_anti"
    )
    best_matches = (
        find_fuzzy_matches(unmatched, "form", master_districts, "known_form")
        .join(
            master_districts.groupBy("known_form").agg(
                F.min("suggestion").alias("suggestion")
            ),
            "known_form",
        )
        .groupBy("form")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return unmatched.join(best_matches, "form", "left").select(
        "district", "total_rows", "best.suggestion", "best.distance"
    )


def find_state_conflicts(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return pincodes whose most frequently reported state differs from the master's, with both names lowercased."""
    raw_counts = records.groupBy("pincode", "state").count()
    top_states = (
        with_clean_names(raw_counts, "state")
        .filter(col("state").isNotNull())
        .groupBy("pincode", lower("state").alias("feed_state"))
        .agg(F.sum("count").alias("votes"))
        .groupBy("pincode")
        .agg(
            argmax(col("votes"), "feed_state").alias("feed_state"),
            F.max("votes").alias("records"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
    )
    return (
        top_states.join(
            master.select("pincode", lower("statename").alias("directory_state")),
            "pincode",
        )
        .filter(col("feed_state") != col("directory_state"))
        .select("pincode", "feed_state", "directory_state", "records", "share")
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bulk delivery to trace invalid keys, invalid dates, zeroed counts and delays to their source."""
    return profile_deliveries(read_feed_rows(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the place name spellings in the feeds to help maintain the alias tables."""
    return find_spelling_variants(read_feed_rows(spark, data_dir))


def district_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new district aliases by fuzzy matching misspelled names against the directory."""
    return suggest_district_aliases(
        read_feed_rows(spark, data_dir), read_master(spark, data_dir)
    )


def state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pincodes whose state differs between the feeds and the directory."""
    return find_state_conflicts(
        read_records(spark, data_dir), read_master(spark, data_dir)
    )

"""Feed volume metrics: people served, active pincodes, score quantiles and the most frequent pincodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
)

from zoneload.config import AGE_BUCKETS
from zoneload.functions.dates import month_start
from zoneload.operators.reuse import materialize
from zoneload.plans.feeds.records import (
    build_service_aggregates,
    read_records,
    with_clean_names,
)
from zoneload.session import resolve_output_folder
from zoneload.sources.exports import write_parquet

# 2^14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sum_people_by_service(records: DataFrame) -> DataFrame:
    """Sum people by reported state, district and month, with one column per feed and age bucket.

    Missing or invalid names become ``''``.
    """
    raw_totals = records.groupBy(
        "feed", "state", "district", month_start(col("txn_day")).alias("month_start")
    ).agg(
        count("*").alias("records"),
        *(F.sum(bucket).alias(bucket) for bucket in AGE_BUCKETS),
    )
    return (
        with_clean_names(raw_totals, "state", "district")
        .fillna("", ["state", "district"])
        .groupBy("state", "district", "month_start")
        .agg(F.sum("records").alias("records"), *build_service_aggregates())
    )


def build_pincode_sketches(records: DataFrame) -> DataFrame:
    """Count records and build a HyperLogLog ``sketch`` of their pincodes per reported state and month."""
    raw_counts = records.groupBy(
        "state", month_start(col("txn_day")).alias("month_start"), "pincode"
    ).count()
    return (
        with_clean_names(raw_counts, "state")
        .fillna("", ["state"])
        .groupBy("state", "month_start")
        .agg(
            F.sum("count").alias("records"),
            hll_sketch_agg("pincode", _SKETCH_BITS).alias("sketch"),
        )
    )


def active_pincodes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct pincodes per state for each month, each year and ``all`` by merging monthly sketches."""
    date_str = col("month_start").cast("string")
    periods = array(substring(date_str, 1, 7), substring(date_str, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("state", "period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_pincodes"),
        )
    )


def compute_score_quantiles(records: DataFrame) -> DataFrame:
    """Compute the exact record count, exact maximum score and approximate score percentiles per feed and month."""
    return (
        records.groupBy("feed", month_start(col("txn_day")).alias("month_start"))
        .agg(
            count("*").alias("records"),
            F.max("score").alias("max_score"),
            percentile_approx(
                "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_frequent_pincodes(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return pincodes that account for at least ``min_share`` of their feed's records (0.45% by default).

    There are at most a million pincodes, so counting them costs no more than a frequent-items sketch would,
    and ``estimated_records`` is in fact exact.
    """
    counts = materialize(
        records.groupBy("feed", "pincode").agg(count("*").alias("estimated_records"))
    )
    feed_totals = counts.groupBy("feed").agg(
        F.sum("estimated_records").alias("feed_records")
    )
    return (
        counts.join(broadcast(feed_totals), "feed")
        .filter(col("estimated_records") >= col("feed_records") * min_share)
        .select("feed", "pincode", "feed_records", "estimated_records")
    )


def age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people served per district and month by service type and age bucket."""
    return sum_people_by_service(read_records(spark, data_dir))


def approx_active_pincodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pincode sketch per state and month, and use the sketches to estimate active pincodes per period."""
    sketches = build_pincode_sketches(read_records(spark, data_dir))
    return active_pincodes(
        write_parquet(
            sketches, f"{resolve_output_folder(spark, out_dir)}/pincode_sketches"
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail record scores, since load depends more on record score than on record count."""
    return compute_score_quantiles(read_records(spark, data_dir))


def approx_busiest_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pincodes with the most records, since the damped load understates their volume."""
    return find_frequent_pincodes(read_records(spark, data_dir))

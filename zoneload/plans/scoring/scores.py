"""Aggregate records into monthly loads, then into each pincode's ``EMA_i`` and z-score.

The feeds are scanned once. Partial aggregation precedes the only large shuffle, so skew adds no cost, even if
one pincode has a third of all rows. After that there is one row per pincode, and six-digit pincodes limit
the row count to a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from zoneload.config import FEEDS, STANDARD_MODEL, LoadModel
from zoneload.functions.combine import sum_columns
from zoneload.functions.dates import month_name, to_month_index
from zoneload.functions.scoring import damped_load, month_weight
from zoneload.operators.reuse import materialize
from zoneload.operators.standardise import standardise
from zoneload.plans.feeds.records import read_records
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.settings import load_settings
from zoneload.sources.exports import report_totals, write_scores


def compute_feed_totals(records: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Pivot each feed's total score and record count into columns (0 if absent), with the overall count ``Nt``.

    Conditional sums do this in one aggregation, whereas three separate aggregations would need two outer joins.
    """
    agg_exprs = []
    for feed in FEEDS:
        matches_feed = col("feed") == feed.name
        agg_exprs.append(
            F.sum(when(matches_feed, col("score")).otherwise(0.0)).alias(
                feed.score_total
            )
        )
        agg_exprs.append(count_if(matches_feed).alias(feed.record_total))
    return records.groupBy(*group_keys).agg(*agg_exprs, count("*").alias("Nt"))


def compute_load_from_totals(model: LoadModel = STANDARD_MODEL) -> Column:
    """Return the load expression for a row of :func:`compute_feed_totals`."""
    demand = sum_columns(
        col(feed.score_total) * model.feed_weights[feed.name] for feed in FEEDS
    )
    return damped_load(demand, col("Nt"), model)


def with_month(records: DataFrame) -> DataFrame:
    """Label records with their month name. The year is ignored, so all Decembers fall into one group."""
    return records.withColumn("Month", month_name(col("txn_day")))


def apply_month_weights(
    totals: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Add the load ``raw_load_t``, the weight ``Wt`` of the ``Month`` label and their product to feed totals."""
    return totals.withColumns(
        {
            "raw_load_t": compute_load_from_totals(model),
            "Wt": month_weight(col("Month"), model),
        }
    ).withColumn("weighted_load", col("raw_load_t") * col("Wt"))


def compute_monthly_loads(
    labelled: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute the feed totals, load and weight per pincode and ``Month`` label."""
    return apply_month_weights(compute_feed_totals(labelled, "pincode", "Month"), model)


def calendar_loads(records: DataFrame, model: LoadModel = STANDARD_MODEL) -> DataFrame:
    """Compute the unweighted ``load`` and the ``records`` count per pincode and year-month index (``month_no``)."""
    return records.groupBy(
        "pincode", to_month_index(col("txn_day")).alias("month_no")
    ).agg(
        damped_load(F.sum("demand"), count("*"), model).alias("load"),
        count("*").alias("records"),
    )


def compute_yearly_loads(
    records: DataFrame, years: tuple[int, ...], model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute ``EMA_i`` per ``year`` and pincode, using only that year's records."""
    filtered = (
        with_month(records)
        .withColumn("year", year("txn_day"))
        .filter(col("year").isin(*years))
    )
    monthly = apply_month_weights(
        compute_feed_totals(filtered, "year", "pincode", "Month"), model
    )
    return monthly.groupBy("year", "pincode").agg(F.sum("weighted_load").alias("EMA_i"))


def compute_pincode_loads(monthly: DataFrame) -> DataFrame:
    """Materialise each pincode's ``EMA_i``, ``records`` count and maximum monthly record count ``max_nt``."""
    return materialize(
        monthly.groupBy("pincode").agg(
            F.sum("weighted_load").alias("EMA_i"),
            F.sum("Nt").alias("records"),
            F.max("Nt").alias("max_nt"),
        )
    )


def score_months(monthly: DataFrame) -> DataFrame:
    """Compute pincode loads and their ``z_score`` across all pincodes, including those not in the postal directory."""
    return standardise(compute_pincode_loads(monthly), {"EMA_i": "z_score"})


def score_records(records: DataFrame, model: LoadModel = STANDARD_MODEL) -> DataFrame:
    """Compute ``EMA_i`` and ``z_score`` per ``pincode`` from dated records."""
    return score_months(compute_monthly_loads(with_month(records), model)).select(
        "pincode", "EMA_i", "z_score"
    )


def store_scores(
    labelled: DataFrame, out_dir: str, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Score records that have a ``Month`` label, export the result to ``scores`` and report summary counts."""
    scores = score_months(compute_monthly_loads(labelled, model))
    totals = scores.agg(count("*").alias("pincodes"), F.max("max_nt").alias("max_nt"))
    run_concurrently(
        scores.sparkSession,
        lambda: write_scores(scores, f"{out_dir}/scores"),
        lambda: report_totals(totals, out_dir, "scores"),
    )
    return scores


def monthly_load(
    spark: SparkSession, data_dir: str, settings: str | None = None
) -> DataFrame:
    """Return the intermediate scoring values: the three feeds' totals, load and weight per pincode and month."""
    model = load_settings(spark, settings).model
    return compute_monthly_loads(
        with_month(read_records(spark, data_dir, model)), model
    )


def score_pincodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Compute the recency-weighted load and z-score of every pincode in the bulk feeds and export them as JSON."""
    model = load_settings(spark, settings).model
    scores = store_scores(
        with_month(read_records(spark, data_dir, model)),
        resolve_output_folder(spark, out_dir),
        model,
    )
    return scores.select("pincode", "EMA_i", "z_score")

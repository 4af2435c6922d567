"""Score decomposition and sensitivity to duplicates, sampling error and the choice of weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from zoneload.config import (
    AGE_BUCKETS,
    FEED_WEIGHTS,
    MONTH_NAMES,
    SERVICES,
    STANDARD_MODEL,
    LoadModel,
)
from zoneload.functions.scoring import damped_load, month_weight, severity, z_score
from zoneload.operators.reuse import materialize
from zoneload.operators.standardise import compute_mean_and_stddev, standardise
from zoneload.plans.feeds.records import build_service_aggregates, read_records
from zoneload.plans.scoring.scores import (
    compute_feed_totals,
    compute_load_from_totals,
    with_month,
)

# Records are duplicates if they match on these columns after type casting.
DEDUPLICATION_KEY = ("feed", "pincode", "txn_day", *AGE_BUCKETS)

SCENARIOS = {
    "base": STANDARD_MODEL,
    "equal_feeds": replace(
        STANDARD_MODEL, feed_weights=dict.fromkeys(FEED_WEIGHTS, 1.0)
    ),
    "flat_months": replace(STANDARD_MODEL, month_weights=(1.0,) * len(MONTH_NAMES)),
    "undamped": replace(STANDARD_MODEL, damping_records=float("inf")),
}


def compare_deduplicated_scores(
    records: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute each pincode's z-score with and without deduplication, in a single scan."""
    deduped = records.groupBy(*DEDUPLICATION_KEY).agg(
        count("*").alias("copies"), F.max("demand").alias("demand")
    )
    monthly = (
        with_month(deduped)
        .groupBy("pincode", "Month")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(col("copies") - 1).alias("repeats"),
            damped_load(
                F.sum(col("demand") * col("copies")), F.sum("copies"), model
            ).alias("load"),
            damped_load(F.sum("demand"), count("*"), model).alias("dedup_load"),
        )
    )
    weight = month_weight(col("Month"), model)
    loads = monthly.groupBy("pincode").agg(
        F.sum("records").alias("records"),
        F.sum("repeats").alias("repeats"),
        F.sum(col("load") * weight).alias("EMA_i"),
        F.sum(col("dedup_load") * weight).alias("dedup_ema"),
    )
    tier_changed = severity(col("z_score")) != severity(col("dedup_z"))
    return standardise(
        materialize(loads), {"EMA_i": "z_score", "dedup_ema": "dedup_z"}
    ).select(
        "pincode",
        "records",
        "repeats",
        "z_score",
        "dedup_ema",
        "dedup_z",
        tier_changed.alias("tier_changed"),
    )


def score_scenarios(
    records: DataFrame, scenarios: Mapping[str, LoadModel] = SCENARIOS
) -> DataFrame:
    """Compute scores and tiers for all scenarios in a single scan, using the first as the baseline.

    Scenarios may differ in anything but the age weights, which are already applied to the records' scores.
    """
    loads = (
        compute_feed_totals(with_month(records), "pincode", "Month")
        .groupBy("pincode")
        .agg(
            *(
                F.sum(
                    compute_load_from_totals(model) * month_weight(col("Month"), model)
                ).alias(f"ema_{index}")
                for index, model in enumerate(scenarios.values())
            )
        )
    )
    scores = standardise(
        materialize(loads),
        {f"ema_{index}": f"z_{index}" for index in range(len(scenarios))},
    )
    scenario_results = array(
        *(
            struct(
                lit(name).alias("scenario"),
                col(f"ema_{index}").alias("EMA_i"),
                col(f"z_{index}").alias("z_score"),
            )
            for index, name in enumerate(scenarios)
        )
    )
    tier = severity(col("z_score"))
    tier_changed = tier != severity(col("z_0"))
    return scores.select("pincode", "z_0", inline(scenario_results)).select(
        "scenario",
        "pincode",
        "EMA_i",
        "z_score",
        tier.alias("severity"),
        tier_changed.alias("tier_changed"),
    )


def score_with_error_margins(
    records: DataFrame, n_sigma: float = 2.0, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Compute each pincode's score, its standard error and the tiers ``n_sigma`` standard errors below and above it.

    Records are assumed to arrive independently. A record's marginal effect on a month's load is its demand minus
    the load lost to its extra damping, divided by the damping divisor. The variance is the sum of these effects
    squared, which gives the bootstrap estimate in a single scan. The national mean and standard deviation are
    treated as known.
    """
    load = damped_load(F.sum("demand"), count("*"), model)
    sum_of_squares = count("*") * (
        var_pop("demand") + F.pow(avg("demand") - load / model.damping_records, 2)
    )
    monthly = (
        with_month(records)
        .groupBy("pincode", "Month")
        .agg(
            load.alias("load"),
            damped_load(sqrt(sum_of_squares), count("*"), model).alias("load_error"),
        )
    )
    weight = month_weight(col("Month"), model)
    loads = materialize(
        monthly.groupBy("pincode").agg(
            F.sum(col("load") * weight).alias("EMA_i"),
            sqrt(F.sum(F.pow(col("load_error") * weight, 2))).alias("ema_error"),
        )
    )
    (stats,) = compute_mean_and_stddev(loads, ["EMA_i"])
    z, lower_z, upper_z = (
        z_score(col("EMA_i") + col("ema_error") * k, *stats)
        for k in (0, -n_sigma, n_sigma)
    )
    return loads.withColumns(
        {
            "z_score": z,
            "severity": severity(z),
            "severity_at_least": severity(lower_z),
            "severity_at_most": severity(upper_z),
        }
    )


def compute_load_contributions(
    records: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Decompose each pincode's ``EMA_i`` by feed and age bucket. The contributions sum to ``EMA_i``."""

    def compute_ema(demand: Column) -> Column:
        return F.sum(damped_load(demand, col("Nt"), model) * col("Wt"))

    monthly = (
        with_month(records)
        .groupBy("pincode", "Month")
        .agg(
            count("*").alias("Nt"),
            F.sum("demand").alias("demand"),
            *build_service_aggregates(),
        )
    )
    contributions = array(
        *(
            struct(
                lit(feed).alias("feed"),
                lit(bucket).alias("bucket"),
                F.sum(column).alias("people"),
                compute_ema(
                    col(column)
                    * model.age_weights[feed][bucket]
                    * model.feed_weights[feed]
                ).alias("contribution"),
            )
            for feed, bucket, column in SERVICES
        )
    )
    return (
        monthly.withColumn("Wt", month_weight(col("Month"), model))
        .groupBy("pincode")
        .agg(compute_ema(col("demand")).alias("EMA_i"), contributions.alias("parts"))
        .select("pincode", "EMA_i", inline("parts"))
        .withColumn("share", try_divide("contribution", "EMA_i"))
        .drop("EMA_i")
    )


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which pincodes would change tier if records were deduplicated."""
    return compare_deduplicated_scores(read_records(spark, data_dir))


def weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which tiers are stable under equal feed weights, equal month weights or no damping."""
    return score_scenarios(read_records(spark, data_dir))


def tier_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish tiers supported by many records from tiers that one or two large records could have produced."""
    return score_with_error_margins(read_records(spark, data_dir))


def load_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pincode's load by service and age to identify which kind of capacity it lacks."""
    return compute_load_contributions(read_records(spark, data_dir))

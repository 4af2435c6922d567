"""Apply district name corrections and recover quarantined records with mistyped pincodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    struct,
    when,
)

from zoneload.config import AGE_BUCKETS, LoadModel
from zoneload.functions.cells import text_or_null
from zoneload.functions.names import clean_district
from zoneload.functions.scoring import damped_load, month_weight
from zoneload.operators.joins import lookup_join
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import read_master
from zoneload.plans.feeds.quality import district_alias_candidates
from zoneload.plans.feeds.records import (
    validate_rows,
    rejection_reason,
    to_records,
    with_clean_names,
    with_scores,
)
from zoneload.plans.scoring.scores import with_month
from zoneload.session import resolve_output_folder
from zoneload.settings import Settings, load_settings, write_settings
from zoneload.sources.csv_tables import read_csv, write_csv
from zoneload.sources.exports import write_parquet
from zoneload.sources.tables import read_feed_rows

_FIX_COLUMNS = ["district", "suggestion"]


def apply_district_corrections(
    rows: DataFrame, fixes: DataFrame, settings: Settings
) -> DataFrame:
    """Return records with cleaned names, replacing each ``district`` listed in ``fixes`` with its ``suggestion``.

    Fixes are not chained. ``is_fixed`` flags changed rows. If a district has several suggestions, the first in
    sort order is used.
    """
    suggestion = clean_district(text_or_null(col("suggestion")), settings.aliases)
    lookup = materialize(
        fixes.groupBy("district")
        .agg(F.min("suggestion").alias("suggestion"))
        .dropna()
        .select("district", struct(suggestion.alias("district")).alias("fix"))
    )
    records = with_clean_names(
        to_records(rows, settings.model), "state", "district", aliases=settings.aliases
    )
    is_fixed = col("fix").isNotNull() & ~col("fix.district").eqNullSafe(col("district"))
    district = when(is_fixed, col("fix.district")).otherwise(col("district"))
    return lookup_join(records, lookup, "district", col("row_id"), "left").select(
        "feed",
        "row_id",
        "pincode",
        "txn_day",
        "state",
        district.alias("district"),
        is_fixed.alias("is_fixed"),
        *AGE_BUCKETS,
        "score",
        "demand",
    )


def compute_district_loads(corrected_records: DataFrame, model: LoadModel) -> DataFrame:
    """Aggregate record counts and load by reported district, allocating each pincode's monthly load by demand share."""
    count_aggs = [F.sum(name).alias(name) for name in ("records", "fixed_records")]
    records_in_month = F.sum("records").over(Window.partitionBy("pincode", "Month"))
    return (
        with_month(corrected_records)
        .fillna("", ["state", "district"])
        .groupBy("state", "district", "pincode", "Month")
        .agg(
            count("*").alias("records"),
            count_if("is_fixed").alias("fixed_records"),
            F.sum("demand").alias("demand"),
        )
        .withColumn(
            "part",
            damped_load(col("demand"), records_in_month, model)
            * month_weight(col("Month"), model),
        )
        .groupBy("state", "district")
        .agg(*count_aggs, F.sum("part").alias("total_ema"))
    )


def find_candidate_pincodes(
    invalid_pincodes: DataFrame, master: DataFrame
) -> DataFrame:
    """Count the closest same-district pincodes within edit distance 1 of each distinct (``digits``, ``district``) pair.

    ``recovered_pincode`` is set only if the closest match is unique. Codes within one edit are equal after deleting
    at most one digit from each, so these few deletion variants serve as the join key.
    """

    def with_deletion_variants(df: DataFrame, code: Column) -> DataFrame:
        deletions = (overlay(code, lit(""), position, 1) for position in range(1, 8))
        return df.withColumn(
            "variant", explode(array_distinct(array(code, *deletions)))
        )

    master_pincodes = with_clean_names(
        master.filter(length("pincode") == 6).select("pincode", "district"), "district"
    )
    best_match = F.min(struct("distance", "candidates", "pincode"))
    return (
        with_deletion_variants(
            invalid_pincodes.filter(length("digits").between(5, 7)), col("digits")
        )
        .join(
            with_deletion_variants(master_pincodes, col("pincode")),
            ["district", "variant"],
        )
        .withColumn("distance", levenshtein("digits", "pincode"))
        .filter(col("distance") <= 1)
        .groupBy("digits", "district", "distance")
        .agg(
            count_distinct("pincode").alias("candidates"),
            F.min("pincode").alias("pincode"),
        )
        .groupBy("digits", "district")
        .agg(
            best_match["candidates"].alias("candidates"),
            when(best_match["candidates"] == 1, best_match["pincode"]).alias(
                "recovered_pincode"
            ),
        )
    )


def apply_name_fixes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: str | None = None,
    fixes_csv: str | None = None,
) -> DataFrame:
    """Compute total load per district using stored weights and name fixes, defaulting to the suggested fixes."""
    out_dir = resolve_output_folder(spark, out_dir)
    if settings is None:
        settings = f"{out_dir}/standard_settings"
        write_settings(spark, Settings(), settings)
    if fixes_csv is None:
        fixes_csv = f"{out_dir}/suggested_fixes"
        write_csv(
            district_alias_candidates(spark, data_dir).dropna(subset="suggestion"),
            fixes_csv,
        )
    config = load_settings(spark, settings)
    records = apply_district_corrections(
        read_feed_rows(spark, data_dir),
        read_csv(spark, fixes_csv, _FIX_COLUMNS),
        config,
    )
    return compute_district_loads(
        write_parquet(records, f"{out_dir}/corrected_records", "feed"), config.model
    )


def recover_rejected_pincodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover rejected records whose mistyped pincode has a unique closest match in their district."""
    rows = read_feed_rows(spark, data_dir)
    is_mistyped = (rejection_reason() == "bad_pincode") & col("txn_day").isNotNull()
    digits = regexp_replace("pincode", r"\.0\z|\D", "")
    join_key = struct(
        digits.alias("digits"), clean_district(col("district")).alias("district")
    )
    mistyped_rows = materialize(
        validate_rows(rows).filter(is_mistyped).withColumn("typed", join_key)
    )
    matches = find_candidate_pincodes(
        mistyped_rows.select("typed.*").distinct(), read_master(spark, data_dir)
    )
    matches = materialize(
        matches.withColumn("typed", struct("digits", "district")).drop(
            "digits", "district"
        )
    )
    joined = lookup_join(mistyped_rows, matches, "typed", col("row_id"), "left").fillna(
        {"candidates": 0}
    )
    recovered = joined.dropna(subset="recovered_pincode").withColumn(
        "pincode", col("recovered_pincode")
    )
    write_parquet(
        recovered.select(rows.columns),
        f"{resolve_output_folder(spark, out_dir)}/recovered_rows",
    )
    lost_score = col("score").alias("lost_score")
    return with_scores(joined).select(
        "feed", "row_id", "typed.digits", "candidates", "recovered_pincode", lost_score
    )

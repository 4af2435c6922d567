"""Build the national priority list and the *matched* pincodes that all reports use.

Three populations must not be confused. The z-score is computed over all scored pincodes. The criticality index
is computed over matched pincodes, i.e. those present in the geo master. Only the map filters by the boundary.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zoneload.errors import NoMatchError
from zoneload.functions.scoring import criticality_index, round_index, severity
from zoneload.operators.ranking import rank_top_k
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import build_geo_master, load_master, read_master
from zoneload.plans.feeds.records import read_records
from zoneload.plans.scoring.scores import score_pincodes, score_records
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.csv_tables import write_csv
from zoneload.sources.exports import read_scores

log = logging.getLogger(__name__)

PRIORITY_LIST_LENGTH = 200
PUBLISHED_COLUMNS = ("pincode", "district", "state", "severity", "Criticality_Index")


def build_scores_and_master(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Compute and materialise the bulk feed scores and the geo master concurrently."""
    scores, master = run_concurrently(
        spark,
        lambda: score_records(read_records(spark, data_dir)),
        lambda: materialize(read_master(spark, data_dir)),
    )
    return scores, master


def ensure_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    scores_json: str | None,
    master_csv: str | None,
) -> tuple[str, str]:
    """Return the scores and geo master paths. Any export without a given path is first built from ``data_dir``."""
    run_concurrently(
        spark,
        lambda: scores_json or score_pincodes(spark, data_dir, out_dir),
        lambda: master_csv or build_geo_master(spark, data_dir, out_dir),
    )
    return scores_json or f"{out_dir}/scores", master_csv or f"{out_dir}/geo_master"


def load_exports(
    spark: SparkSession, scores_json: str, master_csv: str, with_positions: bool
) -> tuple[DataFrame, DataFrame]:
    """Read the exported scores and geo master. Raise if either is missing or the master lacks a required column."""
    scores, master = run_concurrently(
        spark,
        lambda: read_scores(spark, scores_json),
        lambda: load_master(spark, master_csv, with_positions),
    )
    return scores, master


def join_master(scores: DataFrame, master: DataFrame) -> DataFrame:
    """Inner join scores to the geo master on ``pincode``, adding ``district``, ``state`` and coordinates."""
    return scores.join(master.withColumnRenamed("statename", "state"), "pincode")


def with_criticality(matched: DataFrame) -> DataFrame:
    """Add ``severity`` and the unrounded ``Criticality_Index`` to matched pincodes."""
    z = col("z_score")
    return (
        matched.withColumn("largest_z", matched.agg(F.max(z)).scalar())
        .withColumns(
            {
                "severity": severity(z),
                "Criticality_Index": criticality_index(z, col("largest_z")),
            }
        )
        .drop("largest_z")
    )


def read_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pincodes from ``data_dir`` with their severity and criticality index."""
    return with_criticality(join_master(*build_scores_and_master(spark, data_dir)))


def require_matches(scores: DataFrame, master: DataFrame) -> DataFrame:
    """Return the matched pincodes with severity and criticality index. Raise ``NoMatchError`` if there are none."""
    matched = materialize(join_master(scores, master))
    match_count = matched.count()
    if not match_count:
        raise NoMatchError(
            "no scored pincode is in the geo master; check the directory's pincodes"
        )
    log.info("%d scored pincodes are in the geo master", match_count)
    return with_criticality(matched)


def with_membership_flag(
    pincodes: DataFrame, members: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each pincode appears in ``members``."""
    member_flags = members.select("pincode", lit(True).alias(flag_column))
    return pincodes.join(member_flags, "pincode", "left").fillna(False, [flag_column])


def priority_list(matched: DataFrame, length: int = PRIORITY_LIST_LENGTH) -> DataFrame:
    """Return the top ``length`` pincodes by z-score, with their ``position`` and rounded criticality index.

    Z-scores are compared to 12 decimal places, so floating-point summation order cannot affect tie-breaking.
    """
    ranked = rank_top_k(
        matched.select(*PUBLISHED_COLUMNS, "z_score"),
        F.round("z_score", 12),
        ["pincode"],
        length,
    )
    return ranked.withColumn("Criticality_Index", round_index(col("Criticality_Index")))


def publish(
    ranked: DataFrame, path: str, columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Write a table of bounded size as a single CSV file sorted by ``position``, and return it materialised."""
    ranked = materialize(ranked)
    write_csv(
        ranked.coalesce(1).sortWithinPartitions("position").select(*columns), path
    )
    return ranked.select(*columns)


def publish_priority_list(matched: DataFrame, out_dir: str) -> DataFrame:
    """Write the priority list to ``priority_list``, highest z-score first."""
    return publish(
        priority_list(matched), f"{out_dir}/priority_list", PUBLISHED_COLUMNS
    )


def priority_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores_json: str | None = None,
    master_csv: str | None = None,
) -> DataFrame:
    """Publish the top 200 pincodes by service load."""
    out_dir = resolve_output_folder(spark, out_dir)
    paths = ensure_exports(spark, data_dir, out_dir, scores_json, master_csv)
    return publish_priority_list(
        require_matches(*load_exports(spark, *paths, with_positions=False)), out_dir
    )

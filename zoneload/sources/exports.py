"""Job outputs: Parquet tables, the score export and data quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, length, lit, lpad

from zoneload.functions.cells import directory_pincode
from zoneload.operators.reuse import materialize
from zoneload.sources.csv_tables import write_csv

log = logging.getLogger(__name__)

_SCORE_SCHEMA = "pincode string, EMA_i double, z_score double"


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, keep_other_partitions: bool = False
) -> DataFrame:
    """Overwrite a Parquet table and return it read back from storage, to avoid recomputing ``df`` downstream."""
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def report_findings(findings: DataFrame, out_dir: str, name: str) -> None:
    """Write findings, such as skipped files, as CSV to ``<out_dir>/findings/<name>`` and warn if there are any."""
    path = f"{out_dir}/findings/{name}"
    findings = materialize(findings)
    write_csv(findings, path)
    if count := findings.count():
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, path)


def report_totals(totals: DataFrame, out_dir: str, name: str) -> None:
    """Write a single row of metrics to ``<out_dir>/totals/<name>`` and log it."""
    metrics = write_parquet(totals, f"{out_dir}/totals/{name}").first().asDict()
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
    )


def write_scores(scores: DataFrame, path: str) -> None:
    """Write scores as JSON Lines in descending z-score order, overwriting existing output."""
    sorted_scores = scores.select("pincode", "EMA_i", "z_score").orderBy(
        desc("z_score"), "pincode"
    )
    sorted_scores.write.mode("overwrite").json(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scores from JSON Lines or a JSON array, failing on malformed records.

    Pincodes may be strings or numbers, and are padded to restore leading zeros. Records without a z-score are
    dropped because they cannot be ranked or plotted.
    """
    non_blank_lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    first_row = non_blank_lines.select(
        col("value").rlike(r"^\s*\[").alias("opens_array")
    ).first()
    is_array = first_row is not None and first_row.opens_array
    scores = spark.read.schema(_SCORE_SCHEMA).json(
        path, multiLine=is_array, mode="FAILFAST"
    )
    digits = directory_pincode(col("pincode"))
    pincode = lpad(digits, greatest(length(digits), lit(6)), "0")
    return scores.withColumn("pincode", pincode).dropna(subset="z_score")

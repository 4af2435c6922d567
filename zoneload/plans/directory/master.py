"""The geo master: one position, district and state for each pincode in the post office directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from zoneload.functions.cells import (
    directory_pincode,
    is_missing,
    parse_number,
    text_or_null,
)
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.csv_tables import read_csv, select_required, write_csv
from zoneload.sources.exports import report_totals
from zoneload.sources.tables import table_path

PLACE_COLUMNS = ("district", "statename", "latitude", "longitude")
MASTER_COLUMNS = ("pincode", *PLACE_COLUMNS)


def read_directory(
    spark: SparkSession, data_dir: str, directory_csv: str | None = None
) -> DataFrame:
    """Read the raw directory rows as strings, from ``directory_csv`` if given and from ``data_dir`` otherwise."""
    if directory_csv:
        return read_csv(spark, directory_csv, MASTER_COLUMNS)
    directory = spark.read.parquet(table_path(data_dir, "postal_directory"))
    return select_required(
        directory, ("line_no", *MASTER_COLUMNS), "the postal directory"
    )


def parse_offices(lines: DataFrame) -> DataFrame:
    """Parse the five master columns and add ``fault``, the validation error that excludes a row, if any.

    A coordinate only fails validation if it is missing or zero. An unparseable one, such as ``28.6N``, becomes
    null: the pincode keeps its district and state for reporting and is only omitted from the map.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    parsed = evaluate_once(
        lines.withColumns(
            {name: text_or_null(col(name)) for name in ("district", "statename")}
        ),
        pincode=directory_pincode(col("pincode")),
        latitude=parse_number(latitude),
        longitude=parse_number(longitude),
        is_unplaced=is_missing(latitude) | is_missing(longitude),
    )
    validation_error = (
        when(col("is_unplaced"), "missing_coordinate")
        .when((latitude == 0) | (longitude == 0), "zero_coordinate")
        .when(col("pincode").isNull(), "bad_pincode")
    )
    return parsed.withColumn("fault", validation_error).drop("is_unplaced")


def select_first_valid_offices(
    offices: DataFrame, order: str = "line_no", within: Sequence[str] = ()
) -> DataFrame:
    """Return the first valid office by ``order`` for each combination of pincode and the ``within`` columns."""
    return (
        offices.filter(col("fault").isNull())
        .groupBy(*within, "pincode")
        .agg(min_by(struct(*PLACE_COLUMNS), order).alias("office"))
        .select(*within, "pincode", "office.*")
    )


def geo_master(directory: DataFrame) -> DataFrame:
    """Build the geo master from directory rows, keeping each pincode's first valid row by ``line_no``."""
    return select_first_valid_offices(parse_offices(directory))


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geo master from the post office directory in ``data_dir``."""
    return geo_master(read_directory(spark, data_dir))


def write_master(directory: DataFrame, out_dir: str) -> DataFrame:
    """Write the master as CSV to ``geo_master``, and report the input and output row counts."""
    master = materialize(geo_master(directory))
    row_counts = master.agg(count("*").alias("master_rows")).select(
        directory.agg(count("*")).scalar().alias("directory_rows"), "master_rows"
    )
    run_concurrently(
        master.sparkSession,
        lambda: write_csv(master, f"{out_dir}/geo_master"),
        lambda: report_totals(row_counts, out_dir, "geo_master"),
    )
    return master


def load_master(
    spark: SparkSession, path: str, with_positions: bool = True
) -> DataFrame:
    """Load a geo master from CSV. Its state column may be named ``statename`` or ``state``."""
    parsers = {
        "pincode": directory_pincode,
        "district": text_or_null,
        "statename": text_or_null,
    }
    if with_positions:
        parsers |= {"latitude": parse_number, "longitude": parse_number}
    raw_df = read_csv(spark, path, list(parsers), aliases={"state": "statename"})
    return raw_df.select(
        *(parse(col(name)).alias(name) for name, parse in parsers.items())
    )


def build_geo_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    directory_csv: str | None = None,
) -> DataFrame:
    """Deduplicate the post office directory to one valid row per pincode, and write it as CSV."""
    return write_master(
        read_directory(spark, data_dir, directory_csv),
        resolve_output_folder(spark, out_dir),
    )

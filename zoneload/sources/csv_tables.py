"""Read and write CSV tables whose files share one header, using Spark's built-in CSV data source."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit
from pyspark.sql.types import StringType, StructField, StructType

from zoneload.errors import MalformedFileError, MissingColumnsError
from zoneload.functions.csv_text import fits_field_count, has_open_quote
from zoneload.sources.csv_files import utf8
from zoneload.sources.csv_lines import line_order, scan_records
from zoneload.sources.folders import escape_glob

CSV_CELL_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# For one column of preformatted lines. These Unicode noncharacters never occur in text, so nothing is quoted twice.
CSV_LINE_OPTIONS = CSV_CELL_OPTIONS | {
    "sep": "\ufdd0",
    "quote": "\ufdd1",
    "escape": "\ufdd1",
    "comment": "\ufdd2",
}
_CSV_TABLE_OPTIONS = CSV_CELL_OPTIONS | {"header": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV part files, overwriting existing output. Row order and whitespace are preserved."""
    df.write.mode("overwrite").options(**_CSV_TABLE_OPTIONS).csv(path)


def write_partitioned_csv(df: DataFrame, path: str, column: str) -> None:
    """Like :func:`write_csv`, but partitioned by ``column``."""
    df.write.mode("overwrite").options(
        **_CSV_TABLE_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy(column).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from a UTF-8 CSV file or a folder of part files.

    Header matching ignores case and surrounding whitespace. Adds ``line_no``, a sort key for the original line order.
    Raises an error if a column is missing, a quote is never closed or a record has more fields than the header.
    """
    lines = spark.read.text(path)
    first_line = lines.filter(col("value") != "").first()
    header = parse_header(first_line.value if first_line else "")
    indices = _find_column_indices(header, columns, aliases or {}, path)
    suspect_files = (
        lines.filter(~fits_field_count(col("value"), lit(len(header))))
        .select("_metadata.file_path")
        .distinct()
    )
    # Spark cannot split files in multiLine mode, so enable it only for the files that need it.
    if multiline_paths := {
        urlsplit(row.file_path).path for row in suspect_files.collect()
    }:
        paths = {mode: [] for mode in (False, True)}
        for uri in lines.inputFiles():
            paths[urlsplit(uri).path in multiline_paths].append(
                escape_glob(unquote(uri))
            )
        _require_well_formed(spark, paths[True], len(header))
    else:
        paths = {False: [path]}
    scan = reduce(
        DataFrame.union,
        (
            _scan_by_position(spark, files, header, mode)
            for mode, files in paths.items()
            if files
        ),
    )
    return scan.select(
        "line_no",
        *(col(f"cell_{index}").alias(name) for name, index in indices.items()),
    )


def _require_well_formed(
    spark: SparkSession, paths: Sequence[str], num_fields: int
) -> None:
    record = col("record")
    malformed = scan_records(spark, paths, utf8).filter(
        ~fits_field_count(record, lit(num_fields))
    )
    errors = malformed.orderBy("line_no").select(
        "file_path", has_open_quote(record), left(record, lit(200))
    )
    if first_error := errors.first():
        file_path, has_unclosed_quote, text = first_error
        reason = (
            "a quote that is never closed"
            if has_unclosed_quote
            else "more fields than its header"
        )
        raise MalformedFileError(
            f"{unquote(file_path)} has a record with {reason}: {text}"
        )


def _scan_by_position(
    spark: SparkSession, paths: list[str], header: Sequence[str], multiline: bool
) -> DataFrame:
    """Read ``line_no`` and positional columns (``cell_0``, ...), since header names may be empty or duplicated."""
    positional_names = [f"cell_{index}" for index in range(len(header))]
    is_unambiguous = len({name.lower() for name in header if name}) == len(header)
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (header if is_unambiguous else positional_names)
        ]
    )
    scan = (
        spark.read.schema(schema)
        .options(**_CSV_TABLE_OPTIONS, multiLine=multiline)
        .csv(paths)
    )
    return scan.toDF(*positional_names).select(
        line_order().alias("line_no"), *positional_names
    )


def parse_header(line: str) -> list[str]:
    """Parse a header line into column names."""
    return next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]), [])


def select_required(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Select columns by name, ignoring case and surrounding whitespace. Raises an error if any is missing."""
    indices = _find_column_indices(df.columns, columns, {}, table_name)
    positional_df = df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(col(f"cell_{index}").alias(name) for name, index in indices.items())
    )


def _find_column_indices(
    header: Sequence[str],
    columns: Sequence[str],
    aliases: Mapping[str, str],
    table_name: str,
) -> dict[str, int]:
    names = [
        aliases.get(normalized, normalized)
        for normalized in (name.strip().lower() for name in header)
    ]
    missing = [name for name in columns if name not in names]
    if missing:
        raise MissingColumnsError(table_name, missing)
    return {name: names.index(name) for name in columns}

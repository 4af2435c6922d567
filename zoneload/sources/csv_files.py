"""Read whole CSV files as DataFrame rows, parsing each with its own header.

Each file is validated as a whole, because a quoted field may contain line breaks and one malformed record can
invalidate the file. Its records are then repartitioned in chunks, so that a large file does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    decode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    try_element_at,
    when,
)

from zoneload.functions.cells import text_or_null
from zoneload.functions.csv_text import (
    first_record,
    fits_field_count,
    has_open_quote,
    split_fields,
    split_records,
)
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once
from zoneload.session import session_setting
from zoneload.sources.folders import limit_listing_tasks

RECORDS_PER_PIECE = 50_000

# When enabled, Spark tries to parse every partition value as a number, a date and a timestamp.
_PARTITION_TYPE_INFERENCE_SETTING = (
    "spark.sql.sources.partitionColumnTypeInference.enabled"
)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    partitions: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read one row per file under ``paths``, with the partition columns in ``partitions`` (null if missing)."""
    with limit_listing_tasks(spark), session_setting(
        spark, _PARTITION_TYPE_INFERENCE_SETTING, "false"
    ):
        files = spark.read.format("binaryFile").options(**options).load(list(paths))
    return files.withColumns(
        {
            name: lit(None).cast("string")
            for name in partitions
            if name not in files.columns
        }
    )


def latin1(content: Column) -> Column:
    """Decode bytes as Latin-1, in which every byte is valid."""
    return decode(content, "ISO-8859-1")


def utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark. Invalid bytes become the replacement character."""
    return regexp_replace(make_valid_utf8(content.cast("string")), r"^\x{FEFF}", "")


def parse_headers(files: DataFrame, text: Column) -> DataFrame:
    """Replace each file's ``content`` with its decoded ``text`` and parsed ``header`` (null on an unclosed quote)."""
    header_record = col("first_record")
    return (
        files.withColumn("text", text)
        .withColumn("first_record", first_record(col("text")))
        .transform(
            evaluate_once,
            header=when(~has_open_quote(header_record), split_fields(header_record)),
        )
        .drop("content", "first_record")
    )


def parse_files(files: DataFrame, text: Column) -> DataFrame:
    """Replace each file's ``content``, decoded by ``text``, with ``header``, ``lines`` and ``damage`` columns.

    ``lines`` holds the text of each record after the header. ``damage`` is ``empty``, ``open_quote`` or
    ``surplus_fields``, or null for a readable file.
    """
    lines = col("lines")
    parse_error = (
        when(size(lines) == 0, "empty")
        .when(has_open_quote(try_element_at(lines, lit(-1))), "open_quote")
        .when(~fits_field_count(col("text"), size("header")), "surplus_fields")
    )
    return (
        parse_headers(files, text)
        .transform(evaluate_once, lines=split_records(col("text")))
        .transform(evaluate_once, damage=parse_error)
        .withColumn("lines", F.slice(lines, 2, size(lines)))
        .drop("text")
    )


def explode_file_records(
    files: DataFrame,
    keys: Sequence[str],
    keep_empty: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Explode parsed files to one row per record: the file's columns, 1-based ``record_no``, ``line`` and ``cells``.

    Files are identified and deduplicated by ``keys``. With ``keep_empty``, a file without records
    produces one row with null record columns.
    """
    offsets = sequence(
        lit(0), greatest(size("lines") - 1, lit(0)), lit(RECORDS_PER_PIECE)
    )
    chunks = files.withColumn("skipped", F.explode(offsets)).withColumn(
        "lines", F.slice("lines", col("skipped") + 1, RECORDS_PER_PIECE)
    )
    chunks = (
        chunks.repartition(tasks, *keys, "skipped")
        if tasks
        else chunks.repartition(*keys, "skipped")
    )
    explode = posexplode_outer if keep_empty else posexplode
    return (
        first_per_group(chunks, [*keys, "skipped"], ["skipped"])
        .select("*", explode("lines").alias("index", "line"))
        .withColumns(
            {
                "record_no": col("skipped").cast("long") + col("index") + 1,
                "cells": split_fields(col("line")),
            }
        )
        .drop("lines", "skipped", "index")
    )


def column_position(name: str | Column) -> Column:
    """Return the 1-based position of the first header column called ``name``, or 0 if there is none."""
    return array_position("header", name).cast("int")


def cell_at(position: Column) -> Column:
    """Return a record's cell at a 1-based header position, or null if the value or the column is missing."""
    return text_or_null(get("cells", position - 1))

"""Scan the records of CSV files of any size in parallel splits, accounting for every line.

Spark's CSV reader applies ``multiLine`` to an entire scan. In that mode it cannot split a file, and it parses
everything after a stray quote as one cell. This module treats each line as a record, except in files where some line
has an unclosed quote. Only the lines of those files are sorted and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from zoneload.functions.csv_text import has_open_quote
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.sources.folders import limit_listing_tasks


def line_order() -> Column:
    """Return a sort key that orders the rows of a file scan by file, then by line."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )


def scan_records(
    spark: SparkSession, paths: Sequence[str], decode: Callable[[Column], Column]
) -> DataFrame:
    """Read each ``record``, including headers, with its ``file_path`` and its :func:`line_order` as ``line_no``.

    A line whose quote is never closed becomes the file's last record and can be identified by that unclosed quote.
    A carriage return at the very end of a file is treated as a truncated line ending.
    """
    with limit_listing_tasks(spark):
        scan = spark.read.text(list(paths), lineSep="\n")
    lines = scan.select(
        "_metadata.file_path",
        line_order().alias("line_no"),
        col("value").alias("record"),
    )
    lines = evaluate_once(lines, record=decode(col("record").cast("binary")))
    multiline_files = materialize(
        lines.filter(has_open_quote(col("record"))).select("file_path").distinct()
    )
    if size_bytes := multiline_files.agg(F.sum(octet_length("file_path"))).first()[0]:
        multiline_files = broadcast_if_small(multiline_files, size_bytes)
        single_line_df, multiline_df = (
            lines.join(multiline_files, "file_path", how) for how in ("anti", "semi")
        )
        lines = single_line_df.unionByName(_merge_multiline_records(multiline_df))
    return lines.withColumn("record", regexp_replace("record", r"\r\z", "")).filter(
        col("record") != ""
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines that a quoted field spans into a single record.

    A line either resets the quote state (it ends in the same state however it starts), preserves it or toggles it.
    The state after a line is therefore that of the most recent reset, inverted once for each toggle since.
    """
    window = Window.partitionBy("file_path").orderBy("line_no")
    running, whole_file = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    line = col("record")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flipped = col("flipped")
    ends_record = col("closes")
    reset_state = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running)
    return (
        lines.withColumn("from_outside", has_open_quote(line))
        .withColumn("from_inside", has_open_quote(concat(lit('"'), line)))
        .withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(running) % 2 == 1
        )
        .withColumn("closes", coalesce(reset_state, lit(False)) == flipped)
        .withColumns(
            {
                "closed_before": count_if(ends_record).over(running)
                - ends_record.cast("int"),
                "closed_in_all": count_if(ends_record).over(whole_file),
                "opens": lag(ends_record, default=True).over(window),
            }
        )
        .filter(col("opens") | (col("closed_before") < col("closed_in_all")))
        .groupBy("file_path", "closed_before")
        .agg(
            F.min("line_no").alias("line_no"),
            concat_ws(
                "\n", sort_array(collect_list(struct("line_no", line)))["record"]
            ).alias("record"),
        )
        .drop("closed_before")
    )

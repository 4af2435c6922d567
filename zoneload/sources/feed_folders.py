"""Readers for raw files in per-feed folders: ``Enrolment``, ``Biometric`` and ``Demographics`` (case-insensitive).

Field office *uploads* are small, so they are read as whole files. Bulk *deliveries* can be any size, so they are
scanned in parallel splits. The same validation rules apply to both.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    floor,
    lit,
    regexp_replace,
    replace,
    row_number,
    size,
    struct,
    timestamp_seconds,
    url_decode,
    when,
    xxhash64,
)

from zoneload.config import FEEDS
from zoneload.functions.csv_text import has_open_quote, split_fields
from zoneload.operators.joins import lookup_join
from zoneload.operators.reuse import materialize
from zoneload.session import get_shared_folder
from zoneload.sources.csv_files import RECORDS_PER_PIECE, latin1, read_files
from zoneload.sources.csv_lines import scan_records
from zoneload.sources.folders import Folder, escape_glob
from zoneload.sources.tables import SCHEMAS, empty_table

_LISTING_SCHEMA = pa.schema(dict.fromkeys(("feed", "file_name", "path"), pa.string()))


def list_feed_folders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the ``feed``, ``file_name`` and readable ``path`` of each file in the feed folders, including hidden files.

    File names pass through the driver, as in any Spark file listing.
    """
    root = Folder(spark, raw_dir)
    if not root.exists():
        raise FileNotFoundError(raw_dir)
    files = [
        {"feed": feed.name, "file_name": file_name, "path": path}
        for name in root.names()
        for feed in FEEDS
        if name.lower() == feed.name
        for file_name, path in _iter_readable_paths(spark, root.child(name))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA))


def _iter_readable_paths(
    spark: SparkSession, folder: Folder
) -> Iterator[tuple[str, str]]:
    """Yield (name, path) pairs. Spark skips ``_*`` and ``.*`` files, so those are copied to the shared folder."""

    def list_visible_files(directory: Folder) -> dict[str, str]:
        return {
            path.rpartition("/")[2]: path
            for path in map(unquote, read_files(spark, [directory.path]).inputFiles())
        }

    visible_files = list_visible_files(folder)
    yield from visible_files.items()
    if hidden_names := [
        name
        for name in folder.names()
        if name.startswith(("_", ".")) and name not in visible_files
    ]:
        staging_dir = Folder(
            spark, f"{get_shared_folder(spark)}/hidden-files-{uuid.uuid4().hex}"
        )
        staging_dir.create()
        for index, name in enumerate(hidden_names):
            if folder.child(name).is_file():
                folder.child(name).copy_to(staging_dir.child(str(index)))
        yield from (
            (hidden_names[int(index)], path)
            for index, path in list_visible_files(staging_dir).items()
        )


def _collect_paths(files: DataFrame) -> Sequence[str]:
    return [
        escape_glob(path) for path in files.select("path").toArrow()["path"].to_pylist()
    ]


def _normalise_file_uri(uri_column: str) -> Column:
    """Percent-decode a scanned file URI and expand ``file:/`` to ``file:///`` to match the file listing."""
    return regexp_replace(
        url_decode(replace(uri_column, lit("+"), lit("%2B"))),
        r"^(\w+):/(?!/)",
        "$1:///",
    )


def read_feed_folders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the feed folders into the upload log schema, so that any upload job can run on them."""
    files = with_file_columns(list_feed_folders(spark, raw_dir), content=lit(b""))
    files = files.withColumn("upload_id", xxhash64("feed", "file_name", "uploaded_at"))
    return files.select(empty_table(spark, SCHEMAS["feed_files"]).columns)


def with_file_columns(files: DataFrame, **column_defaults: Column) -> DataFrame:
    """Add ``uploaded_at`` and the requested ``length`` or ``content`` columns to a file listing.

    Spark lists zero-byte files but does not scan them, so they take their values from ``column_defaults``.
    """
    defaults = {"uploaded_at": timestamp_seconds(lit(0)), **column_defaults}
    if not (paths := _collect_paths(files)):
        return files.withColumns(defaults)
    scanned_files = read_files(files.sparkSession, paths).select(
        _normalise_file_uri("_metadata.file_path").alias("path"),
        col("modificationTime").alias("uploaded_at"),
        *column_defaults,
    )
    empty_files = files.join(scanned_files, "path", "anti").withColumns(defaults)
    return lookup_join(scanned_files, files, "path", col("path")).unionByName(
        empty_files
    )


def scan_deliveries(files: DataFrame) -> DataFrame:
    """Scan the listed Latin-1 files, of any size, into one row per record with its file's ``header``.

    The output matches that of :func:`~zoneload.sources.csv_files.explode_file_records` for whole files. A file that
    is malformed (``damage`` is set) or has no records produces a single row with a null ``record_no``.
    """
    record = col("record")
    raw_records = scan_records(files.sparkSession, _collect_paths(files), latin1)
    block_window = Window.partitionBy("block").orderBy("line_no")
    records = materialize(
        raw_records.withColumn(
            "block",
            struct(
                _normalise_file_uri("file_path").alias("path"),
                "line_no.file_block_start",
            ),
        ).select("block", row_number().over(block_window).alias("in_block"), record)
    )
    file_window = Window.partitionBy("block.path").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parse_error = when(bool_or("is_open").over(full_file_window), "open_quote").when(
        F.max("widest").over(full_file_window) > size("header"), "surplus_fields"
    )
    block_stats = materialize(
        records.groupBy("block")
        .agg(
            count("*").alias("records"),
            F.max(when(col("in_block") == 1, record)).alias("first_record"),
            bool_or(has_open_quote(record)).alias("is_open"),
            F.max(size(split_fields(record))).alias("widest"),
        )
        .withColumn("header", split_fields(first("first_record").over(file_window)))
        .select(
            "block",
            "block.path",
            "header",
            parse_error.alias("damage"),
            (F.sum("records").over(file_window) - col("records")).alias("before"),
            (F.sum("records").over(full_file_window) > 1).alias("has_records"),
        )
        .join(files, "path")
    )
    record_no = col("before") + col("in_block") - 1
    is_usable = col("damage").isNull() & col("has_records")
    numbered_records = (
        lookup_join(records, block_stats, "block", col("in_block"))
        .filter(is_usable == (record_no > 0))
        .select(
            *files.columns,
            "header",
            "damage",
            when(is_usable, record_no).alias("record_no"),
            when(is_usable, split_fields(record)).alias("cells"),
        )
    )
    empty_files = files.join(block_stats, "path", "anti").withColumn(
        "damage", lit("empty")
    )
    chunk_id = floor((col("record_no") - 1) / RECORDS_PER_PIECE)
    return (
        numbered_records.unionByName(empty_files, allowMissingColumns=True)
        .repartition("path", chunk_id)
        .drop("path")
    )

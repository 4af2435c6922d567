"""Write one cleaned CSV output per uploaded file and compute scores from the cleaned files.

Each upload is written to the partition ``cleaned_files/feed=<feed>/file_name=<name>`` as UTF-8 CSV. It has one
part file, or several for a very large upload, each with the header. A name that exceeds the folder name limit
is truncated and combined with a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from zoneload.config import AGE_BUCKETS, FEEDS, STANDARD_MODEL, LoadModel
from zoneload.functions.cells import feed_pincode
from zoneload.functions.csv_text import join_fields, split_fields, split_records
from zoneload.functions.names import ALIASES, Aliases, to_safe_folder_name
from zoneload.operators.joins import lookup_join
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.plans.feeds.records import with_scores
from zoneload.plans.scoring.scores import store_scores
from zoneload.plans.uploads.files import (
    CLEANED_COLUMNS,
    FILE_KEY,
    clean_records,
    is_csv,
    is_readable,
    locate_columns,
    parse_uploads,
    read_uploads,
    with_cells,
    drop_superseded_uploads,
)
from zoneload.session import (
    resolve_output_folder,
    run_concurrently,
    session_setting,
    get_shuffle_partitions,
)
from zoneload.settings import load_settings
from zoneload.sources import csv_files
from zoneload.sources.csv_files import (
    cell_at,
    explode_file_records,
    parse_files,
    read_files,
    utf8,
)
from zoneload.sources.csv_tables import CSV_CELL_OPTIONS, CSV_LINE_OPTIONS
from zoneload.sources.exports import report_findings
from zoneload.sources.feed_folders import read_feed_folders
from zoneload.sources.folders import Folder, sorted_writes
from zoneload.sources.local_parts import PATH_ESCAPE_PATTERN, write_local_parts

SCORING_COLUMNS = ("Month", "pincode", *AGE_BUCKETS)

# File systems allow 255 bytes, of which "file_name=" takes ten.
_MAX_FOLDER_NAME_BYTES = 245
# On a local disk, checksum files would double the file count and make manually edited part files unreadable.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spark's default file open cost of 4 MB would create a task for every 32 small files.
_FILE_OPEN_COST_BYTES = 256 << 10


def extract_upload_records(uploads: DataFrame) -> DataFrame:
    """Extract records from uploads with one parse and one shuffle. An unreadable or empty upload yields a null row."""
    files = parse_uploads(uploads).withColumn(
        "lines", when(is_readable(), col("lines"))
    )
    # Opening a file costs more than writing its contents, so use all shuffle partitions even for small inputs.
    return explode_file_records(
        files,
        ["upload_id"],
        keep_empty=True,
        tasks=get_shuffle_partitions(uploads.sparkSession),
    )


def with_cleaned_fields(records: DataFrame, aliases: Aliases = ALIASES) -> DataFrame:
    """Add the :data:`CLEANED_COLUMNS`, the output ``fields`` and, on each part file's first row, the header ``names``.

    ``Month`` comes first and the date column is dropped. All other columns are kept, including unrecognised ones.
    """
    date_pos = col("date_at")
    month_pos = col("Month_at")
    record_no = col("record_no")
    positions = array_except(
        sequence(lit(1), size("header")), array(date_pos, month_pos)
    )
    # Header positions are 1-based, so 0 is a sentinel for the month column.
    positions = when(date_pos + month_pos > 0, array_prepend(positions, 0)).otherwise(
        positions
    )
    names = transform(
        "places", lambda pos: coalesce(get("header", pos - 1), lit("Month"))
    )
    fields = transform(
        "places",
        lambda pos: when(pos == 0, col("Month"))
        .when(pos == col("state_at"), col("state"))
        .when(pos == col("district_at"), col("district"))
        .otherwise(cell_at(pos)),
    )
    is_part_start = record_no.isNull() | (
        (record_no - 1) % csv_files.RECORDS_PER_PIECE == 0
    )
    expensive_columns = {name: col(name) for name in ("Month", "state", "district")}
    return evaluate_once(
        clean_records(records, aliases), places=positions, **expensive_columns
    ).withColumns(
        {
            "names": when(is_part_start, names),
            "fields": when(record_no.isNotNull(), fields),
        }
    )


def clean_files(uploads: DataFrame, aliases: Aliases = ALIASES) -> DataFrame:
    """Clean and materialise the output of :func:`extract_upload_records` so files, reports and results share a pass."""
    cleaned = with_cleaned_fields(extract_upload_records(uploads), aliases)
    metadata_columns = ("upload_id", *FILE_KEY, "uploaded_at", "damage")
    return materialize(
        cleaned.select(
            *metadata_columns, "record_no", "names", "fields", *CLEANED_COLUMNS
        )
    )


def is_first_row() -> Column:
    """Return a predicate that matches only the first row of each cleaned file."""
    return coalesce("record_no", lit(1)) == 1


def output_name() -> Column:
    """Return the partition value for a file's output. In a path, an escaped character takes three bytes."""
    name = col("file_name")
    path_bytes = octet_length(name) + 2 * regexp_count(name, lit(PATH_ESCAPE_PATTERN))
    fits_worst_case = 3 * octet_length(name) <= _MAX_FOLDER_NAME_BYTES
    return when(
        fits_worst_case | (path_bytes <= _MAX_FOLDER_NAME_BYTES), name
    ).otherwise(to_safe_folder_name(name))


def write_cleaned_files(cleaned: DataFrame, out_dir: str, keep_others: bool) -> None:
    """Overwrite the output of materialised, readable files. Other partitions are kept only with ``keep_others``.

    On a mounted file system, tasks write new output directly and Spark's writer handles only overwrites.
    """
    folder = Folder(cleaned.sparkSession, f"{out_dir}/cleaned_files")
    exists = folder.exists()
    mounted_path = folder.mounted_path()
    if mounted_path and not exists:
        folder.create()
        write_local_parts(_build_output_lines(cleaned), mounted_path, FILE_KEY)
        folder.add_marker("_SUCCESS")
        return
    if mounted_path and keep_others:
        existing_partitions = write_local_parts(
            _build_output_lines(cleaned), mounted_path, FILE_KEY
        )
        if existing_partitions.isEmpty():
            return
        overwrite_keys = materialize(
            existing_partitions.select(struct(*FILE_KEY).alias("file")).distinct()
        )
        keyed = cleaned.select(*FILE_KEY, "record_no", "names", "fields", _output_key())
        cleaned = materialize(
            lookup_join(keyed, overwrite_keys, "file", _piece_index()).drop("file")
        )
    with sorted_writes(cleaned.sparkSession):
        # Dynamic partition overwrite renames folders one by one, so use it only when there is output to preserve.
        _overwrite(cleaned, folder.path, keep_others and exists)


def _piece_index() -> Column:
    return floor((coalesce("record_no", lit(1)) - 1) / csv_files.RECORDS_PER_PIECE)


def _build_output_lines(cleaned: DataFrame) -> DataFrame:
    """Build each output ``line`` with its part file index (``piece``), sorted within partitions."""
    rows = _build_output_rows(cleaned).sortWithinPartitions(
        *FILE_KEY, "record_no", "kind"
    )
    return rows.select(
        *FILE_KEY,
        _piece_index().alias("piece"),
        join_fields(col("cells")).alias("line"),
    )


def _overwrite(cleaned: DataFrame, path: str, keep_others: bool) -> None:
    """Overwrite the output using Spark's CSV writer, which supports any storage backend.

    Files share one write as preformatted lines, regardless of column count. Spark would quote a line containing a
    line break, so each column count that has a multiline cell is written separately, with one column per cell.
    """
    cells = col("cells")
    has_line_break = concat_ws("", "names", "fields").rlike(r"[\r\n]")
    width = size(coalesce("names", "fields"))
    multiline_widths = cleaned.filter(has_line_break).agg(collect_set(width)).first()[0]
    rows = _build_output_rows(cleaned)
    layouts = [
        (
            ~size(cells).isin(multiline_widths),
            [join_fields(cells).alias("line")],
            CSV_LINE_OPTIONS,
        )
    ]
    layouts += [
        (size(cells) == n, _cells_to_columns(cells, n), CSV_CELL_OPTIONS)
        for n in multiline_widths
    ]
    for index, (condition, columns, csv_options) in enumerate(layouts):
        (
            rows.filter(condition)
            .sortWithinPartitions(*FILE_KEY, "record_no", "kind")
            .select(*FILE_KEY, *columns)
            .write.mode("append" if index and not keep_others else "overwrite")
            .options(
                **csv_options,
                **_NO_CHECKSUM_OPTIONS,
                maxRecordsPerFile=csv_files.RECORDS_PER_PIECE + 1,
            )
            .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
            .partitionBy(*FILE_KEY)
            .csv(path)
        )


def _build_output_rows(cleaned: DataFrame) -> DataFrame:
    """Build the ``cells`` of each output line, keyed by output name. ``kind`` is 0 for a header and 1 for a record."""
    header_and_record = posexplode(array("names", "fields")).alias("kind", "cells")
    rows = cleaned.select(
        "feed", output_name().alias("file_name"), "record_no", header_and_record
    )
    return rows.dropna(subset="cells")


def _output_key() -> Column:
    return struct("feed", output_name().alias("file_name")).alias("file")


def drop_unchanged_files(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Return the rows of materialised, readable files whose stored output is missing or has different cell values.

    The stored content itself is compared, so output that was edited, truncated or cleaned by other rules is rewritten.
    """
    spark = cleaned.sparkSession
    path = f"{out_dir}/cleaned_files"
    if not Folder(spark, path).exists():
        return cleaned
    lines = posexplode(split_records(utf8(col("content")))).alias("line_no", "line")
    stored = read_files(spark, [path], FILE_KEY).select(*FILE_KEY, lines)
    line_no = when(col("kind") == 0, 0).otherwise(
        (col("record_no") - 1) % csv_files.RECORDS_PER_PIECE + 1
    )
    expected = _compute_file_digests(
        _build_output_rows(cleaned),
        line_no,
        transform("cells", lambda cell: coalesce(cell, lit(""))),
    )
    actual = _compute_file_digests(stored, col("line_no"), split_fields(col("line")))
    changed_keys = materialize(
        expected.join(actual, ["file", "digest"], "anti").select("file")
    )
    return lookup_join(
        cleaned.select("*", _output_key()), changed_keys, "file", col("record_no")
    ).drop("file")


def _compute_file_digests(
    lines: DataFrame, line_no: Column, cells: Column
) -> DataFrame:
    """Compute a ``digest`` of cell values and positions per ``file``. Summing line hashes avoids shuffling the text."""
    line_hash = xxhash64(line_no.cast("long"), cells).cast("decimal(20, 0)")
    return lines.groupBy(struct(*FILE_KEY).alias("file")).agg(
        F.sum(line_hash).alias("digest")
    )


def _cells_to_columns(cells: Column, n_cells: int) -> list[Column]:
    """Expand ``cells`` into columns. A single-column null becomes an empty string, as a blank line is not a record."""
    fill_value = lit("" if n_cells == 1 else None)
    return [
        coalesce(cells[index], fill_value).alias(f"cell_{index}")
        for index in range(n_cells)
    ]


def skipped_uploads(files: DataFrame) -> DataFrame:
    """Return the unreadable files and the feeds that have no files."""
    feeds = files.sparkSession.range(1).select(
        explode(lit([feed.name for feed in FEEDS])).alias("feed")
    )
    feeds_with_files = files.select("feed").distinct()
    empty_folders = feeds.join(feeds_with_files, "feed", "anti").withColumn(
        "reason", lit("empty_folder")
    )
    unreadable = files.filter(~is_readable()).select(
        *FILE_KEY, col("damage").alias("reason")
    )
    return unreadable.unionByName(empty_folders, allowMissingColumns=True)


def clean_uploads(
    uploads: DataFrame, out_dir: str, keep_others: bool, aliases: Aliases = ALIASES
) -> DataFrame:
    """Update the cleaned output, report skipped uploads, and return the rows of the readable files."""
    cleaned = clean_files(drop_superseded_uploads(uploads.filter(is_csv())), aliases)
    readable = cleaned.filter(is_readable())
    to_write = drop_unchanged_files(readable, out_dir) if keep_others else readable
    run_concurrently(
        uploads.sparkSession,
        lambda: write_cleaned_files(to_write, out_dir, keep_others),
        lambda: report_findings(
            skipped_uploads(cleaned.filter(is_first_row())), out_dir, "skipped_uploads"
        ),
    )
    return readable


def read_cleaned_files(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Read the ``content`` of cleaned files from this module's partitioned layout or ``.csv`` files in feed folders."""
    if {feed.name for feed in FEEDS} & {
        name.lower() for name in Folder(spark, cleaned_dir).names()
    }:
        return (
            read_feed_folders(spark, cleaned_dir)
            .filter(is_csv())
            .select(*FILE_KEY, "content")
        )
    return read_files(spark, [cleaned_dir], FILE_KEY).select(*FILE_KEY, "content")


def parse_cleaned_files(files: DataFrame) -> DataFrame:
    """Parse and materialise cleaned files, setting ``reason`` for those that cannot be scored."""
    reason = (
        when(col("damage") != "surplus_fields", col("damage"))
        .when(col("pincode_at") == 0, "no_pincode")
        .when(col("Month_at") == 0, "no_month")
    )
    parsed = locate_columns(parse_files(files, utf8(col("content"))))
    with session_setting(
        files.sparkSession,
        "spark.sql.files.openCostInBytes",
        str(_FILE_OPEN_COST_BYTES),
    ):
        return materialize(
            parsed.withColumns(
                {"reason": reason, "part_no": monotonically_increasing_id()}
            )
        )


def report_unscored(parts: DataFrame, out_dir: str) -> None:
    """Report the cleaned files that are unreadable, or lack a pincode or a month column."""
    report_findings(
        parts.filter(col("reason").isNotNull()).select(*FILE_KEY, "reason").distinct(),
        out_dir,
        "unscored_files",
    )


def extract_scorable_rows(parts: DataFrame) -> DataFrame:
    """Extract the scoring columns by name. Lines with too many fields are skipped without rejecting the file."""
    # Spark sizes partitions by bytes, but these records are small and expensive to parse.
    n_partitions = get_shuffle_partitions(parts.sparkSession)
    records = explode_file_records(
        parts.filter(col("reason").isNull()), ["part_no"], tasks=n_partitions
    )
    valid_records = evaluate_once(records, fits=size("cells") <= size("header")).filter(
        "fits"
    )
    return with_cells(valid_records, *SCORING_COLUMNS).select("feed", *SCORING_COLUMNS)


def to_labelled_records(
    cleaned: DataFrame, model: LoadModel = STANDARD_MODEL
) -> DataFrame:
    """Cast and score cleaned rows that have a valid pincode and a ``Month`` label. The label is kept verbatim."""
    normalised = evaluate_once(cleaned, pincode=feed_pincode(col("pincode")))
    return with_scores(normalised.dropna(subset=["pincode", "Month"]), model)


def clean_feed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Write a cleaned CSV per readable feed file, replacing dates with month names and standardising place names."""
    uploads = read_uploads(spark, data_dir, raw_dir)
    aliases = load_settings(spark, settings).aliases
    cleaned = clean_uploads(
        uploads,
        resolve_output_folder(spark, out_dir),
        keep_others=True,
        aliases=aliases,
    )
    return cleaned.dropna(subset="record_no").select(*FILE_KEY, *CLEANED_COLUMNS)


def score_feed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    cleaned_dir: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Score the pincodes in a folder of cleaned files, or clean the feed files first, and export the scores as JSON."""
    out_dir, config = resolve_output_folder(spark, out_dir), load_settings(
        spark, settings
    )
    if cleaned_dir:
        files = read_cleaned_files(spark, cleaned_dir)
    else:
        uploads = read_uploads(spark, data_dir, raw_dir)
        cleaned = clean_uploads(
            uploads, out_dir, keep_others=True, aliases=config.aliases
        )
        # Files left over from earlier runs stay in the folder but are not scored.
        current_keys = cleaned.filter(is_first_row()).select(_output_key())
        stored = read_cleaned_files(spark, f"{out_dir}/cleaned_files").withColumn(
            "file", struct(*FILE_KEY)
        )
        files = lookup_join(stored, current_keys, "file", col("file")).drop("file")
    parts = parse_cleaned_files(files)
    scores, _ = run_concurrently(
        spark,
        lambda: store_scores(
            to_labelled_records(extract_scorable_rows(parts), config.model),
            out_dir,
            config.model,
        ),
        lambda: report_unscored(parts, out_dir),
    )
    return scores.select("pincode", "records", "EMA_i", "z_score")

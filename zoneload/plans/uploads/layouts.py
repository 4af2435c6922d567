"""Infer the layout of nonstandard uploads from their headers and content.

Date columns and columns with unrecognised names are profiled over all their values. Each column is then matched
against the fields of the standard schema. A match is ranked by the first type of ``evidence`` that applies:

``exact_name``
    The column has the standard name.
``same_words``
    The name differs only in case and punctuation, e.g. ``PIN Code``.
``hint``
    The name contains a keyword, e.g. ``postal_code``, and at least half of the values match the field.
``content``
    Nearly all values match. Count columns are indistinguishable by content, so they are never inferred this way.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    rlike,
    struct,
    try_divide,
    try_to_date,
    when,
)

from zoneload.config import AGE_BUCKETS, MONTH_NAMES
from zoneload.functions.cells import (
    embedded_pincode,
    feed_pincode,
    parse_day,
    parse_number,
    text_or_null,
)
from zoneload.functions.combine import case_when
from zoneload.functions.dates import month_name
from zoneload.functions.names import clean_district, clean_state, to_match_key
from zoneload.operators.joins import lookup_join
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.plans.feeds.records import with_scores
from zoneload.plans.uploads.files import (
    CLEANED_COLUMNS,
    FILE_KEY,
    parse_current_files,
    is_date_name,
    is_readable,
    read_uploads,
    standard_name,
    with_cells,
)
from zoneload.plans.uploads.recovery import explode_file_cells
from zoneload.sources.csv_files import explode_file_records

FIELDS = ("date", *CLEANED_COLUMNS)

_EVIDENCE_TYPES = ("exact_name", "same_words", "hint", "content")
_MIN_FIT_WITH_HINT = 0.5
_MIN_FIT_WITHOUT_HINT = 0.8

# Keyword patterns that suggest a field, matched against the lower-case column name.
_HEADER_HINT_PATTERNS = {
    "date": "date|day",
    "Month": "month",
    "state": "state|province",
    "district": "dist",
    "pincode": "pin|post|zip|addr",
    "infant": r"infant|(?<!\d)0\D+5|under\D*5",
    "child": r"child|minor|5\D+17",
    "adult": r"adult|^\D*1[78]\D*$",
}

_D = r"(?:0?[1-9]|[12]\d|3[01])"
_M = r"(?:0?[1-9]|1[0-2])"
_SPREADSHEET_SERIAL = "serial"
_SPREADSHEET_EPOCH = date(1899, 12, 30)
# Date formats and their regexes. Ties go to the earlier entry, so day-first formats take precedence.
_DATE_FORMATS = {
    "d-M-yyyy": rf"{_D}-{_M}-\d{{4}}",
    "d/M/yyyy": rf"{_D}/{_M}/\d{{4}}",
    "d.M.yyyy": rf"{_D}\.{_M}\.\d{{4}}",
    "d-MMM-yyyy": rf"{_D}-[A-Za-z]{{3}}-\d{{4}}",
    "d-M-yy": rf"{_D}-{_M}-\d\d",
    "d/M/yy": rf"{_D}/{_M}/\d\d",
    "yyyy-M-d": rf"\d{{4}}-{_M}-{_D}",
    "yyyy/M/d": rf"\d{{4}}/{_M}/{_D}",
    "M-d-yyyy": rf"{_M}-{_D}-\d{{4}}",
    "M/d/yyyy": rf"{_M}/{_D}/\d{{4}}",
    "M/d/yy": rf"{_M}/{_D}/\d\d",
    "yyyyMMdd": r"20\d\d(?:0[1-9]|1[0-2])[0-3]\d",
    _SPREADSHEET_SERIAL: r"[3-5]\d{4}",
}
_NONSTANDARD_DATE_FORMATS = (
    "yyyy/M/d",
    "M-d-yyyy",
    "M/d/yyyy",
    "M/d/yy",
    "yyyyMMdd",
    _SPREADSHEET_SERIAL,
)

_MONTH_LABELS = {
    name[:length].lower(): name
    for name in MONTH_NAMES
    for length in range(3, len(name) + 1)
}


def _build_date_pattern(*date_formats: str) -> str:
    alternatives = "|".join(_DATE_FORMATS[name] for name in date_formats)
    return rf"^ *+({alternatives})(?:[ T]|\z)"


def _parse_date_with_format(cell: Column, date_format: Column) -> Column:
    """Parse a date using the file's format if it is nonstandard, falling back to the standard parser."""

    def parse_as(name: str) -> Column:
        text = regexp_extract(cell, _build_date_pattern(name), 1)
        if name == _SPREADSHEET_SERIAL:
            return date_add(lit(_SPREADSHEET_EPOCH), text.try_cast("int"))
        return try_to_date(text, name)

    parsed_date = case_when(
        (date_format == name, parse_as(name)) for name in _NONSTANDARD_DATE_FORMATS
    )
    return coalesce(parsed_date, parse_day(cell))


def _parse_month_label(cell: Column) -> Column:
    """Return the full month name for a label such as ``dec`` or ``Sept.``, or null if unrecognised."""
    return create_map(*(lit(text) for pair in _MONTH_LABELS.items() for text in pair))[
        to_match_key(cell)
    ]


def _extract_pincode(cell: Column) -> Column:
    """Extract a standalone six-digit number from text, falling back to standard pincode cleaning."""
    return coalesce(
        when(~cell.rlike(r"\d{7}"), embedded_pincode(cell)), feed_pincode(cell)
    )


def _build_place_vocabulary(files: DataFrame) -> DataFrame:
    """Build a lookup of the match keys in ``state`` and ``district`` columns, flagged by source column."""
    spellings = (
        with_cells(explode_file_records(files, FILE_KEY), "state", "district")
        .unpivot([], ["state", "district"], "field", "name")
        .distinct()
    )
    return spellings.groupBy(to_match_key(col("name")).alias("word")).agg(
        *(
            bool_or(col("field") == name).alias(f"is_{name}")
            for name in ("state", "district")
        )
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Compute per-field match rates over non-empty cells and the likeliest date format per column of readable files.

    Known state and district names come from the uploads that use the standard names for those columns.
    Columns with a standard name, other than the date, need no profiling and have null match rates.
    """
    is_standard = coalesce(
        col("column_name").isin(*map(standard_name, CLEANED_COLUMNS)), lit(False)
    )
    cell = col("cell")
    is_date = col("in_format").isNotNull()
    format_matches = array(
        *(cell.rlike(_build_date_pattern(name)) for name in _DATE_FORMATS)
    )
    cells = evaluate_once(
        explode_file_cells(files).withColumn(
            "cell", when(~is_standard, text_or_null(cell))
        ),
        word=when(cell.rlike(r"^\D*\p{L}{3}"), to_match_key(cell)),
        in_format=when(cell.rlike(_build_date_pattern(*_DATE_FORMATS)), format_matches),
    )

    def match_rate(condition: Column) -> Column:
        return try_divide(count_if(condition), count(cell))

    enriched = lookup_join(
        cells,
        materialize(_build_place_vocabulary(files)),
        "word",
        struct(*FILE_KEY, "record_no"),
        "left",
    )
    profiles = enriched.groupBy(*FILE_KEY, "position", "column_name").agg(
        match_rate(is_date).alias("fit_date"),
        match_rate(col("word").isin(*_MONTH_LABELS)).alias("fit_Month"),
        match_rate(col("is_state")).alias("fit_state"),
        match_rate(col("is_district")).alias("fit_district"),
        match_rate(
            ~is_date & (F.length(cell) >= 6) & _extract_pincode(cell).isNotNull()
        ).alias("fit_pincode"),
        match_rate(parse_number(cell).isNotNull()).alias("fit_count"),
        array(
            *(
                match_rate(col("in_format")[index])
                for index in range(len(_DATE_FORMATS))
            )
        ).alias("format_shares"),
    )
    best_position = array_position("format_shares", array_max("format_shares")).cast(
        "int"
    )
    date_format = when(
        col("fit_date") > 0, get(lit(list(_DATE_FORMATS)), best_position - 1)
    )
    return profiles.withColumn("date_format", date_format).drop("format_shares")


def assign_fields(profiles: DataFrame) -> DataFrame:
    """Map each field to at most one column per file: pick the best field per column, then the best column per field."""
    field_specs = array(
        *(
            struct(
                lit(field).alias("field"),
                standard_name(field).alias("standard_name"),
                lit(_HEADER_HINT_PATTERNS[field]).alias("hint"),
                col("fit_count" if field in AGE_BUCKETS else f"fit_{field}").alias(
                    "fit"
                ),
            )
            for field in FIELDS
        )
    )
    name = col("column_name")
    expected_name = col("standard_name")
    fit = col("fit")
    evidence_rank = (
        when(expected_name.isNull(), None)
        .when(name == expected_name, 1)
        .when(to_match_key(name) == to_match_key(expected_name), 2)
        .when((fit >= _MIN_FIT_WITH_HINT) & rlike(lower(name), col("hint")), 3)
        .when((fit >= _MIN_FIT_WITHOUT_HINT) & ~col("field").isin(*AGE_BUCKETS), 4)
    )
    candidates = profiles.select(*FILE_KEY, "position", name, inline(field_specs))
    candidates = (
        evaluate_once(candidates, strength=evidence_rank)
        .dropna(subset="strength")
        .repartition(*FILE_KEY)
    )
    best_per_column = first_per_group(
        candidates, [*FILE_KEY, "position"], ["strength", fit.desc(), "field"]
    )
    best_per_field = first_per_group(
        best_per_column, [*FILE_KEY, "field"], ["strength", fit.desc(), "position"]
    )
    evidence = get(lit(list(_EVIDENCE_TYPES)), col("strength") - 1)
    return best_per_field.select(
        *FILE_KEY, "position", "field", expected_name, evidence.alias("evidence"), fit
    )


def detect_nonstandard_layouts(files: DataFrame) -> DataFrame:
    """Return the field mapping, one row per column, for readable files that standard cleaning would misread.

    A file is nonstandard if a field has a different name, if another column would be mistaken for the date,
    or if standard cleaning does not support its date format. Unmapped columns have nulls.
    """
    profiles = materialize(profile_columns(files.filter(is_readable())))
    is_date = col("field").eqNullSafe("date")
    layouts = materialize(
        profiles.join(assign_fields(profiles), [*FILE_KEY, "position"], "left").select(
            *FILE_KEY,
            "position",
            "column_name",
            "field",
            "standard_name",
            "evidence",
            "fit",
            when(is_date, col("date_format")).alias("date_format"),
        )
    )
    is_nonstandard = (
        (col("evidence") != "exact_name")
        | (is_date_name(col("column_name")) & ~is_date)
        | col("date_format").isin(*_NONSTANDARD_DATE_FORMATS)
    )
    return layouts.join(
        layouts.filter(is_nonstandard).select(*FILE_KEY), FILE_KEY, "left_semi"
    )


def parse_records_by_layout(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse, cast and score the records of the files in ``layouts`` using their mappings. Invalid cells become null."""
    positions = {
        f"{field}_at": F.max(when(col("field") == field, col("position")))
        for field in FIELDS
    }
    file_layouts = layouts.groupBy(*FILE_KEY).agg(
        F.max("date_format").alias("date_format"),
        *(position.alias(name) for name, position in positions.items()),
    )
    records = with_cells(
        explode_file_records(
            files.drop(*positions).join(file_layouts, FILE_KEY), FILE_KEY
        ),
        *FIELDS,
    )
    dated_records = evaluate_once(
        records, txn_day=_parse_date_with_format(col("date"), col("date_format"))
    )
    return with_scores(dated_records).select(
        *FILE_KEY,
        "record_no",
        "txn_day",
        coalesce(month_name(col("txn_day")), _parse_month_label(col("Month"))).alias(
            "Month"
        ),
        clean_state(col("state")).alias("state"),
        clean_district(col("district")).alias("district"),
        _extract_pincode(col("pincode")).alias("pincode"),
        *AGE_BUCKETS,
        "score",
    )


def infer_feed_layouts(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Map the columns of nonstandard uploads to the standard schema, reporting the evidence and date format."""
    return detect_nonstandard_layouts(
        parse_current_files(read_uploads(spark, data_dir, raw_dir))
    ).drop("field")


def load_inferred_uploads(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Load nonstandard uploads using their inferred layouts, so that no manual column mapping is needed."""
    files = parse_current_files(read_uploads(spark, data_dir, raw_dir))
    return parse_records_by_layout(files, detect_nonstandard_layouts(files))

"""Parsers for manually entered cells: missing values, numbers, dates and pincodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    trim,
    try_to_date,
    when,
)

# Tokens that represent missing values in source exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

_FINITE_DECIMAL_PATTERN = r"^-?\d{1,99}(?:\.\d++)?\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_DAY = r"(?<day>0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_YEAR = r"(?<year>(?!0000)\d{4})"
_ISO_DATE_REPLACEMENT = "${year}-${month}-${day}"
# (pattern, replacement) pairs that normalise numeric dates to year-month-day.
_NUMERIC_DATE_FORMATS = (
    (rf"{_YEAR}-{_MONTH}-{_DAY}", _ISO_DATE_REPLACEMENT),
    (rf"{_DAY}(?<mark>[-/.]){_MONTH}\k<mark>{_YEAR}", _ISO_DATE_REPLACEMENT),
    (
        rf"{_DAY}(?<mark>[-/]){_MONTH}\k<mark>(?<year>\d\d)",
        "20" + _ISO_DATE_REPLACEMENT,
    ),
)
_NAMED_MONTH_DATE_PATTERN = rf"({_DAY}-[A-Za-z]{{3}}-{_YEAR})"
_ZERO_PADDED_DATE_PATTERN = (
    r"^(?:0[1-9]|[12]\d|3[01])([-/.])(?:0[1-9]|1[0-2])\1(?!0000)\d{4}(?:[ T]|\z)"
)


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or a missing-value token."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def text_or_null(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is missing."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def _is_plain_integer(cell: Column, num_digits: int) -> Column:
    """Check for exactly ``num_digits`` digits with no leading zero. This fast path avoids a regex for most cells."""
    if num_digits == 1:
        return (octet_length(cell) == 1) & cell.between("0", "9")
    min_value = 10 ** (num_digits - 1)
    return (
        (octet_length(cell) == num_digits)
        & cell.between(str(min_value), "9" * num_digits)
        & (cell.try_cast("int") >= min_value)
    )


def parse_number(cell: Column) -> Column:
    """Parse the cell as a finite double, returning null if it is invalid.

    A plain cast would accept ``12f``, ``inf`` and ``NaN``, and a single NaN propagates to every z-score.
    """
    value = cell.try_cast("double")
    return when(
        _is_plain_integer(cell, 1) | _is_plain_integer(cell, 2),
        cell.try_cast("int").cast("double"),
    ).when(
        cell.rlike(_FINITE_DECIMAL_PATTERN)
        | cell.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")),
        value,
    )


def parse_count(cell: Column) -> Column:
    """Parse a head count, defaulting invalid values to 0 so the rest of the record is still counted."""
    return coalesce(parse_number(cell), lit(0.0))


def parse_day(cell: Column) -> Column:
    """Parse the cell as a day-first date, returning null if it is invalid.

    Accepts ``d-M-yyyy``, ``d/M/yyyy``, ``d.M.yyyy``, ``d-MMM-yyyy``, ``yyyy-M-d``, ``d-M-yy`` and ``d/M/yy``,
    with optional leading spaces or a trailing time. The format is detected by regex because trying formats in
    turn costs a JVM exception per failed attempt. The most common format is parsed at fixed offsets.
    """
    iso_date = concat_ws(
        "-", substring(cell, 7, 4), substring(cell, 4, 2), substring(cell, 1, 2)
    )
    parsed_date = when(cell.rlike(_ZERO_PADDED_DATE_PATTERN), iso_date.try_cast("date"))
    for date_pattern, replacement in _NUMERIC_DATE_FORMATS:
        pattern = _anchor_date_pattern(date_pattern)
        parsed_date = parsed_date.when(
            cell.rlike(pattern),
            regexp_replace(cell, pattern, replacement).try_cast("date"),
        )
    pattern = _anchor_date_pattern(_NAMED_MONTH_DATE_PATTERN)
    return parsed_date.when(
        cell.rlike(pattern), try_to_date(regexp_extract(cell, pattern, 1), "d-MMM-yyyy")
    )


def _anchor_date_pattern(date_pattern: str) -> str:
    return rf"(?s)^ *+{date_pattern}(?:[ T].*)?\z"


def feed_pincode(cell: Column) -> Column:
    """Extract the digits before the first ``.`` if there are exactly six (``417 209``, ``417209.0``); else null."""
    digits = regexp_replace(substring_index(cell, ".", 1), r"\D++", "")
    return when(_is_plain_integer(cell, 6), cell).when(
        octet_length(digits) == 6, digits
    )


def directory_pincode(cell: Column) -> Column:
    """Return the trimmed cell up to its first ``.`` if that part is all digits, of any length; else null."""
    pincode = substring_index(trim(cell), ".", 1)
    return when(pincode.rlike(r"^\d++\z"), pincode)


def embedded_pincode(cell: Column) -> Column:
    """Extract the first six consecutive digits from free text such as an address, or null if there is no match."""
    return regexp_substr(cell, lit(r"\d{6}"))

"""Parse and serialise CSV text stored in a column.

Spark's CSV reader and ``from_csv`` apply one schema to all input. Each field office uses its own header,
so files are parsed here into arrays, which need no schema. A field is quoted only if it starts with a quote.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    rlike,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_WELL_FORMED_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?={_LINE_END})"
# Fast path: a line without quotes is a complete record and needs no field-by-field matching.
_UNQUOTED_RECORD = rf'[^"\r\n]++(?={_LINE_END})'
_RECORD = rf"(?s)(?!{_LINE_END})(?:{_UNQUOTED_RECORD}|{_WELL_FORMED_RECORD}|.++)"
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines.

    A record with an unterminated quote extends to the end of the text.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or null, without scanning the rest."""
    return regexp_substr(text, lit(_RECORD))


def has_open_quote(record: Column) -> Column:
    """Check whether the record has an unterminated quoted field."""
    return record.contains('"') & ~record.rlike(f"^{_WELL_FORMED_RECORD}")


def fits_field_count(text: Column, max_fields: Column) -> Column:
    """Check whether every record in the CSV text is well-formed and has at most ``max_fields`` fields."""
    pattern = rf"^(?:{_FIELD}(?:,{_FIELD}){{0,%d}}+{_LINE_END})*+\z"
    return rlike(text, format_string(pattern, greatest(max_fields - 1, lit(0))))


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def join_fields(fields: Column) -> Column:
    """Serialise an array of fields as a CSV record, writing nulls as empty fields.

    Spark evaluates ``transform`` without codegen, so it is only used for records with a field that needs quoting.
    """
    text = concat_ws("", fields)
    return (
        when(_needs_quotes(text), array_join(transform(fields, _quote), ",", ""))
        .when((array_size(fields) <= 1) & (text == ""), '""')
        .otherwise(array_join(fields, ",", ""))
    )


def _needs_quotes(text: Column) -> Column:
    return (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(_needs_quotes(field), quoted).otherwise(field)

"""Column expressions for text processing, and conventions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

# A run of characters other than ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of digits, a-z and non-ASCII characters. Expects lowercased text.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DOC_KEY = ["doc_no", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim ASCII whitespace and collapse each run to one space. Most texts need only fast literal replacements."""
    for character in "\t\n\v\f\r":
        text = replace(text, lit(character), lit(" "))
    return bind(
        trim(text),
        lambda trimmed: when(
            trimmed.contains("  "), regexp_replace(trimmed, "  +", " ")
        ).otherwise(trimmed),
    )


def join_word_slice(
    words: Column, start: Column, length: Column | int, between: str = " "
) -> Column:
    """Join up to ``length`` words from the zero-based index ``start``, using ``between`` as the separator.

    Inside a lambda Spark's ``slice`` copies the whole array, which would take quadratic time on a long text.
    """
    return concat_ws(
        between, transform(sequence(start, start + length - 1), lambda i: get(words, i))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def doc_key_columns() -> list[Column]:
    """Return the :data:`DOC_KEY` columns, which identify and order documents even if ids are null or duplicated.

    Documents are ordered by ``doc_id``, nulls last. Rows that share an id are the same document if their texts
    are equal, and are otherwise ordered deterministically by text hash.
    """
    doc_no = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [
        column.alias(name)
        for column, name in zip((doc_no, xxhash64(text_or_empty())), DOC_KEY)
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :func:`doc_key_columns` and a non-null ``text``."""
    return docs.select("doc_id", *doc_key_columns(), text_or_empty().alias("text"))


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same name.

    Filters are not pushed down through a generator, so the struct is evaluated once however its fields are used.
    """
    field_names = docs.select(struct_column).schema[0].dataType.names
    passthrough_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.drop(*field_names).columns
    ]
    return docs.select(*passthrough_columns, inline(array(struct_column)))

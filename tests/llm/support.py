"""Small synthetic corpora and reference helpers for computing the operators' expected results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_df
from zoneload import plain_sql

Doc = tuple[int | None, str | None]

# Names of the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "row hash load bucket copies entry kept keep_id group_size score count size key salt salts doc_no text_hash row_no "
    "fingerprint component_id first n_words spans clean_text contaminated item_ids line words start length window "
    "lang_pred rejected p_toxic fold labels target taken weight slot block part_no split content odd.name"
).split()

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "…—!"),
    (9005, "İstanbul KK ÉCOLE école 日本語 🙂 no\xa0break space nul\x00byte"),
    (9006, "a row that was loaded twice"),
    (9006, "a row that was loaded twice"),
    (9007, "one of two texts under one id"),
    (9007, "and the other, which is unlike it"),
    (None, "a text that lost its id"),
    (None, None),
    (-5, "x" * 200_000),
]


def make_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("clash")))


def make_corpus_df(
    spark: SparkSession, docs: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns whose names collide with the operators' own."""
    return with_colliding_columns(
        make_df(spark, docs, f"doc_id long, text string{extra_schema}").repartition(3)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def reading_order(doc: Doc) -> tuple[float, int]:
    """Return a sort key that orders documents by id (nulls last), then by signed text hash."""
    doc_id, text = doc
    text_hash = int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), 42), signed=True
    )
    return float("inf") if doc_id is None else doc_id, text_hash


def assert_matches_corpus_sql(query, spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            plain_sql.build_query(query.__name__)
        ).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

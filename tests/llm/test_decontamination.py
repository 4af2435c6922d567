from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_corpus_sql,
    make_corpus_df,
    plain_words,
    get_executed_plan,
    make_random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df
from zoneload.llm import decontamination
from zoneload.llm.decontamination import find_contamination
from zoneload.llm.queries import benchmark_overlap
from zoneload.llm.text import ALPHANUMERIC_WORD_PATTERN
from zoneload.llm.tokens import TokenizedTexts

SCHEMA = "item_id long, text string"
QUESTION = make_random_text(1, 30).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[10:25]).upper()),
    (3, "Éa, short one?"),
    (3, "sole"),
    (3, "sole"),
    (None, "an item without id"),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, " ".join(QUESTION[:12])),
    (2, f"{make_random_text(2, 247)} {' '.join(QUESTION[:13])}"),
    (3, f"{make_random_text(3, 248)} {' '.join(QUESTION[:13])}"),
    (4, "Before: " + "-".join(QUESTION).title() + "\nafter."),
    (5, "éa short one, ÉA SHORT ONE, soles sole sole"),
    (6, make_random_text(6, 100_000) + " an item without id"),
    (None, "sole"),
    (5, "sole"),
    (5, "sole"),
    *EDGE_CASE_DOCS,
]


def reference_contamination(doc_id, text) -> tuple:
    words = plain_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(str(item_id))
    clean_words = [
        word for position, word in enumerate(words) if position not in matched_positions
    ]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(item_ids - {"None"}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        clean_words,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force_search(spark, broadcast_bytes):
    benchmark_df = with_colliding_columns(make_df(spark, ITEMS, SCHEMA))
    result_df = find_contamination(
        make_corpus_df(spark, DOCS), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert ("Join" in get_executed_plan(result_df)) == (not broadcast_bytes)
    rows = result_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        "item_ids",
        "contaminated",
        "clean_text",
        "window",
    ).collect()
    assert_same_rows(
        [(*row[:5], plain_words(row.clean_text)) for row in rows],
        [reference_contamination(*doc) for doc in DOCS],
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert (rows_by_id[2].contaminated, rows_by_id[3].contaminated) == (True, False)
    assert (rows_by_id[4].clean_text, rows_by_id[4].window) == (
        "Before: after.",
        "clash",
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda tokens: np.zeros(len(tokens.starts), np.uint64)
    )
    hash_set = decontamination._build_hash_set(
        pa.table({"window": ["a b", "c d"], "item_ids": [["1"], ["2"]]})
    )
    matches = decontamination._find_matching_windows(
        TokenizedTexts(pa.array(["a c d b"]), ALPHANUMERIC_WORD_PATTERN), hash_set, [2]
    )
    assert [
        (start, hash_set["item_ids"][entry].as_py()) for start, _, entry in matches
    ] == [(1, ["2"])]


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_df(spark, ITEMS, SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus_df(spark, DOCS), make_df(spark, [], SCHEMA)
    )
    assert_same_rows(
        result_df.select("clean_text", "contaminated"),
        [(text or "", False) for _, text in DOCS],
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(benchmark_overlap, spark, sample_dir)

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    plain_words,
    make_random_text,
)
from tests.support import assert_same_rows
from zoneload.llm.licenses import BLOCK_END, PHRASES, scan_licenses
from zoneload.llm.queries import license_findings, read_corpus_table


def reference_mentions(text: str | None) -> list[tuple[int, str]]:
    words = plain_words(text)
    tokenized_phrases = [(label, plain_words(phrase)) for label, phrase in PHRASES]
    return [
        (start, label)
        for start in range(len(words))
        for label, tokens in tokenized_phrases
        if words[start : start + len(tokens)] == tokens
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_similarity_join_matches_brute_force_comparison(spark, threshold):
    rng = random.Random(1)
    notices = [
        (f"licence-{notice_no}", make_random_text(notice_no, rng.randint(1, 14), 25))
        for notice_no in range(20)
    ]
    docs = [
        (
            n,
            ". ".join(
                make_random_text(rng.random(), rng.randint(0, 25), 30) for _ in range(5)
            ),
        )
        for n in range(40)
    ]
    expected = [
        (doc_id, block_no, notice_no, overlap)
        for doc_id, text in docs
        for block_no, block in enumerate(re.split(BLOCK_END, text))
        for notice_no, notice in enumerate(set(notice.split()) for _, notice in notices)
        if (overlap := len(notice & set(block.split())))
        >= Fraction(threshold) * len(notice)
    ]
    rows = scan_licenses(
        make_corpus_df(spark, docs), (), notices, threshold=float(threshold)
    ).collect()
    actual = [
        (row.doc_id, match.block_no, match.notice_no, match.overlap)
        for row in rows
        for match in row.matches
    ]
    assert expected and sorted(actual) == expected


def test_detects_notices_and_phrases_with_edge_case_rows(spark):
    expected_labels = {
        "Licensed under the GNU General\nPublic License, version 3.": ["gpl-3"],
        "It is version 2 of the General Public License that applies.": ["gpl-2"],
        "GNU Lesser General Public License, version 3. All rights reserved.": [
            "all-rights-reserved",
            "lgpl-3",
        ],
        "under the MIT or BSD license": ["bsd", "mit"],
        "UNDER. THE. MIT. LICENSE. cc by nc cc-by-nc": ["cc-by-nc", "mit"],
        "Thunder the MIT licensee. All were reserved. Rights too.": [],
        make_random_text(0, 50_000) + ". Apache License, Version 2.0": ["apache-2"],
    }
    docs = [*enumerate(expected_labels), *EDGE_CASE_DOCS]
    rows = scan_licenses(make_corpus_df(spark, docs)).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.mentions)), row.labels)
            for row in rows
        ],
        [
            (
                doc_id,
                len(plain_words(text)),
                reference_mentions(text),
                expected_labels.get(text, []),
            )
            for doc_id, text in docs
        ],
    )
    assert {row.doc_id: row.score for row in rows if row.score} == {
        0: 1,
        1: 5 / 6,
        2: 1,
        3: 1,
    }


def test_empty_input_or_no_notices(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
    assert scan_licenses(
        make_corpus_df(spark, [(1, "cc by nc")]), notices=()
    ).first().labels == ["cc-by-nc"]


def test_sample_data_matches_reference_mentions(spark, sample_dir):
    expected = []
    for doc in read_corpus_table(spark, sample_dir).collect():
        mentions = dict(reference_mentions(doc.text))
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        labels = ",".join(sorted(set(mentions.values())))
        expected.append(
            (
                doc.doc_id,
                len(plain_words(doc.text)),
                len(mentions),
                *position_bounds,
                labels,
            )
        )
    rows = license_findings(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)

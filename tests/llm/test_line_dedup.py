from __future__ import annotations

import os.path
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    make_random_text,
    reading_order,
    spaced_words,
)
from tests.support import assert_same_rows
from zoneload.llm.line_dedup import drop_repeated_lines
from zoneload.llm.queries import read_corpus_table, texts_without_repeated_lines


def within(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        within(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def reference_line_dedup(docs, max_edits: int) -> list[tuple]:
    seen, results = set(), {}
    for doc in sorted(set(docs), key=reading_order):
        lines = doc[1].split("\n") if doc[1] else []
        clean_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if not spaced_words(line):
                clean_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(within(line, seen_line, max_edits) for seen_line in seen):
                n_near += 1
            else:
                clean_lines.append(line)
            seen.add(line)
        results[doc] = (doc[0], len(lines), n_exact, n_near, "\n".join(clean_lines))
    return [results[doc] for doc in docs]


def add_typos(line: str, rng: random.Random) -> str:
    """Corrupt a line with up to three random character edits."""
    for _ in range(rng.randrange(4)):
        position = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "🙂"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 20), (1, 3000), (2, 25)])
def test_line_dedup_matches_brute_force_comparison(spark, max_edits, longest):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("ab c", k=length)) for length in (*range(1, 25), longest)
    ]
    docs = [
        (doc_id, "\n".join(add_typos(rng.choice(base_lines), rng) for _ in range(5)))
        for doc_id in range(60)
    ]
    docs += [
        (100 + i, f"a footer on every page\n\n{make_random_text(i, 4)}\r\n")
        for i in range(30)
    ] + EDGE_CASE_DOCS
    expected = reference_line_dedup(docs, max_edits)
    assert any(row[3] for row in expected) == bool(max_edits)
    assert_same_rows(
        drop_repeated_lines(make_corpus_df(spark, docs), max_edits=max_edits), expected
    )


def test_deduplicates_lines_with_skewed_variant_key(spark, many_tasks):
    docs = [
        (doc_id, f"page {chr(0x4E00 + doc_id)} of the book") for doc_id in range(3000)
    ]
    rows = drop_repeated_lines(make_corpus_df(spark, docs)).collect()
    assert [row.doc_id for row in rows if row.clean_text] == [0] and sum(
        row.n_near for row in rows
    ) == 2999


def test_empty_input(spark):
    assert drop_repeated_lines(make_corpus_df(spark, [])).collect() == []


def test_sample_output_has_no_duplicate_lines(spark, small_dir):
    rows = texts_without_repeated_lines(spark, small_dir).collect()
    lines = [
        line for row in rows for line in row.clean_text.split("\n") if line.strip()
    ]
    assert len(rows) == read_corpus_table(spark, small_dir).count() and len(
        set(lines)
    ) == len(lines) > len(rows)

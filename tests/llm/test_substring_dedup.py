from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_corpus_sql,
    make_corpus_df,
    make_random_text,
    reading_order,
    spaced_words,
)
from tests.support import assert_same_rows
from zoneload.llm.queries import repeated_passage_counts
from zoneload.llm.substring_dedup import DIFFERENCE_COVERS, drop_repeated_passages
from zoneload.session import session_setting


def reference_substring_dedup(docs, window_words: int) -> list[tuple]:
    seen, results = set(), {}
    for doc in sorted(set(docs), key=reading_order):
        words, removed_positions = spaced_words(doc[1]), set()
        for start in range(len(words) - window_words + 1):
            if (window := tuple(words[start : start + window_words])) in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc] = (doc[0], len(words), sorted(removed_positions), remaining_words)
    return [results[doc] for doc in docs]


def assert_matches_reference(spark, docs, window_words: int) -> None:
    actual = []
    for row in drop_repeated_passages(
        make_corpus_df(spark, docs), window_words=window_words
    ).collect():
        removed_positions = [
            position
            for start, length in row.spans
            for position in range(start, start + length)
        ]
        assert len(removed_positions) == row.n_removed
        actual.append(
            (row.doc_id, row.n_words, removed_positions, spaced_words(row.clean_text))
        )
    assert_same_rows(actual, reference_substring_dedup(docs, window_words))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_every_difference_is_covered(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window_words", [3, 20, 50])
def test_removes_passages_copied_between_documents(spark, window_words):
    """Copy passages transitively at arbitrary offsets, so an anchor's first occurrence often lacks the repeated window."""
    rng = random.Random(window_words)
    texts = [make_random_text(0, 700).split()]
    for i in range(1, 80):
        words = []
        for _ in range(rng.randint(1, 8)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            length = rng.choice(
                [12, 17, window_words - 1, window_words, 2 * window_words, 300]
            )
            words += source[start : start + length]
            words += make_random_text(rng.random(), rng.randrange(3), 4).split()
        texts.append(words)
    docs = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(80), 80), texts)
    ]
    assert_matches_reference(spark, docs + EDGE_CASE_DOCS, window_words)


def test_removes_passages_repeated_across_and_within_documents(spark, many_tasks):
    passage = make_random_text(-1, 30)
    long_text = make_random_text(-2, 40_000)
    docs = [
        (
            n,
            f"{make_random_text(n, n % 3, 3)}\n{passage}\t{make_random_text(n + 0.5, 5, 2)}",
        )
        for n in range(2000)
    ]
    docs += [
        (3000, "la " * 2000),
        (3001, "do re mi " * 9),
        (3002, long_text),
        (3003, f"x {long_text}"),
        (None, passage),
    ]
    docs += [
        (3004, make_random_text(-3, 25)),
        (3004, make_random_text(-3, 25)),
        (3005, make_random_text(-4, 25)),
        (3005, make_random_text(-4, 26)),
    ]
    assert_matches_reference(spark, docs, 20)


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


def test_does_not_shuffle_one_row_per_anchor(spark, monkeypatch):
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    assert_matches_reference(
        spark,
        [
            (n, f"{make_random_text(n, 5000)} {make_random_text(-1, 30)}")
            for n in range(20)
        ],
        20,
    )
    assert 0 < sum(shuffle_counts) < 2000


def test_removes_duplicates_across_blocks_in_one_partition(spark):
    padding = " " * (3 << 20)
    passage = make_random_text(-1, 64)
    docs = [
        (
            n,
            f"{make_random_text(n, n, 3)} {passage}{padding}{make_random_text(n % 2, 30)}",
        )
        for n in range(6)
    ]
    docs += [
        (6, " ".join("a" * 32)),
        (7, " ".join("a" * 19)),
        (8, "a"),
        (9, ""),
        (-(2**63), passage[:200]),
    ]
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert_matches_reference(spark, docs, 20)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_corpus_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(repeated_passage_counts, spark, sample_dir)

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    plain_words,
    get_executed_plan,
    make_random_text,
    with_colliding_columns,
)
from tests.support import make_df
from zoneload.llm.queries import read_corpus_table, toxicity_scores
from zoneload.llm.toxicity import score_toxicity, train_classifier_chain

LABELS_SCHEMA = "doc_id long, insult int, threat boolean, toxic int"


def test_classifier_chain_learns_each_category_and_scores_edge_cases(spark):
    # Nonsense words are placeholders for insults and threats.
    doc_flags = [(doc_id, doc_id % 5 == 0, doc_id % 7 == 0) for doc_id in range(400)]
    docs = [
        (n, make_random_text(n, 40, 300) + " zorkish" * insult + " grulp" * threat)
        for n, insult, threat in doc_flags
    ]
    labels = [
        (n, int(insult), None if n % 11 == 0 else threat, int(insult or threat))
        for n, insult, threat in doc_flags
    ]
    labels += [
        (None, 1, True, 1),
        (5, 0, False, 0),
        (9001, 0, None, 0),
        (9006, 0, False, 0),
        (9007, None, None, None),
    ]
    labels = with_colliding_columns(make_df(spark, labels, LABELS_SCHEMA))
    chain = train_classifier_chain(
        make_corpus_df(spark, docs + EDGE_CASE_DOCS),
        labels,
        ["insult", "threat", "toxic"],
        max_examples=350,
    )
    assert [
        len(classifier.weights) - len(classifier.terms) - 1 for classifier in chain
    ] == [0, 1, 2]

    unseen_docs = [
        (1, make_random_text(1001, 40, 300)),
        (2, make_random_text(1002, 40, 300) + " ZORKISH!"),
        (3, "Grulp, " + make_random_text(1003, 40, 300)),
        (4, make_random_text(1004, 100_000, 300)),
        (5, make_random_text(1005, 100_000, 300) + " zorkish" * 1500),
    ]
    scored_df = score_toxicity(
        make_corpus_df(spark, unseen_docs + EDGE_CASE_DOCS), chain, {"toxic": 0.5}
    )
    assert (
        get_executed_plan(scored_df).count("Exchange"),
        get_executed_plan(scored_df.filter("rejected")).count("ArrowEvalPython"),
    ) == (1, 1)
    rows = scored_df.collect()
    assert len(rows) == len(unseen_docs + EDGE_CASE_DOCS) and all(
        row["odd.name"] == "clash" for row in rows
    )
    assert {row.doc_id for row in rows if row.rejected} == {2, 3, 5}
    assert {row.doc_id for row in rows if row.p_threat > 0.5} == {3}
    assert all(
        0 < row.p_toxic <= 1 if plain_words(row.text) else row.p_toxic == 0
        for row in rows
    )


def test_overfit_classifier_does_not_leak_labels_downstream(spark):
    """Labels are random and identical in both categories, so in-sample probabilities would leak the target."""
    rng = random.Random(0)
    labels = [
        (doc_id, (label := rng.randrange(2)), None, label) for doc_id in range(60)
    ]
    docs_df = make_corpus_df(
        spark, [(doc_id, make_random_text(doc_id, 300, 2000)) for doc_id in range(60)]
    )
    _, toxic_classifier = train_classifier_chain(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert toxic_classifier.weights[-2] < 0.5


def test_handles_empty_inputs_and_rejects_unknown_category(spark):
    chain = train_classifier_chain(
        make_corpus_df(spark, []),
        make_df(spark, [], LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    (row,) = score_toxicity(
        make_corpus_df(spark, [(1, "some words")]), chain, {"toxic": 0.5}
    ).collect()
    assert (row.p_insult, row.p_toxic, row.rejected) == (0.5, 0.5, False)
    assert (
        score_toxicity(make_corpus_df(spark, []), chain, {"toxic": 0.5}).collect() == []
    )
    with pytest.raises(ValueError, match="threat"):
        score_toxicity(make_corpus_df(spark, []), chain, {"threat": 0.5})


def test_held_out_accuracy(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    chain = train_classifier_chain(docs_df, labels_df.filter(~is_held_out), ["toxic"])
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), chain, {"toxic": 0.5}
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.8 and rejection_rates[0] < 0.01


def test_every_document_is_scored(spark, small_dir):
    rows = toxicity_scores(spark, small_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == read_corpus_table(spark, small_dir).count()
    )
    assert all(row.toxic == (row.p_toxic > 0.5) for row in rows)

from __future__ import annotations

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_random_text,
    spaced_words,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = make_random_text(-1, 20)
CLEAN_DOCS = {doc_id: make_random_text(doc_id, 60, 300) for doc_id in range(100)} | {
    100: make_random_text(100, 5000)
}
# "zorkish" is a placeholder for a toxic term.
TOXIC_DOCS = {
    doc_id: f"{make_random_text(doc_id, 60, 300)} zorkish" for doc_id in range(200, 230)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    300: CLEAN_DOCS[7],
    301: CLEAN_DOCS[100] + " more",
    302: f"{make_random_text(302, 50)} {QUESTION}",
}


def documents(docs) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            None,
            f"source {doc_id % 3}" if doc_id else None,
            len(text or ""),
        )
        for doc_id, text in docs
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 5
    ]
    tables = {
        "documents": make_df(
            spark,
            documents(
                (CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS).items()
            ),
            SCHEMA,
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir, out_dir):
    pieces = run(spark, data_dir, out_dir).collect()
    remaining_docs = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS
    for (name, _), removed_ids in zip(STAGES, (TOXIC_DOCS, [7], [301], [302])):
        remaining_docs = {
            doc_id: text
            for doc_id, text in remaining_docs.items()
            if doc_id not in removed_ids
        }
        assert_same_rows(
            spark.read.parquet(f"{out_dir}/{name}"), documents(remaining_docs.items())
        )
    assert all(piece.text in remaining_docs[piece.doc_id] for piece in pieces)
    n_words = sum(len(spaced_words(text)) for text in remaining_docs.values())
    assert sum(len(spaced_words(piece.text)) for piece in pieces) == pytest.approx(
        1.5 * n_words, abs=2
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [("toxicity", 12), ("exact_dedup", 9), ("near_dedup", 8), ("decontamination", 12)],
)
def test_filter_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, n_kept):
    stage = dict(STAGES)[name]
    edge_case_rows = documents(EDGE_CASE_DOCS)
    filtered_df = stage(
        spark, with_colliding_columns(make_df(spark, edge_case_rows, SCHEMA)), data_dir
    )
    rows = filtered_df.collect()
    assert (
        filtered_df.columns == DOCUMENT_COLUMNS
        and len(rows) == n_kept
        and set(map(tuple, rows)) <= set(edge_case_rows)
    )
    assert stage(spark, make_df(spark, [], SCHEMA), data_dir).collect() == []


def test_mixing_stage_handles_edge_cases_and_empty_input(spark, data_dir):
    _, mixing_stage = STAGES[-1]
    pieces = mixing_stage(
        spark,
        with_colliding_columns(make_df(spark, documents(EDGE_CASE_DOCS), SCHEMA)),
        data_dir,
    ).collect()
    n_words = sum(len(spaced_words(text)) for _, text in EDGE_CASE_DOCS)
    assert sum(len(spaced_words(piece.text)) for piece in pieces) == pytest.approx(
        1.5 * n_words, abs=2
    )
    assert mixing_stage(spark, make_df(spark, [], SCHEMA), data_dir).collect() == []

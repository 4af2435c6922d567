from __future__ import annotations

import random
import zlib

import pytest

from tests.llm.support import EDGE_CASE_DOCS, make_corpus_df
from zoneload.llm.language import identify_languages, train_language_model
from zoneload.llm.queries import language_predictions, read_corpus_table

# Synthetic languages. The three northern ones differ by a single syllable.
SYLLABLES = {
    "north-a": "ka sk ne ig og ær",
    "north-b": "ka sk ne ig og ør",
    "north-c": "ka sk ne ig og är",
    "south": "la mi ño ta ci zo",
    "island": "да не то мы ли жу",
}
FAMILIES = {
    "northern": ("north-a", "north-b", "north-c", "north-unseen"),
    "southern": ("south",),
}


def make_language_sample(language: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


def test_distinguishes_similar_languages_within_family(spark):
    languages = [*SYLLABLES] * 20 + ["north-a"] * 300
    train_rows = [
        (doc_id, make_language_sample(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    train_rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCS] + [
        (None, "123", "digits"),
        train_rows[0],
    ]
    model = train_language_model(
        make_corpus_df(spark, train_rows, ", lang string"),
        FAMILIES,
        examples_per_side=30,
    )
    assert model.between.entrants == ["island", "north-a", "south"]
    assert [
        classifier.weights.shape[1]
        for classifier in (model.between, *model.within.values())
    ] == [3, 0, 3, 0]

    test_rows = [
        (doc_id, make_language_sample(language, 1000 + doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    test_rows.append(
        (
            -1,
            make_language_sample("south", 0, 200)
            + " "
            + make_language_sample("north-c", 0, 100_000),
            "north-c",
        )
    )
    test_rows += [
        (doc_id, text, None if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    rows = identify_languages(
        make_corpus_df(spark, test_rows, ", truth string"), model
    ).collect()
    assert len(rows) == len(test_rows)
    assert all(
        row.lang_pred == row.truth if row.truth else row.lang_pred in SYLLABLES
        for row in rows
    )
    assert all(
        row.score == 0 if row.truth == "und" else 0 < row.score <= 1 for row in rows
    )


def test_single_language_or_empty_input(spark):
    for train_rows, expected in (
        ([(1, "la mi", "south")], ("south", 1)),
        ([], ("und", 0)),
    ):
        model = train_language_model(make_corpus_df(spark, train_rows, ", lang string"))
        assert (
            identify_languages(make_corpus_df(spark, [(1, "ka")]), model)
            .select("lang_pred", "score")
            .first()
            == expected
        )
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_raises_when_model_exceeds_size_limit(spark):
    train_df = make_corpus_df(
        spark,
        [(doc_id, "la mi", f"label {doc_id}") for doc_id in range(9)],
        ", lang string",
    )
    with pytest.raises(ValueError, match="max_machines"):
        train_language_model(train_df, max_machines=3)


def test_held_out_accuracy(spark, sample_dir):
    docs_by_id = {
        doc.doc_id: doc for doc in read_corpus_table(spark, sample_dir).collect()
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id].lang
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(is_correct) / len(is_correct) > 0.97

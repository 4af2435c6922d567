from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import plain_words, spaced_words
from zoneload.llm.linear import (
    SparseMatrix,
    fit,
    logistic_loss,
    compute_margins,
    sigmoid,
    squared_hinge_loss,
)
from zoneload.llm.text import ALPHANUMERIC_WORD_PATTERN, WHITESPACE_WORD_PATTERN
from zoneload.llm.tokens import TokenizedTexts, iter_chunk_slices

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "🙂", "abcdefgh", "7", " ", "\n", "-", "\xa0"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    for pattern, lowercase, reference_tokenizer in (
        (WHITESPACE_WORD_PATTERN, False, spaced_words),
        (ALPHANUMERIC_WORD_PATTERN, True, plain_words),
    ):
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), pattern, lowercase)
        tokens = [
            tokenized.window(index, 1).decode()
            for index in range(len(tokenized.starts))
        ]
        expected = [
            (row, position, token)
            for row, text in enumerate(texts)
            for position, token in enumerate(reference_tokenizer(text))
        ]
        assert list(zip(tokenized.rows, tokenized.places, tokens)) == expected
        assert (
            len(set(tokens))
            == len(set(tokenized.hashes()))
            == len(set(zip(tokens, tokenized.hashes())))
        )


def test_span_removal_merges_overlaps_and_preserves_surrounding_whitespace():
    tokenized = TokenizedTexts(
        pa.array([" a b\nc  d e\n", "f g", None]), WHITESPACE_WORD_PATTERN
    )
    result = tokenized.without(np.array([1, 1, 4, 5]), np.array([1, 2, 1, 2]))
    assert result["clean_text"].to_pylist() == [" a d \n", "", ""]
    spans = [
        [(span["start"], span["length"]) for span in spans]
        for spans in result["spans"].to_pylist()
    ]
    assert (spans, list(result["n_removed"])) == (
        [[(1, 2), (4, 1)], [(0, 2)], []],
        [3, 2, 0],
    )


def test_chunks_cover_all_rows_including_oversized_rows():
    assert list(iter_chunk_slices(np.array([4, 4, 50, 0, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 6),
    ]


def test_logistic_regression_recovers_observed_rates():
    features = SparseMatrix(np.arange(100), np.zeros(100, int), np.ones(100), (210, 1))
    labels = np.array([1] * 80 + [-1] * 20 + [1] * 10 + [-1] * 90 + [0] * 10)
    probabilities = sigmoid(
        compute_margins(features, fit(features, labels, logistic_loss, 1e-6))
    )
    assert np.allclose(probabilities[[0, -1]], [0.8, 0.1], atol=1e-2)


def test_svm_decision_boundary_lies_between_support_vectors():
    features = np.array([[-50.0], [1.0], [3.0], [4.0]])
    assert np.allclose(
        fit(features, np.array([-1, -1, 1, 1]), squared_hinge_loss, 1e-3),
        [1, -2],
        atol=0.05,
    )

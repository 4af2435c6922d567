from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    get_executed_plan,
    make_random_text,
    spaced_words,
)
from tests.support import assert_same_rows, make_df
from zoneload.llm.mixing import (
    assign_cyclic_weights,
    find_golden_ratio_step,
    mix_sources,
    extract_piece_texts,
)
from zoneload.llm.queries import read_corpus_table, words_in_mix

BLOCK_WORDS = 16
SOURCES = ["big"] * 12 + ["Zed", "a", "b", "b", "é", "￿", "🙂", None, None]
DOCS = [
    *(
        (
            doc_id,
            make_random_text(doc_id, doc_id % 60),
            random.Random(doc_id).choice(SOURCES),
        )
        for doc_id in range(300)
    ),
    (300, make_random_text(300, 5000).replace("w1", "\nw1"), "big"),
    (301, " ", "wordless"),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCS),
]


def reference_targets(docs) -> dict:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(spaced_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights[s] for s in weights if s not in capped_targets
        )
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped_targets
        if not (
            newly_capped := {
                source: 2.0 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = make_corpus_df(spark, DOCS, ", source string")
    return mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        total_share=1.5,
        max_repeats=2,
        block_words=BLOCK_WORDS,
    )


def test_each_source_meets_target_word_count(mix):
    targets = reference_targets(DOCS)
    rows = mix.documents.collect()
    assert_same_rows(
        [(row.doc_id, row.source, row.size, row.target) for row in rows],
        [
            (doc_id, source, len(spaced_words(text)), targets[source])
            for doc_id, text, source in DOCS
        ],
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )
    for row in rows:
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 2 * row.size
        )
    assert "Python" not in get_executed_plan(
        mix.documents
    ) and "Arrow" not in get_executed_plan(mix.documents)


def test_blocks_are_full_and_sources_interleave_proportionally(spark, mix):
    pieces = (
        extract_piece_texts(make_corpus_df(spark, DOCS, ", source string"), mix)
        .orderBy("slot", "offset")
        .collect()
    )
    blocks = defaultdict(list)
    for piece in pieces:
        assert piece.offset == len(blocks[piece.slot, piece.source])
        blocks[piece.slot, piece.source] += spaced_words(piece.text)
        word_slice = slice(piece.first_word, piece.first_word + piece.n_words)
        texts = (text for doc_id, text, _ in DOCS if doc_id == piece.doc_id)
        assert spaced_words(piece.text) in [
            spaced_words(text)[word_slice] for text in texts
        ]
    slots, block_sources = zip(*blocks)
    assert slots == tuple(range(len(slots)))
    for source, n_blocks in Counter(block_sources).items():
        *full_block_sizes, _ = (
            len(words)
            for (_, block_source), words in blocks.items()
            if block_source == source
        )
        assert set(full_block_sizes) <= {BLOCK_WORDS}
        cumulative_counts = accumulate(
            block_source == source for block_source in block_sources
        )
        assert (
            max(
                abs(count - n_blocks * (slot + 1) / len(slots))
                for slot, count in enumerate(cumulative_counts)
            )
            < 3
        )
    shuffled_ids = list(
        dict.fromkeys(piece.doc_id for piece in pieces if piece.source == "big")
    )
    assert shuffled_ids != sorted(shuffled_ids)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, many_tasks):
    docs_df = make_corpus_df(spark, DOCS[::-1], ", source string").repartition(5)
    repartitioned_mix = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        total_share=1.5,
        max_repeats=2,
        block_words=BLOCK_WORDS,
    )
    assert_same_rows(repartitioned_mix.pieces, mix.pieces)


def test_missing_weights_and_budget_exceeding_caps(spark):
    docs_df = make_corpus_df(
        spark,
        [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z"), (4, "g", None)],
        ", source string",
    )
    weights_df = make_df(
        spark,
        [("x", 1.0), ("x", 2.0), ("y", None), (None, -1.0)],
        "source string, weight double",
    )
    result = mix_sources(docs_df, weights_df, total_share=10, max_repeats=1.5)
    expected = [(1, 4.5, 4), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    assert_same_rows(result.documents.select("doc_id", "target", "taken"), expected)


@pytest.mark.parametrize("n_points", [1, 2, 89, 30030, 10**12])
def test_golden_ratio_step_is_coprime_with_point_count(n_points):
    assert math.gcd(find_golden_ratio_step(n_points), n_points) == 1
    assert n_points != 89 or find_golden_ratio_step(n_points) == 55


def test_empty_input(spark):
    docs_df = make_corpus_df(spark, [], ", source string")
    result = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert (
        result.documents.collect()
        == extract_piece_texts(docs_df, result).collect()
        == []
    )


def test_sample_data_matches_reference_targets(spark, small_dir):
    docs = (
        read_corpus_table(spark, small_dir).select("doc_id", "text", "source").collect()
    )
    targets = reference_targets(docs)
    source_by_id = {doc.doc_id: doc.source for doc in docs}
    sampled_word_counts = Counter()
    for row in words_in_mix(spark, small_dir).collect():
        assert row.target == pytest.approx(targets[source_by_id[row.doc_id]])
        sampled_word_counts[source_by_id.pop(row.doc_id)] += row.taken
    assert not source_by_id and sampled_word_counts == pytest.approx(targets, abs=0.5)

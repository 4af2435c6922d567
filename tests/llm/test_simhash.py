from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import expr

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    lowercase_ascii,
    make_random_text,
    reading_order,
    spaced_words,
)
from tests.support import assert_same_rows, make_df
from zoneload.llm.golay import with_nearby_codewords
from zoneload.llm.queries import near_duplicate_groups, read_corpus_table
from zoneload.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)


def reference_simhash(text: str | None) -> int:
    words = spaced_words(lowercase_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_groups(fingerprints, edges) -> dict[int, set[int]]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups |= dict.fromkeys(groups[dst], groups[src])
    return groups


def reference_near_duplicate_groups(docs) -> list[tuple]:
    """Return each document with its fingerprint and the first document in its near-duplicate group."""
    fingerprints = {
        doc: reference_simhash(doc[1]) for doc in sorted(docs, key=reading_order)
    }
    groups = find_connected_groups(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 3)
    )
    return [
        (
            doc,
            fingerprints[doc],
            next(
                other
                for other in fingerprints
                if fingerprints[other] in groups[fingerprints[doc]]
            ),
        )
        for doc in docs
    ]


def test_words_within_two_bits_share_a_codeword(spark):
    rng = random.Random(0)
    error_masks = [0, *(1 << a | 1 << b for a in range(23) for b in range(a + 1))]
    cases = [
        (word, mask)
        for word in (0, *(rng.getrandbits(23) for _ in range(40)))
        for mask in error_masks
    ]
    codewords = defaultdict(set)
    for row in with_nearby_codewords(
        make_df(spark, cases, "word long, flips long"), expr("word ^ flips")
    ).collect():
        codewords[row.word, row.flips].add(row.codeword)
    assert {len(nearby) for nearby in codewords.values()} == {1, 6}
    assert all(codewords[word, 0] & codewords[word, mask] for word, mask in cases)


@pytest.mark.parametrize(
    ("max_distance", "largest_bucket"), [(3, 1024), (3, 40), (1, 8)]
)
def test_spanning_edges_preserve_connected_components(
    spark, max_distance, largest_bucket
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, count: int, positions=range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_hashes = [rng.getrandbits(64) for _ in range(600)]
    neighbours = [
        flip_random_bits(bits, rng.choice([1, 2, 3, 3, 3, 4])) for bits in base_hashes
    ]
    dense_cluster = [
        flip_random_bits(base_hashes[0], rng.randrange(7), range(3, 64, 3))
        for _ in range(400)
    ]
    fingerprints = sorted(
        {to_signed_int64(bits) for bits in base_hashes + neighbours + dense_cluster}
    )
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long").repartition(
        3
    )
    edges = (
        find_spanning_edges(fingerprints_df, max_distance, largest_bucket)
        .distinct()
        .collect()
    )
    pairs = find_close_pairs(fingerprints, max_distance)
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert find_connected_groups(fingerprints, edges) == find_connected_groups(
        fingerprints, pairs
    )


def test_deduplicates_transitive_matches_exact_duplicates_and_edge_cases(
    spark, many_tasks
):
    words = make_random_text(0, 2000).split()
    docs = [
        (500 - step, " ".join(words[3 * step : 3 * step + 1000])) for step in range(40)
    ]
    docs += [(1000 + i, "The SAME few words") for i in range(900)] + [
        (None, "the same few\nwords")
    ]
    docs += [
        (1, "one"),
        (2, "two words"),
        (3, make_random_text(1, 30_000)),
        *EDGE_CASE_DOCS,
    ]
    expected = reference_near_duplicate_groups(docs)
    assert_same_rows(
        group_near_duplicates(make_corpus_df(spark, docs)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        [
            (doc[0], to_signed_int64(fingerprint), canonical_doc[0])
            for doc, fingerprint, canonical_doc in expected
        ],
    )
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, docs)).select(
        "doc_id", "text", "fingerprint"
    )
    assert_same_rows(
        deduplicated_df, {(*canonical_doc, "clash") for *_, canonical_doc in expected}
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        find_spanning_edges(make_df(spark, [], "fingerprint long"), 4)


def test_sample_corpus_matches_reference(spark, small_dir):
    docs = [
        tuple(doc)
        for doc in read_corpus_table(spark, small_dir)
        .select("doc_id", "text")
        .collect()
    ]
    expected = [
        (doc[0], f"{fingerprint:016x}", canonical_doc[0])
        for doc, fingerprint, canonical_doc in reference_near_duplicate_groups(docs)
    ]
    assert_same_rows(near_duplicate_groups(spark, small_dir), expected)

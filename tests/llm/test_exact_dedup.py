from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.support import EDGE_CASE_DOCS, assert_matches_corpus_sql, make_corpus_df
from tests.support import assert_same_rows
from zoneload.llm import exact_dedup
from zoneload.llm.exact_dedup import find_first_occurrences, group_exact_duplicates
from zoneload.llm.queries import equal_text_groups

DOCS = [
    *(
        (doc_id, "a third of all rows" if doc_id % 3 == 0 else f"text {doc_id % 170}")
        for doc_id in range(450)
    ),
    *[(500, "one row many times")] * 60,
    *enumerate(
        ["Case", "case", "case ", "é", "é", "x" * 200_000, "x" * 199_999 + "y"], 600
    ),
    (None, "text 1"),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize(("table_bytes", "fewest_levels"), [(1 << 24, 1), (64, 3)])
def test_duplicate_groups_match_in_memory_grouping(
    spark, monkeypatch, table_bytes, fewest_levels
):
    levels = []
    partition_and_group = exact_dedup._partition_and_group

    def partition_spy(records, table_bytes, level):
        levels.append(level)
        return partition_and_group(records, table_bytes, level)

    monkeypatch.setattr(exact_dedup, "_partition_and_group", partition_spy)
    groups = defaultdict(list)
    for doc_id, text in DOCS:
        groups[text or ""].append((doc_id, text))
    expected = []
    for members in groups.values():
        members.sort(key=lambda doc: (doc[0] is not None, doc[0]), reverse=True)
        expected += [
            (*doc, members[0][0], len(members), rank == 0, "clash")
            for rank, doc in enumerate(members)
        ]
    result_df = group_exact_duplicates(
        make_corpus_df(spark, DOCS), table_bytes=table_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "keep_id", "group_size", "kept", "bucket"),
        expected,
    )
    assert len(levels) >= fewest_levels


def test_hash_collisions_do_not_merge_distinct_texts():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b", b"ab"], [-1] * 6) == [
        0,
        1,
        0,
        3,
        1,
        5,
    ]


def test_empty_input(spark):
    assert group_exact_duplicates(make_corpus_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(equal_text_groups, spark, sample_dir)

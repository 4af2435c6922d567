"""Tests that compare generic DataFrame operators with brute-force results on skewed, multi-partition input."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import assert_same_rows, make_df, collect_rows
from zoneload.operators import fuzzy, joins
from zoneload.operators.components import connected_components
from zoneload.operators.fuzzy import find_fuzzy_matches
from zoneload.operators.ranking import (
    compute_exact_medians,
    running_totals,
    rank_top_k,
    top_k_per_group,
)
from zoneload.operators.skew import salted_join, find_duplicate_key_rows
from zoneload.operators.standardise import standardise, standardise_by_group

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed():
    rng = random.Random(1)
    groups = ["hot"] * 30 + [None] * 5 + [f"g{n}" for n in range(40)]
    return [
        (rng.choice(groups), n, float(rng.randrange(-20, 60))) for n in range(600)
    ] + [("alone", 600, 1.0)]


SKEWED_SCHEMA = "team string, id int, amount double"


def group_by_team(rows):
    return {
        team: [row for row in rows if row[0] == team]
        for team in {row[0] for row in rows}
    }


@pytest.mark.parametrize("by", [["team"], []])
def test_running_totals(spark, skewed, by):
    df = make_df(spark, skewed, SKEWED_SCHEMA)
    result = running_totals(
        df, by, [desc("amount"), "id"], rank=lit(1), sum=col("amount")
    )
    expected = []
    for rows in group_by_team(skewed).values() if by else [skewed]:
        rows = sorted(rows, key=lambda row: (-row[2], row[1]))
        sums = list(accumulate(row[2] for row in rows))
        expected += [
            (*row, rank + 1, sums[rank], len(rows), sums[-1])
            for rank, row in enumerate(rows)
        ]
    assert_same_rows(result, expected)


def test_exact_medians(spark, skewed):
    result = compute_exact_medians(
        make_df(spark, [*skewed, ("hot", 601, None)], SKEWED_SCHEMA),
        ["team"],
        ["amount", "id"],
    )
    expected = [
        (
            team,
            len(rows),
            statistics.median(row[2] for row in rows),
            float(statistics.median(row[1] for row in rows)),
        )
        for team, rows in group_by_team(skewed).items()
    ]
    assert_same_rows(result, expected)


def test_top_k_breaks_ties_by_key(spark, skewed):
    def reference_top_k(rows, k):
        return [
            (*row, rank + 1)
            for rank, row in enumerate(
                sorted(rows, key=lambda row: (-row[2], row[1]))[:k]
            )
        ]

    df = make_df(spark, skewed, SKEWED_SCHEMA).repartition(5)
    assert collect_rows(rank_top_k(df, col("amount"), ["id"], 25)) == reference_top_k(
        skewed, 25
    )
    expected_per_team = [
        row
        for rows in group_by_team(skewed).values()
        for row in reference_top_k(rows, 3)
    ]
    assert_same_rows(
        top_k_per_group(df, ["team"], [desc("amount"), "id"], 3), expected_per_team
    )


def test_z_scores_use_population_stddev(spark, skewed):
    df = make_df(spark, skewed, SKEWED_SCHEMA)
    global_scores = [row.z for row in standardise(df, {"amount": "z"}).collect()]
    hot_key_scores = [
        row.z
        for row in standardise_by_group(df, ["team"], "amount", "z")
        .filter("team = 'hot'")
        .collect()
    ]
    for scores in (global_scores, hot_key_scores):
        assert (statistics.fmean(scores), statistics.pstdev(scores)) == pytest.approx(
            (0, 1)
        )


def test_floating_point_error_does_not_create_outliers(spark):
    df = make_df(spark, [(0.3,)] * 30 + [(0.1 + 0.2,)], "amount double")
    assert {row.z for row in standardise(df, {"amount": "z"}).collect()} == {0.0}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_above_broadcast_limit(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 12)
    facts = make_df(spark, skewed, SKEWED_SCHEMA)
    lookup = make_df(
        spark,
        [("hot", 1), ("g1", 2), ("alone", 3), ("unused", 4)],
        "team string, label int",
    )
    result = joins.lookup_join(facts, lookup, "team", col("id"), how)
    assert_same_rows(result, facts.join(lookup, "team", how))
    hot_key_partitions = {
        partition_id
        for team, partition_id in result.select("team", spark_partition_id()).collect()
        if team == "hot"
    }
    assert len(hot_key_partitions) > 4


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = (
        [(node, 1000) for node in range(1001, 1300)]
        + [(node, 50) for node in range(51, 100)]
        + [(2, 1), (3, 1)]
    )
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for row, char_a in enumerate(a, start=1):
        current = [row]
        for column, char_b in enumerate(b):
            current.append(
                min(
                    previous[column] + (char_a != char_b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("split_every_bucket", [False, True])
def test_fuzzy_join_matches_brute_force_edit_distance(
    spark, monkeypatch, split_every_bucket
):
    if split_every_bucket:
        monkeypatch.setattr(fuzzy, "_KEYS_PER_TEXT", 0)
    rng = random.Random(3)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é"])
                + text[position + rng.randrange(2) :]
            )
        return text

    references = {
        "".join(rng.choices("abé", k=length))
        for length in [*range(20), 33, 70]
        for _ in range(3)
    }
    queries = {
        apply_random_edits(text) for text in sorted(references) for _ in range(8)
    }
    result = find_fuzzy_matches(
        make_df(spark, zip(queries), "a string"),
        "a",
        make_df(spark, zip(references), "b string"),
        "b",
    )
    pairs = [
        (a, b, edit_distance(a, b))
        for a in queries
        for b in references
        if a and b and abs(len(a) - len(b)) <= 2
    ]
    assert_same_rows(result, [pair for pair in pairs if pair[2] <= 2])


def test_fuzzy_join_prunes_candidates_with_long_common_prefix(spark, monkeypatch):
    rng = random.Random(4)
    names = sorted(
        {
            "northern" * 5 + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10))
            for _ in range(600)
        }
    )
    captured = []
    generate_candidates = fuzzy._candidates
    monkeypatch.setattr(
        fuzzy,
        "_candidates",
        lambda *args: captured.append(generate_candidates(*args)) or captured[0],
    )

    queries = make_df(spark, [(name + "s",) for name in names], "a string")
    references = make_df(spark, zip(names), "b string")
    assert_same_rows(
        find_fuzzy_matches(queries, "a", references, "b"),
        [(name + "s", name, 1) for name in names],
    )
    assert captured[0].count() < 2 * len(names)


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_hot_key_is_spread_across_partitions_without_changing_result(
    spark, many_tasks, monkeypatch, broadcast_limit
):
    """Key 0 has a third of the rows and key -1 one row many times. Of the others, only the multiples of 100 repeat."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = (
        [(0, position) for position in range(5, 4005)]
        + [(-1, 7)] * 2000
        + [(key, key) for key in range(1, 6000)]
    )
    rows += [(key, -key) for key in range(100, 6000, 100)]
    df = make_df(spark, rows, "key long, place long").repartition(4)
    expected = [(key, position, -key or 5) for key, position in rows if key % 100 == 0]
    assert_same_rows(
        find_duplicate_key_rows(df, ["key"], ["place"]).withColumn(
            "earliest", col("earliest.place")
        ),
        expected,
    )

    lookup = make_df(
        spark, [(0, "hot"), (100, "cold"), (-9, "unused")], "key long, name string"
    )
    joined = (
        salted_join(df, lookup, ["key"], ["place"], "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in joined],
        [(*row, {0: "hot", 100: "cold"}.get(row[0])) for row in rows],
    )
    assert len({row.task for row in joined if row.key == 0}) == 8

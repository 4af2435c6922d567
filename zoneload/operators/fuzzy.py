"""Edit-distance similarity join that finds every matching pair without a cross join.

Each name is split into a fixed number of segments. Two edits can affect at most two of them, so a matching name
contains all the others unchanged, shifted by at most two positions. Hashing all but two segments produces a
number of join keys that is independent of the name's length. This is the partition filter of Pass-Join
(Li, Deng, Wang and Feng, 2011), with longer keys.

Many names can still share a key, for example if only their suffixes differ. Within such a bucket, a match depends
on the two excluded segments, so the bucket is split recursively by segmenting those in the same way.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    substring,
    xxhash64,
)

from zoneload.operators.reuse import materialize

MAX_DISTANCE = 2

_NUM_SEGMENTS = 8
_KEYS_PER_TEXT = math.comb(_NUM_SEGMENTS, 2)
# Number of ways in which up to two edits can change the lengths of two segments.
_NUM_ALIGNMENTS = 13


def find_fuzzy_matches(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all distinct pairs of non-empty strings within two edits, with their Levenshtein ``distance``.

    ``right`` generates thirteen times as many keys per string as ``left``, so pass the smaller vocabulary there.
    """
    left = _hash_distinct_texts(left, left_col, "left_id")
    right = _hash_distinct_texts(right, right_col, "right_id")
    candidates = _candidates(
        left.select("left_id", lit(0).alias("key"), col(left_col).alias("rest")),
        right.select("right_id", lit(0).alias("key"), col(right_col).alias("rest")),
    )
    distance = levenshtein(left_col, right_col, MAX_DISTANCE).alias("distance")
    return (
        candidates.join(left, "left_id")
        .join(right, "right_id")
        .select(left_col, right_col, distance)
        .filter(col("distance") >= 0)
    )


def _hash_distinct_texts(df: DataFrame, text: str, id_col: str) -> DataFrame:
    """Assign each distinct non-empty string a hash ID to shuffle in its place. Collisions only add candidate pairs."""
    return (
        df.select(text)
        .filter(col(text) != "")
        .distinct()
        .withColumn(id_col, xxhash64(text))
    )


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ID pairs that share a bucket after splitting oversized ones. Each pass shortens ``rest`` by about 75%."""
    candidate_dfs = []
    while True:
        left, right = _split_buckets(left, edits=0), _split_buckets(
            right, edits=MAX_DISTANCE
        )
        oversized = materialize(_find_oversized_buckets(left, right))
        # Force a sort-merge join: Spark's size estimate ignores the key fan-out and could trigger a broadcast.
        pairs = left.join(oversized, "key", "left_anti").join(
            right.hint("merge"), "key"
        )
        candidate_dfs.append(pairs.select("left_id", "right_id"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, candidate_dfs).distinct()
        left, right = (
            materialize(side.join(oversized, "key", "left_semi").distinct())
            for side in (left, right)
        )


def _find_oversized_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the splittable buckets whose pair count exceeds the number of keys that a split would generate."""
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    return (
        left.filter(F.length("rest") > MAX_DISTANCE)
        .select("key", lit(True).alias("is_left"))
        .union(right.select("key", lit(False)))
        .groupBy("key")
        .agg(
            (
                left_count * right_count
                > (left_count + right_count * _NUM_ALIGNMENTS) * _KEYS_PER_TEXT
            ).alias("is_crowded")
        )
        .filter("is_crowded")
        .select("key")
    )


def _split_buckets(df: DataFrame, edits: int) -> DataFrame:
    """For each pair of segments of ``rest``, hash the other segments into ``key`` and keep the pair as ``rest``.

    If ``edits`` is non-zero, also treat the string as an edited version of one that is ``growth`` characters
    shorter, with ``shift`` of those characters inserted in the first segment of the pair.
    """
    first, second, shift, growth = map(col, ("first", "second", "shift", "growth"))
    length = F.length("rest") - growth
    remaining_edits = edits - F.abs(shift)

    def explode_range(start: Column | int, stop: Column | int) -> Column:
        return explode(sequence(lit(start), lit(stop)))

    def segment_start(segment: Column) -> Column:
        return floor(length / _NUM_SEGMENTS * segment).cast("int")

    offsets = [lit(0), segment_start(first), segment_start(first + 1) + shift]
    offsets += [
        segment_start(second) + shift,
        segment_start(second + 1) + growth,
        length + growth,
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        substring("rest", a + 1, b - a) for a, b in zip(offsets, offsets[1:])
    )
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)
        .withColumn("shift", explode_range(-edits, edits))
        .withColumn(
            "growth", explode_range(shift - remaining_edits, shift + remaining_edits)
        )
        .withColumn("first", explode_range(0, _NUM_SEGMENTS - 2))
        .withColumn("second", explode_range(first + 1, _NUM_SEGMENTS - 1))
        .withColumns(
            {
                "key": xxhash64("key", length, first, second, prefix, middle, suffix),
                "rest": concat(first_segment, second_segment),
            }
        )
        .select(*df.columns)
    )

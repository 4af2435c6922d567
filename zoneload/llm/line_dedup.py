"""Exact and near-duplicate line removal with a deletion-neighborhood join, using only DataFrame operations.

Two lines are within ``k`` edits if and only if deleting at most one character from either at each of ``k`` shared
gap positions yields the same variant (Bocek et al., 2007). Gap positions are part of the variant key, so all lines
with the same key are within ``k`` edits of each other. Each line only needs to be verified against the earliest
one, which avoids an all-pairs comparison.

A line has one variant per character and very few are shared, so variants are generated by iterative refinement.
The first pass narrows a gap to one half of the line and hashes only the characters unaffected by its exact
position. That range is split further, down to single characters, only if another line has the same key. This finds
every shared variant, while a line with no candidate matches costs four keys regardless of its length.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from zoneload.llm.text import DOC_KEY, select_keyed_texts
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.operators.skew import salted_join, find_duplicate_key_rows

_LINE_KEY = [*DOC_KEY, "line_no"]
_MAX_RANGE_SPLITS = 256


def drop_repeated_lines(docs: DataFrame, *, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines``, the number of exact (``n_exact``) and near
    (``n_near``) duplicates removed, and ``clean_text``. Text is split on line feeds. Lines are compared against the
    original input, so a removed line can still cause later ones to be removed. Blank lines are always kept. Each
    additional edit multiplies the cost of processing similar lines.

    Null text is treated as empty and has no lines. Documents are ordered by ``doc_id``, nulls last, then by text hash.
    Rows with the same ID and hash are treated as one document and get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = select_keyed_texts(docs)
    line_array = when(col("text") != "", split("text", "\n")).otherwise(array())
    lines = texts.select(
        *DOC_KEY, posexplode(line_array).alias("line_no", "line")
    ).filter(~_is_blank(col("line")))
    # Each task shuffles only its first occurrence of a line, so very frequent lines do not become hot keys.
    distinct_lines = materialize(first_per_group(lines, ["line"], _LINE_KEY))
    is_near_duplicate = col("near").isNotNull()
    dedup_results = (
        distinct_lines.select(*_LINE_KEY)
        .join(
            _find_near_duplicate_lines(distinct_lines, max_edits).withColumn(
                "near", lit(True)
            ),
            _LINE_KEY,
            "left",
        )
        .groupBy(*DOC_KEY)
        .agg(
            collect_list(when(~is_near_duplicate, col("line_no"))).alias("kept"),
            count_if(is_near_duplicate).alias("n_near"),
        )
    )
    retained_line_nos = coalesce("kept", array())
    n_near = coalesce("n_near", lit(0))
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(_is_blank(line), line_no))
    )
    annotated_docs = evaluate_once(
        texts.join(dedup_results, DOC_KEY, "left"), lines=line_array
    )
    return evaluate_once(
        annotated_docs, kept=sort_array(concat(retained_line_nos, blank_line_nos))
    ).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept") - n_near).alias("n_exact"),
        n_near.alias("n_near"),
        concat_ws("\n", transform("kept", lambda line_no: col("lines")[line_no])).alias(
            "clean_text"
        ),
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_near_duplicate_lines(lines: DataFrame, n_gaps: int) -> DataFrame:
    """Given distinct lines, return the keys of those within ``n_gaps`` edits of an earlier line."""
    if not n_gaps:
        return lines.select(*_LINE_KEY).limit(0)
    gaps_resolved = reduce(
        and_, (col(f"low_{gap}") == col(f"high_{gap}") for gap in range(n_gaps))
    )
    # Splitting into n_gaps + 1 parts guarantees at least one gap-free part to hash.
    passes = [
        _filter_shared_variants(
            _init_gap_ranges(lines, n_gaps), n_gaps, parts=n_gaps + 1
        )
    ]
    candidate_lines = materialize(lines.join(passes[0], _LINE_KEY, "semi"))
    # Sized so that two more passes narrow each range to a single position, unless the line is very long.
    parts = least(ceil(sqrt(col("size") / (n_gaps + 1) + 1)), lit(_MAX_RANGE_SPLITS))
    while not (
        unresolved := passes[-1].filter(~gaps_resolved).drop("variant", "earliest")
    ).isEmpty():
        passes.append(
            _filter_shared_variants(
                materialize(unresolved.join(candidate_lines, _LINE_KEY)), n_gaps, parts
            )
        )

    # Equal hashes suggest that the lines match before the first gap and after the last. This is verified below.
    candidate_pairs = (
        reduce(DataFrame.unionByName, passes)
        .filter(gaps_resolved & (struct(*_LINE_KEY) != col("earliest")))
        .groupBy(*_LINE_KEY, "earliest")
        .agg(
            F.min("low_0").alias("head"),
            F.min(col("size") - col(f"high_{n_gaps - 1}")).alias("tail"),
        )
    )
    earlier_lines = candidate_lines.select(
        struct(*_LINE_KEY).alias("earliest"), col("line").alias("earlier_line")
    )
    pairs = salted_join(
        materialize(candidate_pairs), earlier_lines, ["earliest"], _LINE_KEY
    ).join(candidate_lines, _LINE_KEY)
    return (
        pairs.filter(_is_within_edit_distance(col("line"), col("earlier_line"), n_gaps))
        .select(*_LINE_KEY)
        .distinct()
    )


def _init_gap_ranges(lines: DataFrame, n_gaps: int) -> DataFrame:
    """Expand each line into one row per combination of deletions (``cut``), with the resulting variant's ``size``.

    ``low`` and ``high`` bound each gap's character offset in the variant, and initially span the whole variant.
    """
    variants = lines.withColumn("size", length("line"))
    for gap in range(n_gaps):
        variants = variants.withColumn(f"cut_{gap}", explode(lit([0, 1])))
        variants = variants.withColumn("size", col("size") - col(f"cut_{gap}"))
    for gap in range(n_gaps):
        variants = variants.withColumns(
            {f"low_{gap}": lit(0), f"high_{gap}": col("size")}
        )
    return variants.filter(col("size") >= 0)


def _filter_shared_variants(
    variants: DataFrame, n_gaps: int, parts: Column | int
) -> DataFrame:
    """Split each gap's range into ``parts`` and keep the rows whose ``variant`` hash is shared with another line."""
    hash_inputs = []
    start = lit(0)
    n_deleted = lit(0)
    for gap in range(n_gaps):
        low = col(f"low_{gap}")
        high = col(f"high_{gap}")
        variants = (
            variants.withColumn("width", ((high - low) / parts).cast("int") + 1)
            .withColumn(f"low_{gap}", explode(sequence(low, high, "width")))
            .withColumn(f"high_{gap}", least(low + col("width") - 1, high))
            .filter(low >= col(f"low_{max(gap - 1, 0)}"))
        )
        hash_inputs += [substring("line", start + n_deleted + 1, low - start), low]
        start = high
        n_deleted = n_deleted + col(f"cut_{gap}")
    variant_hash = xxhash64(
        *hash_inputs, substring("line", start + n_deleted + 1, col("size") - start)
    )
    return find_duplicate_key_rows(
        variants.withColumn("variant", variant_hash).drop("line", "width"),
        ["variant", "size"],
        _LINE_KEY,
    )


def _is_within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check that the first ``head`` and last ``tail`` characters match and the rest is within ``max_edits`` edits.

    Spark's Levenshtein distance takes quadratic time, so the prefix and suffix are compared by equality instead.
    """
    prefix_len = col("head")
    suffix_len = col("tail")
    middles = (
        substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    affixes_match = (left(line, prefix_len) == left(other, prefix_len)) & (
        right(line, suffix_len) == right(other, suffix_len)
    )
    return affixes_match & (levenshtein(*middles, max_edits) >= 0)

"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The mix is a
sequence of slots, one per block. Slot ``n`` maps to the point ``n / golden ratio`` on a ring that is divided among
the sources by cumulative weight, and a source's ``k``-th slot gets its ``k``-th block. Any contiguous range of the
mix then matches each source's share to within a few blocks, whereas the error of random sampling would grow with
the square root of the range's length.

The ring has one point per slot and each point is visited once, so per-source totals are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from zoneload.llm.text import (
    DOC_KEY,
    WHITESPACE_WORD_PATTERN,
    bind,
    doc_key_columns,
    select_keyed_texts,
    join_word_slice,
    text_or_empty,
    extract_words,
)
from zoneload.operators.joins import broadcast_if_small, lookup_join
from zoneload.operators.ranking import first_per_group, running_totals
from zoneload.operators.reuse import materialize
from zoneload.session import get_shuffle_partitions

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_PIECE_COLUMNS = ("slot", "offset", "source", "epoch", "first_word", "n_words")


@dataclass(frozen=True)
class MixSchedule:
    """The layout of a mix, without the document text.

    ``documents`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, its source's
    ``source_size`` and ``target``, and the number of words ``taken`` from it. ``pieces`` has one row per document
    span: ``n_words`` words starting at ``first_word``, placed at ``offset`` in the block assigned to ``slot``.
    ``epoch`` identifies the pass over the source.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_repeats: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixSchedule:
    """Schedule ``total_share`` times the word count of ``docs``, allocated by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_repeats`` times its size. Any excess is redistributed to the other sources by
    weight, up to their own caps. A source contributes its target rounded to whole words, so only its last block can
    be partial, and it repeats no document until all have been used. The mix is deterministic for a given input and
    ``seed``.

    Null is treated as a source of its own, and null text has no words. Sources without a positive weight contribute
    nothing, and multiple weights for the same source are summed. Every row counts as a document, even if its ID is
    null or duplicated. Other columns are ignored, and empty input produces an empty mix.
    """
    if block_words < 1 or total_share < 0 or max_repeats < 0:
        raise ValueError(
            "block_words must be positive, and total_share and max_repeats not negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WHITESPACE_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", *doc_key_columns(), _null_safe_source_key(), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_no", monotonically_increasing_id())
    )
    sources = materialize(
        _with_point_ranges(
            _with_targets(doc_sizes, weights, total_share, max_repeats), block_words
        )
    )
    enriched_docs = lookup_join(
        doc_sizes, sources, "source_key", col("row_no")
    ).withColumn("source", col("source_key.source"))
    pieces = _pack_blocks(enriched_docs, block_words, seed).join(
        _assign_slots(sources), "block"
    )
    sampled_counts = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = enriched_docs.join(sampled_counts, "row_no", "left").fillna(
        {"taken": 0}
    )
    return MixSchedule(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        pieces.select(*_PIECE_COLUMNS, "doc_id", *DOC_KEY, "size"),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = running_totals(
        sources, [], [col("source").asc_nulls_last()], sources=lit(1)
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("running_sources") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def extract_piece_texts(docs: DataFrame, mix: MixSchedule) -> DataFrame:
    """Return the mix's pieces with their ``text``, preserving whitespace. ``slot`` and ``offset`` give their order."""

    def with_texts(words: Column) -> Column:
        return transform(
            "pieces",
            lambda piece: piece.withField(
                "text",
                join_word_slice(
                    words,
                    piece["first_word"].cast("int"),
                    piece["n_words"].cast("int"),
                    between="",
                ),
            ),
        )

    pieces_by_doc = mix.pieces.groupBy(*DOC_KEY).agg(
        collect_list(struct(*_PIECE_COLUMNS)).alias("pieces"),
        bool_and(col("n_words") == col("size")).alias("whole"),
    )
    full_text_pieces = transform(
        "pieces", lambda piece: piece.withField("text", col("text"))
    )
    words_with_whitespace = extract_words(
        col("text"), rf"\G\s*+{WHITESPACE_WORD_PATTERN}\s*+"
    )
    return (
        first_per_group(select_keyed_texts(docs), DOC_KEY, ["doc_id"])
        .join(pieces_by_doc, DOC_KEY)
        .select(
            "doc_id",
            inline(
                when(col("whole"), full_text_pieces).otherwise(
                    bind(words_with_whitespace, with_texts)
                )
            ),
        )
    )


def find_golden_ratio_step(n_points: int) -> int:
    """Find the step near ``n_points / golden ratio`` that visits every point on the ring most evenly.

    The discrepancy of any run of steps is bounded by the sum of the continued fraction terms of ``n_points / step``.
    """

    def discrepancy_bound(step: int) -> int:
        total, dividend = 0, n_points
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(n_points / _GOLDEN_RATIO)
    coprime_steps = (
        step
        for step in range(max(1, ideal_step - 128), ideal_step + 129)
        if math.gcd(step, n_points) == 1
    )
    return min(
        coprime_steps,
        key=lambda step: (discrepancy_bound(step), abs(step - ideal_step)),
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Return one row per source with its ``target`` and its ``quota``, the target as an integer word count.

    This is a water-filling allocation: each source ends up at its cap or at a common number of words per unit of
    weight. Sources reach their caps in order of cap-to-weight ratio. Assuming that only the first ``k`` are capped
    never overestimates the common rate, so the true rate is the maximum over all ``k``.
    """
    weights = weights.groupBy(_null_safe_source_key()).agg(
        greatest(F.sum("weight"), lit(0.0)).alias("weight")
    )
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(weights, "source_key", "left").fillna({"weight": 0.0})
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    order_by = [try_divide(size, weight).asc_nulls_last(), "source_key"]
    remaining_words = total_share * col("total_words") - max_repeats * (
        col("running_words") - size
    )
    remaining_weight = col("total_weight") - col("running_weight") + weight
    cumulative_totals = running_totals(
        sources, [], order_by, words=size, weight=weight
    ).filter(weight > 0)
    words_per_weight = (
        cumulative_totals.agg(F.max(remaining_words / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(cap, words_per_weight * weight)
    return sources.withColumns(
        {"target": target, "quota": least(F.round(target).cast("long"), floor(cap))}
    )


def _with_point_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each source its cumulative weight range ``[first_point, end_point)``, with one point per block."""
    sources = sources.withColumn(
        "n_blocks", _integer_divide(col("quota") + block_words - 1, block_words)
    )
    end = col("running_points")
    return running_totals(sources, [], ["source_key"], points=col("n_blocks")).select(
        *sources.columns,
        (end - col("n_blocks")).alias("first_point"),
        end.alias("end_point"),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``block``: its source's first point plus the slot's zero-based rank within that source.

    Points are matched to sources by a binned range join, with as many equal-width bins as there are sources.
    """
    spark = sources.sparkSession
    n_points, n_sources = sources.agg(
        coalesce(F.max("end_point"), lit(0)), count("*")
    ).first()
    start = col("first_point")
    end = col("end_point")
    bin_size = n_points // max(n_sources, 1) + 1
    bins = explode(
        sequence(_integer_divide(start, bin_size), _integer_divide(end - 1, bin_size))
    )
    source_ranges = sources.filter(end > start).select(start, end, bins.alias("cell"))
    point = (
        col("id").cast("decimal(19, 0)")
        * find_golden_ratio_step(n_points)
        % max(n_points, 1)
    ).cast("long")
    assigned_slots = (
        spark.range(0, n_points, numPartitions=get_shuffle_partitions(spark))
        .select(
            col("id").alias("slot"),
            point.alias("point"),
            _integer_divide(point, bin_size).alias("cell"),
        )
        .join(broadcast_if_small(source_ranges, 64 * n_sources), "cell")
        .filter(col("point").between(start, end - 1))
        .select("slot", start)
    )
    ranked = running_totals(assigned_slots, ["first_point"], ["slot"], slots=lit(1))
    return ranked.select("slot", (start + col("running_slots") - 1).alias("block"))


def _pack_blocks(enriched_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack documents into blocks and return the pieces of each ``block``. Documents are reshuffled every epoch."""
    epochs = explode(
        sequence(
            lit(0), _integer_divide(col("quota") - 1, col("source_size")).cast("int")
        )
    )
    doc_epochs = enriched_docs.filter((col("size") > 0) & (col("quota") > 0)).select(
        "row_no",
        "doc_id",
        *DOC_KEY,
        "source",
        "size",
        "quota",
        "first_point",
        epochs.alias("epoch"),
    )
    order_by = ["epoch", xxhash64(lit(seed), "epoch", *DOC_KEY), "row_no"]
    doc_offsets = running_totals(
        doc_epochs, ["first_point"], order_by, words=col("size")
    )
    start = col("running_words") - col("size")
    end = least("running_words", "quota")
    block_start = col("block_no") * block_words
    piece_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < end)
        .withColumn(
            "block_no",
            explode(
                sequence(
                    _integer_divide(start, block_words),
                    _integer_divide(end - 1, block_words),
                )
            ),
        )
        .withColumns(
            {
                "block": col("first_point") + col("block_no"),
                "offset": piece_start - block_start,
                "first_word": piece_start - start,
                "n_words": least(end, block_start + block_words) - piece_start,
            }
        )
    )

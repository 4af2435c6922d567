"""License detection using exact phrase matching and an exact containment join of text blocks with license notices.

A block contains a notice if it includes at least a given fraction of the notice's distinct words. The join sorts
words by ascending corpus frequency, so a block and a notice can match only if their prefixes overlap. The length
and positional filters of Xiao et al. (2008) prune more candidates before the word sets are compared.
None of the filters introduces false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from zoneload.llm.text import (
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    bind,
    join_word_slice,
    text_or_empty,
    extract_words,
)
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.reuse import materialize

LabelledTexts = Sequence[tuple[str, str]]

# Exact word sequences that identify a license anywhere in a text.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Names and boilerplate sentences of common licenses. Each must fit within a single block.
NOTICES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "under the BSD License"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nc", "under CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "under the MIT License"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Sentence or paragraph boundary. A single line break does not count, since notices are often line-wrapped.
BLOCK_END = r"[.!?]\s|\n[ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    notices: LabelledTexts = NOTICES,
    *,
    threshold: float = 0.8,
    block_end: str = BLOCK_END,
) -> DataFrame:
    """Return one row per row of ``docs``, with ``doc_id``, ``n_words`` and the licenses detected in its full text.

    - ``mentions``: the ``start`` (zero-based word offset) and ``label`` of each occurrence of one of the ``phrases``.
    - ``matches``: every block that contains at least ``threshold`` of the words of one of the ``notices``, as
      ``block_no``, ``notice_no``, ``label``, ``containment`` and ``overlap``. Notices of related licenses differ by
      a word or two, so ``best`` flags each block's top matches, ranked by containment, then overlap, including ties.
    - ``labels``: the sorted, distinct labels of the mentions and best matches.
    - ``score``: the highest containment among the matches, or 0 if there are none.

    Matching ignores case and punctuation. Null text is treated as empty. Rows are scanned independently, so IDs may
    be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    notice_words = [(label, set(_words(text))) for label, text in notices]
    vocabulary = sorted({word for _, words in notice_words for word in words})

    def build_profile(blocks: Column) -> Column:
        # Drop out-of-vocabulary words: they affect neither overlap nor containment.
        filtered_blocks = transform(
            blocks,
            lambda block: array_distinct(
                F.filter(block, lambda word: word.isin(vocabulary))
            ),
        )
        return bind(
            flatten(blocks),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                _find_mentions(words, phrases).alias("mentions"),
                filtered_blocks.alias("blocks"),
            ),
        )

    blocks = transform(
        split(ascii_lower(text_or_empty()), block_end),
        lambda block: extract_words(block, ALPHANUMERIC_WORD_PATTERN),
    )
    profiles = docs.select("doc_id", inline(array(bind(blocks, build_profile))))
    profiles = materialize(profiles.withColumn("row_no", monotonically_increasing_id()))
    matches = _containment_join(
        profiles.select("row_no", posexplode("blocks").alias("block_no", "words")),
        notice_words,
        threshold,
    )
    matches_or_empty = coalesce("matches", array())
    labels = array_union(
        "mentions.label",
        F.filter(matches_or_empty, lambda match: match["best"])["label"],
    )
    return (
        profiles.drop("blocks")
        .join(_aggregate_matches_by_row(matches), "row_no", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            matches_or_empty.alias("matches"),
            sort_array(labels).alias("labels"),
            coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        )
    )


def _words(text: str) -> list[str]:
    if words := re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode()):
        return words
    raise ValueError(f"a phrase or notice needs at least one word: {text!r}")


def _find_mentions(words: Column, phrases: LabelledTexts) -> Column:
    def find_occurrences(label: str, phrase_words: Sequence[str]) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: (words[start] == phrase_words[0])
            & (
                join_word_slice(words, start, len(phrase_words))
                == " ".join(phrase_words)
            ),
        )
        mentions = transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(
            array_contains(words, max(phrase_words, key=len)), mentions
        ).otherwise(array())

    empty_mentions = array().cast("array<struct<start: long, label: string>>")
    return sort_array(
        concat(
            empty_mentions,
            *(find_occurrences(label, _words(text)) for label, text in phrases),
        )
    )


def _containment_join(
    blocks: DataFrame, notices: Sequence[tuple[str, set[str]]], threshold: float
) -> DataFrame:
    """Join each block to the notices it contains, returning one row per token shared by their prefixes."""
    # Safe to collect: at most one row per distinct notice word, regardless of corpus size.
    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    vocabulary = {word for _, words in notices for word in words}
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (-word_counts.get(word, 0), word)
    )
    frequency_rank = {word: rank for rank, word in enumerate(words_by_frequency, 1)}

    prefix_index = []
    for notice_no, (label, words) in enumerate(notices):
        notice_tokens = sorted((frequency_rank[word] for word in words), reverse=True)
        required_overlap = max(1, math.ceil(round(threshold * len(words), 9)))
        prefix = notice_tokens[: len(words) - required_overlap + 1]
        prefix_index += [
            (required_overlap, token, len(words) - pos, notice_no, label, notice_tokens)
            for pos, token in enumerate(prefix)
        ]
    schema = "needed int, token long, left_in_notice int, notice_no int, label string, notice array<long>"
    size_bytes = sum(64 + 8 * len(entry[-1]) for entry in prefix_index)
    prefixes = broadcast_if_small(
        blocks.sparkSession.createDataFrame(prefix_index, schema), size_bytes
    )

    min_overlap = min((entry[0] for entry in prefix_index), default=1)
    vocabulary_array = lit(words_by_frequency).cast("array<string>")
    tokens = sort_array(
        transform("words", lambda word: array_position(vocabulary_array, word)),
        asc=False,
    )
    n_tokens = size("tokens")
    length_filter = n_tokens >= col("needed")
    # Two sets have no overlap before their rarest shared token, so the required overlap must come from there on.
    positional_filter = least(n_tokens - col("position"), "left_in_notice") >= col(
        "needed"
    )
    return (
        blocks.filter(size("words") >= min_overlap)
        .select("row_no", "block_no", tokens.alias("tokens"))
        .select(
            "*",
            posexplode(F.slice("tokens", 1, n_tokens - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
        .join(prefixes, "token")
        .filter(length_filter & positional_filter)
        .withColumn("overlap", size(array_intersect("tokens", "notice")))
        .filter(col("overlap") >= col("needed"))
        .withColumn("containment", col("overlap") / size("notice"))
    )


def _aggregate_matches_by_row(matches: DataFrame) -> DataFrame:
    fields = ("block_no", "notice_no", "label", "containment", "overlap")
    match_score = struct("containment", "overlap")
    return (
        matches.groupBy("row_no", col("block_no").alias("block"))
        .agg(
            F.max(match_score).alias("best_fit"),
            collect_set(struct(*fields)).alias("matches"),
        )
        .select("row_no", "best_fit", inline("matches"))
        .groupBy("row_no")
        .agg(
            sort_array(
                collect_list(
                    struct(*fields, (match_score == col("best_fit")).alias("best"))
                )
            ).alias("matches")
        )
    )

"""Benchmark decontamination: find and remove word n-grams (windows) that training texts share with test items.

Benchmark windows are broadcast as a hash set. Each task hashes the windows in its texts, looks them up, and verifies
each hit by comparing the words, so the corpus is scanned once without a shuffle. If the windows are too large to
broadcast, the search falls back to a shuffle join with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from zoneload.llm.text import (
    DOC_KEY,
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    doc_key_columns,
    join_word_slice,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from zoneload.llm.tokens import (
    SPAN_REMOVAL_SCHEMA,
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    remove_word_spans,
    to_struct_array,
    hash_windows,
)
from zoneload.operators.joins import BROADCAST_LIMIT_BYTES
from zoneload.operators.reuse import evaluate_once, materialize
from zoneload.operators.skew import salted_join

_RESULT_COLUMNS = ("n_words", "n_removed", "spans", "clean_text", "item_ids")
_PREFILTER_SIZE = 1 << 22


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = 13,
    share: float = 0.05,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Flag the words in each document's full text that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words, or the entire item if shorter. Matching ignores case and
    punctuation. Adds ``n_words``, the matched ``spans`` (``start`` and ``length`` in words), ``clean_text`` with those
    ``n_removed`` words removed, the matched ``item_ids`` as sorted strings, and ``contaminated``, which is true when
    at least one word matches and the fraction of matched words is at least ``share``.

    Null text is treated as empty in both tables. Items with a null id still match but are omitted from ``item_ids``,
    and duplicate item ids are listed once. Rows of ``docs`` are evaluated independently, so their ids may be null or
    duplicated. Other columns are preserved unless an output column replaces them. An empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = materialize(_build_benchmark_windows(benchmark_df, window_words))
    row_bytes = (
        octet_length("window") + octet_length(concat_ws("    ", "item_ids")) + 24
    )
    size_bytes, lengths = windows.agg(F.sum(row_bytes), collect_set("length")).first()
    search = (
        _search_hash_set if (size_bytes or 0) <= broadcast_bytes else _search_by_join
    )
    n_removed = col("n_removed")
    is_contaminated = (n_removed > 0) & (try_divide(n_removed, "n_words") >= share)
    return search(docs.drop(*_RESULT_COLUMNS), windows, lengths).withColumn(
        "contaminated", is_contaminated
    )


def _explode_windows(df: DataFrame, length: Column) -> DataFrame:
    """Explode ``text`` into ``window``, ``start`` and ``length`` rows. ``length`` may use the ``words`` column."""
    starts = sequence(lit(0), size("words") - col("length"))
    windows = transform(
        starts, lambda start: join_word_slice(col("words"), start, col("length"))
    )
    return (
        evaluate_once(
            df,
            words=extract_words(
                ascii_lower(text_or_empty()), ALPHANUMERIC_WORD_PATTERN
            ),
        )
        .withColumn("length", length)
        .filter(col("length").between(1, size("words")))
        .select(
            *df.drop("text").columns,
            "length",
            posexplode(windows).alias("start", "window"),
        )
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    items_df = benchmark_df.select(col("item_id").cast("string"), "text")
    windows = _explode_windows(items_df, least(size("words"), lit(window_words)))
    return windows.groupBy("window", "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _search_hash_set(
    docs: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    broadcast_hash_set = docs.sparkSession.sparkContext.broadcast(
        _build_hash_set(windows.toArrow())
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        hash_set, results = broadcast_hash_set.value, []
        for chunk in iter_chunk_slices(byte_lengths(texts)):
            tokens = TokenizedTexts(texts[chunk], ALPHANUMERIC_WORD_PATTERN, lower=True)
            starts, hit_lengths, entries = np.fromiter(
                _find_matching_windows(tokens, hash_set, lengths),
                np.dtype((np.int64, 3)),
            ).T
            matched_ids: list[set[str]] = [set() for _ in tokens.counts]
            for row, entry in set(zip(tokens.rows[starts].tolist(), entries.tolist())):
                matched_ids[row].update(hash_set["item_ids"][entry].as_py())
            item_ids = pa.array(map(sorted, matched_ids), pa.list_(pa.string()))
            results.append(
                to_struct_array(
                    tokens.without(starts, hit_lengths) | {"item_ids": item_ids}
                )
            )
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs,
        arrow_udf(search_batch, f"{SPAN_REMOVAL_SCHEMA}, item_ids array<string>")(
            text_or_empty()
        ),
    )


def _build_hash_set(windows: pa.Table) -> dict[str, np.ndarray | pa.Array]:
    """Index windows by sorted ``hashes``, with a prefilter (``sieve``) that rejects most misses in one lookup."""
    texts = windows["window"].combine_chunks()
    hashes = np.zeros(len(texts), np.uint64)
    for chunk in iter_chunk_slices(byte_lengths(texts)):
        tokens = TokenizedTexts(texts[chunk], ALPHANUMERIC_WORD_PATTERN)
        word_hashes = tokens.hashes()
        for length in set(tokens.counts.tolist()):
            row_indices = np.flatnonzero(tokens.counts == length)
            hashes[chunk.start + row_indices] = hash_windows(
                word_hashes, tokens.firsts[row_indices], length
            )
    prefilter = np.zeros(_PREFILTER_SIZE, np.bool_)
    order = np.argsort(hashes)
    prefilter[_prefilter_slots(hashes)] = True
    entries = {
        "windows": texts.cast(pa.large_binary()),
        "item_ids": windows["item_ids"].combine_chunks(),
    }
    return {"sieve": prefilter, "hashes": hashes[order]} | {
        name: values.take(order) for name, values in entries.items()
    }


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_PREFILTER_SIZE - 1)


def _find_matching_windows(
    tokens: TokenizedTexts, hash_set: Mapping, lengths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the start word index, length and entry index of each window with an exact match in the hash set."""
    word_hashes = tokens.hashes()
    for length in lengths:
        starts = np.flatnonzero(tokens.fits(length))
        hashes = hash_windows(word_hashes, starts, length)
        candidates = np.flatnonzero(hash_set["sieve"][_prefilter_slots(hashes)])
        low, high = (
            np.searchsorted(hash_set["hashes"], hashes[candidates], side)
            for side in ("left", "right")
        )
        for start, *entry_bounds in np.column_stack([starts[candidates], low, high])[
            low < high
        ].tolist():
            window = tokens.window(start, length)
            for entry in range(*entry_bounds):
                if hash_set["windows"][entry].as_py() == window:
                    yield start, length, entry


def _search_by_join(
    docs: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    doc_windows_df = _explode_windows(
        docs.select(*doc_key_columns(), "text"), explode(lit(list(lengths)))
    )
    hits_df = (
        salted_join(
            doc_windows_df, windows.drop("length"), ["window"], [*DOC_KEY, "start"]
        )
        .groupBy(*DOC_KEY)
        .agg(
            collect_set(struct("start", "length")).alias("hits"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    removal_result = remove_word_spans(
        text_or_empty("row.text"), col("hits"), ALPHANUMERIC_WORD_PATTERN, lower=True
    )
    return (
        docs.select(*doc_key_columns(), struct("*").alias("row"))
        .join(hits_df, DOC_KEY, "left")
        .select(
            "row.*",
            inline(array(removal_result)),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )

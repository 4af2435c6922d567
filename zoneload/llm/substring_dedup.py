"""Substring deduplication using difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover is a set of residues in which every difference occurs, modulo a period. Wherever two copies
of a window start, some offset below the period therefore puts both on the cover. It is enough to hash the short
n-grams (*anchors*) that start there, 3 in 7 positions for 20-word windows, because duplicate windows always share one.

Each later occurrence of an anchor is then extended: its surrounding words are compared with those of the first
occurrence, its *source*. A window that differs from its source may still duplicate another later occurrence. That
holds if and only if both have the same diff against the source, so windows are grouped by diff. Hashes only generate
candidates: every removed word is verified by exact comparison, and occurrences are never compared all-to-all.

Almost every second word starts an anchor, too many for one row each. Instead, every word gets a global *position*, an
integer that sorts in corpus order and whose upper half identifies a *block* of a few megabytes of text. Positions are
shuffled in *packed rows* of arrays, whose ``to`` column is the destination block or hash bucket. Blocks and buckets
grow in number with the corpus, not in size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from zoneload.llm.text import DOC_KEY, WHITESPACE_WORD_PATTERN, select_keyed_texts
from zoneload.llm.tokens import (
    SPAN_REMOVAL_SCHEMA,
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    find_consecutive_runs,
    hash_windows,
)
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import materialize
from zoneload.operators.skew import salted_join
from zoneload.session import get_shuffle_partitions

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors often match where no full window does (e.g. one-line boilerplate), and each match must be extended.
_MIN_ANCHOR_WORDS = 12
# Source text is fetched in fixed-size tiles, so each tile is requested only once however many copies a document has.
_TILE_WORDS = 32
_BLOCK_BITS = 32
# One position is reserved for every two bytes of text, so a block holds about 4 MB.
_POSITIONS_PER_BLOCK = 1 << 21
# Padding at the start of a block, longer than any period, so that no window extends into the previous block.
_MARGIN_WORDS = 4 * _TILE_WORDS
# Target bytes of text per hash bucket and per sort task.
_BUCKET_BYTES = 16 << 20
_TASK_BYTES = 64 << 20
_BATCH_WORDS = 1 << 16


def drop_repeated_passages(docs: DataFrame, *, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that duplicates an earlier window.

    An earlier window starts in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Windows are matched against the original input, split on ASCII whitespace. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (``start`` and ``length`` in words) and ``clean_text``.

    Null text is treated as empty, and null ids sort last. Rows that share an id are ordered by text hash; if that
    matches too, they count as one document and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    period = max(
        (p for p in DIFFERENCE_COVERS if window_words - p + 1 >= _MIN_ANCHOR_WORDS),
        default=1,
    )
    texts = select_keyed_texts(docs)
    id_stats = texts.groupBy("doc_no").agg(
        count("*").alias("copies"), F.sum(octet_length("text")).alias("size")
    )
    n_duplicate_ids, n_bytes = id_stats.agg(
        count_if(col("copies") > 1), coalesce(F.sum("size"), lit(0))
    ).first()
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), n_bytes // _TASK_BYTES
    )
    n_buckets = max(2 * n_partitions, n_bytes // _BUCKET_BYTES)
    unique_docs = (
        first_per_group(texts, DOC_KEY, ["doc_id"])
        if n_duplicate_ids
        else texts.withColumn("text_hash", lit(0))
    )

    positioned_docs = materialize(_assign_word_positions(unique_docs, n_partitions))
    seeds = materialize(
        _build_seeds(
            _find_anchor_matches(positioned_docs, window_words, period, n_buckets),
            window_words,
            period,
        )
    )
    extended = materialize(
        _extend_seeds(
            _gather_block_texts(positioned_docs, seeds), seeds, window_words, n_buckets
        )
    )
    is_duplicate = col("differences").isNull()
    diff_duplicates = _find_duplicates_by_diff(
        extended.filter(~is_duplicate), window_words
    )
    cleaned = _remove_repeated_spans(
        positioned_docs,
        extended.filter(is_duplicate).drop("differences").unionByName(diff_duplicates),
    )
    if n_duplicate_ids:
        cleaned = texts.drop("text").join(cleaned.drop("doc_id"), DOC_KEY)
    return cleaned.drop(*DOC_KEY)


def _assign_word_positions(texts: DataFrame, n_partitions: int) -> DataFrame:
    """Add each text's ``block`` and the tile-aligned position of its ``first`` word, leaving a gap between texts."""
    blocks_per_partition = (1 << 63 - _BLOCK_BITS) // n_partitions

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            capacities = (
                (byte_lengths(batch["text"]) + 1) // 2 // _TILE_WORDS + 1
            ) * _TILE_WORDS
            blocks, offsets = np.divmod(
                next_offset + np.cumsum(capacities) - capacities, _POSITIONS_PER_BLOCK
            )
            blocks += batch["block"].to_numpy()
            next_offset += capacities.sum()
            position_columns = {
                "block": blocks,
                "first": (blocks << _BLOCK_BITS) + _MARGIN_WORDS + offsets,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | position_columns
            )

    sorted_texts = texts.repartitionByRange(
        n_partitions, *DOC_KEY
    ).sortWithinPartitions(*DOC_KEY)
    sorted_texts = sorted_texts.withColumn(
        "block", spark_partition_id().cast("long") * blocks_per_partition
    )
    return sorted_texts.mapInArrow(
        assign_positions, StructType(list(sorted_texts.schema)).add("first", "long")
    )


def _find_anchor_matches(
    positioned_docs: DataFrame, window_words: int, period: int, n_buckets: int
) -> DataFrame:
    """Return packed rows, keyed by block, mapping repeated anchors (``places``) to earlier occurrences (``sources``).

    The anchor length is the longest that fits in a window at any offset below the period. Only an anchor's first
    occurrence in each block is shuffled to its hash bucket, so a very common passage does not skew that bucket.
    The other occurrences in the block point to the first.
    """
    anchor_words = window_words - period + 1
    cover_mask = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(docs: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(docs["text"], WHITESPACE_WORD_PATTERN)
        starts = np.flatnonzero(
            cover_mask[words.places % period] & words.fits(anchor_words)
        )
        positions = docs["first"].to_numpy()[words.rows[starts]] + words.places[starts]
        return np.stack(
            [
                hash_windows(words.hashes(), starts, anchor_words).view(np.int64),
                positions,
            ]
        )

    def match_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = _bounds(batch["first"].to_numpy() >> _BLOCK_BITS)
            for docs in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                keys, positions = np.hstack(
                    [
                        hash_anchors(docs[chunk])
                        for chunk in iter_chunk_slices(byte_lengths(docs["text"]))
                    ]
                )
                first_indices, duplicates, sources = _split_first_occurrences(
                    keys, positions
                )
                yield _pack_shuffle_rows(
                    _assign_buckets(keys[first_indices], n_buckets),
                    keys=keys[first_indices],
                    places=positions[first_indices],
                )
                # Matches resolved within the block pass through a dedicated bucket with a negative id.
                yield _pack_shuffle_rows(
                    ~(duplicates >> _BLOCK_BITS), keys=sources, places=duplicates
                )

    def match_across_blocks(packed_rows: pa.Table) -> pa.Table:
        keys, positions = _numbers(packed_rows, "keys", "places")
        duplicates, sources = (
            (positions, keys)
            if packed_rows["to"][0].as_py() < 0
            else _split_first_occurrences(keys, positions)[1:]
        )
        return pa.table(
            _pack_shuffle_rows(
                duplicates >> _BLOCK_BITS, places=duplicates, sources=sources
            )
        )

    return (
        positioned_docs.select("first", "text")
        .mapInArrow(
            match_within_blocks, "to long, keys array<long>, places array<long>"
        )
        .groupBy("to")
        .applyInArrow(
            match_across_blocks, "to long, places array<long>, sources array<long>"
        )
    )


def _build_seeds(
    anchor_matches: DataFrame, window_words: int, period: int
) -> DataFrame:
    """Return the seeds of each ``block`` and the source ``tiles`` they need from other blocks.

    A seed is a span of words in which every window has an anchor at the same distance (shift) from its first occurrence.
    """

    def build_block_seeds(packed_rows: pa.Table) -> pa.Table:
        block, (positions, sources) = packed_rows["to"][0].as_py(), _numbers(
            packed_rows, "places", "sources"
        )
        positions, sources = _sort_by_key(positions, sources)
        source_indices = np.searchsorted(positions, sources)
        sources = np.where(
            positions[source_indices] == sources, sources[source_indices], sources
        )

        shifts, positions = _sort_by_key(positions - sources, positions)
        run_starts = np.flatnonzero(
            (np.diff(shifts, prepend=0) > 0) | (np.diff(positions, prepend=0) > period)
        )
        ends = np.maximum.reduceat(positions, run_starts) + window_words
        starts, ends, shifts = _sort_by_key(
            positions[run_starts] - period + 1, ends, shifts[run_starts]
        )

        first_tiles = (starts - shifts) // _TILE_WORDS
        last_tiles = (ends - 1 - shifts) // _TILE_WORDS
        tiles = (
            np.unique(_expand_ranges(first_tiles, last_tiles - first_tiles + 1))
            * _TILE_WORDS
        )
        tiles = tiles[tiles >> _BLOCK_BITS != block]
        arrays = {
            "places": starts,
            "lengths": ends - starts,
            "shifts": shifts,
            "tiles": tiles,
        }
        return pa.table(
            {"block": [block]}
            | {
                name: _to_list_array(values, [len(values)])
                for name, values in arrays.items()
            }
        )

    schema = "block long, places array<long>, lengths array<long>, shifts array<long>, tiles array<long>"
    return anchor_matches.groupBy("to").applyInArrow(build_block_seeds, schema)


def _gather_block_texts(positioned_docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each block's own texts and the tiles it needs from other blocks, with their ``first`` word positions."""

    def extract_tiles(docs: pa.Table, tile_keys: pa.Table) -> pa.Table:
        return pa.table(
            {
                "first": tile_keys["first"],
                "text": _WordPositionIndex(docs).tiles(tile_keys["first"].to_numpy()),
            }
        )

    local_texts = positioned_docs.select("block", "first", "text")
    tile_requests = seeds.select("block", explode("tiles").alias("first"))
    tile_keys = (
        tile_requests.select("first")
        .distinct()
        .withColumn("block", shiftright("first", _BLOCK_BITS))
    )
    tile_texts = (
        local_texts.groupBy("block")
        .cogroup(tile_keys.groupBy("block"))
        .applyInArrow(extract_tiles, "first long, text string")
    )
    return local_texts.unionByName(
        salted_join(tile_requests, materialize(tile_texts), ["first"], ["block"])
    )


def _extend_seeds(
    texts: DataFrame, seeds: DataFrame, window_words: int, n_buckets: int
) -> DataFrame:
    """Compare seeds with their sources and return the results as packed rows.

    Confirmed duplicates have ``lengths`` and are keyed by block. Unresolved windows have ``differences`` and are
    keyed by hash bucket.
    """

    def extend_block_seeds(block_texts: pa.Table, block_seeds: pa.Table) -> pa.Table:
        word_index, (positions, lengths, shifts) = _WordPositionIndex(
            block_texts
        ), _numbers(block_seeds, "places", "lengths", "shifts")
        results = [
            _compare_seed_windows(
                word_index,
                positions[chunk],
                lengths[chunk],
                shifts[chunk],
                window_words,
            )
            for chunk in iter_chunk_slices(lengths, _BATCH_WORDS)
        ]
        *numeric_parts, diffs = zip(*results)
        (matched, lengths, mismatched), diffs = map(
            np.concatenate, numeric_parts
        ), pa.concat_arrays(diffs)
        first_indices, diff_duplicates, _ = _split_first_occurrences(
            diffs.dictionary_encode().indices.to_numpy(), mismatched
        )

        duplicates, lengths = np.append(matched, diff_duplicates), np.append(
            lengths, np.full_like(diff_duplicates, window_words)
        )
        diffs = diffs.take(first_indices)
        hashes = np.fromiter(
            map(zlib.crc32, diffs.to_numpy(zero_copy_only=False)), np.int64
        )
        confirmed = _pack_shuffle_rows(
            duplicates >> _BLOCK_BITS, places=duplicates, lengths=lengths
        )
        unresolved = _pack_shuffle_rows(
            hashes % n_buckets, places=mismatched[first_indices], differences=diffs
        )
        return pa.concat_tables(
            [pa.table(confirmed), pa.table(unresolved)], promote_options="default"
        )

    schema = (
        "to long, places array<long>, lengths array<long>, differences array<binary>"
    )
    return (
        texts.groupBy("block")
        .cogroup(seeds.drop("tiles").groupBy("block"))
        .applyInArrow(extend_block_seeds, schema)
    )


def _compare_seed_windows(
    word_index: _WordPositionIndex,
    seed_starts: np.ndarray,
    lengths: np.ndarray,
    shifts: np.ndarray,
    window_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the positions and lengths of matching spans, then the positions and diffs of mismatched windows."""
    seed_ids = np.repeat(np.arange(len(seed_starts)), lengths)
    positions = _expand_ranges(seed_starts, lengths)
    sources = positions - shifts[seed_ids]
    seed_words = word_index.at(positions)
    word_differs = pc.not_equal(seed_words, word_index.at(sources)).fill_null(True)

    def any_in_window(flags: pa.Array, starts: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(flags.to_numpy(zero_copy_only=False)))
        return prefix_sums[starts + window_words] > prefix_sums[starts]

    windows = np.flatnonzero(
        positions + window_words <= (seed_starts + lengths)[seed_ids]
    )
    windows = windows[~any_in_window(seed_words.is_null(), windows)]
    has_mismatch = any_in_window(word_differs, windows)
    matched = windows[~has_mismatch]
    mismatched = windows[has_mismatch]
    # A window that matches any source is a confirmed duplicate and cannot be a first occurrence, so it needs no diff.
    mismatched = mismatched[~np.isin(positions[mismatched], positions[matched])]

    # A diff is the source position followed by the window, with the words that match the source blanked out.
    masked_words = pc.if_else(word_differs, seed_words, "").take(
        (mismatched[:, None] + np.arange(window_words)).ravel()
    )
    masked_texts = pc.ascii_rtrim(
        pc.binary_join(
            _to_list_array(masked_words, np.full_like(mismatched, window_words)), " "
        ),
        " ",
    )
    diffs = pc.binary_join_element_wise(
        pa.array(sources[mismatched]).cast(pa.string()), masked_texts, " "
    )
    span_starts, n_windows = find_consecutive_runs(matched, seed_ids)
    return (
        positions[span_starts],
        n_windows + window_words - 1,
        positions[mismatched],
        diffs.cast(pa.binary()),
    )


def _find_duplicates_by_diff(unresolved: DataFrame, window_words: int) -> DataFrame:
    """Return packed rows, keyed by block, of the windows that have the same source and diff as an earlier window."""

    def find_bucket_duplicates(packed_rows: pa.Table) -> pa.Table:
        keys = (
            _flatten_column(packed_rows, "differences")
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, duplicates, _ = _split_first_occurrences(
            keys, *_numbers(packed_rows, "places")
        )
        return pa.table(
            _pack_shuffle_rows(
                duplicates >> _BLOCK_BITS,
                places=duplicates,
                lengths=np.full_like(duplicates, window_words),
            )
        )

    return unresolved.groupBy("to").applyInArrow(
        find_bucket_duplicates, "to long, places array<long>, lengths array<long>"
    )


def _remove_repeated_spans(
    positioned_docs: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Remove ``duplicate_spans`` and return each document's id, key and :data:`SPAN_REMOVAL_SCHEMA` fields."""
    id_columns = ["doc_id", *DOC_KEY]

    def remove_block_spans(docs: pa.Table, packed_rows: pa.Table) -> pa.Table:
        docs, results = docs.sort_by("first"), []
        texts = docs["text"].combine_chunks()
        doc_starts = docs["first"].to_numpy()
        positions, lengths = _sort_by_key(*_numbers(packed_rows, "places", "lengths"))
        doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
        span_starts = positions - doc_starts[doc_indices]
        for chunk in iter_chunk_slices(byte_lengths(texts)):
            words = TokenizedTexts(texts[chunk], WHITESPACE_WORD_PATTERN)
            span_slice = slice(*np.searchsorted(doc_indices, [chunk.start, chunk.stop]))
            fields = words.without(
                words.firsts[doc_indices[span_slice] - chunk.start]
                + span_starts[span_slice],
                lengths[span_slice],
            )
            results.append(
                pa.table({name: docs[name][chunk] for name in id_columns} | fields)
            )
        return pa.concat_tables(results)

    schema = StructType(
        [
            *positioned_docs.select(*id_columns).schema,
            *StructType.fromDDL(SPAN_REMOVAL_SCHEMA),
        ]
    )
    return (
        positioned_docs.groupBy("block")
        .cogroup(duplicate_spans.groupBy("to"))
        .applyInArrow(remove_block_spans, schema)
    )


class _WordPositionIndex:
    """Word lookup by global position, built from a table of ``text`` values and their ``first`` word positions."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by("first")
        trimmed = pc.ascii_trim_whitespace(texts["text"].combine_chunks())
        word_lists = pc.ascii_split_whitespace(trimmed)
        self._firsts = texts["first"].to_numpy()
        self._words = word_lists.values
        self._offsets = word_lists.offsets.to_numpy()
        self._counts = np.diff(self._offsets) * (byte_lengths(trimmed) > 0)

    def at(self, positions: np.ndarray) -> pa.Array:
        """Return the word at each position, or null if there is none."""
        indices, n_remaining = self._locate(positions)
        return self._words.take(pa.array(indices, mask=n_remaining <= 0))

    def tiles(self, positions: np.ndarray) -> pa.Array:
        """Return the space-joined words of the tile starting at each position."""
        indices, n_remaining = self._locate(positions)
        lengths = np.clip(n_remaining, 0, _TILE_WORDS)
        return pc.binary_join(
            _to_list_array(self._words.take(_expand_ranges(indices, lengths)), lengths),
            " ",
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's word index and the number of words from there to the end of its text."""
        rows = np.searchsorted(self._firsts, positions, "right") - 1
        word_offsets = positions - self._firsts[rows]
        return self._offsets[rows] + word_offsets, np.where(
            rows < 0, 0, self._counts[rows] - word_offsets
        )


def _split_first_occurrences(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Separate the first occurrence of each key from its duplicates.

    Returns the indices of the first occurrences in key order, the positions of the duplicates, and the position
    of each duplicate's first occurrence.
    """
    order = np.argsort(keys)
    bounds = _bounds(keys[order])
    positions = positions[order]
    first_positions = np.repeat(
        np.minimum.reduceat(positions, bounds[:-1]), np.diff(bounds)
    )
    is_duplicate = positions > first_positions
    return order[~is_duplicate], positions[is_duplicate], first_positions[is_duplicate]


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so that sorted hashes are already in bucket order."""
    return ((hashes >> 32) + (1 << 31)) * n_buckets >> 32


def _pack_shuffle_rows(
    destinations: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return one row per destination (``to``), with its values from ``columns`` collected into arrays."""
    destinations, *sorted_columns = _sort_by_key(destinations, *columns.values())
    bounds = _bounds(destinations)
    arrays = {
        name: _to_list_array(values, np.diff(bounds))
        for name, values in zip(columns, sorted_columns)
    }
    return pa.record_batch({"to": destinations[bounds[:-1]]} | arrays)


def _flatten_column(packed_rows: pa.Table, name: str) -> pa.Array:
    return packed_rows[name].combine_chunks().flatten()


def _numbers(packed_rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [_flatten_column(packed_rows, name).to_numpy() for name in names]


def _sort_by_key(
    keys: np.ndarray, *arrays: pa.Array | np.ndarray
) -> list[pa.Array | np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return [values.take(order) for values in (keys, *arrays)]


def _bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(np.diff(values, prepend=~values[:1])), len(values))


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )

"""Vectorized tokenization, hashing and span removal on a task's Arrow batches, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPAN_REMOVAL_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, length: long>>, clean_text string"

# Bytes of text processed per chunk. Intermediate arrays take about twenty times as much memory.
_CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode the texts as UTF-8, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunk_slices(
    sizes: np.ndarray, target_size: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``target_size`` by at most one row."""
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    ).tolist()
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(fields: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_consecutive_runs(
    indices: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and length of each run of consecutive ``indices`` that share a value in ``group_ids``."""
    run_starts = np.flatnonzero(
        (np.diff(indices, prepend=-2) > 1)
        | (np.diff(group_ids[indices], prepend=-1) > 0)
    )
    return indices[run_starts], np.diff(run_starts, append=len(indices))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so that each output bit depends on every input bit."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch. Null texts have no words.

    ``pattern`` must be a repeated character class that treats all non-ASCII characters alike, so that it can be
    applied to UTF-8 bytes. With ``lower``, A-Z are lowercased. Word ``i`` is ``data[starts[i]:ends[i]]``, at word
    offset ``places[i]`` in text ``rows[i]``. Text ``r`` has ``counts[r]`` words, starting at word ``firsts[r]``.
    """

    def __init__(self, texts: pa.Array, pattern: str, lower: bool = False):
        # Separate the texts with spaces, and pad the end so that an eight-byte read is safe at any text position.
        self._original = b" ".join([b"", *encode_utf8(texts), b" " * 8])
        self._bounds = np.cumsum(np.append(1, byte_lengths(texts) + 1))
        self.data = self._original.lower() if lower else self._original
        word_byte_table = bytes(
            map(bool, map(re.compile(pattern).match, map(chr, range(256))))
        )
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.firsts = np.searchsorted(self.starts, self._bounds)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.places = np.arange(len(self.starts)) - self.firsts[self.rows]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte segments."""
        hashes = mix_bits(self.openings(8))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_segments = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_segments)
        segment_offsets = np.cumsum(n_extra_segments) - n_extra_segments
        segment_indices = (
            np.arange(len(word_indices))
            - np.repeat(segment_offsets, n_extra_segments)
            + 1
        )
        starts = self.starts[word_indices] + 8 * segment_indices
        segments = self._numbers(
            starts, np.minimum(self.ends[word_indices] - starts, 8)
        )
        hashes[long_words] += np.add.reduceat(
            mix_bits(segments + segment_indices.astype(np.uint64) * _HASH_MULTIPLIER),
            segment_offsets,
        )
        return hashes

    def openings(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of up to ``n_bytes`` bytes (at most eight) as an integer."""
        return self._numbers(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words at which a window of ``length`` words can start without overrunning the text."""
        return self.places + length <= self.counts[self.rows]

    def window(self, first_word: int, length: int) -> bytes:
        """Return the words of a window, joined by spaces."""
        starts, ends = (
            offsets[first_word : first_word + length].tolist()
            for offsets in (self.starts, self.ends)
        )
        return b" ".join([self.data[start:end] for start, end in zip(starts, ends)])

    def without(
        self, window_starts: np.ndarray, lengths: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Remove the given windows, which may overlap, and return each text's :data:`SPAN_REMOVAL_SCHEMA` fields.

        Removing a word also removes the separator between it and the next word. All other text is preserved verbatim.
        """
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self.starts) + 1)
            for bounds in (window_starts, window_starts + lengths)
        )
        removed_words = np.flatnonzero(np.cumsum(start_counts - end_counts))
        first_words, span_lengths = find_consecutive_runs(removed_words, self.rows)
        rows = self.rows[first_words]
        last_words = first_words + span_lengths - 1
        n_rows = len(self.counts)
        at_text_end = last_words + 1 == self.firsts[rows + 1]
        starts = self.starts[first_words]
        ends = np.where(
            at_text_end, self.ends[last_words], self.starts[last_words + ~at_text_end]
        )

        fragments: list[list[bytes]] = [[] for _ in range(n_rows)]
        cursors = self._bounds[:-1].tolist()
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            fragments[row].append(self._original[cursors[row] : start])
            cursors[row] = end
        suffixes = (
            self._original[start : end - 1]
            for start, end in zip(cursors, self._bounds[1:].tolist())
        )
        return {
            "n_words": self.counts,
            "n_removed": np.bincount(self.rows[removed_words], minlength=n_rows),
            "spans": group_values_by_row(
                rows,
                to_struct_array(
                    {"start": self.places[first_words], "length": span_lengths}
                ),
                n_rows,
            ),
            "clean_text": pa.array(
                [
                    b"".join([*row_fragments, suffix])
                    for row_fragments, suffix in zip(fragments, suffixes)
                ],
                pa.string(),
            ),
        }

    def _numbers(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[n_bytes]


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a polynomial hash of the window of ``length`` words at each index in ``starts``."""
    window_hashes = word_hashes[starts]
    for offset in range(1, length):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += word_hashes[offset:][starts]
    return window_hashes


def remove_word_spans(
    text: Column, spans: Column, pattern: str, lower: bool = False
) -> Column:
    """Remove ``spans`` (``start`` and ``length`` in words) from the text and return a :data:`SPAN_REMOVAL_SCHEMA` struct."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(byte_lengths(texts)):
            words, chunk_spans = (
                TokenizedTexts(texts[chunk], pattern, lower),
                span_lists[chunk],
            )
            starts, lengths = (
                pc.struct_field(chunk_spans.flatten(), name).to_numpy()
                for name in ("start", "length")
            )
            text_offsets = np.repeat(
                words.firsts[:-1], chunk_spans.value_lengths().fill_null(0).to_numpy()
            )
            results.append(
                to_struct_array(words.without(text_offsets + starts, lengths))
            )
        return pa.concat_arrays(results)

    return arrow_udf(remove_spans, SPAN_REMOVAL_SCHEMA)(text, spans)

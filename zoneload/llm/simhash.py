"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys to bucket similar fingerprints.

A fingerprint is split into three segments. A bucket key combines a codeword near one segment, which tolerates two
bit errors there, with about 21 other bits that must match exactly. Three bit errors can be distributed in two ways:

- Some segment has no errors. Then one such segment is followed, cyclically, by a segment with at most two.
- Each segment has one error. Then one half of the second segment and one half of the third are error-free.

This gives seven key types and about 37 keys per fingerprint, and finds every pair within Hamming distance 3.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from zoneload.llm.golay import with_nearby_codewords
from zoneload.llm.text import DOC_KEY, doc_key_columns, text_or_empty
from zoneload.llm.tokens import byte_lengths, iter_chunk_slices, encode_utf8
from zoneload.operators.components import connected_components
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import materialize
from zoneload.operators.skew import salted_join

MAX_DISTANCE = 3
_SEED = 42
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in over half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than ``shingle_words`` forms a
    single shingle. Text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = (
            content
            for chunk in iter_chunk_slices(byte_lengths(texts))
            for content in encode_utf8(texts[chunk])
        )
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, contents)), np.int64)
        )

    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return arrow_udf(fingerprint_batch, "long")(text)


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per row of ``docs``: ``doc_id``, the document key, the ``fingerprint``, the group's smallest ID as
    ``component_id``, and whether it is the group's ``first`` document. Null text is treated as empty and grouped like
    any other text. Null IDs sort last, so ``component_id`` is null only if every ID in the group is null. Rows that
    share an ID are grouped independently by their text. Other columns are ignored, and empty input produces empty
    output.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            *doc_key_columns(),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    # Collapse identical fingerprints into one node so that duplicates do not add to the search cost.
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("leader")
        )
    )
    roots = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    linked_nodes = materialize(nodes.join(roots, "fingerprint"))
    node_leaders = nodes.select(col("fingerprint").alias("root"), "leader")
    members = linked_nodes.select("root", "leader").unionByName(node_leaders)
    leaders = members.groupBy("root").agg(F.min("leader").alias("leader"))
    root_leaders = leaders.withColumnRenamed("root", "fingerprint").join(
        linked_nodes, "fingerprint", "anti"
    )
    linked_leaders = salted_join(
        linked_nodes.drop("leader"), leaders, ["root"], ["fingerprint"]
    ).drop("root")
    return salted_join(
        fingerprints, root_leaders.unionByName(linked_leaders), ["fingerprint"], DOC_KEY
    ).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (struct(*DOC_KEY, "doc_id") == col("leader")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all columns, for the first document in each :func:`group_near_duplicates` group."""
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    distinct_docs = first_per_group(
        docs.select(*doc_key_columns(), struct("*").alias("row")),
        DOC_KEY,
        ["row.doc_id"],
    )
    return distinct_docs.join(
        groups.filter("first").select(*DOC_KEY).distinct(), DOC_KEY, "semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, largest_bucket: int = 1024
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance`` bits.

    Fingerprints that share a bucket key are compared in one task, which emits fewer edges than it receives
    fingerprints. Buckets larger than ``largest_bucket`` are first split repeatedly until they fit, without losing
    any matching pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    if largest_bucket < 2**max_distance:
        raise ValueError(f"largest_bucket must be at least {2**max_distance}")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                pair
                for members in batch["members"]
                for pair in _build_spanning_forest(members.as_py(), max_distance)
            )
            edges = np.fromiter(pairs, np.dtype((np.int64, 2)))
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    keys = _build_golay_keys(fingerprints)
    buckets = []
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        bucket_stats = keys.groupBy("key").agg(
            count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized_buckets = materialize(
            bucket_stats.filter(col("size") > largest_bucket).drop("size")
        )
        if not (n_oversized := oversized_buckets.count()):
            break
        oversized_buckets = broadcast_if_small(oversized_buckets, 16 * n_oversized)
        buckets.append(keys.join(oversized_buckets, "key", "anti"))
        keys = materialize(
            _split_oversized_buckets(keys.join(oversized_buckets, "key"), max_distance)
        )
    return (
        reduce(DataFrame.unionByName, buckets, keys)
        .groupBy("key")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(generate_edges, "one long, other long")
    )


def _build_bitmask(*bit_ranges: range) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(
        -(1 << bit) if bit == 63 else 1 << bit for bits in bit_ranges for bit in bits
    )


def _build_golay_keys(fingerprints: DataFrame) -> DataFrame:
    halves = [
        (bits[: len(bits) // 2], bits[len(bits) // 2 :]) for bits in _SEGMENTS[1:]
    ]
    exact_match_masks = [
        [_build_bitmask(_SEGMENTS[i - 1])] for i in range(len(_SEGMENTS))
    ]
    exact_match_masks[0] += [_build_bitmask(*pair) for pair in product(*halves)]
    fingerprint = col("fingerprint")
    mask = col("mask")
    segments = (
        struct(
            shiftrightunsigned(
                fingerprint.bitwiseAND(_build_bitmask(bits)), bits.start
            ).alias("segment"),
            lit(masks).cast("array<long>").alias("masks"),
        )
        for bits, masks in zip(_SEGMENTS, exact_match_masks)
    )
    return (
        with_nearby_codewords(
            fingerprints.select(fingerprint, inline(array(*segments))), col("segment")
        )
        .withColumn("mask", explode("masks"))
        .select(
            xxhash64(mask, "codeword", fingerprint.bitwiseAND(mask)).alias("key"),
            fingerprint,
        )
    )


def _split_oversized_buckets(
    oversized_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Split each bucket's varying bits round-robin into ``max_distance + 1`` bands and emit a new key per band.

    By the pigeonhole principle, any pair within ``max_distance`` bits matches exactly in at least one band.
    """
    n_bands = max_distance + 1
    single_bit_masks = lit(
        [_build_bitmask(range(bit, bit + 1)) for bit in range(64)]
    ).cast("array<long>")
    varying_bits = F.filter(
        single_bit_masks, lambda bit: col("varying").bitwiseAND(bit) != 0
    )
    band_bits = F.filter(
        varying_bits, lambda _, position: position % n_bands == col("hand")
    )
    mask = aggregate(
        band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    return oversized_buckets.withColumn(
        "hand", explode(lit(list(range(n_bands))))
    ).select(
        xxhash64("key", "hand", col("fingerprint").bitwiseAND(mask)).alias("key"),
        "fingerprint",
    )


def _build_spanning_forest(
    fingerprints: Sequence[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between fingerprints within ``max_distance`` bits, skipping visited nodes."""
    unvisited = set(fingerprints)
    while unvisited:
        frontier = [unvisited.pop()]
        while frontier and unvisited:
            node = frontier.pop()
            neighbors = [
                candidate
                for candidate in unvisited
                if ((node ^ candidate) & (2**64 - 1)).bit_count() <= max_distance
            ]
            unvisited.difference_update(neighbors)
            frontier += neighbors
            yield from zip(repeat(node), neighbors)

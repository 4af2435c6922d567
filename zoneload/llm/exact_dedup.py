"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are hash-partitioned by text into buckets, which Spark's shuffle writes to disk. Each bucket within the size
limit is deduplicated in an open-addressing hash table that compares full texts, so hash collisions are harmless.

An oversized bucket may contain many copies of one text, which rehashing cannot split. It is therefore pre-aggregated
in parallel, in chunks that fit the hash table, and spilled to the shared directory. One representative per text and
chunk is then repartitioned with a new hash, recursively, until every bucket fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from zoneload.llm.text import text_or_empty
from zoneload.llm.tokens import iter_chunk_slices, encode_utf8
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.reuse import materialize
from zoneload.session import get_shuffle_partitions

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")
# Lower and upper bounds on hash table capacity in records, regardless of text length.
_FEWEST_RECORDS, _MOST_RECORDS = 8, 1024


def group_exact_duplicates(
    docs: DataFrame, *, table_bytes: int = 16 << 20
) -> DataFrame:
    """Annotate each row with its duplicate ``group_size``, the ``keep_id`` of the retained row, and a ``kept`` flag.

    Among rows with identical text, the one with the largest ``doc_id`` is kept. Null text is treated as empty, and
    null ids rank last. Tied rows, such as full duplicates, are all counted and exactly one is kept. Other columns are
    preserved unless an output column replaces them. Empty input produces empty output.

    ``table_bytes`` is the text capacity of each hash table. A table can always hold eight records, even if larger.
    """
    if table_bytes < _FEWEST_RECORDS:
        raise ValueError(f"table_bytes must be at least {_FEWEST_RECORDS}")
    input_df = docs.drop(*_DEDUP_COLUMNS)
    records = input_df.select(
        struct("*").alias("row"), lit(1).cast("long").alias("copies")
    )
    return _partition_and_group(records, table_bytes, level=0).select(
        "row.*", *_DEDUP_COLUMNS
    )


def _partition_and_group(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Recursively partition records and mark duplicates. Each record's ``row`` represents ``copies`` input rows."""
    text = text_or_empty("row.text")
    min_bytes = lit(max(1, table_bytes // _MOST_RECORDS))
    max_bytes = lit(table_bytes // _FEWEST_RECORDS)
    clamped_bytes = greatest(min_bytes, least(octet_length(text), max_bytes))
    records = records.withColumns(
        {"hash": xxhash64(lit(level), text), "load": clamped_bytes}
    )

    # Give each task the same number of buckets. Size them at half the table capacity so that few overflow by chance.
    sizes_df = materialize(records.select("hash", "load"))
    n_partitions = get_shuffle_partitions(records.sparkSession)
    n_buckets = n_partitions * math.ceil(
        2 * (sizes_df.agg(F.sum("load")).first()[0] or 1) / table_bytes / n_partitions
    )
    bucket = pmod("hash", lit(n_buckets)).cast("int").alias("bucket")
    n_slices = ceil(2 * F.sum("load") / table_bytes).alias("slices")
    oversized_df = materialize(
        sizes_df.groupBy(bucket).agg(n_slices).filter(col("slices") > 2)
    )
    n_oversized = oversized_df.count()

    records = records.select("*", bucket)
    if not n_oversized:
        return _group_within_buckets(records)
    oversized_df = broadcast_if_small(oversized_df, 16 * n_oversized)
    spilled_df = materialize(
        _group_within_batches(records.join(oversized_df, "bucket"), table_bytes)
    )
    representatives_df = spilled_df.filter("kept").select(
        struct("row.doc_id", "row.text", "task", "entry").alias("row"),
        col("group_size").alias("copies"),
    )
    merged_df = _partition_and_group(representatives_df, table_bytes, level + 1).select(
        "row.task", "row.entry", *_DEDUP_COLUMNS
    )
    overflow_df = (
        spilled_df.select("row", "task", "entry", col("kept").alias("stands_in"))
        .join(merged_df, ["task", "entry"])
        .withColumn("kept", col("kept") & col("stands_in"))
    )
    return _group_within_buckets(
        records.join(oversized_df, "bucket", "anti")
    ).unionByName(overflow_df.select("row", *_DEDUP_COLUMNS))


def _group_within_buckets(records: DataFrame) -> DataFrame:
    partitioned_df = records.repartitionById(
        get_shuffle_partitions(records.sparkSession), "bucket"
    )
    return (
        partitioned_df.groupBy("bucket")
        .applyInArrow(_mark_duplicates, _build_dedup_schema(records))
        .drop("entry")
    )


def _group_within_batches(records: DataFrame, table_bytes: int) -> DataFrame:
    """Mark duplicates within each chunk that fits a hash table. ``task`` and ``entry`` identify each local group."""

    def mark_chunk_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["load"].to_numpy().astype(np.int64), table_bytes
            ):
                marked = _mark_duplicates(pa.table(batch[chunk]))
                yield from marked.set_column(
                    0, "entry", pc.add(marked["entry"], row_offset)
                ).to_batches()
                row_offset += len(marked)

    slice_no = pmod(xxhash64("row.doc_id", spark_partition_id()), col("slices"))
    return (
        records.withColumn("slice_no", slice_no)
        .repartition("bucket", "slice_no")
        .sortWithinPartitions("hash")
        .mapInArrow(mark_chunk_duplicates, _build_dedup_schema(records))
        .withColumn("task", spark_partition_id())
    )


def _build_dedup_schema(records: DataFrame) -> StructType:
    row_type = records.schema["row"].dataType
    schema = (
        StructType()
        .add("entry", "long")
        .add("row", row_type)
        .add("keep_id", row_type["doc_id"].dataType)
    )
    return schema.add("group_size", "long").add("kept", "boolean")


def _mark_duplicates(records: pa.Table) -> pa.Table:
    """Mark duplicates after sorting by ``doc_id`` descending, so the first occurrence of each text is the one kept."""
    records = records.take(
        pc.array_sort_indices(
            pc.struct_field(records["row"], "doc_id"), order="descending"
        )
    )
    ids, texts = (pc.struct_field(records["row"], name) for name in ("doc_id", "text"))
    first_indices = np.array(
        find_first_occurrences(encode_utf8(texts), records["hash"].to_pylist())
    )
    group_sizes = np.bincount(first_indices, records["copies"].to_numpy()).astype(
        np.int64
    )
    dedup_values = (
        ids.take(first_indices),
        group_sizes[first_indices],
        first_indices == np.arange(len(first_indices)),
    )
    return pa.table(
        {"entry": first_indices, "row": records["row"]}
        | dict(zip(_DEDUP_COLUMNS, dedup_values))
    )


def find_first_occurrences(texts: Sequence[bytes], hashes: Sequence[int]) -> list[int]:
    """Return the index of each text's first occurrence, using linear probing with a load factor of at most 0.5."""
    slots: list[int | None] = [None] * (2 * len(texts))
    first_indices = []
    for index, (text, text_hash) in enumerate(zip(texts, hashes)):
        # Hashes in a bucket are equal modulo the bucket count, so derive the slot from the upper 32 bits.
        slot = (text_hash >> 32) % len(slots)
        while slots[slot] is not None and texts[slots[slot]] != text:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices

"""Checksums for verifying that formatted conversations preserve their turns and loss mask."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneload.llm.chatml import parse, unescape

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 10_000


def digest_conversations(examples_df: DataFrame) -> DataFrame:
    """Compute one digest row per ``conv_id``, using only the text and spans of its ChatML examples.

    ``turns_sha256`` hashes each of the ``n_turns`` turns as role, newline, text, newline. ``loss_sha256`` hashes the
    ``loss_chars`` unescaped characters selected by the loss mask. Digests are order-dependent, so all parts of a
    split conversation are streamed through a single task in batches.
    """
    schema = StructType(
        [examples_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            {"conv_id": key, **_compute_digests(group)}
            for key, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    sorted_parts_df = (
        examples_df.where("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part_no")
    )
    return (
        examples_df.where(~col("split"))
        .unionByName(sorted_parts_df)
        .mapInArrow(digest_partition, schema)
    )


def _compute_digests(parts: Iterable[Mapping]) -> dict[str, int | str]:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for turn in parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{turn['role']}\n{turn['content']}\n".encode())
        for span in part["spans"]:
            if span["in_loss"]:
                loss_text = unescape(
                    part["text"][span["content_start"] : span["content_end"]]
                )
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

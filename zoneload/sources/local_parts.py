"""Write many small part files to a mounted file system directly from executor tasks.

Without Hadoop's native library, Spark's writers spawn a ``chmod`` process for each local folder and file, and the job
commit then renames the folders serially. For files of a few kilobytes, this overhead far exceeds the write time.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zoneload.operators.reuse import materialize

# Characters that Spark escapes as ``%XX`` in partition directory names.
PATH_ESCAPE_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_local_parts(
    lines: DataFrame, out_dir: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write the ``line`` values of each chunk (``piece``) to one ``.csv`` file in Hive-style partition directories.

    Within a task, the rows of a chunk must be contiguous and sorted. Files are published by atomic rename, and a
    retried task reuses the same file names. Directories with content that predates this write are skipped, and
    their ``partition_by`` values are returned, one row per skipped chunk.
    """
    write_id = uuid.uuid4().hex
    schema = pa.schema(dict.fromkeys(partition_by, pa.string()))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = TaskContext.get().taskAttemptId()
        runs = (run for batch in batches for run in _group_consecutive_lines(batch))
        for (*values, chunk_id), chunk_runs in groupby(runs, lambda run: run[0]):
            partition_dir = os.path.join(
                out_dir, *map(_partition_dir_name, partition_by, values)
            )
            if not _claim_directory(partition_dir, write_id):
                yield pa.record_batch([[value] for value in values], schema=schema)
                continue
            temp_path = f"{partition_dir}/.{attempt_id}-{write_id}"
            with open(temp_path, "wb") as file:
                file.writelines(text for _, text in chunk_runs)
            os.replace(
                temp_path,
                f"{partition_dir}/part-{chunk_id:06d}-{partition_id:05d}-{write_id}.csv",
            )

    skipped_schema = ", ".join(f"{name} string" for name in partition_by)
    return materialize(
        lines.select(*partition_by, "piece", "line").mapInArrow(
            write_batches, skipped_schema
        )
    )


def _group_consecutive_lines(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bytes]]:
    """Return (key, joined lines) for each run of rows with the same key, which is every column except the last."""
    *key_columns, lines = batch.columns
    key_codes = [
        key.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in key_columns
    ]
    run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
    run_keys = zip(*(key.take(run_starts).to_pylist() for key in key_columns))
    runs = np.split(lines.cast(pa.large_binary()).to_numpy(False), run_starts[1:])
    return zip(run_keys, (b"\n".join(run) + b"\n" for run in runs))


def _claim_directory(path: str, write_id: str) -> bool:
    """Create the directory if needed and return whether it holds only this write's files. Tasks may share it."""
    try:
        os.makedirs(path)
    except FileExistsError:
        return all(write_id in name for name in os.listdir(path))
    return True


def _partition_dir_name(column: str, value: str | None) -> str:
    escaped = re.sub(
        PATH_ESCAPE_PATTERN,
        lambda match: f"%{ord(match[0]):02X}",
        value or _HIVE_DEFAULT_PARTITION,
    )
    return f"{column}={escaped}"

"""Find the unprocessed input of an incremental job and split it into batches.

Progress is tracked by recording which files, uploads or issues were applied, never by a timestamp or ID high-water
mark. Late-arriving input is therefore always processed, regardless of its timestamps.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from zoneload.errors import InputChangedError
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.reuse import materialize
from zoneload.sources.folders import limit_listing_tasks, escape_glob
from zoneload.sources.tables import list_feed_files, read_feed_files
from zoneload.sources.versioned import AppendTable


def spans(first: int, last: int, num_batches: int) -> list[tuple[int, int]]:
    """Split an integer range evenly into at most ``num_batches`` inclusive ``(start, end)`` ranges."""
    if num_batches < 1:
        raise ValueError(f"at least one batch is needed, not {num_batches}")
    ends = sorted(
        {
            first + (last - first) * (batch + 1) // num_batches
            for batch in range(num_batches)
        }
    )
    return list(zip([first, *(end + 1 for end in ends)], ends)) if first <= last else []


def get_pending_batches(
    df: DataFrame, ledger: AppendTable, key: str, order: Column, num_batches: int
) -> list[DataFrame]:
    """Return the rows whose ``key`` is not in the ledger, batched by ranges of the integer column ``order``.

    Only those two columns are read to find pending rows. Each batch pushes its key range down to the scan, so row
    groups of earlier input are skipped.
    """
    pending = materialize(
        df.select(key, order.alias("order")).join(ledger.read(), key, "anti")
    )
    first, last, pending_count = pending.agg(
        F.min("order"), F.max("order"), count("*")
    ).first()
    batch_dfs = []
    for bounds in spans(first, last, num_batches) if pending_count else ():
        keys = pending.filter(col("order").between(*bounds)).select(key)
        min_key, max_key, key_count = keys.agg(
            F.min(key), F.max(key), count("*")
        ).first()
        if key_count:
            in_range = df.filter(col(key).between(min_key, max_key))
            batch_dfs.append(
                in_range.join(broadcast_if_small(keys, 8 * key_count), key, "semi")
            )
    return batch_dfs


class DeliveryBacklog:
    """Numbered batches of feed rows, each covering a ``received_at`` range of the table files discovered by one run.

    The batch plan is persisted before any batch is yielded, so a restart sees the same batches and batch numbers.
    Table files may be added at any time and expired once applied, but not rewritten.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self._spark, self._data_dir = spark, data_dir
        self._plan = AppendTable(
            spark,
            path,
            "batch_no long, first long, last long, file string, length long",
        )

    def batches_after(
        self, last_applied: int | None, num_batches: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Split new files into at most ``num_batches`` batches, then yield every batch after ``last_applied``."""
        self._plan_new_files(num_batches)
        pending = self._plan.read().filter(col("batch_no") > (last_applied or 0))
        # Safe to collect: one name per new file is no larger than the file listing that any scan of them holds.
        for batch in sorted(
            pending.groupBy("batch_no", "first", "last")
            .agg(collect_list("file"))
            .collect()
        ):
            batch_no, *bounds, files = batch
            in_range = col("received_at").between(
                *(timestamp_micros(lit(bound)) for bound in bounds)
            )
            yield batch_no, self._rows_of(files).filter(in_range)

    def _plan_new_files(self, num_batches: int) -> None:
        known_files = (
            self._plan.read().groupBy("file").agg(F.max("length").alias("known_length"))
        )
        current_files = list_feed_files(self._spark, self._data_dir).join(
            known_files, "file", "left"
        )
        unplanned = materialize(
            current_files.filter(~col("length").eqNullSafe(col("known_length")))
        )
        files = unplanned.collect()
        if rewritten := [
            entry.file for entry in files if entry.known_length is not None
        ]:
            raise InputChangedError(
                f"{rewritten[0]} has changed since it was applied; start a new output folder"
            )
        if not files:
            return
        micros = unix_micros("received_at")
        first, last = (
            self._rows_of([entry.file for entry in files])
            .agg(F.min(micros), F.max(micros))
            .first()
        )
        ranges = list(
            enumerate(
                spans(first or 0, last or 0, num_batches), (self._plan.mark() or 0) + 1
            )
        )
        structs = (
            struct(*(lit(value).cast("long") for value in (batch_no, *bounds)))
            for batch_no, bounds in ranges
        )
        plan_rows = unplanned.select(
            inline(array(*structs)).alias("batch_no", "first", "last"), "file", "length"
        )
        self._plan.append(ranges[-1][0], plan_rows)

    def _rows_of(self, files: list[str]) -> DataFrame:
        with limit_listing_tasks(self._spark):
            return read_feed_files(
                self._spark,
                [f"{self._data_dir}/{escape_glob(unquote(file))}" for file in files],
            )

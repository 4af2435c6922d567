"""Helpers to start and await streaming queries and upsert their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zoneload.operators.reuse import materialize
from zoneload.sources.versioned import VersionedTable


def start(
    writer: DataStreamWriter, out_dir: str, checkpoint_name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints alongside its output, under ``checkpoint_name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/progress/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_batch(
    table: VersionedTable, keys: Sequence[str], changed: DataFrame, batch_id: int
) -> None:
    """Upsert the changed rows of a streaming aggregation, once per micro-batch."""
    # Spark only commits aggregation state when the output is consumed, so materialize even a replayed batch.
    table.upsert(batch_id, materialize(changed), keys)

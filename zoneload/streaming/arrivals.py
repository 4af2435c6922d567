"""Streaming file source for the raw rows of the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from zoneload.config import FEEDS
from zoneload.sources.tables import (
    FEED_TABLES,
    normalize_feed_columns,
    feed_schema,
    list_feed_files,
    table_path,
)

# Commit a large backlog in micro-batches of this size, so that a failure does not lose all progress.
BYTES_PER_BATCH = 1 << 40


def stream_feed_rows(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Stream the three feed tables with the same schema as :func:`~zoneload.sources.tables.read_feed_rows`.

    Micro-batches are capped at :data:`BYTES_PER_BATCH`. An initial backlog within that limit is split into at least
    ``batches`` micro-batches, provided there are enough files.
    """
    rate_limit = {"maxBytesPerTrigger": BYTES_PER_BATCH}
    if batches > 1:
        n_files, n_bytes = (
            list_feed_files(spark, data_dir).agg(count("*"), F.sum("length")).first()
        )
        if n_files and n_bytes <= BYTES_PER_BATCH:
            rate_limit = {"maxFilesPerTrigger": max(n_files // batches, 1)}
    reader = spark.readStream.schema(feed_schema(*FEEDS)).options(
        maxFileAge="36500d", **rate_limit
    )
    return normalize_feed_columns(
        reader.parquet(table_path(data_dir, "{" + ",".join(FEED_TABLES) + "}"))
    )

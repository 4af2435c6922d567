"""Crash-safe Parquet tables that are updated through atomic batch commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from zoneload.operators.reuse import materialize
from zoneload.session import session_setting
from zoneload.sources.folders import Folder, Journal, limit_listing_tasks
from zoneload.sources.tables import empty_table

Partitions = Sequence[str] | None


def _parse_commit_marker(commit: str) -> int | None:
    batch_id = commit.partition("_")[2]
    return int(batch_id) if batch_id else None


class _CommitLogTable:
    """Base class for tables where each write goes to new folders and is visible only once it is in the commit log.

    Readers never see a partial batch, and no data is overwritten or deleted. A commit may carry a ``batch_id``,
    which can be any monotonically increasing number, to make replays idempotent.

    With a non-null ``partition_expr``, such as a day or month, the layout is ``part=<value>/commit=<id>``. A batch
    then lists, reads and writes only the partitions that it specifies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition = (
            None if partition_expr is None else partition_expr.cast("string")
        )
        self._journal = Journal(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return bool(self._journal.notes())

    def mark(self) -> int | None:
        """Return the high-water mark (the batch ID of the latest commit), or None before the first batch."""
        commits = self._journal.notes()
        return _parse_commit_marker(commits[-1]) if commits else None

    def has_applied(self, batch_id: int | None) -> bool:
        return (
            batch_id is not None
            and (last_batch_id := self.mark()) is not None
            and batch_id <= last_batch_id
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. They are date-based, so the result stays small."""
        return rows.agg(collect_set(self._partition)).first()[0]

    def _commit(
        self,
        rows: DataFrame,
        batch_id: int | None,
        replaced: Partitions = None,
        rebalance: bool = True,
    ) -> None:
        commit = (
            uuid.uuid4().hex if batch_id is None else f"{uuid.uuid4().hex}_{batch_id}"
        )
        rows = rows.to(self._read([]).schema)
        if self._partition is None:
            rows.write.parquet(f"{self._folder.path}/commit={commit}")
        else:
            output_rows = rows.withColumns(
                {"part": self._partition, "commit": lit(commit)}
            )
            if rebalance:
                output_rows = output_rows.hint("rebalance", "part")
            # Opening a file costs more than writing to it, so spread even a small batch across all cores.
            with session_setting(
                rows.sparkSession,
                "spark.sql.adaptive.coalescePartitions.minPartitionSize",
                "1k",
            ):
                output_rows.write.mode("append").partitionBy("part", "commit").parquet(
                    self._folder.path
                )
        # A partition that becomes empty still needs a new version.
        for partition in replaced or ():
            self._folder.child(f"part={partition}/commit={commit}").create()
        self._journal.append(commit)

    def _commits(self, partitions: Partitions) -> dict[str, list[str]]:
        """Map each partition to its completed commits, oldest first, omitting partitions that have none."""
        commit_order = {
            commit: position for position, commit in enumerate(self._journal.notes())
        }
        if not commit_order or self._partition is None:
            return {"": list(commit_order)} if commit_order else {}
        if partitions is None:
            partitions = [
                name.removeprefix("part=")
                for name in self._folder.names()
                if name.startswith("part=")
            ]
        commits_by_partition = {}
        for partition in partitions:
            written = (
                name.removeprefix("commit=")
                for name in self._folder.child(f"part={partition}").names()
            )
            if committed := commit_order.keys() & written:
                commits_by_partition[partition] = sorted(
                    committed, key=commit_order.get
                )
        return commits_by_partition

    def _read(self, versions: Sequence[tuple[str, str]]) -> DataFrame:
        if not versions:
            return empty_table(self._spark, self._schema)
        paths = (
            f"{self._folder.path}{part and f'/part={part}'}/commit={commit}"
            for part, commit in versions
        )
        with limit_listing_tasks(self._spark):
            return self._spark.read.schema(self._schema).parquet(*paths)


class VersionedTable(_CommitLogTable):
    """A copy-on-write aggregate table: each batch writes a new version of the partitions that it changes."""

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the latest committed version of the given partitions (all by default)."""
        return self._read(
            [
                (partition, commits[-1])
                for partition, commits in self._commits(partitions).items()
            ]
        )

    def changed_since(self, batch_id: int) -> list[str]:
        """Return the partitions written by batches after ``batch_id``."""
        return [
            partition
            for partition, commits in self._commits(None).items()
            if _parse_commit_marker(commits[-1]) > batch_id
        ]

    def initialise(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already exists."""
        if not self.exists():
            self._commit(rows, None)

    def update(
        self,
        batch_id: int | None,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
    ) -> None:
        """Replace the partitions' rows with ``transform(rows)``, unless the batch has already been applied."""
        if not self.has_applied(batch_id):
            self._commit(transform(self.read(partitions)), batch_id, partitions)

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        keys: Sequence[str],
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Merge ``rows`` into the existing aggregates of a partitioned table, reading the input only once.

        ``agg_funcs`` maps each non-key column to a function, such as sum, that can re-aggregate its own results.
        """

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            )

        if not self.has_applied(batch_id):
            increments = materialize(aggregate_by_key(rows))
            self.update(
                batch_id,
                lambda existing: aggregate_by_key(existing.unionByName(increments)),
                self.partitions_of(increments),
            )

    def upsert(self, batch_id: int, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert already materialised ``rows`` into a partitioned table, matching on ``keys``."""

        def apply_upsert(existing: DataFrame) -> DataFrame:
            return existing.join(rows, list(keys), "anti").unionByName(
                rows.select(existing.columns)
            )

        self.update(batch_id, apply_upsert, self.partitions_of(rows))


class AppendTable(_CommitLogTable):
    """An append-only table with exactly-once batch writes."""

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read all committed rows in the given partitions (all by default)."""
        return self._read(
            [
                (part, commit)
                for part, commits in self._commits(partitions).items()
                for commit in commits
            ]
        )

    def append(
        self, batch_id: int | None, rows: DataFrame, rebalance: bool = True
    ) -> None:
        """Append ``rows``, unless the batch has already been applied.

        Pass ``rebalance=False`` if the rows are already evenly distributed. This avoids a shuffle, but each task then
        writes a file to every partition for which it has rows.
        """
        if not self.has_applied(batch_id):
            self._commit(rows, batch_id, rebalance=rebalance)

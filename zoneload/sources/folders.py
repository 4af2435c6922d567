"""File system helpers that use the Spark session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import SparkSession

from zoneload.session import session_setting

NOTES_PER_PAGE = 100

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager:
    """Cap listing parallelism. Spark's default of one task per folder takes longer than reading small files."""
    max_tasks = str(spark.sparkContext.defaultParallelism)
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", max_tasks
    )


def unsorted_writes(spark: SparkSession, subfolders: int) -> AbstractContextManager:
    """Enable concurrent writers for a few ``subfolders``, so that tasks do not sort and spill all their rows first.

    Spark falls back to sorting as soon as the writer limit is reached, so the limit is ``subfolders + 1``.
    """
    return session_setting(spark, _MAX_WRITERS_SETTING, str(subfolders + 1))


def sorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Use sort-based writes for many partitions. These must not overlap another thread's :func:`unsorted_writes`."""
    return session_setting(spark, _MAX_WRITERS_SETTING, "0")


class Folder:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str, file_system=None):
        self._spark = spark
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = file_system or self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}", self._file_system)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._location).isFile()

    def mounted_path(self) -> str | None:
        """Return the absolute OS path, or None if the path is not on a locally mounted file system."""
        uri = self._file_system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Having no content, it cannot be partially written on any file system."""
        if not self._file_system.createNewFile(self.child(name)._location):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: Folder) -> None:
        """Copy a file, preserving its modification time."""
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source_fs = self._file_system
        target_fs = target._file_system
        copy(
            source_fs,
            self._location,
            target_fs,
            target._location,
            False,
            target_fs.getConf(),
        )
        target_fs.setTimes(
            target._location,
            source_fs.getFileStatus(self._location).getModificationTime(),
            -1,
        )


class Journal:
    """An append-only log of short entries, stored as marker file names. Assumes a single writer at a time.

    Markers are paginated across a sequence of folders. Full pages are immutable and their listings are cached, so
    the file system cost of a commit does not grow with the length of the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        parent, _, self._name = path.rpartition("/")
        self._parent = Folder(spark, parent)
        self._full_pages: dict[int, list[str]] = {}

    def notes(self) -> list[str]:
        """Return all entries, oldest first."""
        return [name.partition("-")[2] for page in self._pages() for name in page]

    def append(self, entry: str) -> None:
        *full_pages, current_page = self._pages()
        self._page(len(full_pages)).add_marker(f"{len(current_page):09d}-{entry}")

    def _page(self, page_no: int) -> Folder:
        return self._parent.child(f"{self._name}_{page_no}" if page_no else self._name)

    def _pages(self) -> Iterator[list[str]]:
        """Yield the marker names of each page, up to and including the first page that is not full."""
        for page_no in count():
            markers = self._full_pages.get(page_no) or self._page(page_no).names()
            yield markers
            if len(markers) < NOTES_PER_PAGE:
                return
            self._full_pages[page_no] = markers

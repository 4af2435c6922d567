"""Exceptions that fail a job to prevent it from publishing misleading results."""

from __future__ import annotations

from collections.abc import Sequence


class ZoneloadError(Exception):
    """Base class for errors explicitly raised by zoneload jobs."""


class MissingColumnsError(ZoneloadError):
    """An input table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} lacks the required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class MalformedFileError(ZoneloadError):
    """A file that must be read in full contains a record that cannot be parsed into fields."""


class InputChangedError(ZoneloadError):
    """A file already processed by an incremental job was rewritten, so its new records cannot be identified."""


class NoMatchError(ZoneloadError):
    """No scored pincode matches the geo master, which suggests an incorrect or corrupt postal directory."""


class StageNotReadyError(ZoneloadError):
    """A stage was started before its upstream stages completed."""

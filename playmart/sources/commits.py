"""Table storage layout and atomic, rename-based commits.

Spark's overwrite is not atomic, and its append is not idempotent on retry. Rows are therefore first
written to a draft folder, then committed as a named *load* of the table with a single rename::

    <location>/songplay/v00000002/00000001_nightly/part-*.parquet
    <location>/songplay/v00000002/00000002_delivery-7/part-*.parquet

An append adds a load to the current version, and an overwrite starts the next version. A load's folder thus
also serves as its durable commit record. Each version also records its bucket count.
Committed files are immutable, so running queries are unaffected. This assumes a single writer per table and a
file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from playmart.sources.folders import Folder

_SEQUENCE_DIGITS = 8
_SEQUENCE_GLOB = "[0-9]" * _SEQUENCE_DIGITS
_DROPPED_MARKER = ".dropped"
_BUCKETS_PREFIX = "_buckets-"
# Load name prefix for streaming micro-batches.
STREAM_LOAD_PREFIX = "stream-"


def generate_load_name(prefix: str = "load") -> str:
    """Generate a unique load name."""
    return f"{prefix}-{uuid.uuid4().hex}"


def count_loads(version: Folder) -> int:
    return version.count(f"{_SEQUENCE_GLOB}_*")


def get_latest_partition_folders(*loads: Folder) -> dict[str, Folder]:
    """Map each partition value to its folder in the last load that contains it."""
    return {
        name.partition("=")[2]: load / name
        for load in loads
        for name in load.names("*=*")
    }


@dataclass(frozen=True)
class TableFiles:
    """Manages the versions and loads under a table's folder."""

    folder: Folder

    def current(self) -> Folder | None:
        """Return the current version, or None if the table was never written or was dropped."""
        versions = self._versions()
        return (
            self.folder / versions[-1]
            if versions and not versions[-1].endswith(_DROPPED_MARKER)
            else None
        )

    def loads(self, only: str | None = None) -> dict[str, Folder]:
        """Return the current version's loads by name, oldest first, optionally filtered to the name ``only``."""
        pattern = (
            f"{_SEQUENCE_GLOB}_{'*' if only is None else _validate_load_name(only)}"
        )
        version = self.current()
        return (
            {name.partition("_")[2]: version / name for name in version.names(pattern)}
            if version
            else {}
        )

    def state(self) -> tuple[Folder | None, int]:
        """Return the current version and its load count. Every commit changes at least one of them."""
        version = self.current()
        return version, count_loads(version) if version else 0

    def buckets(self) -> int:
        """Return the current version's declared bucket count, or 0 if there is none."""
        version = self.current()
        return (
            sum(
                int(name.removeprefix(_BUCKETS_PREFIX))
                for name in version.names(f"{_BUCKETS_PREFIX}*")
            )
            if version
            else 0
        )

    def add_load(self, data_folder: Folder, load_name: str) -> Folder:
        """Commit files as the next load of the current version, and return the committed folder."""
        version, load_count = self.state()
        load_folder = version / _format_load_folder_name(load_count + 1, load_name)
        data_folder.move_to(load_folder)
        return load_folder

    def start_version(
        self,
        draft: Folder,
        num_buckets: int,
        first_load: tuple[str, Folder] | None = None,
    ) -> Folder:
        """Commit a new version with an optional first load, assembling it in the empty ``draft`` folder."""
        if num_buckets:
            (draft / f"{_BUCKETS_PREFIX}{num_buckets}").make()
        if first_load:
            load_name, data_folder = first_load
            data_folder.move_to(draft / _format_load_folder_name(1, load_name))
        version = self._next_version()
        draft.move_to(version)
        return version

    def mark_dropped(self) -> None:
        """Write a tombstone so that later sessions ignore the table's files."""
        if self.current() is not None:
            self._next_version(_DROPPED_MARKER).make()

    def superseded(self) -> list[Folder]:
        """Return the superseded version and partition folders, which new queries no longer read."""
        folders, live_partitions = [
            self.folder / name for name in self._versions()[:-1]
        ], {}
        for load in self.loads().values():
            written_partitions = get_latest_partition_folders(load)
            folders += [
                live_partitions[value]
                for value in written_partitions
                if value in live_partitions
            ]
            live_partitions |= written_partitions
        return folders

    def _versions(self) -> list[str]:
        return self.folder.names(f"v{_SEQUENCE_GLOB}*")

    def _next_version(self, suffix: str = "") -> Folder:
        latest = max(
            (
                int(name.removeprefix("v").removesuffix(_DROPPED_MARKER))
                for name in self._versions()
            ),
            default=0,
        )
        return self.folder / f"v{latest + 1:0{_SEQUENCE_DIGITS}d}{suffix}"


def _format_load_folder_name(sequence_number: int, load_name: str) -> str:
    return f"{sequence_number:0{_SEQUENCE_DIGITS}d}_{_validate_load_name(load_name)}"


def _validate_load_name(load_name: str) -> str:
    if not re.fullmatch(r"[\w.-]+", load_name, re.ASCII):
        raise ValueError(
            f"a load name takes letters, digits, '_', '.' and '-' only: {load_name!r}"
        )
    return load_name

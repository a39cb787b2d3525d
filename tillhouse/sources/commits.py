"""Commit log that tracks each table's Parquet directories, with one numbered JSON file per commit."""

from __future__ import annotations

import json
from dataclasses import dataclass

from tillhouse.sources.files import Location


class ConflictError(RuntimeError):
    """Raised when a concurrent job has modified a table being committed. The job is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, data directories and partition layout (a period, a shard count or None)."""

    schema: dict
    layout: str | int | None
    folders: list[str]


class CommitLog:
    """A directory of commit files. ``tables`` holds the snapshot from the last commit read or written."""

    def __init__(self, folder: Location) -> None:
        self.tables: dict[str, TableVersion] = {}
        self._folder = folder
        self._number = 0

    def catch_up(self) -> None:
        """Load the latest commit. Commit numbers are contiguous, so an exponential search finds it."""
        latest, stride = self._number, 1
        while stride:
            if self._file(latest + stride).exists():
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        if latest != self._number:
            manifest = json.loads(self._file(latest).read_text())
            self._number, self.tables = latest, {
                name: TableVersion(**version) for name, version in manifest.items()
            }

    def commit(self, new_versions: dict[str, TableVersion]) -> None:
        """Commit new table versions, raising ConflictError if another job changed them since they were read."""
        base_versions = self.tables
        changes = {
            name: version
            for name, version in new_versions.items()
            if version != base_versions.get(name)
        }
        while changes:
            self.catch_up()
            if conflicts := [
                name
                for name in changes
                if self.tables.get(name) != base_versions.get(name)
            ]:
                raise ConflictError(
                    f"another job changed {', '.join(conflicts)} in the meantime"
                )
            tables = {**self.tables, **changes}
            if self._file(self._number + 1).create_text(
                json.dumps(tables, default=vars)
            ):
                self._number, self.tables = self._number + 1, tables
                return

    def _file(self, commit_number: int) -> Location:
        return self._folder / f"{commit_number:012d}.json"

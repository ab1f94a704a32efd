"""The commit protocol that determines which of a table's Parquet files are visible to readers.

Plain Parquet has no transactions, and Spark cannot overwrite a path that it is reading. Each
write therefore goes to a new numbered subfolder and commits by adding a marker file::

    dim_user/_schema
    dim_user/00000001-replace/_COMMITTED
    dim_user/00000002-replace/              (uncommitted; readers skip it)

Writes are atomic: an interrupted job leaves each table in its state before or after a write, and
files from earlier runs are never modified. A table supports only one writer at a time.
"""

from __future__ import annotations

from typing import NamedTuple

from playmart.sources.files import SharedPath

# Write modes: APPEND keeps existing rows, REPLACE supersedes all of them, and PATCH supersedes
# only the partitions it writes. COMPACT is a PATCH that rewrites the same rows.
APPEND = "append"
REPLACE = "replace"
PATCH = "patch"
COMPACT = "compact"

PARTITION_COLUMN = "part"
_COMMIT_MARKER = "_COMMITTED"

# Write folders started by this process. Cleanup never deletes any others.
_writes_started_in_process: set[str] = set()


class Part(NamedTuple):
    """A folder of Parquet files holding one partition of a write, or an unpartitioned write."""

    partition: int | None
    folder: SharedPath


class Write(NamedTuple):
    mode: str
    tag: str
    parts: list[Part]


class WriteLog:
    """The commit log of a single table, derived from its write folders."""

    def __init__(self, table_path: SharedPath):
        self._table = table_path
        self._inspected: dict[str, Write] = {}

    def next_folder(self, mode: str, tag: str = "") -> SharedPath:
        """Return the folder for the next write and register it as owned by this process."""
        last_number = max(
            (int(folder.name.partition("-")[0]) for folder in self._attempts()),
            default=0,
        )
        folder = self._table / f"{last_number + 1:08d}-{mode}-{tag}".removesuffix("-")
        _writes_started_in_process.add(str(folder))
        return folder

    def complete(self) -> list[Write]:
        """Return the committed writes, oldest first. They are immutable, so each is cached."""
        attempts = self._attempts()
        for folder in attempts:
            if (
                folder.name not in self._inspected
                and (folder / _COMMIT_MARKER).exists()
            ):
                number, _, suffix = folder.name.partition("-")
                mode, _, tag = suffix.partition("-")
                self._inspected[folder.name] = Write(
                    mode, tag or number, list_parts(folder)
                )
        return [
            write for folder in attempts if (write := self._inspected.get(folder.name))
        ]

    def obsolete_folders(self) -> list[str]:
        """List the folders whose files are uncommitted or superseded."""
        live_folders = {str(part.folder) for part in get_live_parts(self.complete())}
        all_folders = (
            str(part.folder)
            for folder in self._attempts()
            for part in list_parts(folder)
        )
        return [folder for folder in all_folders if folder not in live_folders]

    def remove_own_obsolete(self) -> None:
        """Delete the obsolete folders written by this process."""
        obsolete_paths = set(self.obsolete_folders())
        # Keep the latest REPLACE even if it has no live files, so earlier writes stay superseded.
        latest_replace = [write for write in self.complete() if write.mode == REPLACE][
            -1:
        ]
        for folder in self._attempts():
            if str(folder) in _writes_started_in_process:
                parts = [part.folder for part in list_parts(folder)]
                obsolete_parts = [part for part in parts if str(part) in obsolete_paths]
                can_delete_write = (
                    self._inspected.pop(folder.name, None) not in latest_replace
                    and obsolete_parts == parts
                )
                for path in [folder] if can_delete_write else obsolete_parts:
                    path.delete()

    def _attempts(self) -> list[SharedPath]:
        return [child for child in self._table.children() if child.name[0].isdigit()]


def mark_complete(folder: SharedPath) -> None:
    (folder / _COMMIT_MARKER).touch()


def list_parts(folder: SharedPath) -> list[Part]:
    prefix = f"{PARTITION_COLUMN}="
    partition_dirs = [
        child for child in folder.children() if child.name.startswith(prefix)
    ]
    if not partition_dirs:
        return [Part(None, folder)]
    return [
        Part(int(child.name.removeprefix(prefix)), child) for child in partition_dirs
    ]


def get_live_parts(commits: list[Write]) -> list[Part]:
    """Return the parts that have not been superseded by a later write."""
    live_parts, superseded_partitions = [], set()
    for write in reversed(commits):
        live_parts += [
            part for part in write.parts if part.partition not in superseded_partitions
        ]
        if write.mode == REPLACE:
            break
        if write.mode in (PATCH, COMPACT):
            superseded_partitions |= {part.partition for part in write.parts}
    return live_parts

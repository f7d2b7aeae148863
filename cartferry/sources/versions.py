"""Manage a table's numbered version folders and track which of them are active."""

from __future__ import annotations

import json
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from cartferry.sources.files import Folder

STARTED = "_STARTED"
REPLACED = "_REPLACED"
PART = "_PART-"

# A journal folder holds a full replacement, one appended batch, or several compacted batches.
ROWS = "rows.parquet"
APPENDED = "appended.parquet"
MERGED = "merged.parquet"

# Manifest writes alternate between these files, so a partial write leaves the previous one intact.
MANIFEST_FILES = ("_MANIFEST-even", "_MANIFEST-odd")

# The manifest is rewritten each time this many version folders have been allocated.
MAX_UNLISTED_FOLDERS = 16


class VersionStore:
    """Version folders in which each committed version supersedes all earlier ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def start(self) -> str:
        """Allocate the next version folder and return its path."""
        folder = self.folder(self._last_claimed() + 1)
        self.mark(folder, STARTED)
        return folder

    def commit(self, folder: str) -> None:
        """Commit a written folder, superseding all earlier versions."""
        self.mark(folder, REPLACED)

    def current(self) -> list[str]:
        """Return the active version folders, oldest first."""
        return self.marked(REPLACED)[-1:]

    def obsolete(self) -> list[str]:
        """Return superseded folders and those of failed writes that precede the latest commit."""
        active_folders = self.current()
        latest_folder = max(active_folders, default="")
        return [
            folder
            for folder in self.marked(STARTED)
            if folder < latest_folder and folder not in active_folders
        ]

    def last_write_failed(self) -> bool:
        """Return whether the latest write was started but never committed."""
        return max(self.marked(STARTED), default="") != max(self.current(), default="")

    def mark(self, folder: str, marker: str) -> None:
        """Create a marker file in a version folder."""
        self._folder.touch(f"{number_of(folder):08d}/{marker}")

    def marked(self, marker: str) -> list[str]:
        """Return the folders that contain the marker, oldest first. Requires a full listing."""
        matches = self._folder.find(f"*/{marker}")
        return [f"{self.path}/{match.partition('/')[0]}" for match in matches]

    def folder(self, version: int) -> str:
        """Return the folder path for a version number."""
        return f"{self.path}/{version:08d}"

    def _last_claimed(self) -> int:
        return max(self._numbers(), default=0)

    def _numbers(self) -> list[int]:
        return [int(name) for name in self._folder.find("[0-9]*")]


class Segment(NamedTuple):
    """A version folder that holds a subset of a journal's rows."""

    number: int
    table: str
    part: str
    newest: int
    """The highest batch number in the segment."""
    batches: int = 1


class _ManifestVersion(NamedTuple):
    serial: int = 0
    through: int = 0
    """The highest folder number covered by this manifest."""
    cursor: int = 0
    segments: tuple[Segment, ...] = ()


class Manifest(VersionStore):
    """Tracks a journal's active folders without a full listing, however long its history.

    The stored manifest records the segments up to a given folder. The few later folders are checked
    individually, so a batch is visible as soon as it is complete, even before it is recorded. A
    compacted segment becomes active only once it replaces its source segments in the manifest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._known = _ManifestVersion()

    def start(self) -> str:
        """Allocate the next version folder and return its path."""
        folder = super().start()
        if number_of(folder) % MAX_UNLISTED_FOLDERS == 0:
            self._publish(self._known)
        return folder

    def commit(self, folder: str) -> None:
        """Commit a written folder, superseding all earlier versions."""
        super().commit(folder)
        self._publish(self._catch_up()[0])

    def segments(self) -> tuple[Segment, ...]:
        """Return the active segments."""
        return self._catch_up()[0].segments

    def current(self) -> list[str]:
        """Return the active version folders, oldest first."""
        return [self.folder(segment.number) for segment in sorted(self.segments())]

    def obsolete(self) -> list[str]:
        """Return the folders that the stored manifest covers but does not reference."""
        manifest = self._stored()
        referenced_folders = {
            self.folder(segment.number) for segment in manifest.segments
        }
        covered_folders = (
            folder
            for folder in self.marked(STARTED)
            if number_of(folder) <= manifest.through
        )
        return [
            folder for folder in covered_folders if folder not in referenced_folders
        ]

    def backlog(self) -> range:
        """Return the batch numbers after the cursor, up to and including the latest batch."""
        manifest, _ = self._catch_up()
        return range(
            manifest.cursor + 1,
            max((segment.newest for segment in manifest.segments), default=0) + 1,
        )

    def cursor(self) -> int:
        """Return the number of the last batch processed by the journal's owner."""
        return self.backlog().start - 1

    def advance(self, cursor: int) -> None:
        """Persist the cursor in the manifest."""
        self._publish(self._catch_up()[0]._replace(cursor=cursor))

    def substitute(
        self, merged_segment: Segment, source_segments: list[Segment]
    ) -> None:
        """Commit a compacted segment in place of its source segments."""
        manifest, _ = self._catch_up()
        remaining_segments = (
            segment for segment in manifest.segments if segment not in source_segments
        )
        self._publish(
            manifest._replace(
                through=merged_segment.number,
                segments=(*remaining_segments, merged_segment),
            )
        )

    def _last_claimed(self) -> int:
        return self._catch_up()[1]

    def _catch_up(self) -> tuple[_ManifestVersion, int]:
        """Return the refreshed manifest and the last allocated folder number, committed or not."""
        manifest = max(self._known, self._stored())
        last_version = manifest.through
        # Only folders covered by the manifest can expire, so later version numbers have no gaps.
        for version in count(last_version + 1) if last_version else self._numbers():
            if (names := self._folder.names_in(f"{version:08d}")) is None:
                break
            last_version = version
            partition = next(
                (name.removeprefix(PART) for name in names if name.startswith(PART)), ""
            )
            if REPLACED in names:
                base_segment = Segment(version, ROWS, "", version)
                manifest = manifest._replace(through=version, segments=(base_segment,))
            elif APPENDED in names:
                batch_segment = Segment(version, APPENDED, partition, version)
                manifest = manifest._replace(
                    through=version, segments=(*manifest.segments, batch_segment)
                )
        self._known = manifest
        return manifest, last_version

    def _stored(self) -> _ManifestVersion:
        manifests = [_ManifestVersion()]
        for name in MANIFEST_FILES:
            try:
                *header, segments = json.loads(self._folder.read_text(name))
            except ValueError:
                continue
            manifests.append(
                _ManifestVersion(
                    *header, tuple(Segment(*fields) for fields in segments)
                )
            )
        return max(manifests)

    def _publish(self, manifest: _ManifestVersion) -> None:
        new_manifest = manifest._replace(serial=manifest.serial + 1)
        self._folder.write_text(
            MANIFEST_FILES[new_manifest.serial % 2], json.dumps(new_manifest)
        )
        self._known = new_manifest


def number_of(folder: str) -> int:
    """Parse the version number from a folder path."""
    return int(folder.rpartition("/")[2])

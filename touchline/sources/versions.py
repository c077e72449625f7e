"""Table versioning for a store, with optimistic concurrency control on commit.

A version is a directory ``<root>/<name>/v<number>-<run>`` that is committed once its marker file exists. A commit is a
compare-and-set on the version number, implemented entirely with exclusive file creation:

1. The writer claims its version number. If two writers chose the same number, one fails here.
2. It checks the versions between its base version and its own. A committed version is a write conflict. An uncommitted
   version, whose writer is slow or has crashed, is permanently fenced off by creating a directory at its marker path.
3. It creates its commit marker, which fails if another writer has fenced it off.

As a result, no update is silently lost, and a writer that crashes at any point never blocks other writers.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from touchline.errors import WriteConflictError
from touchline.sources.buckets import BucketSpec
from touchline.sources.filesystem import FileSystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIR_PATTERN = re.compile(
    r"v(?P<number>\d{8})-(?P<run>[0-9a-f]+)(?P<in_set>-set)?(?:-(?P<buckets>\d+)by-(?P<bucket_key>\w+))?"
    r"(?:-from(?P<first>\d+))?(?:-upsert-(?P<key>[\w+]+))?"
)


class Version(NamedTuple):
    """A directory covering versions ``first`` through ``number``, committed once ``marker`` exists as a file."""

    path: str
    marker: str
    first: int = 0
    number: int = 0
    upsert_key: Sequence[str] = ()
    buckets: BucketSpec | None = None

    @classmethod
    def parse(cls, path: str) -> "Version | None":
        """Parse a version directory path, or return None if it is not one. Tables written as a set share one marker."""
        root, _, dir_name = path.rsplit("/", 2)
        match = _VERSION_DIR_PATTERN.fullmatch(dir_name)
        if not match:
            return None
        marker = (
            f"{root}/_sets/{match['run']}"
            if match["in_set"]
            else f"{path}/{_COMMIT_MARKER}"
        )
        first, key = (
            (int(match["first"] or match["number"]), match["key"].split("+"))
            if match["key"]
            else (0, ())
        )
        buckets = (
            BucketSpec(match["bucket_key"], int(match["buckets"]))
            if match["buckets"]
            else None
        )
        return cls(path, marker, first, int(match["number"]), key, buckets)


class PendingVersion(NamedTuple):
    """An uncommitted version of table ``name``, based on version number ``base``."""

    name: str
    base: int
    version: Version


class VersionHistory:
    """Lists and commits the versions of all tables under one root directory."""

    def __init__(self, fs: FileSystem, root: str):
        self._files, self._root = fs, root

    def begun(self, table: str) -> list[Version]:
        """Return all versions of the table, committed or not, newest first."""
        table_dir = f"{self._root}/{table}"
        versions = (
            Version.parse(f"{table_dir}/{entry}")
            for entry in reversed(self._files.names(table_dir))
        )
        return [version for version in versions if version]

    def current(self, table: str) -> list[Version]:
        """Return the latest committed full snapshot, if any, followed by the upserts committed since."""
        versions = []
        for version in self.begun(table):
            is_compacted = versions and version.number >= versions[0].first
            if not is_compacted and self._files.is_file(version.marker):
                versions.insert(0, version)
                if not version.upsert_key:
                    break
        return versions

    def draft(self, table: str, base: int, suffix: str) -> PendingVersion:
        """Return a pending version with the first unclaimed number after ``base``."""
        number = base + 1
        while self._files.exists(self._claim(table, number)):
            number += 1
        return PendingVersion(
            table, base, Version.parse(f"{self._root}/{table}/v{number:08d}-{suffix}")
        )

    def commit(self, pending_versions: Sequence[PendingVersion]) -> None:
        """Atomically commit pending versions that share a marker, or raise ``WriteConflictError`` and commit none."""
        for table, _, version in sorted(pending_versions):
            self._files.make_folder(version.path)
            if not self._files.create_once(self._claim(table, version.number)):
                raise self._conflict(table)
        for table, base, version in pending_versions:
            for concurrent in (
                other
                for other in self.begun(table)
                if base < other.number < version.number
            ):
                if not self._files.fence(concurrent.marker):
                    raise self._conflict(table)
        if not self._files.create_once(pending_versions[0].version.marker):
            raise self._conflict(
                " or ".join(pending.name for pending in pending_versions)
            )

    def _claim(self, table: str, number: int) -> str:
        return f"{self._root}/_claims/{table}/{number:08d}"

    def _conflict(self, table: str) -> WriteConflictError:
        return WriteConflictError(
            f"Another job wrote {table} in {self._root} meanwhile. Run this one again."
        )

"""A directory of versioned tables and exports with atomic writes.

Externally landed tables live at ``<root>/<name>.parquet``, as a file or directory. Each write goes to a new directory,
``<root>/<name>/v<number>-<run>``, which becomes the current version once a commit marker is added. A job can therefore
replace a table it is reading, an interrupted job leaves nothing visible to readers, and no step needs a rename or
delete, which object stores cannot do atomically. Tables written together share one marker in ``<root>/_sets``, so they
are committed atomically. The ``versions`` module handles conflicts between concurrent writers.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.errors import ConfigurationError, MissingTableError, WriteConflictError
from touchline.operators.joins import Bucketed, to_dataframe
from touchline.operators.upserts import apply_upserts
from touchline.schemas import TABLES, to_ddl
from touchline.session import get_shared_dir, run_concurrently
from touchline.sources.buckets import BucketSpec
from touchline.sources.filesystem import FileSystem
from touchline.sources.versions import VersionHistory, Version

# The default of spark.sql.files.maxPartitionBytes.
SPLIT_BYTES = 128 << 20

# Upserts are merged on read with the latest full snapshot. Exceeding this many triggers compaction.
MAX_UPSERTS = 8


def _get_declared_schema(name: str) -> str | None:
    return to_ddl(TABLES[name]) if name in TABLES else None


class Store:
    """The tables and exports under one root directory, with optimistic concurrency control.

    A write raises ``WriteConflictError`` if another writer has changed the table since the write began, or since this
    instance first read it. The instance then clears its tracked read versions so the operation can be retried.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self._files = FileSystem(spark, self.root)
        self._history = VersionHistory(self._files, self.root)
        self._numbers_read: dict[str, int] = {}

    @classmethod
    def for_output(
        cls, spark: SparkSession, out_dir: str | None, file_format: str = "parquet"
    ) -> "Store":
        """Return the store at ``out_dir``, defaulting to a new store in the cluster's shared directory."""
        return cls(
            spark,
            out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}",
            file_format,
        )

    def output(self, out_dir: str | None) -> "Store":
        """Like ``for_output``, but reuse this instance for in-place updates to keep its tracked read versions."""
        target = self.for_output(self.spark, out_dir, self.file_format)
        return self if target.is_same_as(self) else target

    def exists(self) -> bool:
        """Return whether the root directory exists."""
        return self._files.exists(self.root)

    def is_same_as(self, other: "Store") -> bool:
        """Return whether both stores have the same fully qualified root."""
        return self._files.qualified(self.root) == other._files.qualified(other.root)

    def create(self) -> None:
        """Create the root directory, raising ``ConfigurationError`` on failure."""
        try:
            created = self._files.make_folder(self.root)
        except Py4JJavaError as error:
            raise ConfigurationError(
                f"Cannot write to {self.root}: {error.java_exception.getMessage()}"
            ) from error
        if not created:
            raise ConfigurationError(f"Cannot write to {self.root}.")

    def landing_path(self, name: str) -> str:
        """Return the path where upstream systems deliver the table."""
        return f"{self.root}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        """Return whether the table or export has a readable version."""
        return bool(self._versions(name))

    def require(self, *names: str) -> None:
        """Check that the tables exist, raising a ``MissingTableError`` that lists all missing ones."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise self._missing(*missing)

    def path(self, name: str) -> str:
        """Return the path of the latest version."""
        return self._existing_versions(name)[-1].path

    def size(self, name: str) -> int:
        """Return the size of the latest version in bytes."""
        return self._files.extent(self.path(name))[1]

    def leaves_cores_idle(self, name: str) -> bool:
        """Return whether a table has too few files and too few bytes to give every core an input split."""
        file_count, size_bytes = self._files.extent(self.path(name))
        return (
            max(file_count, size_bytes // SPLIT_BYTES)
            < self.spark.sparkContext.defaultParallelism
        )

    def superseded(self) -> Iterator[tuple[str, str]]:
        """Yield the table name and path of each older version that the current table no longer references."""
        for name in self._files.names(self.root):
            current = self._versions(name)
            earlier = (
                version
                for version in self._history.begun(name)
                if current and version.number < current[-1].number
            )
            yield from (
                (name, version.path) for version in earlier if version not in current
            )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table with the given schema, falling back to its declared schema and then its stored schema."""
        return self._read(name, schema or _get_declared_schema(name))

    def read_for_join(self, name: str) -> DataFrame | Bucketed:
        """Like ``read``, but keep hot keys separate if the table is bucketed and has no upserts to merge."""
        base, *upserts = versions = self._noted_versions(name)
        return (
            self._laid_over(versions, _get_declared_schema(name))
            if upserts
            else self._load(base, _get_declared_schema(name))
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self._read(name, None)

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landed table as a file stream with its declared schema."""
        path = self.landing_path(name)
        if not self._files.exists(path):
            raise self._missing(name)
        if self._files.is_file(path):
            # File streams require a directory or glob, so wrap the file name in braces to make it a glob.
            directory, _, file_name = path.rpartition("/")
            path = f"{directory}/{{{file_name}}}"
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.spark.readStream.load(
            path, self.file_format, to_ddl(TABLES[name]), **options
        )

    @contextmanager
    def _drafts(self, kinds: Mapping[str, str]) -> Iterator[list[Version]]:
        """Yield a new version of the given kind for each table, and commit them if the block succeeds."""
        run_id = f"{uuid.uuid4().hex}-set" if len(kinds) > 1 else uuid.uuid4().hex[:8]
        drafts = [
            self._history.draft(name, self._base(name), run_id + kind)
            for name, kind in kinds.items()
        ]
        yield [draft.version for draft in drafts]
        try:
            self._history.commit(drafts)
        except WriteConflictError:
            self._numbers_read.clear()
            raise
        self._numbers_read |= {
            name: version.number
            for name, _, version in drafts
            if name in self._numbers_read
        }

    def _base(self, name: str) -> int:
        if name in self._numbers_read:
            return self._numbers_read[name]
        return max(
            (version.number for version in self._history.current(name)), default=0
        )

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the output path for a new version, which is committed only if the block succeeds."""
        with self._drafts({name: ""}) as (version,):
            yield version.path

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, preserving its bucketing, and return it as read back from storage."""
        return self.replace_together({name: rows})[name]

    def replace_together(
        self, tables: Mapping[str, DataFrame], buckets: BucketSpec | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite related tables concurrently in one atomic commit, optionally rebucketing them by ``buckets``."""
        kinds = {}
        for name in tables:
            bucket_spec = buckets or next(
                (version.buckets for version in self._history.current(name)), None
            )
            kinds[name] = (
                f"-{bucket_spec.count}by-{bucket_spec.key}" if bucket_spec else ""
            )
        with self._drafts(kinds) as versions:
            writes = [
                partial(self._write, df, version)
                for df, version in zip(tables.values(), versions, strict=True)
            ]
            return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def upsert(self, name: str, changed: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """Upsert ``changed`` by ``key``, writing only those rows, and return them as read back from storage.

        This operation is idempotent.
        """
        prior_version_count = len(self._versions(name))
        with self._drafts(
            {name: f"-upsert-{'+'.join(key)}" if prior_version_count else ""}
        ) as (version,):
            written_df = self._write(changed.sortWithinPartitions(*key), version)
        if prior_version_count >= MAX_UPSERTS:
            self._compact(name, changed.schema, key)
        return written_df

    def _compact(self, name: str, schema: StructType, key: tuple[str, ...]) -> None:
        """Compact the latest versions, starting from the oldest that is no larger than all later ones combined.

        The full table is only rewritten once the accumulated upserts reach its size.
        """
        versions = self._noted_versions(name)
        sizes = [self._files.extent(version.path)[1] for version in versions]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        kind = (
            f"-from{versions[start_index].first}-upsert-{'+'.join(key)}"
            if start_index
            else ""
        )
        with self._drafts({name: kind}) as (compacted_version,):
            self._write(
                self._laid_over(versions[start_index:], schema).sortWithinPartitions(
                    *key
                ),
                compacted_version,
            )

    def _write(self, rows: DataFrame, version: Version) -> DataFrame:
        if version.buckets:
            version.buckets.write(rows, version.path, self.file_format)
        else:
            rows.write.save(version.path, self.file_format)
        return self._laid_over([version], rows.schema)

    def _load(
        self, version: Version, schema: StructType | str | None
    ) -> DataFrame | Bucketed:
        if version.buckets:
            return version.buckets.read(
                self.spark, version.path, self.file_format, schema
            )
        return self.spark.read.load(
            version.path, self.file_format, schema, mergeSchema=True
        )

    def _read(self, name: str, schema: StructType | str | None) -> DataFrame:
        return self._laid_over(self._noted_versions(name), schema)

    def _laid_over(
        self, versions: list[Version], schema: StructType | str | None
    ) -> DataFrame:
        base_df, *upsert_dfs = (
            to_dataframe(self._load(version, schema)) for version in versions
        )
        return (
            apply_upserts(base_df, upsert_dfs, versions[-1].upsert_key)
            if upsert_dfs
            else base_df
        )

    def _versions(self, name: str) -> list[Version]:
        """Return the latest full snapshot, which may be the landed table, followed by any later upserts."""
        committed = self._history.current(name)
        landing_path = self.landing_path(name)
        has_snapshot = committed and not committed[0].upsert_key
        return (
            committed
            if has_snapshot or not self._files.exists(landing_path)
            else [Version(landing_path, landing_path), *committed]
        )

    def _noted_versions(self, name: str) -> list[Version]:
        versions = self._existing_versions(name)
        self._numbers_read.setdefault(name, versions[-1].number)
        return versions

    def _existing_versions(self, name: str) -> list[Version]:
        versions = self._versions(name)
        if not versions:
            raise self._missing(name)
        return versions

    def _missing(self, *names: str) -> MissingTableError:
        return MissingTableError(f"Missing from {self.root}: {', '.join(names)}")

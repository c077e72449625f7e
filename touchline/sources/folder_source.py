"""A Spark data source that lists a mounted directory on the executors, returning one row per file.

Spark's built-in file sources list on the driver, and skip empty files and names that start with ``_`` or a dot.
"""

import os
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from touchline.functions.batched import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING = "file_name STRING, size_bytes BIGINT, millis BIGINT"
# Maximum rows per Arrow record batch.
PAGE_FILES = 10_000
_PREFIX_BYTES = 8


@dataclass
class _PrefixPartition(InputPartition):
    """A partition of the file names whose prefix hash modulo ``shares`` equals ``share``."""

    share: int
    shares: int

    def cover(self, name: bytes) -> bool:
        return zlib.crc32(name[:_PREFIX_BYTES]) % self.shares == self.share


def _list_mounted_files(
    directory: str, partition: _PrefixPartition
) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and modification time of each file in the partition.

    Scanning names is cheap, but metadata costs one ``stat`` call per file, so each task only stats its own files.
    """
    with os.scandir(os.fsencode(directory)) as entries:
        for entry in entries:
            # A photo's temporary file may have been renamed since it was listed.
            with suppress(FileNotFoundError):
                if partition.cover(entry.name) and entry.is_file():
                    file_stat = entry.stat()
                    yield entry.name.decode(
                        errors="replace"
                    ), file_stat.st_size, file_stat.st_mtime_ns // 1_000_000


@dataclass
class _FolderReader(DataSourceReader):
    address: str
    tasks: int

    def partitions(self) -> list[_PrefixPartition]:
        return [
            _PrefixPartition(partition_id, self.tasks)
            for partition_id in range(self.tasks)
        ]

    def read(self, partition: _PrefixPartition) -> Iterator[pa.RecordBatch]:
        _, directory = fs.FileSystem.from_uri(self.address)
        for batch in batched(_list_mounted_files(directory, partition), PAGE_FILES):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch))), ["file_name", "size_bytes", "millis"]
            )


class FolderListingDataSource(DataSource):
    """A file listing partitioned by name prefix. Options: ``address`` (directory URI), ``tasks`` (partition count)."""

    @classmethod
    def name(cls) -> str:
        """Return the format name the source is registered under."""
        return "touchline_folder"

    def schema(self) -> str:
        """Return the listing schema: file name, size in bytes and modification time in milliseconds."""
        return LISTING

    def reader(self, schema: StructType) -> DataSourceReader:
        """Create a reader for the configured directory."""
        return _FolderReader(self.options["address"], int(self.options["tasks"]))

"""List, look up and write player photo files.

Mounted directories are listed in parallel. Listings on HDFS or an object store cannot be partitioned, so tasks look up
each requested file by name instead. The cost of those lookups does not depend on the size of the directory.
"""

import errno
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8

from touchline.errors import ConfigurationError
from touchline.operators.frames import materialize, repartition_across_cores
from touchline.sources.filesystem import FileSystem
from touchline.sources.folder_source import LISTING, FolderListingDataSource

# Every task scans all file names, so above this limit the repeated work outweighs the extra parallelism.
MAX_LISTING_TASKS = 32
# Maximum concurrent storage requests per task.
REQUESTS_AT_ONCE = 16
# Maximum length of an object store key.
_PATH_BYTES = 1024


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise ConfigurationError(f"There is no photo folder at {folder}.")
    return filesystem.address(folder)


def _is_mounted(address: str) -> bool:
    return address.startswith("file:")


def _as_photo_files(listing_df: DataFrame) -> DataFrame:
    modified_at = "CAST(timestamp_millis(millis) AS TIMESTAMP_NTZ) AS modified_at"
    return materialize(listing_df.selectExpr("file_name", "size_bytes", modified_at))


def list_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the current files in a directory with the ``photo_files`` schema. It must be mounted on all executors."""
    uri = _resolve_folder_uri(spark, folder)
    if not _is_mounted(uri):
        raise ConfigurationError(
            f"{folder} is not mounted, so its photos can only be found by name."
        )
    spark.dataSource.register(FolderListingDataSource)
    num_tasks = min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS)
    return _as_photo_files(
        spark.read.load(
            format=FolderListingDataSource.name(), address=uri, tasks=num_tasks
        )
    )


def find_photos(requested_df: DataFrame, folder: str) -> DataFrame:
    """Look up each distinct ``file_name`` in ``folder`` and return the existing files with the ``photo_files`` schema.

    Names that are null, point to another directory or are invalid for the file system are treated as missing. Any other
    error fails the task, so unreachable storage is not mistaken for an empty directory.
    """
    uri = _resolve_folder_uri(requested_df.sparkSession, folder)
    name_col = col("file_name")

    def look_up_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def get_file_metadata(file_name: str) -> dict | None:
            path = f"{root.rstrip('/')}/{file_name}"
            try:
                file_info = filesystem.get_file_info(path)
            except OSError as error:
                if (
                    error.errno in (errno.ENAMETOOLONG, errno.EINVAL)
                    or len(path.encode()) > _PATH_BYTES
                ):
                    return None
                raise
            if not file_info.is_file:
                return None
            return {
                "file_name": file_name,
                "size_bytes": file_info.size,
                "millis": file_info.mtime_ns // 1_000_000,
            }

        with ThreadPoolExecutor(REQUESTS_AT_ONCE) as pool:
            for batch in batches:
                if existing_files := list(
                    filter(
                        None,
                        pool.map(get_file_metadata, batch["file_name"].to_pylist()),
                    )
                ):
                    yield pa.RecordBatch.from_pylist(existing_files)

    valid_names = (
        requested_df.select(name_col)
        .filter(is_valid_utf8(name_col) & ~name_col.rlike(r"[/\x00]"))
        .distinct()
    )
    return _as_photo_files(
        repartition_across_cores(valid_names, "file_name").mapInArrow(
            look_up_files, LISTING
        )
    )


def list_candidate_photos(requested_df: DataFrame, folder: str) -> DataFrame:
    """List at least the existing files matching a ``file_name`` in ``requested_df``. Works on any file system."""
    spark = requested_df.sparkSession
    return (
        list_photo_folder(spark, folder)
        if _is_mounted(_resolve_folder_uri(spark, folder))
        else find_photos(requested_df, folder)
    )


def write_photos_lazily(photos: DataFrame, folder: str) -> DataFrame:
    """Return ``photos`` without ``png``, writing each image to its ``file_name`` when the result is evaluated.

    Each image is written to a temporary file and then renamed, so a lost executor cannot leave a partial photo that the
    next run would skip. Existing files are never overwritten.
    """
    uri = FileSystem(photos.sparkSession, folder).address(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for photo in batch.select(["file_name", "png"]).drop_null().to_pylist():
                if filesystem.get_file_info(f"{root}/{photo['file_name']}").is_file:
                    continue
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(photo["png"])
                filesystem.move(temp_path, f"{root}/{photo['file_name']}")
            yield batch.drop_columns("png")

    return photos.mapInArrow(write_batches, photos.drop("png").schema)

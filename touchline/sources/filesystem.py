"""File system operations that the DataFrame API lacks, using Spark's Hadoop configuration."""

from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper for a root path (local, HDFS or an object store). Does not support deletion."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file."""
        return self._hadoop.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def address(self, path: str) -> str:
        """Resolve an existing path through any mount table to an Arrow URI that tasks can use without Hadoop config."""
        return (
            self._hadoop.resolvePath(self._path(path))
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://")
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def extent(self, path: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under ``path``."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> bool:
        """Create a directory and its parents, and return whether it now exists."""
        return self._hadoop.mkdirs(self._path(path))

    def create_once(self, path: str) -> bool:
        """Atomically create an empty file, or return False if ``path`` exists. Only one concurrent caller succeeds."""
        target = self._hadoop.makeQualified(self._path(path))
        try:
            if target.toUri().getScheme() == "file":
                # Hadoop's check-then-create is not atomic on mounted file systems, so two callers could both succeed.
                self._hadoop.mkdirs(target.getParent())
                Path(target.toUri().getPath()).touch(exist_ok=False)
            else:
                self._hadoop.create(target, False).close()
        except (FileExistsError, Py4JJavaError):
            if not self.exists(path):
                raise
            return False
        return True

    def fence(self, path: str) -> bool:
        """Create a directory at ``path`` to block file creation there. Return False if a file already exists."""
        try:
            return self.make_folder(path)
        except Py4JJavaError:
            if not self.is_file(path):
                raise
            return False

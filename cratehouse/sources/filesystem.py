"""Read and write small files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Access files under a root directory using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(str(root))
        self._hadoop = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._hadoop.makeQualified(root_path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern under the root."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a file under the root by writing a temporary file and renaming it."""
        target_path = self._path(f"{self.root}/{name}")
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.unfinished")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{name} was written by another job")

    def _glob(self, pattern: str):
        return self._hadoop.globStatus(self._path(f"{self.root}/{pattern}")) or []

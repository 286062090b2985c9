"""File utilities for any filesystem the Spark session can access (HDFS, S3, local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path has any matches as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def draft(self) -> HadoopPath:
        """Return a unique sibling path for staging writes to this location."""
        parent = self._fs.makeQualified(self._path).getParent().toString()
        return HadoopPath(self.spark, f"{parent}/draft-{uuid.uuid4().hex}")

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        staging_path = self.draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        staging_path.rename_to(self)


class TemporaryFolder(HadoopPath):
    """A uniquely named temporary directory that is deleted when the process exits."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "tallyward"
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

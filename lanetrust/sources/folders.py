"""Directory listing and small control file I/O on any file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._child(".")).toUri().toASCIIString()

    @property
    def address(self) -> str:
        """The fully qualified path without percent-encoding, as Spark prints and accepts it."""
        return self._files.makeQualified(self._child(".")).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str = ".") -> None:
        self._files.mkdirs(self._child(name))

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created."""
        self._files.delete(self._path_class(self.path), True)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, which may span several levels."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [self._name(matches[index], pattern) for index in range(len(matches))]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly in the folder, using a single listing."""
        statuses = self._files.listStatus(self._path_class(self.path))
        entries = (statuses[index] for index in range(len(statuses)))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def last(self, pattern: str) -> str | None:
        """Return the last ``glob`` match, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return self._name(matches[-1], pattern) if matches else None

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another job")

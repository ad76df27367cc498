"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory in cluster storage, accessed through Hadoop's ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def matching_names(self, pattern: str) -> list[str]:
        """Return the names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of this directory's entries that match a glob pattern."""
        summaries = (
            self._fs.getContentSummary(status.getPath())
            for status in self._glob(pattern)
        )
        return sum(summary.getLength() for summary in summaries)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop("Path")(self._path, pattern)) or []


class OwnedDirectory(StoragePath):
    """A uniquely named directory created by this process, and thus the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

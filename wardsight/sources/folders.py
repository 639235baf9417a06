"""File system operations that Spark's readers and writers lack, for any storage the session can access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the input file URIs of ``df``. The array stays in the JVM, so its length costs a single Py4J call."""
    return df._jdf.inputFiles()


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme of the file system Spark resolves the path to."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create_empty(self) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._path, False).close()

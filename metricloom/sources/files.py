"""Hadoop FileSystem operations that Spark does not expose in its Python API."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed with the Hadoop configuration of Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of the files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def first_data_file(self) -> str:
        """Return the name of the first non-hidden file found under the path, or an empty string."""
        files = (
            self._files.listFiles(self._path, True)
            if self._files.exists(self._path)
            else None
        )
        while files is not None and files.hasNext():
            if not (name := files.next().getPath().getName()).startswith(("_", ".")):
                return name
        return ""

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def publish(self, text: str) -> bool:
        """Create the file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._files.exists(self._path) and self._files.rename(
            temp_path, self._path
        )

    def remove(self) -> None:
        """Delete the path recursively. Use only on directories created by this run."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Delete the path on application exit. Use only on directories created by this run."""
        self._files.deleteOnExit(self._path)

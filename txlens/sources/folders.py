"""File and directory operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system configuration."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the relative path `name` exists under this directory."""
        return self._files.exists(self._to_path(self._path, name))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def write_text(self, text: str) -> None:
        """Atomically write a small text file. The path must not already exist."""
        temp_file = Folder(self._spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._files.delete(self._path, True)


def get_or_compute(folder: Folder, key: str, compute: Callable[[], int]) -> int:
    """Return the integer for `key`, computing it on first use and persisting it in `folder` across restarts.

    The value is encoded in the name of an empty subdirectory to prevent partial writes.
    """
    for name in folder.names():
        if name.startswith(f"{key}="):
            return int(name.partition("=")[2])
    value = compute()
    (folder / f"{key}={value}").create()
    return value

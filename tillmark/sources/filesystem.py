"""List directories and read or write small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        entry_names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically add a text file to this directory by writing a temporary file and renaming it."""
        (self / f"_{name}").write_text(text)
        self.publish(f"_{name}", name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file in this directory to its final name."""
        fs, source = (self / temp_name)._resolve()
        if not fs.rename(source, (self / name)._resolve()[1]):
            raise OSError(f"could not publish {self / name}")

    def create_folder(self) -> Callable[[], None] | None:
        """Create this directory and return a callback that deletes it, or None if it already exists."""
        fs, path = self._resolve()
        if fs.exists(path):
            return None
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self}")
        return lambda: fs.delete(path, True)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        cleanup = temp_dir.create_folder()
        if cleanup is None:
            raise OSError(f"{temp_dir} exists already")
        try:
            yield temp_dir
        finally:
            cleanup()

    def set_modified(self, epoch_millis: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, epoch_millis, -1)

"""Directory operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory and its direct children. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def entry(self, name: str) -> str:
        """Return the path of an entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._locate(name)).toUri().toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._locate(name))

    def names(self, prefix: str = "") -> list[str]:
        """List the entry names that start with `prefix`, in sorted order."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation. Fail if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self.entry(new_name))
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {self.entry(name)} to {new_name}.")

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._locate(name))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file. Fail if it already exists."""
        with closing(self._files.create(self._locate(name), False)) as file:
            file.write(content)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging name that Spark readers ignore, and delete anything left under it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.entry(name))

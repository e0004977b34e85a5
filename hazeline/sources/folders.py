"""Directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

Paths = str | Sequence[str]

WHOLE_FOLDER = "."


def to_path_list(paths: Paths) -> list[str]:
    """Return paths as a list, splitting a string on commas outside globs such as ``{a,b}``."""
    return re.split(r",(?![^{]*})", paths) if isinstance(paths, str) else list(paths)


class Folder:
    """A directory on a Hadoop file system, such as a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._hadoop_path(self.path)
        self._files = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._uri(self._here)

    def matching_uris(self) -> list[str]:
        """Return this path's URI if it exists; otherwise expand the path as a glob."""
        if self.exists():
            return [self.uri()]
        if matches := self._files.globStatus(self._here):
            return [self._uri(match.getPath()) for match in matches]
        raise FileNotFoundError(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._here)

    def create(self) -> None:
        self._files.mkdirs(self._here)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._here)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        self._rename(self._here, target._here)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._here, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._hadoop_path(self._here, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._hadoop_path(self._here, name))

    def _uri(self, path) -> str:
        return quote(self._files.makeQualified(path).toString(), safe="/:@")

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )


class OwnedFolder(Folder):
    """A uniquely named directory owned by this run. Only owned directories can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, entry: str = WHOLE_FOLDER) -> None:
        """Recursively delete the directory, or a single entry in it."""
        self._files.delete(self._hadoop_path(self._here, entry), True)


class ScratchFolder(OwnedFolder):
    """A temporary directory that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"hazeline-{prefix}")
        self.create()
        self._files.deleteOnExit(self._here)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._here)

"""Lightweight metadata operations on the file systems configured for the Spark session."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Names are relative to it; an empty name means the directory itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def count_matches(self, pattern: str) -> int:
        return len(
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or ()
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting the destination."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class ScratchFolder(Folder):
    """Context manager that creates a uniquely named temporary directory under `parent` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def __enter__(self) -> str:
        self.make()
        return self.path

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and a path within it, for file access from Python tasks."""
    if path.startswith(("file:", "/")):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the format used by `Folder.path`."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

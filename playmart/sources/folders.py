"""Folder operations on any file system that Spark supports.

PySpark has no file system API, so this module uses Hadoop's, which shares Spark's configuration and credentials.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


@dataclass(frozen=True)
class Folder:
    """A fully qualified Hadoop path with the file system operations that the jobs need."""

    location: str
    _system: JavaObject = field(repr=False, compare=False)
    _path_class: JavaClass = field(repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return cls(fs.makeQualified(path).toString().rstrip("/"), fs, path_class)

    def __truediv__(self, name: str) -> Folder:
        return replace(self, location=f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def uri(self) -> str:
        """The percent-encoded URI, which is how Spark reports file paths."""
        return self._path().toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        entries = self._glob(pattern)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob. This is much faster than fetching their names."""
        return len(self._glob(pattern))

    def files(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths of the files that match a glob, recursing into matching folders."""
        for entry in self._glob(pattern):
            file_iterator = self._system.listFiles(entry.getPath(), True)
            while file_iterator.hasNext():
                yield file_iterator.next().getPath().toString().removeprefix(
                    f"{self.location}/"
                )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._system.getContentSummary(self._path()).getLength()

    def make(self) -> Folder:
        if not self._system.mkdirs(self._path()):
            raise OSError(f"cannot create {self}")
        return self

    def write_file(self, name: str, content: str | bytes) -> str:
        """Create a small file in this folder, and return its path."""
        file = self / name
        stream = self._system.create(file._path(), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        return str(file)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to a path that must not exist yet."""
        path = target._path()
        if self._system.exists(path):
            raise FileExistsError(str(target))
        self._system.mkdirs(path.getParent())
        if not self._system.rename(self._path(), path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use on folders that the caller created and populated."""
        self._system.delete(self._path(), True)

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = (self / uuid.uuid4().hex).make()
        try:
            yield child
        finally:
            child.remove()

    def session_child(self) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = (self / f"playmart-{uuid.uuid4().hex}").make()
        self._system.deleteOnExit(child._path())
        return child

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._system.globStatus(
                self._path_class(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )

    def _path(self) -> JavaObject:
        return self._path_class(f"{self.location}/")

"""File operations that Spark's writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a unique file or folder name with the given prefix."""
    return f"{prefix}-{uuid4().hex[:16]}"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    return _file_system(spark, path).isFile(_hadoop_path(spark, path))


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, for readers that treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _part_file_sort_key(part_name: str) -> tuple[int, int, str]:
    """Return a key that sorts part files numerically, since large jobs exceed Spark's zero padding."""
    return int(part_name.split("-")[1]), len(part_name), part_name


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """A folder, created if it does not exist. Methods take names relative to it.

    Content is written under a hidden staging name and renamed when complete, so readers never see
    partial writes. This requires a file system with atomic rename, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._fs = _file_system(spark, self.child(""))
        self._fs.mkdirs(self._at(""))
        self._made: set[str] = set()

    def _at(self, name: str) -> JavaObject:
        return _hadoop_path(self._spark, self.child(name))

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all entries that match a glob pattern, sorted."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._at(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        entries = self._fs.globStatus(self._at(pattern))
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def new_draft(self) -> str:
        """Return a unique staging name. Spark's readers skip it because of its leading underscore."""
        return unique_name("_draft")

    def commit(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged entry to its final name."""
        if self.exists(name) or not self._fs.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(f"another writer has already made {self.child(name)}")
        self._made.add(name)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and commit it, unless the entry already exists."""
        if not self.exists(name):
            staging_name = self.new_draft()
            write_fn(self.child(staging_name))
            self.commit(staging_name, name)

    def discard_own(self, keep: set[str]) -> None:
        """Delete the entries committed by this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._fs.delete(self._at(name), True)
        self._made &= keep

    def make_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the driver JVM exits, and return its path."""
        name = unique_name(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self.child(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subfolder and delete it when the context exits."""
        name = unique_name(prefix)
        self._fs.mkdirs(self._at(name))
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._at(name), True)

    def stamp_in_order(self, staging_name: str, first_ms: int) -> None:
        """Set increasing modification times on staged part files, as file streams read oldest first."""
        part_names = sorted(
            self.names(f"{staging_name}/part-*"), key=_part_file_sort_key
        )
        for mtime_ms, name in enumerate(part_names, start=first_ms):
            self._fs.setTimes(self._at(f"{staging_name}/{name}"), mtime_ms, -1)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = self.new_draft()
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.commit(staging_name, name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

"""Directory operations on any Hadoop file system that Spark is configured to use.

All durable output is written to a hidden staging directory and then renamed into place, so
readers never see partial output and nothing is overwritten. Like Structured Streaming
checkpoints, this requires a file system with atomic renames, such as HDFS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path; ``""`` is the directory itself."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._array_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._entry("").getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.path}/{name}" if name else self.path

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry, for use with non-Spark readers."""
        return self._fs.makeQualified(self._entry(name)).toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted disk."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._entry(name))

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List sorted entry names, excluding those hidden from Spark; empty if the directory is missing."""
        if not self.exists(name):
            return []
        paths = self._paths_of(self._fs.listStatus(self._entry(name)))
        # Fetch the listing as one string, "{parent/a,parent/b}", because Py4J round trips are slow.
        listing = self._array_text(paths)[1:-1]
        if not listing:
            return []
        names = f",{listing}".split(f",{paths[0].getParent()}/")[1:]
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which file stream sources use to order their input."""
        self._fs.setTimes(self._entry(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        with self.staging() as staging_name:
            with closing(self._fs.create(self._entry(staging_name), False)) as stream:
                stream.write(text.encode())
            self.commit(staging_name, name)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Yield a unique staging name, hidden by default, and delete uncommitted output on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        try:
            yield name
        finally:
            self.discard(name)

    def commit(self, staging_name: str, name: str) -> None:
        """Rename staged output to ``name``, which must not already exist."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        if not self._fs.rename(self._entry(staging_name), self._entry(name)):
            raise OSError(
                f"could not rename {self.path_of(staging_name)} to {self.path_of(name)}"
            )
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._fs.delete(self._entry(name), True)
            self._made.remove(name)

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self.path_of(name))

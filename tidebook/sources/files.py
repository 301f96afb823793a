"""Path operations on the cluster's file system, using the Hadoop client bundled with Spark."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_THREADS = 8
_QUEUED_CALLS = 4_096


class Location:
    """A file or directory on shared storage. ``location / "name"`` returns a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._handle)

    def children(self) -> list[Location]:
        """List the directory's entries sorted by name, excluding those Spark's readers treat as hidden."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, so fetching them takes one Py4J round trip instead of two per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._handle)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        try:
            with closing(self._system.open(self._handle)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            if self.exists():
                raise
            return ""

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        with closing(self._system.create(self._handle)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, whose parent must exist."""
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Intended only for paths the caller has just created."""
        self._system.delete(self._handle, True)


def run_concurrently(func: Callable[..., None], arg_lists: Iterable[Iterable]) -> None:
    """Call ``func`` with each of ``arg_lists`` in a thread pool, to overlap round trips to storage."""
    with ThreadPoolExecutor(_THREADS) as pool:
        for batch in batched(arg_lists, _QUEUED_CALLS):
            for future in [pool.submit(func, *args) for args in batch]:
                future.result()

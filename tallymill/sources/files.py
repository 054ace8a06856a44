"""File operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Location:
    """A path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> Iterator["Location"]:
        """Yield the child paths that match a glob pattern, in descending name order."""
        for status in reversed(self._system.globStatus((self / pattern)._path) or []):
            yield Location(self._spark, status.getPath().toString())

    def hidden_sibling(self, tag: str) -> "Location":
        """Return a unique sibling path, prefixed with an underscore so Spark readers ignore it."""
        parent = self._system.makeQualified(self._path).getParent().toString()
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return Location(
            self._spark,
            f"{parent}/_{self.name}.{tag}-{timestamp}-{uuid.uuid4().hex[:8]}",
        )

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path)

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging = self.hidden_sibling("draft")
        stream = self._system.create(staging._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)


class ManagedFolder(Location):
    """A folder with a unique random name. This is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


def check_output(spark: SparkSession, path: str, replace: bool) -> None:
    """Fail fast if the output folder already exists and ``replace`` is false."""
    if not replace and Location(spark, path).exists():
        raise FileExistsError(
            f"{path} already exists; choose another path or ask to replace it"
        )


@contextmanager
def output_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a write path whose contents end up at ``path``.

    A replacement is written to a sibling staging folder and swapped in once complete, so a failed
    job leaves the existing output unchanged. The previous output is never deleted: it is kept as a
    backup in a ``_<name>.replaced-<time>`` folder.
    """
    check_output(spark, path, replace)
    target = Location(spark, path)
    if not target.exists():
        yield str(target)
        return
    staging = target.hidden_sibling("draft")
    yield str(staging)
    target.move_to(target.hidden_sibling("replaced"))
    staging.move_to(target)

"""File listing and metadata file I/O on any file system that Spark can write to."""

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

from mirrorlog.errors import ConcurrentWriteError

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(r"\{path=(.*?); isDirectory=false; length=(\d+);")


def path_segment(name: str) -> str:
    """Escape `name` as a single, collision-free path segment that is safe from path traversal and glob expansion."""
    escaped = (
        quote(name, safe="").replace("~", "%7E").replace(".", "%2E").replace("%", "~")
    )
    return escaped or "~"


class Folder:
    """A directory accessed through Spark's Hadoop FileSystem client, using the cluster's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob, keyed by relative path."""
        statuses = self._fs.globStatus(self._resolve(pattern))
        # Fetch the whole listing as a string in one call. Per-file JVM calls are a thousand times slower.
        entries = _FILE_STATUS_PATTERN.findall(
            getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(statuses)
        )
        if len(entries) != len(statuses):
            entries = [
                (status.getPath().toString(), status.getLen()) for status in statuses
            ]
        return {path.removeprefix(f"{self.path}/"): int(size) for path, size in entries}

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, or None if nothing matches."""
        statuses = self._fs.globStatus(self._resolve(pattern))
        count = len(statuses)
        return statuses[count - 1].getPath().getName() if count else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        final_path = self._resolve(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another run")

    def remove_file(self, name: str) -> None:
        self._fs.delete(self._resolve(name), False)


class MetadataLog:
    """A log of versioned JSON files where the highest version is current. Adding one is the atomic step of a commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._last_seen: int | None = None

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Only the first call lists the directory. Later calls probe forward from the cached version, so their cost does
        not depend on the length of the history.
        """
        version = self._last_seen
        if version is None:
            version = int(
                (self._folder.last_name("[0-9]*.json") or "0").removesuffix(".json")
            )
        while self._folder.has(f"{version + 1:012d}.json"):
            version += 1
        self._last_seen = version
        return version

    def read(self, version: int) -> str:
        return self._folder.read_text(f"{version:012d}.json")

    def add(self, version: int, text: str) -> None:
        self._folder.create_text(f"{version:012d}.json", text)

"""File listing and small metadata file I/O on the session's configured file system.

Nothing here overwrites files. The only deletion is of a :class:`StagingFolder` by its creator.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tenantlake.errors import ConcurrentWriteError

# Spark's placeholder for a null or empty partition value, and the characters it escapes in values.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_THREAD_POOL = ThreadPoolExecutor(8, "storage")


def parallel_map(func: Callable, items: Iterable) -> list:
    """Run a storage call for each item concurrently, waiting for all calls even if one fails."""
    futures = [_THREAD_POOL.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


def escape_glob(path: str) -> str:
    """Escape the wildcard characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def folder_name(text: str) -> str:
    """Percent-encode ``text`` as a single path segment, preventing path traversal."""
    return (
        re.sub(r"[^A-Za-z0-9_-]", lambda match: "%" + match[0].encode().hex("%"), text)
        or "%"
    )


def partition_folder(name: str, value: object) -> str:
    """Return the partition folder name ``<name>=<value>``, escaped the way Spark does."""
    text = (
        str(value).lower()
        if isinstance(value, bool)
        else "" if value is None else str(value)
    )
    return f"{name}={_CHARS_TO_ESCAPE.sub(lambda match: f'%{ord(match[0]):02X}', text) or _EMPTY_PARTITION}"


def partition_value(segment: str) -> str:
    """Return the unescaped value of a Spark partition path segment ``<column>=<value>``."""
    value = segment.partition("=")[2]
    return "" if value == _EMPTY_PARTITION else unquote(value)


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (by default, this folder) exists."""
        return self._fs.exists(self._path_class(self / name))

    def ensure(self, name: str = "") -> None:
        """Create the folder ``name`` (by default, this folder) if it is missing."""
        self._fs.mkdirs(self._path_class(self / name))

    def find(self, pattern: str, subfolder: str = "") -> list[str]:
        """Return the sorted paths that match the glob ``pattern``, relative to ``subfolder``."""
        base = (self / subfolder).rstrip("/")
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(base)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        path_seq = getattr(
            self.spark._jvm, "scala.runtime.ScalaRunTime"
        ).genericWrapArray(paths)
        return sorted(
            path[len(base) + 1 :] for path in path_seq.mkString("\0").split("\0")
        )

    def modified_at(self, name: str) -> datetime:
        """Return the modification time of ``name`` as a naive UTC datetime."""
        millis = self._fs.getFileStatus(
            self._path_class(self / name)
        ).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path_class(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file non-atomically. Use only for paths not yet visible to readers."""
        with closing(self._fs.create(self._path_class(self / name), False)) as stream:
            stream.write(text.encode())

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, failing if it already exists."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder, failing if the destination already exists."""
        self.ensure(new_name.rpartition("/")[0])
        if self.exists(new_name):
            raise ConcurrentWriteError(f"{self / new_name} already exists")
        self.rename(name, new_name)

    def rename(self, name: str, new_name: str) -> None:
        """Like :meth:`move`, but assume the destination is unused and its parent exists."""
        if not self._fs.rename(
            self._path_class(self / name), self._path_class(self / new_name)
        ):
            raise ConcurrentWriteError(f"{self / name} can't be moved to {new_name}")


class StagingFolder:
    """A randomly named temporary folder under ``parent`` that Spark's readers ignore."""

    def __init__(self, root: Folder, parent: str) -> None:
        self._root = root
        self.name = f"{parent}/_draft-{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the folder recursively. Move out any files that are still needed first."""
        self._root._fs.delete(self._root._path_class(self._root / self.name), True)

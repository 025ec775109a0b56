"""Path operations on the cluster's Hadoop-compatible file system. All direct JVM calls are in this module."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_collections import JavaArray
from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

TASK_ACCESS_SETTING = "spark.loadbay.taskFileAccess"

# Hadoop URI schemes mapped to their Arrow equivalents, where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A path, resolved against the session's default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def absolute_path(self) -> str:
        """The path without scheme and host, with a trailing slash."""
        return self._path.toUri().getPath().rstrip("/") + "/"

    @property
    def uri(self) -> str:
        """The fully qualified URI for Spark readers and writers, with a trailing slash."""
        return self._path.toString().rstrip("/") + "/"

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to open this directory with ``pyarrow.fs``."""
        uri = self._path.toUri()
        scheme = uri.getScheme()
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{uri.getAuthority() or ''}{quote(self.absolute_path)}"

    def opens_in_tasks(self) -> bool:
        """Return whether ``pyarrow.fs`` access is enabled and supported for this path. If not, use Spark I/O."""
        if self._spark.conf.get(TASK_ACCESS_SETTING, "true") != "true":
            return False
        try:
            FileSystem.from_uri(self.arrow_uri)
        except (OSError, ArrowException):
            return False
        return True

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return other.arrow_uri.startswith(self.arrow_uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        return [path.rpartition("/")[2] for path in _to_string_list(self._spark, paths)]

    def files(self) -> list[str]:
        """Recursively list the relative paths of all files in this directory, including hidden files."""
        hadoop = self._spark._jvm.org.apache.hadoop
        listing = hadoop.util.functional.RemoteIterators.toList(
            self._fs.listFiles(self._path, True)
        )
        statuses = self._spark.sparkContext._gateway.new_array(
            hadoop.fs.FileStatus, len(listing)
        )
        self._spark._jvm.System.arraycopy(
            listing.toArray(), 0, statuses, 0, len(listing)
        )
        paths = _to_string_list(self._spark, hadoop.fs.FileUtil.stat2Paths(statuses))
        return [path.removeprefix(self.uri) for path in paths]

    def touch(self) -> bool:
        """Create an empty file. Return ``False`` if it already exists."""
        return self._fs.createNewFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"Cannot move {self.absolute_path} to {target.absolute_path}."
            )

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it on exit."""
        if self.exists():
            raise FileExistsError(self.absolute_path)
        self.make_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_string_list(spark: SparkSession, java_array: JavaArray) -> list[str]:
    """Fetch a JVM array as strings in bulk, avoiding one Py4J call per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []

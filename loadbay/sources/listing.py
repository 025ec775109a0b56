"""File and folder metadata returned by a drop folder listing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

FILE_VERSIONS_SCHEMA = "source_file string, n_bytes bigint, changed_at bigint"
FOLDER_TIMES_SCHEMA = "folder string, changed_at bigint"


@dataclass(frozen=True)
class Listing:
    """Listed ``folders`` and their ``files``, with each file's ``source_file``, ``n_bytes`` and ``changed_at`` (epoch ms).

    ``folder`` is empty for the root and ends in a slash otherwise. A folder's ``changed_at`` is a modification time
    that changes when an entry is added, or null if the file system does not guarantee that.
    """

    files: DataFrame
    folders: DataFrame

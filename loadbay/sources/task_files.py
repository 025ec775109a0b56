"""List and read a folder tree inside Spark tasks, to work around the limitations of Spark's file sources.

Those sources keep the full listing on the driver, skip names starting with ``.`` or ``_``, and fail on paths with a
colon. Python is used only for raw I/O here, one file or block at a time.
"""

import io
import time
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadbay.filesystem import Location
from loadbay.functions.file_names import EXPORT_SUFFIX
from loadbay.operators.expansion import expand_rows
from loadbay.sources.listing import Listing
from loadbay.sources.records import BYTE_ORDER_MARK, FileBlocks
from loadbay.workspace import checkpoint, write_with_metrics

# Maximum number of folders listed per traversal. Any pending folders are redistributed across tasks.
FOLDERS_PER_WALK = 256
# Minimum age before a folder's modification time is trusted, to allow for coarse timestamps and clock skew.
SETTLING_SECONDS = 60

# Prefix for restored files whose names are invalid paths and so are percent-encoded; see ``archive.restore_folder``.
_ESCAPED = "_ESCAPED_NAMES/~"
_ENTRIES = "kind string, path string, n_bytes bigint, changed_at bigint"


class TaskFiles:
    """File access for folders that tasks can open directly with ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self._spark = spark
        filesystem, root = FileSystem.from_uri(location.arrow_uri)
        self._tree = _TaskFolder(filesystem, root.rstrip("/") + "/")

    def listing(self, known_folders: DataFrame | None = None) -> Listing:
        """List the whole tree, or only new and modified folders given the ``known_folders`` of a previous listing."""
        if known_folders is None:
            root_folder = self._spark.range(0, 1, 1, 1).selectExpr(
                "'' AS path", "bigint(NULL) AS changed_at"
            )
            entries, n_pending = self._step(root_folder, FOLDERS_PER_WALK)
        else:
            entries, n_pending = self._step(
                self._spread(known_folders.toDF("path", "changed_at")), 1, known_folders
            )
        all_entries = entries
        while n_pending:
            entries, n_pending = self._step(
                self._spread(entries.filter("kind = 'ahead'")), FOLDERS_PER_WALK
            )
            all_entries = all_entries.union(entries)
        return Listing(
            all_entries.filter("kind = 'file'").selectExpr(
                "path AS source_file", "n_bytes", "changed_at"
            ),
            all_entries.filter("kind = 'listed'").selectExpr(
                "path AS folder", "changed_at"
            ),
        )

    def whole(self, files: DataFrame, n_tasks: int) -> DataFrame:
        """Return ``source_file`` and ``content`` for each file. Content is null for non-CSV and unreadable files."""
        ranges = files.selectExpr("source_file", "0L AS start", "bigint(NULL) AS end")
        return self._read(ranges, n_tasks, b"").select("source_file", "content")

    def blocks(self, files: DataFrame, block_bytes: int, n_tasks: int) -> FileBlocks:
        """Split the files into blocks of ``block_bytes``, assigning each line to the block in which it starts."""
        offsets = files.selectExpr(
            "*", f"explode(sequence(0L, n_bytes - 1, {block_bytes})) AS start"
        )
        index = offsets.selectExpr(
            "source_file", "start", f"least(n_bytes, start + {block_bytes}) AS end"
        )
        return FileBlocks(
            index, partial(self._read, n_tasks=n_tasks, mark=BYTE_ORDER_MARK.encode())
        )

    def _step(
        self,
        folders: DataFrame,
        max_folders: int,
        known_folders: DataFrame | None = None,
    ) -> tuple[DataFrame, int]:
        entries = expand_rows(folders, partial(self._tree.walk, max_folders), _ENTRIES)
        if known_folders is not None:
            entries = entries.join(
                known_folders, expr("path = folder AND kind = 'ahead'"), "left_anti"
            )
        checkpointed, metrics = write_with_metrics(
            checkpoint, entries, n_ahead=expr("count_if(kind = 'ahead')")
        )
        return checkpointed, metrics["n_ahead"]

    def _spread(self, folders: DataFrame) -> DataFrame:
        return folders.repartition(self._spark.sparkContext.defaultParallelism, "path")

    def _read(self, ranges: DataFrame, n_tasks: int, mark: bytes) -> DataFrame:
        repartitioned = ranges.repartition(n_tasks, "source_file", "start")
        return expand_rows(
            repartitioned,
            partial(self._tree.with_content, mark),
            f"{ranges.schema.toDDL()}, content binary",
        )


def stored_path(source_file: str) -> str:
    """Return a file's relative storage path, escaping names that are invalid or would resolve outside the folder."""
    is_valid = (
        not {"", ".", ".."} & set(source_file.split("/")) and "\0" not in source_file
    )
    return (
        source_file
        if is_valid and not source_file.startswith(_ESCAPED)
        else _ESCAPED + quote(source_file, safe="")
    )


@dataclass(frozen=True)
class _TaskFolder:
    """Executor-side handle for listing and reading a folder."""

    filesystem: FileSystem
    root: str

    def walk(self, max_folders: int, start: dict) -> Iterator[tuple]:
        """List up to ``max_folders`` folders breadth-first from ``start``, then yield the pending folders.

        Yields nothing if ``start`` is unchanged.
        """
        start_info = self.filesystem.get_file_info(self.root + start["path"])
        is_deleted = start["path"] and start_info.type != FileType.Directory
        if (
            is_deleted
            or start["changed_at"] is not None
            and start_info.mtime_ns == start["changed_at"]
        ):
            return
        pending = deque([(start["path"], start_info.mtime_ns)])
        cutoff_ns = time.time_ns() - SETTLING_SECONDS * 10**9
        while pending and (max_folders := max_folders - 1) >= 0:
            folder, changed_at = pending.popleft()
            yield "listed", folder, None, (
                changed_at if changed_at and changed_at < cutoff_ns else None
            )
            for entry in self.filesystem.get_file_info(
                FileSelector(self.root + folder)
            ):
                path = entry.path.removeprefix(self.root)
                if entry.type == FileType.Directory:
                    pending.append((f"{path}/", entry.mtime_ns))
                else:
                    name = (
                        unquote(path.removeprefix(_ESCAPED))
                        if path.startswith(_ESCAPED)
                        else path
                    )
                    yield "file", name, entry.size or 0, (entry.mtime_ns or 0) // 10**6
        yield from (("ahead", folder, None, None) for folder, _ in pending)

    def with_content(self, mark: bytes, block: dict) -> Iterator[tuple]:
        """Yield the block's row with the lines that begin between its ``start`` and optional ``end``.

        A leading byte-order ``mark`` is stripped from the first block.
        """
        content = None
        if block["source_file"].endswith(EXPORT_SUFFIX):
            try:
                content = self._lines(
                    block["source_file"], block["start"], block["end"]
                )
            except (FileNotFoundError, PermissionError):
                # Unlike other errors, these are not transient, so retrying the task would not help.
                content = None
        yield *block.values(), (
            content.removeprefix(mark) if content and block["start"] == 0 else content
        )

    def _lines(self, source_file: str, start: int, end: int | None) -> bytes:
        with io.BufferedReader(
            self.filesystem.open_input_file(self.root + stored_path(source_file))
        ) as file:
            if end is None:
                return file.read()
            if start:
                file.seek(start - 1)
                file.readline(end - start + 1)
            lines = file.read(max(end - file.tell(), 0))
            return (
                lines if not lines or lines.endswith(b"\n") else lines + file.readline()
            )

"""Two document sinks: named files written by tasks, and folders committed by Spark's built-in writer.

Both expose each document's ``path``, plus ``write`` and ``withdraw``. Neither deletes documents. Stale ones are
archived under ``_withdrawn``, so consumers of the current documents do not pick them up.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count_if, expr, lit, when

from loadbay.filesystem import Location
from loadbay.functions.file_names import safe_name
from loadbay.layouts import Layout
from loadbay.sinks.files import archive_files, write_files
from loadbay.sinks.formats import DocumentFormat
from loadbay.workspace import write_with_metrics

WITHDRAWN_DIR = "_withdrawn"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class DocumentSpec:
    """Defines how a table is split into the documents of the collection ``name``.

    There is one document per ``key``. ``path`` is its relative path without extension, derived from the key. The
    ``position`` column numbers a document's rows consecutively from 1.
    """

    layout: Layout
    key: Sequence[str]
    path: Column
    position: str
    name: str = "documents"


@dataclass(frozen=True)
class NamedFileSink:
    """Writes documents as named files directly from the tasks, with no driver-side commit.

    Each document is sorted and serialized in parallel, in parts of ``piece_rows`` rows. The task that writes the
    first part then only appends the bytes of the remaining parts.
    """

    documents: DocumentSpec
    folder: str
    file_format: DocumentFormat
    piece_rows: int

    @property
    def path(self) -> Column:
        return concat(self.documents.path, lit(self.file_format.suffix))

    def write(self, df: DataFrame, longest: int | None = None) -> int:
        """Write the documents, overwriting any previous versions, and return the document count.

        ``longest`` is the row count of the largest document. If it fits in one part, the job that writes the
        remaining parts is skipped.
        """
        position = col(self.documents.position)
        encode = partial(
            self.file_format.write, list(self.documents.layout.headers.values())
        )
        first_parts_df = self._rendered(
            df.filter(position <= self.piece_rows), self.path
        )
        if longest is not None and longest <= self.piece_rows:
            return write_files(first_parts_df, self.folder, encode)
        parts_dir = f"_pieces-{uuid.uuid4().hex}"
        with Location(df.sparkSession, f"{self.folder}/{parts_dir}").temporary_folder():
            part_path = concat_ws("/", lit(parts_dir), self.path, self._piece)
            n_parts = write_files(
                self._rendered(df.filter(position > self.piece_rows), part_path),
                self.folder,
            )
            return write_files(
                first_parts_df,
                self.folder,
                encode,
                sequels=parts_dir if n_parts else None,
            )

    def withdraw(self, keys_df: DataFrame) -> None:
        """Archive the documents with these keys, skipping any that do not exist."""
        archive_files(
            keys_df.select(self.path.alias("path")), self.folder, _new_archive_path()
        )

    @property
    def _piece(self) -> Column:
        return expr(f"({self.documents.position} - 1) DIV {self.piece_rows}")

    def _rendered(self, df: DataFrame, path: Column) -> DataFrame:
        key = self.documents.key
        position = self.documents.position
        is_part_start = (col(position) - 1) % self.piece_rows == 0
        text = self.file_format.render_row(
            df.select(*self.documents.layout.columns).schema
        )
        # Serialize first: a row with many empty cells is cheaper to shuffle and sort as a single string.
        if self.file_format.is_compact:
            df = df.withColumn("_text", text)
            text = col("_text")
        return (
            df.repartition(*key, self._piece)
            .sortWithinPartitions(*key, position)
            .select(when(is_part_start, path).alias("path"), text.alias("text"))
        )


@dataclass(frozen=True)
class CommittedFolderSink:
    """Writes CSV documents through Spark's commit protocol, which supports any Hadoop file system.

    Spark chooses its own file names, so a document's ``path`` is a partition folder, ``<name>/<key>=<value>/``,
    containing a single file. One task sorts and writes that file, spilling to disk if needed.
    """

    documents: DocumentSpec
    folder: str

    @property
    def path(self) -> Column:
        return self._path(self.documents.key)

    def write(self, df: DataFrame, longest: int | None = None) -> int:
        """Write the documents, replacing all existing ones with the same leading key, and return the count."""
        spark = df.sparkSession
        key = self.documents.key
        position = self.documents.position
        if Location(spark, f"{self.folder}/{self.documents.name}").exists():
            self._archive(
                spark, df.select(self._path(key[:1])).distinct().toLocalIterator()
            )

        def write_csv(sorted_df: DataFrame) -> None:
            output_columns = (
                col(name).alias(header)
                for name, header in self.documents.layout.headers.items()
            )
            writer = (
                sorted_df.select(*key, *output_columns)
                .write.mode("append")
                .partitionBy(*key)
            )
            writer.options(maxRecordsPerFile=0, **_CSV_OPTIONS).csv(
                f"{self.folder}/{self.documents.name}"
            )

        sanitized_df = df.withColumns({name: safe_name(name) for name in key})
        partitioned_df = (
            sanitized_df.repartition(*key) if key else sanitized_df.repartition(1)
        )
        n_documents = count_if(col(position) == 1)
        return write_with_metrics(
            write_csv,
            partitioned_df.sortWithinPartitions(*key, position),
            n=n_documents,
        )[1]["n"]

    def withdraw(self, keys_df: DataFrame) -> None:
        """Archive the documents with these keys, skipping any that do not exist."""
        self._archive(keys_df.sparkSession, keys_df.select(self.path).toLocalIterator())

    def _path(self, key: Sequence[str]) -> Column:
        partition_dirs = (concat(lit(f"{name}="), safe_name(name)) for name in key)
        return concat_ws("/", lit(self.documents.name), *partition_dirs)

    def _archive(self, spark: SparkSession, paths: Iterable[tuple[str]]) -> None:
        """Move the folders at ``paths`` to a new archive folder.

        Only the JVM can access them, so the driver renames them sequentially, as Spark's commit protocol does.
        """
        archive_dir = _new_archive_path()
        for (path,) in paths:
            if (source := Location(spark, f"{self.folder}/{path}")).exists():
                source.move_to(Location(spark, f"{self.folder}/{archive_dir}/{path}"))


def _new_archive_path() -> str:
    return f"{WITHDRAWN_DIR}/{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"

"""Read and restore drop folder archives: tables with the ``source_file`` and ``content`` of each file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadbay.filesystem import Location
from loadbay.functions.file_names import is_export
from loadbay.sinks.files import split_into_chunks, write_files
from loadbay.sources.records import Exports, read_exports
from loadbay.sources.task_files import stored_path


def read_archive(archive: DataFrame) -> Exports:
    """Read exports directly from the archive table, with the same result as reading the original folder."""
    return read_exports(
        archive.withColumn("content", when(is_export("source_file"), col("content")))
    )


def restore_folder(archive: DataFrame, folder: str) -> None:
    """Restore the archived files under ``folder``, byte for byte, so that folder-based jobs can reprocess them.

    File names are preserved, so tasks must have direct access to the folder. A name is escaped only if it is an
    invalid path or would resolve outside the folder. ``DropFolder`` unescapes it on read.
    """
    Location(archive.sparkSession, folder).make_folder()
    write_files(
        split_into_chunks(archive.selectExpr("source_file AS path", "content AS text")),
        folder,
        locate=stored_path,
    )

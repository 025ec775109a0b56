"""Writer for documents: files with a header and ordered rows, intended for people and for the courier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import Location
from loadbay.sinks.formats import FORMATS, DocumentFormat
from loadbay.sinks.shelves import CommittedFolderSink, DocumentSpec, NamedFileSink


@dataclass(frozen=True)
class DocumentWriter:
    """Writes documents in one format, each as a single file regardless of size.

    Uses ``NamedFileSink`` when tasks can access the folder directly. Otherwise, or when ``through_spark`` is set,
    uses ``CommittedFolderSink``.
    """

    file_format: DocumentFormat = FORMATS["csv"]
    piece_rows: int = 50_000
    through_spark: bool = False

    def shelf(
        self, spark: SparkSession, spec: DocumentSpec, folder: str
    ) -> NamedFileSink | CommittedFolderSink:
        """Return the sink for these documents under ``folder``."""
        if not self.through_spark and Location(spark, folder).opens_in_tasks():
            return NamedFileSink(spec, folder, self.file_format, self.piece_rows)
        if self.file_format != FORMATS["csv"]:
            raise ValueError(
                f"Only Spark's writers are used for {folder}, and they have no {self.file_format.suffix}."
            )
        return CommittedFolderSink(spec, folder)

    def write(
        self, df: DataFrame, spec: DocumentSpec, folder: str, longest: int | None = None
    ) -> int:
        """Write the documents under ``folder``, replacing any previous versions, and return the document count."""
        return self.shelf(df.sparkSession, spec, folder).write(df, longest)


CSV_WRITER = DocumentWriter()

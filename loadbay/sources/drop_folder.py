"""Read the drop folder where exports land, on any file system that Spark supports.

Every file ending in ``.csv`` is read, so upload with a different extension and rename the file once it is complete.
"""

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from loadbay.filesystem import Location
from loadbay.functions.aggregates import set_fingerprint
from loadbay.functions.file_names import EXPORT_SUFFIX, file_name, is_export
from loadbay.sources.records import FileBlocks, Exports, read_exports
from loadbay.sources.spark_files import SparkFiles
from loadbay.sources.task_files import TaskFiles

SPLIT_BYTES_SETTING = "spark.loadbay.splitBytes"


class DropFolder:
    """Recursive reader for a drop folder. ``source_file`` is a file's path relative to the folder.

    ``access`` handles raw file I/O only. It reads directly in tasks when they can open the folder, and falls back
    to Spark's file sources otherwise.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._location = Location(spark, path)
        self.access = (TaskFiles if self._location.opens_in_tasks() else SparkFiles)(
            spark, self._location
        )

    def require_apart_from(self, output_dir: str) -> None:
        """Raise if ``output_dir`` overlaps this folder, since documents could be read as exports or overwrite them."""
        output = Location(self._spark, output_dir)
        if self._location.contains(output) or output.contains(self._location):
            raise ValueError(
                f"The output folder {output_dir} must not overlap the input folder."
            )

    def find(self, pattern: str = "*") -> DataFrame:
        """List ``source_file`` and ``n_bytes`` for files whose name matches the glob, without opening them."""
        regex = rf"\A{fnmatch.translate(pattern)[:-2]}\z"
        return (
            self.access.listing()
            .files.filter(file_name("source_file").rlike(regex))
            .drop("changed_at")
        )

    def read(self, files: DataFrame | None = None) -> Exports:
        """Read all files currently in the folder, or only ``files``, a subset of the result of ``find``."""
        return read_exports(*self._contents(self.find() if files is None else files))

    def fingerprints(self) -> DataFrame:
        """Return each CSV file from ``find`` with a content ``fingerprint``, which is empty if the file is unreadable.

        The fingerprint of a large file also depends on the block size.
        """
        exports = self.find(f"*{EXPORT_SUFFIX}")
        whole_files, blocks = self._contents(exports)
        digests = whole_files.selectExpr("source_file", "sha2(content, 256) AS digest")
        if blocks:
            block_digest = "sha2(string(start) || sha2(content, 256), 256)"
            digests = digests.union(
                blocks.read(blocks.index).selectExpr("source_file", block_digest)
            )
        return (
            digests.unionByName(exports, allowMissingColumns=True)
            .groupBy("source_file")
            .agg(
                F.max("n_bytes").alias("n_bytes"),
                set_fingerprint("digest").alias("fingerprint"),
            )
        )

    def _contents(self, files: DataFrame) -> tuple[DataFrame, FileBlocks | None]:
        """Return the ``content`` of files that fit in one task (null for non-CSV files), and blocks for the rest."""
        files = files.select("source_file", "n_bytes")
        split_bytes = int(
            self._spark.conf.get(SPLIT_BYTES_SETTING, str(16 * 1024 * 1024))
        )
        is_large = is_export("source_file") & expr(f"(n_bytes > {split_bytes}) IS TRUE")
        n_bytes, n_large = files.select(F.sum("n_bytes"), count_if(is_large)).first()
        n_tasks = max(
            (n_bytes or 0) // (4 * split_bytes),
            self._spark.sparkContext.defaultParallelism,
        )
        blocks = (
            self.access.blocks(files.filter(is_large), split_bytes, n_tasks)
            if n_large
            else None
        )
        return self.access.whole(files.filter(~is_large), n_tasks), blocks

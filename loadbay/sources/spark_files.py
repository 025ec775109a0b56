"""List and read a folder tree using Spark's file sources, which support any Hadoop file system.

As in any Spark job, the file listing is held on the driver. Spark cannot open a file whose base name starts with ``.``
or ``_``, or whose path contains a colon. Such files are listed with a null size and reported as unreadable.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    parse_url,
    replace,
    substr,
    url_decode,
    when,
)

from loadbay.filesystem import Location, literal
from loadbay.functions.file_names import is_export
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.sources.listing import FOLDER_TIMES_SCHEMA, Listing
from loadbay.sources.records import BYTE_ORDER_MARK, FileBlocks
from loadbay.workspace import checkpoint, stage

_BLOCK_LINES = 1000
_UNOPENABLE = r":|(^|/)[._][^/]*$"


class SparkFiles:
    """File access for folders that only the JVM can open, with the same interface as ``TaskFiles``."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self._spark = spark
        self._location = location

    def listing(self, known_folders: DataFrame | None = None) -> Listing:
        """List the whole tree. ``known_folders`` is ignored because Spark exposes no folder modification times."""
        names = self._location.files()
        # Spark skips hidden folders unless their files are passed explicitly.
        hidden_files = [
            name
            for name in names
            if re.search("(^|/)[._]", name) and not re.search(_UNOPENABLE, name)
        ]
        scan = self._scan(["", *hidden_files], "binaryFile", recursiveFileLookup="true")
        changed_at = "unix_millis(_metadata.file_modification_time) AS changed_at"
        file_metadata = self._named(
            scan, "_metadata.file_size AS n_bytes", changed_at
        ).distinct()
        listed_files = self._spark.createDataFrame(
            pa.table({"source_file": pa.array(names, pa.string())})
        )
        # The scan omits zero-byte files.
        n_bytes = when(
            ~col("source_file").rlike(_UNOPENABLE), coalesce("n_bytes", lit(0))
        )
        files = listed_files.join(file_metadata, "source_file", "left").withColumn(
            "n_bytes", n_bytes
        )
        return Listing(
            checkpoint(files),
            self._spark.createDataFrame([], FOLDER_TIMES_SCHEMA).limit(0),
        )

    def whole(self, files: DataFrame, n_tasks: int) -> DataFrame:
        """Return ``source_file`` and ``content`` for each file. Spark partitions the scan, so ``n_tasks`` is unused."""
        should_read = is_export("source_file") & expr("(n_bytes > 0) IS TRUE")
        skipped_files = files.filter(~should_read).selectExpr(
            "source_file", "if(n_bytes = 0, x'', NULL) AS content"
        )
        return self._named(
            self._scan(_collect_file_names(files.filter(should_read)), "binaryFile"),
            "content",
        ).union(skipped_files)

    def blocks(self, files: DataFrame, block_bytes: int, n_tasks: int) -> FileBlocks:
        """Read the files as text, group each input split into blocks with a fixed line count, and stage them."""
        start_expr = f"struct(_metadata.file_block_start, monotonically_increasing_id() DIV {_BLOCK_LINES}) AS start"
        line_expr = (
            r"struct(monotonically_increasing_id(), value || '\n' AS text) AS line"
        )
        lines = self._named(
            self._scan(_collect_file_names(files), "text", lineSep="\n"),
            start_expr,
            line_expr,
        )
        grouped = lines.groupBy("source_file", "start").agg(
            expr(
                "binary(array_join(sort_array(collect_list(line)).text, '')) AS content"
            )
        )
        staged = stage(grouped, "blocks")

        # A line feed was appended to every line. Only the file size shows whether the last line originally had one.
        last_blocks = staged.groupBy("source_file").agg(
            expr("max(start) AS start"), expr("sum(length(content)) AS read")
        )
        extra_bytes = expr(
            f"pmod(read - n_bytes, {len(BYTE_ORDER_MARK.encode())}) AS surplus"
        )
        last_blocks = prepare_lookup_table(
            last_blocks.join(files, "source_file").select(
                "source_file", "start", extra_bytes
            )
        )
        trimmed = staged.join(last_blocks, ["source_file", "start"], "left").selectExpr(
            "source_file",
            "start",
            "left(content, length(content) - nvl(surplus, 0)) AS content",
        )
        return FileBlocks(
            staged.drop("content"),
            lambda index: trimmed.join(
                prepare_lookup_table(index), ["source_file", "start"]
            ),
        )

    def _scan(self, names: Iterable[str], source: str, **options: str) -> DataFrame:
        return self._spark.read.load(
            [literal(self._location.uri + name) for name in names], source, **options
        )

    def _named(self, scan: DataFrame, *columns: str) -> DataFrame:
        path = url_decode(
            replace(parse_url("_metadata.file_path", lit("PATH")), lit("+"), lit("%2B"))
        )
        source_file = substr(path, lit(len(self._location.absolute_path) + 1))
        return scan.select(source_file.alias("source_file"), *map(expr, columns))


def _collect_file_names(files: DataFrame) -> list[str]:
    return files.select("source_file").toArrow()["source_file"].to_pylist()

"""Split CSV file content into numbered records using only DataFrame functions.

Spark's CSV reader uses a single task per file in multiline mode, and it exposes neither record numbers nor field
counts. This module splits a whole file into records with one regular expression instead.

Large files are read in line-aligned blocks. A block depends on the preceding ones only for its initial quote state
and its record offset. Each block is first summarised for both quote states (inside and outside quotes), and a window
over the summaries resolves the actual state and offset. Only records that span blocks are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    row_number,
    size,
    transform,
    when,
)

from loadbay.functions import evaluate_once
from loadbay.functions.csv_text import (
    count_separators,
    split_fields,
    split_records,
    unescape,
)
from loadbay.functions.file_names import is_export
from loadbay.functions.headers import match_layout_by_names, match_layout_exact
from loadbay.layouts import KNOWN_LAYOUTS, ORDER_LAYOUTS, Layout
from loadbay.workspace import checkpoint

EMPTY = "empty"
UNKNOWN = "unknown"
UNREADABLE = "unreadable"
BYTE_ORDER_MARK = "\ufeff"
# A record that spans blocks is not reassembled if it exceeds this size and has the wrong field count.
PART_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class FileBlocks:
    """Large files split into line-aligned blocks, with the byte-order mark removed.

    ``index`` has one row per block, with its ``source_file`` and a ``start`` sort key. ``read`` adds ``content``
    to any subset of those rows, or null if the file cannot be opened.
    """

    index: DataFrame
    read: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Exports:
    """A set of input files, represented as ``chunks`` of consecutive records that each carry their file's ``header``.

    A file's ``layout`` is a known layout name, ``empty``, ``unknown``, ``unreadable``, or null for a non-CSV file.
    The data is not cached, so each action rereads the files.
    """

    chunks: DataFrame

    @property
    def files(self) -> DataFrame:
        """The ``source_file`` and ``layout`` of each file."""
        return self.chunks.filter("first_no = 0").select("source_file", "layout")

    @property
    def records(self) -> DataFrame:
        """The data records: all ``entries`` except the headers."""
        return self.entries().filter("record_no > 0")

    def entries(self, **header_exprs: Column) -> DataFrame:
        """Return ``source_file``, ``layout``, ``record_no`` and ``text`` for each record. Every file has a record 0.

        ``header_exprs`` are extra columns derived from ``header``, evaluated once per chunk rather than per record.
        Only oversized records with the wrong field count have rows with ``part_no`` above 0, along with ``n_fields``.
        """
        enriched = self.chunks.withColumns(header_exprs)
        return enriched.select(
            "*", posexplode_outer("texts").alias("place", "text")
        ).selectExpr(
            "source_file",
            "layout",
            "first_no + nvl(place, 0) AS record_no",
            "part_no",
            "text",
            "n_fields",
            *header_exprs,
        )

    def by_header_name(self, layouts: Sequence[Layout] = ORDER_LAYOUTS) -> "Exports":
        """Assign each file the first of ``layouts`` whose headers it contains, ignoring order and extra columns."""
        return Exports(
            self.chunks.withColumn(
                "layout", coalesce(match_layout_by_names("header", layouts), "layout")
            )
        )


def read_exports(files: DataFrame, blocks: FileBlocks | None = None) -> Exports:
    """Split whole ``files`` (``source_file`` and ``content``) and any large files in ``blocks`` into records."""
    text = regexp_replace(col("content").cast("string"), rf"\A{BYTE_ORDER_MARK}", "")
    chunks = files.select(
        "source_file", evaluate_once(split_records(text)).alias("texts")
    ).selectExpr(
        "source_file",
        "get(texts, 0) AS header",
        f"CASE WHEN texts IS NULL THEN '{UNREADABLE}' WHEN size(texts) = 0 THEN '{EMPTY}' END AS layout",
        "0L AS first_no",
        "0L AS part_no",
        "bigint(NULL) AS n_fields",
        "texts",
    )
    if blocks:
        metadata = checkpoint(_annotate_blocks(blocks))
        for block_chunks in (
            _build_header_chunks(metadata),
            _read_inner_records(metadata, blocks),
            _read_spanning_records(metadata, blocks),
        ):
            chunks = chunks.unionByName(block_chunks, allowMissingColumns=True)
    layout = coalesce(
        "layout", match_layout_exact("header", KNOWN_LAYOUTS), lit(UNKNOWN)
    )
    with_parsed_header = chunks.withColumn(
        "header", evaluate_once(transform(split_fields("header"), unescape))
    )
    return Exports(
        with_parsed_header.withColumn("layout", when(is_export("source_file"), layout))
    )


def _pieces(starts_in_quotes: Column) -> Column:
    """Split a block into records. If it starts inside quotes, the first is a continuation with a quote prepended."""
    return split_records(
        concat(when(starts_in_quotes, '"').otherwise(""), col("content").cast("string"))
    )


def _annotate_blocks(blocks: FileBlocks) -> DataFrame:
    """Compute each block's quote state (``inside``, ``ends_inside``), record offset (``n_before``) and ``header``."""
    # A block ends with a line feed, which stays in its last record only if that record has an unclosed quote.
    summary_expr = r"""transform(ways, (pieces, inside) -> struct(
        size(pieces) - inside AS n_records, nvl(endswith(try_element_at(pieces, -1), '\n'), false) AS ends_inside))"""
    first_record = "get(ways[0], 0)"
    summaries = (
        blocks.read(blocks.index)
        .filter("content IS NULL OR octet_length(content) > 0")
        .select(
            *blocks.index.columns,
            evaluate_once(array(_pieces(lit(False)), _pieces(lit(True)))).alias("ways"),
        )
        .withColumn(
            "opening",
            expr(
                f"if(octet_length({first_record}) > {PART_BYTES}, '', {first_record})"
            ),
        )
        .withColumn("ways", expr(summary_expr))
    )
    file_window = Window.partitionBy("source_file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A block resets the quote state (same end state for either start state), preserves it or flips it. The state is
    # therefore the parity of the flips since the last reset. A reset that ends inside quotes also counts as a flip.
    resets_state = expr("ways[0].ends_inside = ways[1].ends_inside")
    return (
        summaries.withColumn(
            "flips", expr("count_if(ways[0].ends_inside)").over(preceding_window)
        )
        .withColumn(
            "settled", F.max(when(resets_state, col("flips"))).over(preceding_window)
        )
        .withColumn("inside", expr("(flips - coalesce(settled, 0)) % 2 = 1"))
        .select(
            *blocks.index.columns,
            "inside",
            expr("ways[int(inside)].ends_inside AS ends_inside"),
            coalesce(
                expr("sum(ways[int(inside)].n_records)").over(preceding_window), lit(0)
            ).alias("n_before"),
            first("opening", ignorenulls=True).over(file_window).alias("header"),
            (count("*").over(preceding_window) == 0).alias("is_first"),
            bool_and(isnotnull("ways")).over(file_window).alias("is_readable"),
        )
    )


def _build_header_chunks(metadata: DataFrame) -> DataFrame:
    layout_expr = f"CASE WHEN NOT is_readable THEN '{UNREADABLE}' WHEN header IS NULL THEN '{EMPTY}' END AS layout"
    return metadata.filter("is_first").selectExpr(
        "source_file",
        "header",
        layout_expr,
        "0L AS first_no",
        "0L AS part_no",
        "array(header) AS texts",
    )


def _split_blocks(metadata: DataFrame, blocks: FileBlocks) -> DataFrame:
    missing_file_error = raise_error(
        concat("source_file", lit(" vanished while it was being read."))
    )
    records = evaluate_once(coalesce(_pieces(col("inside")), missing_file_error))
    return (
        blocks.read(metadata.filter("is_readable"))
        .withColumn("pieces", records)
        .drop("content")
    )


def _read_inner_records(metadata: DataFrame, blocks: FileBlocks) -> DataFrame:
    """Return one chunk per block with the data records fully contained in that block."""
    n_skipped = "int(inside OR n_before = 0)"
    texts_expr = f"slice(pieces, 1 + {n_skipped}, greatest(size(pieces) - {n_skipped} - int(ends_inside), 0)) AS texts"
    return (
        _split_blocks(metadata, blocks)
        .selectExpr(
            "source_file",
            "header",
            "greatest(n_before, 1) AS first_no",
            "0L AS part_no",
            texts_expr,
        )
        .filter("size(texts) > 0")
    )


def _read_spanning_records(metadata: DataFrame, blocks: FileBlocks) -> DataFrame:
    """Return a chunk for each record that spans multiple blocks.

    An unclosed quote extends a record to the end of the file, so an oversized record is reassembled only if its
    field count matches the header.
    """
    boundary_parts = """inline(array(
        struct(n_before - 1 AS first_no, if(inside, pieces[0], NULL) AS text),
        struct(n_before + size(pieces) - int(inside) - 1 AS first_no,
               if(ends_inside AND size(pieces) > int(inside), element_at(pieces, -1), NULL) AS text)))"""
    parts = _split_blocks(metadata.filter("inside OR ends_inside"), blocks).selectExpr(
        "source_file", "header", "start", boundary_parts
    )
    parts = checkpoint(parts.filter("text IS NOT NULL AND first_no > 0"))

    record_window = Window.partitionBy("source_file", "first_no")
    sizes = parts.select(
        "source_file",
        "first_no",
        "start",
        (row_number().over(record_window.orderBy("start")) - 1).alias("nth"),
        (F.sum(count_separators("text")).over(record_window) + 1).alias("n_fields"),
        F.sum(octet_length("text")).over(record_window).alias("n_bytes"),
    )
    should_reassemble = (col("n_bytes") <= PART_BYTES) | (
        col("n_fields") == size(split_fields("header"))
    )
    return (
        parts.join(sizes, ["source_file", "first_no", "start"])
        .withColumn(
            "part_no", when(should_reassemble, 0).otherwise(col("nth")).cast("bigint")
        )
        .withColumn("text", expr("if(nth = 0, text, substr(text, 2))"))
        .groupBy("source_file", "header", "first_no", "part_no", "n_fields")
        .agg(
            expr(
                "array(array_join(sort_array(collect_list(struct(nth, text))).text, '')) AS texts"
            )
        )
    )

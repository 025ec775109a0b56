"""Save pick lists and manifests as tables and publish them as documents.

Rows are saved to a table first, and documents are written from that table. This keeps the documents, the table
and the index consistent, and losing an executor only requires rewriting that executor's files.

Document paths are derived from the export and the order, never from the recipient or a timestamp. Rewriting a
document therefore overwrites it without affecting any other. The index maps document names to paths.
Only ``publish_by_recipient`` includes the recipient in the path, and it withdraws lists whose recipient has changed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    nullif,
)

from loadbay.filesystem import Location
from loadbay.functions.file_names import (
    MANIFEST_TITLE,
    document_name,
    document_path,
    sanitize_file_name,
    safe_name,
)
from loadbay.layouts import DOCUMENT_INDEX, MANIFEST, ORDER_KEY, PICK_LIST, Layout
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.sinks.buckets import read_bucket_folders, write_bucket_folders
from loadbay.sinks.documents import CSV_WRITER, DocumentWriter
from loadbay.sinks.shelves import DocumentSpec
from loadbay.sinks.tables import (
    get_current_version_path,
    has_table,
    new_version,
    read_table,
    save_table,
    write_parquet,
)
from loadbay.workspace import write_with_metrics

PICK_LISTS = "pick_lists"
BY_RECIPIENT = "pick_lists_by_recipient"
MANIFESTS = "manifests"
CORRECTIONS = "corrections"
INDEX = "index"
INDEX_KEY = ("source_file", "kind", "order_id")
INDEX_SCHEMA = "source_file string, kind string, order_id string, name string, n_rows bigint, cases bigint, path string"

_ATTEMPT_PREFIX = "attempt-"


def store_pick_lists(
    rows: DataFrame, output_dir: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Save pick rows bucketed by order key, so fetching a list reads one bucket regardless of table size.

    Pass the source lines as ``sized_by``, since they are cheaper to count than ``rows``.
    """
    with new_version(rows.sparkSession, output_dir, PICK_LISTS) as path:
        return write_bucket_folders(
            rows, path, ORDER_KEY, (rows if sized_by is None else sized_by).count()
        )


def fetch_pick_list(
    spark: SparkSession, output_dir: str, source_file: str, order_id: str
) -> DataFrame:
    """Read one order's stored pick list in row order. Parquet statistics narrow the bucket scan to one page."""
    key = spark.range(1).select(lit(source_file), lit(order_id)).toDF(*ORDER_KEY)
    bucket = read_bucket_folders(
        get_current_version_path(spark, output_dir, PICK_LISTS), key
    )
    return bucket.filter(
        (col("source_file") == source_file) & (col("order_id") == order_id)
    ).orderBy("row_no")


def fetch_pick_lists(orders: DataFrame, output_dir: str) -> DataFrame:
    """Read the stored pick lists for any number of ``orders``, pruning buckets that contain none of them."""
    keys = prepare_lookup_table(orders.select(*ORDER_KEY))
    buckets = read_bucket_folders(
        get_current_version_path(orders.sparkSession, output_dir, PICK_LISTS), keys
    )
    return buckets.join(keys, list(ORDER_KEY), "left_semi")


def with_longest(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, position: str
) -> tuple[DataFrame, int]:
    """Write ``rows`` using ``store``, and return its result and the maximum ``position`` observed during the write."""
    stored, metrics = write_with_metrics(
        store, rows, longest=coalesce(F.max(position), lit(0))
    )
    return stored, metrics["longest"]


def publish_per_export(
    rows: DataFrame,
    output_dir: str,
    name: str,
    layout: Layout,
    position: str = "position",
    writer: DocumentWriter = CSV_WRITER,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Save ``rows`` as the table ``name`` and write one document per export to the folder ``name``.

    If an export no longer has any rows, its previous document is withdrawn. If the run covers only the given
    ``exports``, documents of other exports are preserved.
    """
    return _publish(
        rows, _export_documents(name, layout, position), output_dir, writer, exports
    )


def publish_manifests(
    rows: DataFrame, output_dir: str, writer: DocumentWriter = CSV_WRITER
) -> DataFrame:
    return publish_per_export(rows, output_dir, MANIFESTS, MANIFEST, "row_no", writer)


def publish_corrections(
    rows: DataFrame, output_dir: str, writer: DocumentWriter = CSV_WRITER
) -> DataFrame:
    """Save manifest corrections and write one document in the courier layout per export and ``action``."""
    key = ["source_file", "action"]
    numbered = (
        SlicedWindow.over_stored(rows, key, ["order_id", "manifest_row"])
        .row_number("position")
        .rows
    )
    path = concat_ws("/", lit(CORRECTIONS), "action", document_path("source_file"))
    spec = DocumentSpec(MANIFEST, key, path, "position", CORRECTIONS)
    return _publish(numbered, spec, output_dir, writer).drop("position")


def publish_by_recipient(
    rows: DataFrame,
    output_dir: str,
    writer: DocumentWriter = CSV_WRITER,
    layout: Layout = PICK_LIST,
) -> DataFrame:
    """Save pick rows, write each order's pick list to ``<export>/<recipient>_<order>``, and return their index.

    The ``title`` is the recipient on a list's first row, sanitized for use in a file name. If it is missing, only the
    order id is used. A rerun withdraws the lists of orders that no longer exist or whose title has changed.
    """
    key = [*ORDER_KEY, "title"]
    titled = (
        SlicedWindow.over_stored(rows, ORDER_KEY, ["row_no"])
        .totals(title=min_by("recipient", "row_no"))
        .rows
    )
    name = concat_ws("_", nullif("title", lit("")), safe_name("order_id"))
    spec = DocumentSpec(
        layout,
        key,
        concat_ws("/", _export_path(BY_RECIPIENT), name),
        "row_no",
        BY_RECIPIENT,
    )
    stored = _publish(
        titled.withColumn("title", sanitize_file_name("title")),
        spec,
        output_dir,
        writer,
    )
    index = stored.groupBy(*key).agg(
        count("*").alias("n_rows"), F.sum("qty").alias("cases")
    )
    return index.withColumn(
        "path", writer.shelf(rows.sparkSession, spec, output_dir).path
    )


def write_order_pick_lists(
    rows: DataFrame,
    output_dir: str,
    run_id: str,
    writer: DocumentWriter = CSV_WRITER,
    layout: Layout = PICK_LIST,
    longest: int | None = None,
) -> DataFrame:
    """Write one document per order from stored pick rows, and return their index."""
    writer.write(rows, _order_documents(layout), output_dir, longest)
    return build_pick_list_index(rows, output_dir, run_id, writer)


def write_manifests(
    rows: DataFrame,
    output_dir: str,
    run_id: str,
    writer: DocumentWriter = CSV_WRITER,
    longest: int | None = None,
) -> DataFrame:
    """Write one document per export from stored manifest rows, and return their index."""
    writer.write(rows, _manifest_documents(), output_dir, longest)
    return build_manifest_index(rows, output_dir, run_id, writer)


def build_pick_list_index(
    rows: DataFrame, output_dir: str, run_id: str, writer: DocumentWriter
) -> DataFrame:
    """Build the index of the documents that ``write_order_pick_lists`` writes for these rows."""
    documents = rows.groupBy(*ORDER_KEY).agg(
        expr("min_by(recipient, row_no) AS title"),
        expr("count(*) AS n_rows"),
        expr("sum(qty) AS cases"),
    )
    path = writer.shelf(rows.sparkSession, _order_documents(), output_dir).path
    return _build_index(documents, PICK_LIST.name, path, run_id)


def build_manifest_index(
    rows: DataFrame, output_dir: str, run_id: str, writer: DocumentWriter
) -> DataFrame:
    """Build the index of the documents that ``write_manifests`` writes for these rows."""
    documents = rows.groupBy("source_file").agg(
        expr("'' AS order_id"),
        lit(MANIFEST_TITLE).alias("title"),
        expr("count(*) AS n_rows"),
        expr("sum(parcels) AS cases"),
    )
    path = writer.shelf(rows.sparkSession, _manifest_documents(), output_dir).path
    return _build_index(documents, MANIFEST.name, path, run_id)


def withdraw_documents(
    index: DataFrame, output_dir: str, writer: DocumentWriter = CSV_WRITER
) -> None:
    """Withdraw the pick lists and manifests listed in ``index``."""
    for kind, spec in (
        (PICK_LIST.name, _order_documents()),
        (MANIFEST.name, _manifest_documents()),
    ):
        writer.shelf(index.sparkSession, spec, output_dir).withdraw(
            index.filter(col("kind") == kind)
        )


def resolve_attempt_folder(
    pick_rows: DataFrame, manifest_rows: DataFrame, run_dir: str
) -> str:
    """Return the run subfolder that will hold only these documents, as an empty string or with a trailing slash.

    A rerun overwrites its documents in place. If any previous document is no longer produced, all documents go to
    a new attempt folder, so that nobody picks or ships from a stale document.
    """
    spark = pick_rows.sparkSession
    attempt = 1 + sum(
        name.startswith(_ATTEMPT_PREFIX) for name in Location(spark, run_dir).names()
    )
    if has_table(spark, run_dir, INDEX):
        pick_keys = pick_rows.select(*ORDER_KEY, lit(PICK_LIST.name))
        manifest_keys = manifest_rows.select("source_file", lit(""), lit(MANIFEST.name))
        if (
            not read_table(spark, run_dir, INDEX)
            .select(*ORDER_KEY, "kind")
            .subtract(pick_keys.union(manifest_keys))
            .isEmpty()
        ):
            attempt += 1
            Location(spark, f"{run_dir}/{_ATTEMPT_PREFIX}{attempt}").make_folder()
    return f"{_ATTEMPT_PREFIX}{attempt}/" if attempt > 1 else ""


def publish_index(
    index: DataFrame, run_dir: str, attempt: str, writer: DocumentWriter = CSV_WRITER
) -> DataFrame:
    """Save the index with paths relative to ``run_dir``.

    A human-readable copy, sorted by name, is written to the attempt folder.
    """
    prefixed = index.withColumn("path", concat(lit(attempt), "path"))
    stored, metrics = write_with_metrics(
        partial(save_table, output_dir=run_dir, name=INDEX), prefixed, n_rows=count("*")
    )
    numbered = (
        SlicedWindow.over(stored, [], ["name", "path"], n_rows=metrics["n_rows"])
        .row_number("position")
        .rows
    )
    spec = DocumentSpec(DOCUMENT_INDEX, [], lit(INDEX), "position", INDEX)
    writer.write(numbered, spec, f"{run_dir}/{attempt}", metrics["n_rows"])
    return stored


def _publish(
    rows: DataFrame,
    spec: DocumentSpec,
    output_dir: str,
    writer: DocumentWriter,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Save ``rows`` as a new table version and write their documents.

    The version is committed only after stale documents are withdrawn, so a retry can still find them.
    """
    spark, key = rows.sparkSession, spec.key
    sink = writer.shelf(spark, spec, output_dir)
    with new_version(spark, output_dir, spec.name) as path:
        stored, max_rows = with_longest(
            partial(write_parquet, path=path), rows, spec.position
        )
        if has_table(spark, output_dir, spec.name):
            scope = read_table(spark, output_dir, spec.name) if scope is None else scope
            sink.withdraw(
                scope.select(*key).distinct().subtract(stored.select(*key).distinct())
            )
    sink.write(stored, max_rows)
    return stored


def _export_documents(name: str, layout: Layout, position: str) -> DocumentSpec:
    return DocumentSpec(layout, ["source_file"], _export_path(name), position, name)


def _manifest_documents() -> DocumentSpec:
    return _export_documents(MANIFESTS, MANIFEST, "row_no")


def _order_documents(layout: Layout = PICK_LIST) -> DocumentSpec:
    path = concat_ws("/", _export_path(PICK_LISTS), safe_name("order_id"))
    return DocumentSpec(layout, ORDER_KEY, path, "row_no", PICK_LISTS)


def _export_path(folder: str) -> Column:
    return concat_ws("/", lit(folder), document_path("source_file"))


def _build_index(
    documents: DataFrame, kind: str, path: Column, run_id: str
) -> DataFrame:
    return documents.select(
        "source_file",
        lit(kind).alias("kind"),
        "order_id",
        document_name("title", run_id).alias("name"),
        "n_rows",
        "cases",
        path.alias("path"),
    )

"""Queries that build pick lists, manifests and packing notes from the line tables or the drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadbay.jobs import folder_runs, incremental, publish
from loadbay.layouts import COD_PICK_LIST, CONSOLIDATED_PICK_LIST, MANIFEST
from loadbay.plans import manifests, notes, orders, pick_lists, reconciliation
from loadbay.queries.common import DEFAULT_RUN_ID, restore_shared_drop_folder
from loadbay.queries.sql import (
    PICK_CELLS,
    WITH_EXPORTS,
    WITH_NAMED_EXPORTS,
    consolidated_sql,
    comma_separated,
    manifest_sql,
    manifest_with_notes_sql,
    note_lines_sql,
    notes_sql,
    pick_list_sql,
)
from loadbay.sinks.documents import DocumentWriter
from loadbay.sinks.formats import FORMATS
from loadbay.sinks.tables import read_table
from loadbay.sources import tables
from loadbay.workspace import new_folder_path


def pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pick list for each order and store it for individual lookup."""
    lines = tables.order_lines(spark, data_dir)
    return publish.store_pick_lists(
        pick_lists.pick_lists(lines),
        new_folder_path(spark, "pick-lists"),
        sized_by=lines,
    )


PICK_LIST_SQL = f"FROM {pick_list_sql('order_lines', (*PICK_CELLS, 'courier_service'))}"


def pick_list_cod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pick lists with the recipient email and cash-on-delivery amount, one document per export."""
    pick_rows = pick_lists.build_numbered_pick_lists(
        tables.order_lines(spark, data_dir), COD_PICK_LIST
    )
    output_dir = new_folder_path(spark, "cod-pick-lists")
    return publish.publish_per_export(
        pick_rows, output_dir, publish.PICK_LISTS, COD_PICK_LIST
    ).drop("position")


PICK_LIST_COD_SQL = f"""
SELECT * RENAME (cod_account AS courier_cod)
FROM {pick_list_sql("order_lines", (*PICK_CELLS, "recipient_email", "cod_account", "courier_service"))}"""


def pick_list_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one consolidated pick list document per export, for both the current and legacy layouts."""
    lines = orders.union_layouts(tables.read_lines_by_layout(spark, data_dir))
    # Use a separate folder per layout, since file names can collide between the two tables.
    pick_rows = pick_lists.consolidated_pick_lists(
        lines.withColumn("source_file", expr("layout || '/' || source_file"))
    )
    output_dir = new_folder_path(spark, "consolidated")
    published_rows = publish.publish_per_export(
        pick_rows, output_dir, publish.PICK_LISTS, CONSOLIDATED_PICK_LIST
    )
    split_expr = "split(source_file, '/', 2)"
    return published_rows.selectExpr(
        f"{split_expr}[0] AS layout",
        f"{split_expr}[1] AS source_file",
        *published_rows.columns[1:],
    )


PICK_LIST_CONSOLIDATED_SQL = f"""
SELECT 'common37' AS layout, * FROM {consolidated_sql("order_lines")}
UNION ALL SELECT 'warehouse13', * FROM {consolidated_sql("warehouse_lines")}"""


def pick_lists_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pick list per order in the warehouse exports, named by recipient, and return the document index."""
    pick_rows = pick_lists.pick_lists(
        tables.warehouse_lines(spark, data_dir), CONSOLIDATED_PICK_LIST
    )
    index = publish.publish_by_recipient(
        pick_rows, new_folder_path(spark, "by-recipient"), layout=CONSOLIDATED_PICK_LIST
    )
    return index.drop("path")


PICK_LISTS_BY_RECIPIENT_SQL = rf"""
WITH lists AS (
    SELECT source_file, order_id, count(*) AS n_rows, sum(qty)::BIGINT AS cases,
           regexp_replace(coalesce(first(recipient ORDER BY row_no), ''),
               '([aA])\x{{0306}}|([aAiI])\x{{0302}}|([sStT])[\x{{0326}}\x{{0327}}]', '\1\2\3', 'g') AS recipient
    FROM {pick_list_sql("warehouse_lines", PICK_CELLS)} GROUP BY source_file, order_id)
SELECT source_file, order_id,
       rtrim(ltrim(regexp_replace(translate(recipient, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'),
                                  '[^A-Za-z0-9]+', ' ', 'g'))[:80]) AS title, n_rows, cases
FROM lists"""


def courier_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for each export in the courier's layout."""
    manifest_rows = manifests.courier_manifests(tables.order_lines(spark, data_dir))
    return publish.publish_manifests(manifest_rows, new_folder_path(spark, "manifests"))


COURIER_MANIFEST_SQL = f"FROM {manifest_sql('order_lines')}"


def packing_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one note line per order and product, with the quantity, short name and case weights."""
    return notes.note_lines(tables.order_lines(spark, data_dir))


PACKING_NOTE_LINES_SQL = f"FROM {note_lines_sql('order_lines')}"


def packing_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one packing note per order, truncated to the courier's 511-character limit."""
    return notes.packing_notes(tables.order_lines(spark, data_dir))


PACKING_NOTES_SQL = (
    f"SELECT source_file, order_id, note FROM {notes_sql('order_lines')}"
)


def manifest_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final manifests, with the order's packing note attached to each shipment."""
    manifest_rows = manifests.manifests_with_notes(tables.order_lines(spark, data_dir))
    return publish.publish_manifests(manifest_rows, new_folder_path(spark, "manifests"))


MANIFEST_WITH_NOTES_SQL = f"FROM {manifest_with_notes_sql('order_lines')}"


def manifest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipments the courier must cancel or book for orders re-exported with changes."""
    corrections = reconciliation.build_manifest_corrections(
        tables.order_lines(spark, data_dir)
    )
    return publish.publish_corrections(
        corrections, new_folder_path(spark, "corrections")
    )


MANIFEST_CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT order_id, source_file,
           lag(source_file) OVER (PARTITION BY order_id ORDER BY min(exported_at), source_file) AS previous_file
    FROM order_lines GROUP BY order_id, source_file),
sides AS (
    SELECT versions.source_file, order_id, if(shipped.source_file = previous_file, 'cancel', 'book') AS action,
           row_no AS manifest_row, previous_file, {comma_separated(MANIFEST.columns)}
    FROM versions JOIN {manifest_sql("order_lines")} AS shipped USING (order_id)
    WHERE previous_file IS NOT NULL AND shipped.source_file IN (versions.source_file, previous_file))
FROM sides
QUALIFY count(DISTINCT action) OVER (PARTITION BY source_file, order_id, {comma_separated(MANIFEST.columns[1:])}) = 1"""


def dispatch_unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch unprocessed exports, record them in the ledger and return a summary per file."""
    ledger = incremental.open_ledger(
        tables.processed_files(spark, data_dir), new_folder_path(spark, "incremental")
    )
    return incremental.dispatch_new_files(
        tables.order_lines(spark, data_dir), ledger, DEFAULT_RUN_ID
    )


DISPATCH_UNPROCESSED_FILES_SQL = f"""
WITH new_lines AS (FROM order_lines ANTI JOIN processed_files USING (source_file))
SELECT source_file, n_lines, n_orders, coalesce(n_pick_rows, 0) AS n_pick_rows,
       coalesce(n_manifest_rows, 0) AS n_manifest_rows, coalesce(cases, 0)::BIGINT AS cases
FROM (SELECT source_file, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders FROM new_lines GROUP BY 1)
LEFT JOIN (SELECT source_file, count(*) AS n_pick_rows, sum(qty) AS cases
           FROM {pick_list_sql("new_lines", PICK_CELLS)} GROUP BY 1) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n_manifest_rows
           FROM {manifest_sql("new_lines")} GROUP BY 1) USING (source_file)"""


def dispatch_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the drop folder into a pick list per order and a manifest per export, and return the document index."""
    input_dir = restore_shared_drop_folder(spark, data_dir)
    index = folder_runs.dispatch_folder(
        spark, input_dir, new_folder_path(spark, "dispatch"), DEFAULT_RUN_ID
    )
    return index.drop("path")


DISPATCH_FOLDER_RUN_SQL = f"""{WITH_EXPORTS}
SELECT source_file, 'pick_list' AS kind, order_id,
       concat_ws('_', first(recipient ORDER BY row_no), '{DEFAULT_RUN_ID}') AS name,
       count(*) AS n_rows, sum(qty)::BIGINT AS cases
FROM {pick_list_sql("current_lines", PICK_CELLS)} GROUP BY source_file, order_id
UNION ALL
SELECT source_file, 'manifest', '', 'AWB_{DEFAULT_RUN_ID}', count(*), sum(parcels)::BIGINT
FROM {manifest_sql("current_lines")} GROUP BY source_file"""


def dispatch_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch the drop folder, resolving columns by header name instead of position, and return the pick lists."""
    input_dir = restore_shared_drop_folder(spark, data_dir)
    output_dir = new_folder_path(spark, "dispatch")
    folder_runs.dispatch_folder(
        spark, input_dir, output_dir, DEFAULT_RUN_ID, by_name=True
    )
    return read_table(
        spark, folder_runs.run_folder(output_dir, DEFAULT_RUN_ID), publish.PICK_LISTS
    )


DISPATCH_BY_HEADER_NAME_SQL = f"{WITH_NAMED_EXPORTS} FROM {pick_list_sql('accepted', (*PICK_CELLS, 'courier_service'))}"


def workbook_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the drop folder into Excel pick lists and manifests with notes, and return the document index."""
    input_dir = restore_shared_drop_folder(spark, data_dir)
    output_dir = new_folder_path(spark, "workbooks")
    writer = DocumentWriter(FORMATS["xlsx"])
    index = folder_runs.dispatch_folder(
        spark, input_dir, output_dir, DEFAULT_RUN_ID, with_notes=True, writer=writer
    )
    return index.drop("path")


WORKBOOK_FOLDER_RUN_SQL = DISPATCH_FOLDER_RUN_SQL


def consolidated_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the drop folder into one consolidated pick list per export and return the rows written."""
    input_dir = restore_shared_drop_folder(spark, data_dir)
    return folder_runs.consolidate_folder(
        spark, input_dir, new_folder_path(spark, "consolidated")
    )


CONSOLIDATED_FOLDER_RUN_SQL = f"""{WITH_EXPORTS}
SELECT source_file, source_file[:-5] AS document, * EXCLUDE (source_file) FROM {consolidated_sql("accepted")}"""


def notes_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the drop folder into a document of note lines per export and a packing note per order."""
    input_dir = restore_shared_drop_folder(spark, data_dir)
    return folder_runs.write_folder_notes(
        spark, input_dir, new_folder_path(spark, "notes"), DEFAULT_RUN_ID
    )


NOTES_FOLDER_RUN_SQL = f"{WITH_EXPORTS} FROM {notes_sql('current_lines')}"

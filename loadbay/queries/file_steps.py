"""The read and write steps of the folder jobs, exposed as standalone queries for verifying a deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, lit

from loadbay.functions.file_names import (
    EXPORT_SUFFIX,
    MANIFEST_TITLE,
    document_name,
    export_stem,
    safe_name,
)
from loadbay.jobs import publish
from loadbay.layouts import COMMON37, CONSOLIDATED_PICK_LIST, MANIFEST, ORDER_KEY
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans import ledger, manifests, pick_lists
from loadbay.queries.common import DEFAULT_RUN_ID, restore_shared_drop_folder
from loadbay.queries.pick_steps import FIRST_RECIPIENT_SQL, first_recipient
from loadbay.queries.sql import (
    PICK_CELLS,
    WITH_EXPORTS,
    consolidated_sql,
    format_columns,
    manifest_sql,
    pick_list_sql,
)
from loadbay.sinks.documents import DocumentWriter
from loadbay.sources import tables
from loadbay.sources.archive import read_archive
from loadbay.sources.documents import read_documents
from loadbay.sources.drop_folder import DropFolder
from loadbay.sources.parsing import get_accepted_lines, parse_records
from loadbay.workspace import new_folder_path, stage


def scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the CSV files in the drop folder with their sizes."""
    return DropFolder(spark, restore_shared_drop_folder(spark, data_dir)).find(
        f"*{EXPORT_SUFFIX}"
    )


SCAN_GLOB_SQL = "SELECT source_file, strlen(content) AS n_bytes FROM drop_files WHERE source_file LIKE '%.csv'"


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived exports in the current layout into typed lines."""
    return get_accepted_lines(
        parse_records(read_archive(tables.drop_files(spark, data_dir)), [COMMON37])
    )


SCAN_CSV_SQL = f"{WITH_EXPORTS} FROM current_lines"


def scan_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout, line count and order count of each archived export."""
    lines = get_accepted_lines(
        parse_records(read_archive(tables.drop_files(spark, data_dir)))
    )
    return lines.groupBy("source_file", "layout").agg(
        count("*").alias("n_lines"), countDistinct("order_id").alias("n_orders")
    )


SCAN_PER_FILE_SQL = f"""{WITH_EXPORTS}
SELECT source_file, layout, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders FROM accepted GROUP BY ALL"""


def sink_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pick list for each order in the archived exports, in any layout, and return the document index."""
    output_dir = new_folder_path(spark, "pick-lists")
    lines = stage(
        get_accepted_lines(
            parse_records(read_archive(tables.drop_files(spark, data_dir)))
        ),
        "lines",
    )
    pick_rows = publish.store_pick_lists(
        pick_lists.pick_lists(lines), output_dir, sized_by=lines
    )
    index = publish.write_order_pick_lists(pick_rows, output_dir, DEFAULT_RUN_ID)
    return index.select(*ORDER_KEY, "name", "n_rows", "cases")


SINK_PER_ORDER_SQL = f"""{WITH_EXPORTS}
SELECT source_file, order_id, concat_ws('_', first(recipient ORDER BY row_no), '{DEFAULT_RUN_ID}') AS name,
       count(*) AS n_rows, sum(qty)::BIGINT AS cases
FROM {pick_list_sql("accepted", PICK_CELLS)} GROUP BY source_file, order_id"""


def sink_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export's manifest and read the documents back as the courier receives them."""
    output_dir = new_folder_path(spark, "manifests")
    publish.publish_manifests(
        manifests.courier_manifests(tables.order_lines(spark, data_dir)), output_dir
    )
    return read_documents(spark, f"{output_dir}/{publish.MANIFESTS}", MANIFEST)


SINK_MANIFEST_SQL = f"SELECT {format_columns('{0}::VARCHAR AS {0}', MANIFEST.columns)} FROM {manifest_sql('order_lines')}"


def sink_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one consolidated pick list per legacy export and read the documents back."""
    output_dir = new_folder_path(spark, "consolidated")
    pick_rows = pick_lists.consolidated_pick_lists(
        tables.warehouse_lines(spark, data_dir)
    )
    publish.publish_per_export(
        pick_rows, output_dir, publish.PICK_LISTS, CONSOLIDATED_PICK_LIST
    )
    return read_documents(
        spark, f"{output_dir}/{publish.PICK_LISTS}", CONSOLIDATED_PICK_LIST
    )


SINK_CONSOLIDATED_SQL = f"""
SELECT {format_columns("{0}::VARCHAR AS {0}", CONSOLIDATED_PICK_LIST.columns)} FROM {consolidated_sql("warehouse_lines")}"""


def sink_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each legacy export's pick list with Spark's writer, which works on any file system, and read it back."""
    output_dir = new_folder_path(spark, "committed")
    writer = DocumentWriter(through_spark=True)
    pick_rows = pick_lists.consolidated_pick_lists(
        tables.warehouse_lines(spark, data_dir)
    )
    published_rows = publish.publish_per_export(
        pick_rows, output_dir, publish.PICK_LISTS, CONSOLIDATED_PICK_LIST, writer=writer
    )
    export_folders = (
        published_rows.select("source_file")
        .distinct()
        .withColumn("folder", safe_name("source_file"))
    )
    document_rows = read_documents(
        spark,
        f"{output_dir}/{publish.PICK_LISTS}",
        CONSOLIDATED_PICK_LIST,
        ["source_file"],
    )
    joined_rows = document_rows.withColumnRenamed("source_file", "folder").join(
        prepare_lookup_table(export_folders), "folder"
    )
    return joined_rows.select("source_file", *CONSOLIDATED_PICK_LIST.columns)


SINK_COMMITTED_SQL = SINK_CONSOLIDATED_SQL.replace("SELECT", "SELECT source_file,", 1)


def export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick list, manifest and consolidated document names for each order."""
    return first_recipient(spark, data_dir).select(
        *ORDER_KEY,
        document_name("recipient", DEFAULT_RUN_ID).alias("pick_list"),
        document_name(lit(MANIFEST_TITLE), DEFAULT_RUN_ID).alias("manifest"),
        export_stem("source_file").alias("consolidated"),
    )


EXPORT_NAMES_SQL = f"""
SELECT source_file, order_id, concat_ws('_', recipient, '{DEFAULT_RUN_ID}') AS pick_list,
       'AWB_{DEFAULT_RUN_ID}' AS manifest, source_file[:-5] AS consolidated
FROM ({FIRST_RECIPIENT_SQL})"""


def unprocessed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded exports that are not recorded in the ledger."""
    return ledger.find_unprocessed_files(
        tables.order_lines(spark, data_dir), tables.processed_files(spark, data_dir)
    )


UNPROCESSED_BATCHES_SQL = (
    "SELECT source_file FROM order_lines EXCEPT SELECT source_file FROM processed_files"
)

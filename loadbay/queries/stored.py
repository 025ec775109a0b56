"""Queries that take advantage of a table's storage layout: bucketing by order, or Parquet footer statistics."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import line_store, publish
from loadbay.layouts import AWB30, COMMON37, WAREHOUSE13
from loadbay.plans import notes, pick_lists
from loadbay.plans.stored_lines import StoredLines
from loadbay.queries.inspection import LINES_WITH_TOTALS_SQL
from loadbay.queries.sql import (
    PICK_CELLS,
    consolidated_sql,
    manifest_with_notes_sql,
    note_lines_sql,
    pick_list_sql,
)
from loadbay.sources import statistics, tables
from loadbay.workspace import new_folder_path

_LINE_TABLES = {
    "order_lines": COMMON37,
    "warehouse_lines": WAREHOUSE13,
    "courier_lines": AWB30,
}


def reprint_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored pick lists for orders with a truncated packing note, to enclose with the parcels."""
    lines = tables.order_lines(spark, data_dir)
    output_dir = new_folder_path(spark, "pick-lists")
    publish.store_pick_lists(pick_lists.pick_lists(lines), output_dir, sized_by=lines)
    return publish.fetch_pick_lists(notes.find_truncated_notes(lines), output_dir)


REPRINT_PICK_LISTS_SQL = f"""
FROM {pick_list_sql("order_lines", (*PICK_CELLS, "courier_service"))} SEMI JOIN (
    SELECT source_file, order_id FROM {note_lines_sql("order_lines")}
    GROUP BY ALL HAVING sum(length(note_line)) + 2 > 511) USING (source_file, order_id)"""


def stored_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the lines by order, then add order and product totals to each line without another shuffle."""
    return _store_order_lines(spark, data_dir).lines_with_totals()


STORED_LINE_TOTALS_SQL = LINES_WITH_TOTALS_SQL


def stored_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the lines by order, then build each export's consolidated pick list without reshuffling them."""
    return _store_order_lines(spark, data_dir).consolidated_pick_lists()


STORED_PICK_LISTS_SQL = f"FROM {consolidated_sql('order_lines')}"


def stored_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the lines by order, then build the manifests with packing notes without reshuffling the lines."""
    return _store_order_lines(spark, data_dir).courier_manifests(notes.DEFAULT_STYLE)


STORED_MANIFESTS_SQL = f"FROM {manifest_with_notes_sql('order_lines')}"


def drop_null_columns_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the order line columns that contain no nulls, according to the Parquet statistics."""
    return statistics.read_complete_columns(
        spark, tables.table_path(data_dir, "order_lines")
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each export column of each line table, using only the Parquet statistics."""
    counts = {
        name: statistics.read_value_counts(spark, tables.table_path(data_dir, name))
        for name in _LINE_TABLES
    }
    rows = [
        (
            name,
            column,
            counts[name].n_rows,
            counts[name].n_rows - counts[name].n_values[column],
        )
        for name, layout in _LINE_TABLES.items()
        for column in layout.columns
        if counts[name].n_rows
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, n_rows bigint, n_missing bigint"
    )


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_missing FROM {name} HAVING count(*) > 0"""
    for name, layout in _LINE_TABLES.items()
    for column in layout.columns
)


def _store_order_lines(spark: SparkSession, data_dir: str) -> StoredLines:
    return line_store.store_lines(
        tables.order_lines(spark, data_dir), new_folder_path(spark, "lines")
    )

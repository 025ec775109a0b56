"""Manifest transformation steps as standalone queries, for tracing a manifest row back to its order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.products import billed_kg
from loadbay.layouts import AWB30, ORDER_KEY
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans import manifests, orders
from loadbay.queries.sql import BILLED_KG, CARRIED_COLUMNS, ORDERS, comma_separated
from loadbay.sources import tables


def select_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the courier layout's columns from the order lines, in layout order."""
    return tables.order_lines(spark, data_dir).select(
        "source_file", "line_seq", *AWB30.columns
    )


SELECT_LAYOUT_SQL = (
    f"SELECT source_file, line_seq, {comma_separated(AWB30.columns)} FROM order_lines"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the courier layout's columns to the courier's header names."""
    return select_layout(spark, data_dir).withColumnsRenamed(AWB30.headers)


RENAME_COLUMNS_SQL = f"""
SELECT source_file, line_seq, {comma_separated(f'{name} AS "{header}"' for name, header in AWB30.headers.items())}
FROM order_lines"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines in the courier layout, ordered by source file and line sequence."""
    return select_layout(spark, data_dir).orderBy("source_file", "line_seq").limit(5)


PREVIEW_ROWS_SQL = f"{SELECT_LAYOUT_SQL} ORDER BY source_file, line_seq LIMIT 5"


def weight_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order weight on each line, in grams and in billed kilograms."""
    lines = tables.order_lines(spark, data_dir)
    return lines.select(
        "source_file", "line_seq", "weight_g", billed_kg("weight_g").alias("weight_kg")
    )


WEIGHT_KG_SQL = (
    f"SELECT source_file, line_seq, weight_g, {BILLED_KG} AS weight_kg FROM order_lines"
)


def sum_parcels_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line quantities to get the parcel count of each order."""
    lines = orders.filter_order_lines(tables.order_lines(spark, data_dir))
    return lines.groupBy(*ORDER_KEY).agg(F.sum("qty").alias("parcels"))


SUM_PARCELS_BY_ORDER_SQL = f"SELECT source_file, order_id, parcels FROM {ORDERS}"


def join_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to its order's parcel count."""
    lines = orders.lines_with_totals(tables.order_lines(spark, data_dir))
    return lines.select(*ORDER_KEY, "line_seq", "qty", "parcels")


JOIN_ORDER_TOTALS_SQL = f"""
SELECT source_file, order_id, line_seq, qty, parcels
FROM order_lines JOIN ({SUM_PARCELS_BY_ORDER_SQL}) USING (source_file, order_id)"""


def sort_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lines within each export, sorted lexicographically by order ID with nulls last."""
    lines = tables.order_lines(spark, data_dir).selectExpr(
        *ORDER_KEY, "line_seq", "order_id IS NULL AS is_loose"
    )
    window = SlicedWindow.over(
        lines, ["source_file"], ["is_loose", "order_id", "line_seq"]
    )
    return window.row_number("place").rows.drop("is_loose")


SORT_BY_ORDER_SQL = """
SELECT source_file, order_id, line_seq,
       row_number() OVER (PARTITION BY source_file ORDER BY order_id NULLS LAST, line_seq) AS place
FROM order_lines"""


def distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate shipments within each order, keeping the sequence number and barcode of each one's first line."""
    return manifests.shipments(tables.order_lines(spark, data_dir)).drop("qty")


_SHIPMENT = f"source_file, order_id, weight_g, {comma_separated(CARRIED_COLUMNS)}"
DISTINCT_SHIPMENTS_SQL = f"""
SELECT DISTINCT ON ({_SHIPMENT}) {_SHIPMENT}, line_seq, barcode
FROM order_lines WHERE order_id IS NOT NULL ORDER BY line_seq"""

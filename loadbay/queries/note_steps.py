"""Packing note transformation steps as standalone queries, for tracing a note back to its order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct

from loadbay.functions import products
from loadbay.layouts import ORDER_KEY
from loadbay.plans import notes, orders
from loadbay.queries.sql import (
    CASE_KG,
    CLEAN_NAME,
    PICKED_LINES,
    PRODUCT,
    PRODUCT_QUANTITIES,
    WEIGHT_TOKEN,
    note_lines_sql,
    notes_sql,
)
from loadbay.sources import tables

_LINE_KEY = ("source_file", "line_seq")
_ITEM = (*ORDER_KEY, "line_seq", "sku", "qty")


def filter_equals(
    spark: SparkSession, data_dir: str, product: str = products.WEIGHED_PRODUCTS[0]
) -> DataFrame:
    """Filter order lines to a single product."""
    return (
        tables.order_lines(spark, data_dir)
        .filter(products.is_product("sku", [product]))
        .select(*_ITEM)
    )


FILTER_EQUALS_SQL = f"SELECT source_file, order_id, line_seq, sku, qty FROM order_lines WHERE {PRODUCT} = 'ZTBAX0002'"


def filter_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter legacy export lines to products sold by weight."""
    return orders.get_weighed_lines(tables.warehouse_lines(spark, data_dir)).select(
        *_ITEM
    )


FILTER_ISIN_SQL = f"""
SELECT source_file, order_id, line_seq, sku, qty FROM warehouse_lines
WHERE {PRODUCT} IN ('ZTBAX0002', 'ZTBAX0012')"""


def add_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing ``notes`` column to the legacy exports, filled with nulls."""
    return tables.warehouse_lines(spark, data_dir).withColumn(
        "notes", lit(None).cast("string")
    )


ADD_NULL_COLUMN_SQL = "SELECT *, NULL::VARCHAR AS notes FROM warehouse_lines"


def case_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case weight from each line's SKU, if present."""
    case_kg = products.case_weight("sku").alias("case_kg")
    return tables.order_lines(spark, data_dir).select(*_LINE_KEY, "sku", case_kg)


CASE_WEIGHT_SQL = (
    f"SELECT source_file, line_seq, sku, {CASE_KG} AS case_kg FROM order_lines"
)


def weight_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's case weight as a packing note token."""
    token = products.weight_token("sku").alias("token")
    return tables.order_lines(spark, data_dir).select(*_LINE_KEY, "sku", token)


WEIGHT_TOKEN_SQL = (
    f"SELECT source_file, line_seq, sku, {WEIGHT_TOKEN} AS token FROM order_lines"
)


def clean_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product name with its shortened label."""
    label = products.clean_product_name("product_name").alias("label")
    return tables.order_lines(spark, data_dir).select(*_LINE_KEY, "product_name", label)


CLEAN_PRODUCT_NAME_SQL = f"SELECT source_file, line_seq, product_name, {CLEAN_NAME} AS label FROM order_lines"


def join_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each picked line to its product's total quantity in the order."""
    lines = orders.lines_with_totals(
        tables.order_lines(spark, data_dir).filter("sku IS NOT NULL")
    )
    return lines.select(*_ITEM, "product_qty")


JOIN_SKU_TOTALS_SQL = f"""
SELECT source_file, order_id, line_seq, sku, line.qty, total.qty AS product_qty
FROM {PICKED_LINES} AS line JOIN {PRODUCT_QUANTITIES} AS total USING (source_file, order_id, product)"""


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line per order and product, which supplies the product name for the packing note."""
    first_line = min_by(struct("line_seq", "sku", "product_name"), "line_seq").alias(
        "first"
    )
    lines = orders.filter_picked_lines(tables.order_lines(spark, data_dir))
    return (
        lines.groupBy(*ORDER_KEY, "product")
        .agg(first_line)
        .select(*ORDER_KEY, "product", "first.*")
    )


FIRST_ROW_PER_KEY_SQL = f"""
SELECT DISTINCT ON (source_file, order_id, product) source_file, order_id, product, line_seq, sku, product_name
FROM {PICKED_LINES} ORDER BY line_seq"""


def concat_case_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the case weights of each weighed product in each order, sorted by line sequence."""
    return notes.build_case_weight_lists(tables.order_lines(spark, data_dir))


CONCAT_CASE_WEIGHTS_SQL = f"""
SELECT source_file, order_id, product, '(' || string_agg({WEIGHT_TOKEN}, '' ORDER BY line_seq) || ')' AS weights
FROM {PICKED_LINES} WHERE product IN ('ZTBAX0002', 'ZTBAX0012') GROUP BY 1, 2, 3 HAVING weights IS NOT NULL"""


def note_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing note lines for the legacy exports."""
    return notes.note_lines(tables.warehouse_lines(spark, data_dir))


NOTE_LINE_SQL = f"FROM {note_lines_sql('warehouse_lines')}"


def concat_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each order's note lines into one string, before it is parenthesised and truncated."""
    return notes.build_note_texts(notes.note_lines(tables.order_lines(spark, data_dir)))


CONCAT_NOTE_LINES_SQL = f"""
SELECT source_file, order_id, string_agg(note_line, '' ORDER BY sku) AS text
FROM {note_lines_sql("order_lines")} GROUP BY ALL"""


def wrap_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final notes for the legacy exports, parenthesised and truncated to the courier's length limit."""
    return notes.packing_notes(tables.warehouse_lines(spark, data_dir))


WRAP_TRUNCATE_SQL = (
    f"SELECT source_file, order_id, note FROM {notes_sql('warehouse_lines')}"
)

"""Queries for inspecting exports: order lookups, previews and control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.layouts import EXPORT_COLUMNS, ORDER_KEY, WAREHOUSE13
from loadbay.operators import columns
from loadbay.plans import orders
from loadbay.queries.sql import (
    CASE_KG,
    PRODUCT,
    WEIGHT_TOKEN,
    format_columns,
    comma_separated,
)
from loadbay.sources import tables

DEFAULT_ORDER_ID = "nr. 1073"

_LOOKUP_COLUMNS = (
    "order_id",
    "sku",
    "product_name",
    "qty",
    "weight_g",
    "cod_account",
    "recipient",
    "address",
)
_PREVIEW_COLUMNS = (
    "order_id",
    "sku",
    "product_name",
    "qty",
    "weight_g",
    "recipient",
    "city",
    "cod_account",
)


def lookup_order(
    spark: SparkSession, data_dir: str, order_id: str = DEFAULT_ORDER_ID
) -> DataFrame:
    """Return an order's lines across all exports. The filter is pushed down to the Parquet scan."""
    lines = tables.order_lines(spark, data_dir).filter(col("order_id") == order_id)
    return lines.select("source_file", "line_seq", "exported_at", *_LOOKUP_COLUMNS)


LOOKUP_ORDER_SQL = f"""
SELECT source_file, line_seq, exported_at, {comma_separated(_LOOKUP_COLUMNS)}
FROM order_lines WHERE order_id = '{DEFAULT_ORDER_ID}'"""


def filter_weighed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines for products sold by weight, with the case weight parsed from the SKU."""
    lines = orders.get_weighed_lines(tables.order_lines(spark, data_dir))
    return lines.select(
        "source_file",
        "line_seq",
        "order_id",
        "sku",
        "product",
        "qty",
        "case_kg",
        "token",
    )


FILTER_WEIGHED_LINES_SQL = f"""
SELECT source_file, line_seq, order_id, sku, {PRODUCT} AS product, qty, {CASE_KG} AS case_kg,
       {WEIGHT_TOKEN} AS token
FROM order_lines WHERE product IN ('ZTBAX0002', 'ZTBAX0012')"""


def complete_columns_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with no nulls in each export, ignoring empty lines."""
    lines = orders.without_empty_lines(tables.order_lines(spark, data_dir))
    return columns.find_complete_columns(
        lines, ["source_file"], EXPORT_COLUMNS
    ).selectExpr(
        "source_file",
        "n_rows AS n_lines",
        "bigint(size(complete)) AS n_kept",
        "array_join(complete, ',') AS kept_columns",
    )


COMPLETE_COLUMNS_PER_FILE_SQL = f"""
SELECT source_file, count(*) AS n_lines,
       ({format_columns("bool_and({0} IS NOT NULL)::BIGINT", EXPORT_COLUMNS, " + ")}) AS n_kept,
       concat_ws(',', {format_columns("CASE WHEN bool_and({0} IS NOT NULL) THEN '{0}' END", EXPORT_COLUMNS)}) AS kept_columns
FROM order_lines WHERE {format_columns("{0} IS NOT NULL", EXPORT_COLUMNS, " OR ")} GROUP BY source_file"""


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the all-null lines that spreadsheets leave in legacy exports."""
    return orders.without_empty_lines(tables.warehouse_lines(spark, data_dir))


DROP_EMPTY_LINES_SQL = f"FROM warehouse_lines WHERE {format_columns('{0} IS NOT NULL', WAREHOUSE13.columns, ' OR ')}"


def sum_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order control totals to reconcile a load with its source. These are not order weights or prices."""
    lines = tables.order_lines(spark, data_dir).drop("line_seq")
    return columns.sum_numeric_columns(lines, ORDER_KEY).withColumnRenamed(
        "n_rows", "n_lines"
    )


SUM_NUMERIC_COLUMNS_SQL = f"""
SELECT source_file, order_id, count(*) AS n_lines,
       {format_columns("sum({0})::BIGINT AS {0}", ("envelopes", "qty", "weight_g"))},
       {format_columns("sum({0})::DECIMAL(28, 2) AS {0}", ("cod_cash", "cod_account", "payment_value", "declared_value"))}
FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL"""


def preview_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each export."""
    lines = orders.first_lines(tables.order_lines(spark, data_dir))
    return lines.select("source_file", "row_no", "line_seq", *_PREVIEW_COLUMNS)


PREVIEW_EXPORTS_SQL = f"""
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_seq) AS row_no, line_seq,
       {comma_separated(_PREVIEW_COLUMNS)}
FROM order_lines QUALIFY row_no <= 5"""


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export's orders with line, product and parcel counts, numbered by first appearance and by ID."""
    return orders.order_register(tables.order_lines(spark, data_dir))


ORDER_REGISTER_SQL = f"""
SELECT source_file, order_id,
       row_number() OVER (PARTITION BY source_file ORDER BY min(line_seq)) AS seen_no,
       row_number() OVER (PARTITION BY source_file ORDER BY order_id) AS text_no,
       count(*) AS n_lines, count(DISTINCT {PRODUCT}) AS n_products, sum(qty)::BIGINT AS parcels,
       first(recipient ORDER BY line_seq) AS recipient
FROM order_lines WHERE order_id IS NOT NULL GROUP BY source_file, order_id"""


def lines_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order's parcel count and product total to each line, and flag lines that repeat a product."""
    return orders.lines_with_totals(tables.order_lines(spark, data_dir))


LINES_WITH_TOTALS_SQL = f"""
WITH lines AS (SELECT *, {PRODUCT} AS product FROM order_lines)
SELECT source_file, line_seq, order_id, sku, product, qty, product_qty, parcels,
       coalesce(line_seq > first_seq, false) AS is_repeat
FROM lines
JOIN (SELECT source_file, order_id, sum(qty)::BIGINT AS parcels FROM lines GROUP BY ALL)
    USING (source_file, order_id)
LEFT JOIN (SELECT source_file, order_id, product, sum(qty)::BIGINT AS product_qty, min(line_seq) AS first_seq
           FROM lines GROUP BY ALL) USING (source_file, order_id, product)"""

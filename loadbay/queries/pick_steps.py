"""Pick list transformation steps as standalone queries, for tracing a pick list row back to its order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from loadbay.functions import products
from loadbay.layouts import (
    COMMON37,
    CONSOLIDATED_PICK_LIST,
    EXPORT_COLUMNS,
    ORDER_KEY,
    PICK_LIST,
    WAREHOUSE13,
)
from loadbay.operators import columns, repeats
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans import orders, pick_lists
from loadbay.queries.sql import (
    PICK_CELLS,
    PICKED_LINES,
    PRODUCT,
    PRODUCT_QUANTITIES,
    format_columns,
    comma_separated,
    pick_list_sql,
)
from loadbay.sources import tables

_LINE_KEY = ("source_file", "line_seq")
_CELLS = ("uom", *PICK_CELLS)
_NOT_FOR_WAREHOUSE = [
    name for name in EXPORT_COLUMNS if name not in ("order_id", *PICK_LIST.columns)
]


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the courier-only columns from the order lines."""
    return columns.drop_columns(tables.order_lines(spark, data_dir), _NOT_FOR_WAREHOUSE)


DROP_COLUMNS_SQL = f"""
SELECT source_file, line_seq, exported_at, arrived_at, {comma_separated(WAREHOUSE13.columns)}, courier_service
FROM order_lines"""


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose warehouse columns are all null."""
    return orders.without_empty_lines(drop_columns(spark, data_dir))


DROP_EMPTY_ROWS_SQL = f"""{DROP_COLUMNS_SQL}
WHERE {format_columns("{0} IS NOT NULL", (*WAREHOUSE13.columns, "courier_service"), " OR ")}"""


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picked lines, dropping any column that has missing values."""
    return columns.drop_incomplete_columns(
        orders.filter_picked_lines(tables.order_lines(spark, data_dir))
    )


def base_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base product code from each line's SKU."""
    return orders.with_product(tables.order_lines(spark, data_dir)).select(
        *_LINE_KEY, "sku", "product"
    )


BASE_SKU_SQL = (
    f"SELECT source_file, line_seq, sku, {PRODUCT} AS product FROM order_lines"
)


def unit_of_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit of measure from each line's ``uom`` code."""
    unit = products.unit_of_measure("uom").alias("unit")
    return tables.order_lines(spark, data_dir).select(*_LINE_KEY, "uom", unit)


UNIT_OF_MEASURE_SQL = (
    "SELECT source_file, line_seq, uom, uom[3:5] AS unit FROM order_lines"
)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``sku`` and ``uom`` in the legacy exports to the warehouse format."""
    derived_columns = {
        "sku": products.base_sku("sku"),
        "uom": products.unit_of_measure("uom"),
    }
    return tables.warehouse_lines(spark, data_dir).withColumns(derived_columns)


DERIVE_COLUMN_SQL = (
    "SELECT * REPLACE (sku[:9] AS sku, uom[3:5] AS uom) FROM warehouse_lines"
)


def key_column_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the legacy export columns so ``order_id`` comes first, as on a pick list."""
    lines = tables.warehouse_lines(spark, data_dir)
    return lines.select("order_id", *lines.drop("order_id").columns)


KEY_COLUMN_FIRST_SQL = "SELECT order_id, * EXCLUDE (order_id) FROM warehouse_lines"


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order IDs in each export, numbered by first occurrence."""
    return orders.order_register(tables.order_lines(spark, data_dir)).select(
        *ORDER_KEY, "seen_no"
    )


DISTINCT_ORDERS_SQL = """
SELECT source_file, order_id, row_number() OVER (PARTITION BY source_file ORDER BY min(line_seq)) AS seen_no
FROM order_lines WHERE order_id IS NOT NULL GROUP BY source_file, order_id"""


def sum_qty_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum case quantities by order and product."""
    return orders.product_totals(tables.order_lines(spark, data_dir))


SUM_QTY_BY_SKU_SQL = f"FROM {PRODUCT_QUANTITIES}"


def sort_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the picked lines within each order in picking sequence."""
    items = _load_pick_items(spark, data_dir).select(
        *ORDER_KEY, *pick_lists.PICKING_ORDER
    )
    return (
        SlicedWindow.over(items, ORDER_KEY, pick_lists.PICKING_ORDER)
        .row_number("place")
        .rows
    )


SORT_BY_SKU_SQL = f"""
SELECT source_file, order_id, product, line_seq,
       row_number() OVER (PARTITION BY source_file, order_id ORDER BY product, line_seq) AS place
FROM {PICKED_LINES}"""


def blank_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picked lines, nulling out values repeated from an earlier line of the same order."""
    return _blank_repeated_cells(_load_pick_items(spark, data_dir))


_NTH = "row_number() OVER (PARTITION BY source_file, order_id, {0} ORDER BY product, line_seq)"
BLANK_REPEATS_SQL = f"""
SELECT source_file, order_id, product, line_seq, {format_columns(f"CASE WHEN {_NTH} = 1 THEN {{0}} END AS {{0}}", _CELLS)}
FROM {PICKED_LINES}"""


def flag_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the values on each picked line that are repeated from an earlier line of the same order."""
    masked_items = _blank_repeated_cells(
        _load_pick_items(spark, data_dir).withColumn("given", struct(*_CELLS))
    )
    flag_exprs = (f"NOT {name} <=> given.{name} AS {name}" for name in _CELLS)
    return masked_items.selectExpr(*ORDER_KEY, *pick_lists.PICKING_ORDER, *flag_exprs)


FLAG_REPEATS_SQL = f"""
SELECT source_file, order_id, product, line_seq, {format_columns(f"{{0}} IS NOT NULL AND {_NTH} > 1 AS {{0}}", _CELLS)}
FROM {PICKED_LINES}"""


def join_totals_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product total in the legacy exports to the one line that retains the product after masking repeats."""
    return pick_lists.pick_lists(
        tables.warehouse_lines(spark, data_dir), CONSOLIDATED_PICK_LIST
    )


JOIN_TOTALS_MASKED_SQL = f"FROM {pick_list_sql('warehouse_lines', PICK_CELLS)}"


def first_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient on the first row of each order's pick list."""
    recipient = min_by("recipient", struct(*pick_lists.PICKING_ORDER))
    return (
        _load_pick_items(spark, data_dir)
        .groupBy(*ORDER_KEY)
        .agg(recipient.alias("recipient"))
    )


FIRST_RECIPIENT_SQL = f"""
SELECT source_file, order_id, first(recipient ORDER BY product, line_seq) AS recipient
FROM {PICKED_LINES} GROUP BY ALL"""


def union_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pick lists of both layouts; the legacy layout has no ``courier_service`` column."""
    current_lists = pick_lists.pick_lists(tables.order_lines(spark, data_dir))
    return orders.union_layouts(
        {
            COMMON37.name: current_lists,
            WAREHOUSE13.name: join_totals_masked(spark, data_dir),
        }
    )


UNION_PICK_LISTS_SQL = f"""
SELECT 'common37' AS layout, * FROM {pick_list_sql("order_lines", (*PICK_CELLS, "courier_service"))}
UNION ALL BY NAME SELECT 'warehouse13' AS layout, * {JOIN_TOTALS_MASKED_SQL}"""


def _load_pick_items(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = orders.filter_picked_lines(tables.order_lines(spark, data_dir))
    return lines.select(*ORDER_KEY, *pick_lists.PICKING_ORDER, *_CELLS)


def _blank_repeated_cells(items: DataFrame) -> DataFrame:
    return repeats.blank_repeats(items, ORDER_KEY, pick_lists.PICKING_ORDER, _CELLS)
